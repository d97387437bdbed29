"""Parquet tables of tweets and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.schema import TWEET_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export already split into fields: ``row_no`` plus the 13 fields."""
    return read_table(spark, tables_dir, "tweet_records").select("row_no", *TWEET_FIELDS)


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic as a Kafka source delivers it, from its Parquet copy."""
    return read_table(spark, tables_dir, "ingest_messages")


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per CSV export file: ``file_id, file_name, modified_at, body``."""
    return read_table(spark, tables_dir, "tweet_files")
