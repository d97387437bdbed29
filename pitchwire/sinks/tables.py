"""Parquet result tables written once per batch or micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Adds one micro-batch's rows to a result table: ``(rows, table, batch_id)``.
Store = Callable[[DataFrame, str, int], None]


def append_table(df: DataFrame, path: str, cols: list[str] | None = None) -> None:
    """Append the chosen columns to a Parquet table."""
    (df.select(*cols) if cols else df).write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the table partition ``batch_id``.

    A replayed micro-batch overwrites its own partition and nothing else, so
    the table holds each batch exactly once however often it is re-run.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def folder_tables(root: str) -> Store:
    """Store result tables as Parquet folders under ``root``."""
    return lambda df, table, batch_id: write_batch(df, f"{root.rstrip('/')}/{table}", batch_id)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def reset_table(spark: SparkSession, path: str, schema) -> None:
    """Create the table, or empty it, by writing zero rows over it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
