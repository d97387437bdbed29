"""Topic records: Kafka, or a folder of Parquet segments in Kafka's shape.

Both transports give the same columns (``topic, partition, offset,
timestamp, timestampType, key, value``), so every job downstream is the
same. A topic folder is what :mod:`pitchwire.sinks.topic` writes: each
appended segment is one or more Parquet files, and a stream over the folder
picks up segments in the order they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.codec import fields_from_parse, is_one_object, parse_value, reject_reason, value_text
from pitchwire.functions.labels import event_time
from pitchwire.schema import TOPIC_RECORD_SCHEMA
from pitchwire.session import materialize


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True, **options) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost
    offsets. Needs the Spark Kafka connector on the classpath.

    Extra ``options`` pass through: ``maxOffsetsPerTrigger`` bounds a
    micro-batch, and ``minPartitions`` splits large topic partitions over
    more tasks so decoding keeps pace with a busy topic.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_folder(spark: SparkSession, path: str, stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a (streaming) DataFrame of topic records."""
    if not stream:
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records as tweets: ``keep`` columns, ``broker_time`` (the record
    timestamp), the 13 fields and ``event_time``.

    Each record stays a row - redeliveries included; a value that is not one
    JSON object gives NULL fields.
    """
    # The parse is its own projection: every field reads it, and the
    # optimizer keeps an expensive expression with many readers in place.
    parsed = records.select(*keep, F.col("timestamp").alias("broker_time"), "value", parse_value("value").alias("_pw_j"))
    decoded = parsed.select(*keep, "broker_time", *fields_from_parse("value", "_pw_j"))
    return decoded.withColumn("event_time", event_time("date"))


def split_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tweets, refused)``: the decoded tweets of all records that hold one
    JSON object, and the other records' ``partition, offset, reason,
    value_text``. Each value is parsed once and the outcome stored."""
    parsed = records.select("partition", "offset", "value", parse_value("value").alias("_pw_j"))
    whole = is_one_object("value", "_pw_j")
    decoded = parsed.select("partition", "offset", F.when(~whole, F.col("value")).alias("value"), whole.alias("whole"), *fields_from_parse("value", "_pw_j"))
    decoded = materialize(decoded, "messages")
    refused = decoded.where("NOT whole").select("partition", "offset", reject_reason("value").alias("reason"), value_text("value").alias("value_text"))
    return decoded.where("whole").drop("value", "whole"), refused


def archive_rows(records: DataFrame) -> DataFrame:
    """Records as text: ``topic, partition, offset, broker_time, value_text``."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), value_text("value").alias("value_text")
    )
