"""Publishing rows as keyless JSON messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.functions.codec import encode_json

# Sends one micro-batch's messages to a topic: ``(messages, topic, batch_id)``.
Send = Callable[[DataFrame, str, int], None]


def as_messages(df: DataFrame, topic: str, fields: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as topic messages: ``topic``, NULL ``key``, JSON text ``value``.

    The value holds the given fields (all columns by default), NULL fields
    omitted; ``keep`` columns are carried alongside.
    """
    names = tuple(fields or df.columns)
    return df.select(
        *keep, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), encode_json(*names).alias("value")
    )


def write_kafka(messages: DataFrame, servers: str, mode: str = "append") -> None:
    """Batch-write messages (``topic, key, value``) to Kafka."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).mode(mode).save()


def append_segment(messages: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append messages as one segment of a topic folder.

    Records get Kafka's shape: ``partition`` is the task's partition,
    ``offset`` a unique increasing id within it, ``timestamp`` the write
    time. With ``batch_id`` the segment is written to its own sub-folder and
    replaced on a replay, so a re-run micro-batch is stored once.
    """
    rows = messages.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if batch_id is None:
        rows.write.mode("append").parquet(path)
    else:
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/segment={batch_id:012d}")


def folder_topics(root: str) -> Send:
    """Send to topic folders under ``root``; a replayed batch is stored once."""
    return lambda messages, topic, batch_id: append_segment(messages, f"{root.rstrip('/')}/{topic}", batch_id)


def kafka_topics(servers: str) -> Send:
    """Send to Kafka, at least once: a replayed batch is sent again."""
    return lambda messages, topic, batch_id: write_kafka(messages, servers)
