"""One table of every tweet, whichever way it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.typed import typed
from pitchwire.operators.fanout import spread
from pitchwire.plans.batch import export_records
from pitchwire.schema import TWEET_FIELDS
from pitchwire.session import fresh_dir, materialize, use_utc
from pitchwire.sinks.published import merge_rows, read_history
from pitchwire.sources.csv_export import malformed_records, tweet_rows
from pitchwire.sources.tables import read_topic_records
from pitchwire.sources.topic import split_messages


def split_export(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(tweets, malformed)`` of all export files, which are parsed once."""
    good = F.col("n_fields") == len(TWEET_FIELDS)
    records = export_records(spark, tables_dir).select(
        "file_id", "record_no", "n_fields", F.when(~good, F.col("raw")).alias("raw"), F.when(good, F.col("fields")).alias("fields")
    )
    records = materialize(records, "export_records")
    return tweet_rows(records), malformed_records(records)


def typed_tweets(tweets: DataFrame) -> DataFrame:
    """The 13 fields in their types, empty text as NULL; ``date`` becomes
    ``event_time``. What does not fit its type is NULL."""
    filled = tweets.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in TWEET_FIELDS])
    return filled.select(*[typed(c).alias("event_time" if c == "date" else c) for c in TWEET_FIELDS])


def merge_tweet_history(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Bring the history table at ``path`` up to date with the export files
    and the raw topic; returns it.

    Each distinct tweet stands there once, however often and in whichever
    source it occurs, so files and records may be delivered again. Malformed
    CSV records and undecodable messages go to quarantine tables.
    """
    use_utc(spark)
    exported, malformed = split_export(spark, tables_dir)
    received, refused = split_messages(spread(read_topic_records(spark, tables_dir), "partition", "offset"))
    materialize(malformed, "history_malformed")
    materialize(refused, "history_refused")
    merge_rows(typed_tweets(exported.select(*TWEET_FIELDS).unionByName(received.select(*TWEET_FIELDS))), path)
    return read_history(spark, path)


def tweet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet of the export files and of the raw topic, typed, once."""
    return merge_tweet_history(spark, tables_dir, fresh_dir(spark, "tweet_history"))
