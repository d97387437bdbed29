"""Can the results be trusted? Profiles of the raw sources, and where the
batch job and the streaming job disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.typed import FLAGS, NUMBERS, TIMES, typed
from pitchwire.operators.fanout import spread
from pitchwire.plans import results as R
from pitchwire.plans.batch import fill_tables
from pitchwire.plans.history import split_export
from pitchwire.schema import RAW_TOPIC, TWEET_FIELDS
from pitchwire.session import fresh_dir, use_utc
from pitchwire.sinks.topic import append_segment, as_messages
from pitchwire.sources.tables import read_topic_records, read_tweet_records
from pitchwire.sources.topic import read_topic_folder, split_messages
from pitchwire.streaming import jobs

# The question that each result table answers.
QUESTIONS = {
    "verified_tweets": "verified",
    "geo_location": "city",
    "team_mentions": "team",
    "verified_tweets_batch": "verified",
    "geo_tweets_batch": "city",
    "team_tweets_batch": "team",
}


def field_profile(tweets: DataFrame) -> DataFrame:
    """Per field of ``tweets``: ``missing`` values (NULL or empty), ``invalid``
    ones (not of the field's type) and ``distinct_values`` among the others
    and the invalid ones.

    Equal values are counted together in every task before the shuffle; a
    long one travels as its SHA-256.
    """
    checked = (*TIMES, *NUMBERS, *FLAGS)
    fits = {c: typed(c).isNotNull() if c in checked else F.lit(True) for c in TWEET_FIELDS}
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"), fits[c].alias("fits")) for c in TWEET_FIELDS])
    cell = tweets.select(F.explode(cells).alias("c")).select("c.field", "c.fits", F.nullif("c.value", F.lit("")).alias("value"))
    short = F.when(F.length("value") > 64, F.concat(F.lit("sha256 "), F.sha2("value", 256), F.lit(" "), F.length("value"))).otherwise(F.col("value"))
    values = cell.groupBy("field", "fits", short.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    return values.groupBy("field").agg(
        F.sum(F.when(~known, F.col("n"))).alias("missing"), F.sum(F.when(known & ~F.col("fits"), F.col("n"))).alias("invalid"), F.count("value").alias("distinct_values")
    )


def raw_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw source and field: records, records that could not be read,
    missing and invalid values, and different values."""
    use_utc(spark)
    exported, malformed = split_export(spark, tables_dir)
    received, refused = split_messages(spread(read_topic_records(spark, tables_dir), "partition", "offset"))
    table = read_tweet_records(spark, tables_dir)
    out = None
    for source, rows, unreadable in (("tweet_files", exported, malformed.count()), ("ingest_messages", received, refused.count()), ("tweet_records", table, 0)):
        n = rows.count()
        fields = spark.createDataFrame([(source, c, n, unreadable) for c in TWEET_FIELDS], "source string, field string, records long, unreadable long")
        profile = fields.join(field_profile(rows), "field", "left")
        out = profile if out is None else out.unionByName(profile)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("missing", "invalid", "distinct_values")]
    return out.select("source", "field", "records", "unreadable", *counts)


def batch_stream_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job and the streaming job over the same tweets; returns
    every tweet (by name and text) that the two tables of a question hold a
    different number of times, with both numbers."""
    use_utc(spark)
    work = fresh_dir(spark, "differences")
    tweets = spread(read_tweet_records(spark, tables_dir), "row_no")
    append_segment(as_messages(tweets, RAW_TOPIC, TWEET_FIELDS), f"{work}/topic", batch_id=0)
    jobs.start_result_tables(read_topic_folder(spark, f"{work}/topic"), f"{work}/tables", f"{work}/cp").awaitTermination()
    by_batch = fill_tables(spark, tweets.withColumnRenamed("row_no", "_pw_pos"), "all_batch_tables", lambda df: df.withColumn("id", F.col("_pw_pos")))
    held = by_batch.select("table_name", "user_name", "text", F.lit(1).alias("batch"), F.lit(0).alias("stream"))
    for table in R.STREAM_TABLES:
        stored = spark.read.schema("user_name string, text string").parquet(f"{work}/tables/{table}")
        held = held.unionByName(stored.select(F.lit(table).alias("table_name"), "user_name", "text", F.lit(0).alias("batch"), F.lit(1).alias("stream")))
    question = F.element_at(F.create_map(*[F.lit(x) for pair in QUESTIONS.items() for x in pair]), F.col("table_name"))
    both = held.groupBy(question.alias("question"), "user_name", "text").agg(F.sum("batch").alias("batch_rows"), F.sum("stream").alias("stream_rows"))
    return both.where("batch_rows <> stream_rows")
