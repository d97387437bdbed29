"""Per-tweet jobs over the exported tweet table: filters and labels.

Every job reads whole rows of ``tweet_records``; repeated tweets are rows
of their own. They are narrow (no shuffle) except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions import labels as L
from pitchwire.functions.codec import encode_json
from pitchwire.functions.taglists import format_team_tags, parse_tag_list, team_tags
from pitchwire.operators import filters
from pitchwire.operators.fanout import spread
from pitchwire.operators.labels import label_tweets
from pitchwire.operators.running import number_rows
from pitchwire.operators.windows import assign_windows
from pitchwire.plans import sqlparts as S
from pitchwire.schema import RAW_TOPIC, TWEET_FIELDS
from pitchwire.session import fresh_dir, materialize, use_utc
from pitchwire.sinks.topic import append_segment, as_messages, write_kafka
from pitchwire.sources.tables import read_tweet_records


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_tweet_records(spark, tables_dir)


def _tweets_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets for jobs that parse tag lists, spread over all cores."""
    return spread(_tweets(spark, tables_dir), "row_no")


def verified_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets by verified authors, whole rows."""
    return filters.verified_tweets(_tweets(spark, tables_dir))


VERIFIED_FILTER_SQL = f"SELECT {S.TWEET_COLUMNS} FROM tweet_records WHERE {S.VERIFIED}"


def location_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose author location names Delhi or Mumbai, whole rows."""
    return filters.city_tweets(_tweets(spark, tables_dir))


LOCATION_FILTER_SQL = f"SELECT {S.TWEET_COLUMNS} FROM tweet_records WHERE ({S.CITY}) IS NOT NULL"


def loose_team_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose hashtags text contains rcb or csk anywhere (batch rule)."""
    return filters.loose_team_tweets(_tweets(spark, tables_dir))


LOOSE_TEAM_FILTER_SQL = f"SELECT {S.TWEET_COLUMNS} FROM tweet_records WHERE {S.LOOSE_TEAM}"


def bracketed_team_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets with rcb or csk between brackets on one line (stream rule)."""
    return filters.bracketed_team_tweets(_tweets(spark, tables_dir))


BRACKETED_TEAM_FILTER_SQL = f"SELECT {S.TWEET_COLUMNS} FROM tweet_records WHERE {S.BRACKETED_TEAM}"


def team_filter_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets the batch team filter keeps and the stream filter drops."""
    t = _tweets(spark, tables_dir)
    return t.where(L.loose_team("hashtags") & ~L.bracketed_team("hashtags")).select("row_no", "hashtags")


TEAM_FILTER_DISAGREEMENTS_SQL = (
    f"SELECT row_no, hashtags FROM tweet_records WHERE {S.LOOSE_TEAM} AND NOT {S.BRACKETED_TEAM}"
)


def city_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City label per tweet, Delhi first; unlabelled tweets left out."""
    t = _tweets(spark, tables_dir)
    return t.select("row_no", "user_location", L.city_of("user_location").alias("city")).where(F.col("city").isNotNull())


CITY_LABELS_SQL = (
    f"SELECT row_no, user_location, city FROM (SELECT row_no, user_location, {S.CITY} AS city FROM tweet_records) "
    "WHERE city IS NOT NULL"
)


def parse_hashtag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags text parsed as a Python list/tuple of strings, or flagged."""
    t = _tweets_to_parse(spark, tables_dir)
    return t.select("row_no", parse_tag_list("hashtags").alias("tags")).withColumn("ok", F.col("tags").isNotNull())


def team_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team tags of every tweet whose tags parse, and their stored form."""
    t = _tweets_to_parse(spark, tables_dir)
    tags = t.select("row_no", team_tags(parse_tag_list("hashtags")).alias("team_tags")).where(F.col("team_tags").isNotNull())
    return tags.withColumn("formatted", format_team_tags("team_tags"))


def verified_flag_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verified filter result and both stored verified flags."""
    t = _tweets(spark, tables_dir)
    return t.select(
        "row_no",
        "user_verified",
        L.is_verified("user_verified").alias("passes"),
        L.verified_flag("user_verified").alias("stream_flag"),
        L.batch_boolean("user_verified").alias("batch_flag"),
        L.batch_boolean_ok("user_verified").alias("batch_ok"),
    )


VERIFIED_FLAG_CASTS_SQL = (
    f"SELECT row_no, user_verified, {S.VERIFIED} AS passes, {S.VERIFIED_FLAG} AS stream_flag, "
    f"{S.BATCH_BOOLEAN} AS batch_flag, {S.BATCH_OK} AS batch_ok FROM tweet_records"
)


def tweet_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time parsed from the date text, NULL unless exactly formatted."""
    t = _tweets(spark, tables_dir)
    return t.select("row_no", "date", L.event_time("date").alias("event_time"))


TWEET_EVENT_TIME_SQL = f"SELECT row_no, date, {S.EVENT_TIME} AS event_time FROM tweet_records"


def first_tweets(spark: SparkSession, tables_dir: str, n: int = filters.BATCH_ROW_LIMIT) -> DataFrame:
    """The first ``n`` export rows by arrival order, before any filter."""
    return filters.first_n(_tweets(spark, tables_dir), ["row_no"], n)


FIRST_TWEETS_SQL = f"SELECT {S.TWEET_COLUMNS} FROM tweet_records ORDER BY row_no LIMIT 1500"


def tweet_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tweet's 10-second event-time window."""
    t = _tweets(spark, tables_dir).select("row_no", L.event_time("date").alias("event_time"))
    return assign_windows(t)


TWEET_WINDOWS_SQL = (
    f"SELECT row_no, event_time, {S.window_start('event_time')} AS window_start, "
    f"{S.window_start('event_time')} + INTERVAL 10 SECOND AS window_end "
    f"FROM (SELECT row_no, {S.EVENT_TIME} AS event_time FROM tweet_records) WHERE event_time IS NOT NULL"
)


def tweet_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label the jobs use, derived once per tweet."""
    labelled = label_tweets(_tweets_to_parse(spark, tables_dir))
    return labelled.select(
        "row_no", "event_time", "verified", "verified_flag", "city", "loose_team", "bracketed_team", "team_tags"
    )


def encode_tweet_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tweet as one JSON object, NULL fields omitted."""
    t = _tweets(spark, tables_dir)
    return t.select("row_no", encode_json(*TWEET_FIELDS).alias("json"))


def publish_raw_tweets(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Every export row as one keyless JSON message on the raw topic.

    The messages are sent to Kafka when ``servers`` is given, else appended
    to a topic folder; returns each row's message.
    """
    t = _tweets(spark, tables_dir)
    msgs = materialize(as_messages(t, RAW_TOPIC, TWEET_FIELDS, keep=("row_no",)), "raw_messages")
    if servers:
        write_kafka(msgs.drop("row_no"), servers)
    else:
        append_segment(msgs.drop("row_no"), fresh_dir(spark, RAW_TOPIC), batch_id=0)
    return msgs.drop("key")


def numbered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense id from 1 in arrival order and one load time per run."""
    t = _tweets(spark, tables_dir).select("row_no")
    return number_rows(t, ["row_no"]).select("row_no", "id", F.current_timestamp().alias("loaded_at"))


def duplicate_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets exported more than once, equal in all 13 fields (NULLs equal).

    One row per repeated tweet: its fields, ``copies`` and the first and
    last ``row_no``. Grouping is partial in every task, so even a group of
    copies holding a large share of all rows reaches the shuffle as one row
    per task.
    """
    t = _tweets(spark, tables_dir)
    groups = t.groupBy(*TWEET_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no")
    )
    return groups.where(F.col("copies") > 1)


DUPLICATE_TWEETS_SQL = (
    f"SELECT {S.TWEET_COLUMNS.replace('row_no, ', '')}, count(*) AS copies, min(row_no) AS first_row_no, "
    f"max(row_no) AS last_row_no FROM tweet_records GROUP BY ALL HAVING count(*) > 1"
)
