"""Who tweets: one profile per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions import labels as L
from pitchwire.functions.typed import whole_number
from pitchwire.plans import sqlparts as S
from pitchwire.session import use_utc
from pitchwire.sources.tables import read_tweet_records


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account its tweets, first and last tweet, and its profile as the
    latest tweet shows it.

    The latest tweet has the latest event time, or the greatest ``row_no``
    among equals; tweets without event time count only where there is no
    other. Every task reduces an account to one row before the shuffle, so an
    account with a third of all tweets costs no more than another.
    """
    use_utc(spark)
    t = read_tweet_records(spark, tables_dir).where(F.col("user_name").isNotNull())
    t = t.withColumn("event_time", L.event_time("date"))
    latest = F.struct("user_location", "user_description", "user_followers", "user_friends", "user_verified")
    per_account = t.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.min("event_time").alias("first_tweet"),
        F.max("event_time").alias("last_tweet"),
        F.max_by(latest, F.struct("event_time", "row_no")).alias("p"),
    )
    return per_account.select(
        "user_name",
        "tweets",
        "first_tweet",
        "last_tweet",
        "p.user_location",
        "p.user_description",
        whole_number(F.col("p.user_followers"), decimals=False).alias("user_followers"),
        whole_number(F.col("p.user_friends"), decimals=False).alias("user_friends"),
        L.is_verified(F.col("p.user_verified")).alias("verified"),
    )


_NUMBER = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN try_cast({0} AS BIGINT) END AS {0}"

ACCOUNT_PROFILES_SQL = (
    f"WITH t AS (SELECT *, {S.EVENT_TIME} AS t FROM tweet_records WHERE user_name IS NOT NULL), "
    "r AS (SELECT *, count(*) OVER a AS tweets, min(t) OVER a AS first_tweet, max(t) OVER a AS last_tweet, "
    "row_number() OVER (PARTITION BY user_name ORDER BY t DESC NULLS LAST, row_no DESC) AS place "
    "FROM t WINDOW a AS (PARTITION BY user_name)) "
    "SELECT user_name, tweets, first_tweet, last_tweet, user_location, user_description, "
    f"{_NUMBER.format('user_followers')}, {_NUMBER.format('user_friends')}, {S.VERIFIED} AS verified FROM r WHERE place = 1"
)
