"""One labelling transform for batch and stream rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.functions import labels as L
from pitchwire.functions.taglists import parse_tag_list, team_tags


def label_tweets(df: DataFrame) -> DataFrame:
    """Add every label the jobs use, each computed once per row:
    ``event_time``, ``verified`` (filter test), ``verified_flag`` (stored
    stream flag), ``city``, ``loose_team``, ``bracketed_team`` and
    ``team_tags`` (NULL when the tag list does not parse)."""
    return df.select(
        "*",
        L.event_time("date").alias("event_time"),
        L.is_verified("user_verified").alias("verified"),
        L.verified_flag("user_verified").alias("verified_flag"),
        L.city_of("user_location").alias("city"),
        L.loose_team("hashtags").alias("loose_team"),
        L.bracketed_team("hashtags").alias("bracketed_team"),
        team_tags(parse_tag_list("hashtags")).alias("team_tags"),
    )


def with_event_time(df: DataFrame, source: str = "date", name: str = "event_time") -> DataFrame:
    return df.withColumn(name, L.event_time(source))


def with_city(df: DataFrame, name: str = "city") -> DataFrame:
    """Add the city label and keep only labelled rows."""
    return df.withColumn(name, L.city_of("user_location")).where(F.col(name).isNotNull())
