"""What people tag: trends by day, tags used together, and bursts.

A tweet's tags are the items of its hashtags list, lower-cased, each once;
text that is no such list has none. All counts are aggregated in every task
before the shuffle, so a tag or account on a third of all tweets is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.functions import labels as L
from pitchwire.functions.taglists import parse_tag_list
from pitchwire.operators.fanout import spread
from pitchwire.operators.running import running_aggregate
from pitchwire.session import materialize, use_utc
from pitchwire.sources.tables import read_tweet_records

# Bursts are judged by ten-second windows against those of the hour before.
WINDOW_SECONDS = 10
WINDOWS_BEFORE = 360


def distinct_tags(c: Column | str = "hashtags") -> Column:
    """A tweet's tags, lower-cased, without empty and repeated ones."""
    return F.array_distinct(F.filter(F.transform(parse_tag_list(c), F.lower), lambda tag: tag != ""))


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_tweet_records(spark, tables_dir), "row_no")


def daily_hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, every tag with its tweets, the accounts using it and its
    rank by tweets; equal tags share a rank."""
    t = _tweets(spark, tables_dir).select("user_name", L.event_time("date").cast("date").alias("day"), F.explode(distinct_tags()).alias("tag"))
    per_account = t.where(F.col("day").isNotNull()).groupBy("day", "tag", "user_name").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_account.groupBy("day", "tag").agg(F.sum("n").alias("tweets"), F.count("user_name").alias("accounts"))
    return per_tag.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("tweets"))).cast("long"))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two tags that occur together, in both directions: the tweets
    with both, their share of the tweets with ``tag``, and the lift, which is
    above 1 where they meet more often than by chance."""
    tagged = materialize(_tweets(spark, tables_dir).select(F.array_sort(distinct_tags()).alias("tags")).where(F.size("tags") > 0), "tags")
    totals = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("of_tag"))
    # Each pair is counted once, in tag order, and mirrored afterwards.
    first = tagged.select("tags", F.posexplode("tags").alias("at", "tag"))
    pairs = first.select("tag", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("related_tag"))
    pairs = pairs.groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("tweets"))
    pairs = pairs.unionByName(pairs.select(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"), "tweets"))
    pairs = pairs.join(totals, "tag").join(totals.select(F.col("tag").alias("related_tag"), F.col("of_tag").alias("of_related")), "related_tag")
    # The tag counts come as a product, so both directions give the same lift.
    lift = F.col("tweets") * F.lit(tagged.count()) / (F.col("of_tag") * F.col("of_related"))
    return pairs.select("tag", "related_tag", "tweets", (F.col("tweets") / F.col("of_tag")).alias("share"), lift.alias("lift"))


def hot_windows(slots: DataFrame, at_least: int = 5, times: int = 5) -> DataFrame:
    """The rows of ``slot, n`` (tweets per numbered window) with at least
    ``at_least`` tweets and ``times`` the mean of the windows in the hour
    before, missing ones counting as empty."""
    # Each hour is judged on its own, with the hour before it at hand.
    hour = F.floor(F.col("slot") / WINDOWS_BEFORE)
    around = slots.select("slot", "n", hour.alias("own"), F.explode(F.array(hour, hour + 1)).alias("hour"))
    before = Window.partitionBy("hour").orderBy("slot").rangeBetween(-WINDOWS_BEFORE, -1)
    judged = around.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    hot = (F.col("n") >= at_least) & (F.col("n") * WINDOWS_BEFORE >= F.col("before") * times)
    return judged.where((F.col("own") == F.col("hour")) & hot).select("slot", "n")


def tweet_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of adjacent hot windows: their bounds, tweets, busiest window,
    accounts and the tag in most of their tweets (the first among equals)."""
    slot = F.floor(F.unix_seconds(L.event_time("date")) / WINDOW_SECONDS).alias("slot")
    use_utc(spark)
    t = read_tweet_records(spark, tables_dir).select("user_name", "hashtags", slot).where(F.col("slot").isNotNull())
    hot = materialize(hot_windows(t.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))), "hot_windows")
    # A burst starts at each hot window that follows none; counting the starts
    # numbers the bursts.
    follows = hot.select((F.col("slot") + 1).alias("slot"), F.lit(0).alias("starts"))
    runs = hot.join(follows, "slot", "left").withColumn("starts", F.coalesce("starts", F.lit(1)))
    runs = materialize(running_aggregate(runs, ["slot"], {"burst": (F.col("starts"), "sum")}), "bursts").select("slot", "n", "burst")
    inside = t.join(runs.select("slot", "burst"), "slot")

    start, end = F.min("slot") * WINDOW_SECONDS, (F.max("slot") + 1) * WINDOW_SECONDS
    sizes = runs.groupBy("burst").agg(
        L.format_time(F.timestamp_seconds(start)).alias("start_time"),
        L.format_time(F.timestamp_seconds(end)).alias("end_time"),
        F.sum("n").alias("tweets"),
        F.max("n").alias("peak"),
    )
    accounts = inside.select("burst", "user_name").distinct().groupBy("burst").agg(F.count("user_name").alias("accounts"))
    tags = inside.select("burst", F.explode(distinct_tags()).alias("tag")).groupBy("burst", "tag").agg(F.count(F.lit(1)).alias("n"))
    top = tags.groupBy("burst").agg(F.min(F.struct(-F.col("n"), "tag")).alias("top"))
    return sizes.join(accounts, "burst").join(top, "burst", "left").select("start_time", "end_time", "tweets", "peak", "accounts", F.col("top.tag").alias("top_tag"))
