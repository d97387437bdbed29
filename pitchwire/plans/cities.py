"""City totals and running city counters over the exported tweet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions import labels as L
from pitchwire.operators.running import running_aggregate
from pitchwire.plans import sqlparts as S
from pitchwire.session import use_utc
from pitchwire.sources.tables import read_tweet_records


def totals_by_city(labelled: DataFrame, city_col: str = "city") -> DataFrame:
    """Exactly one row per city, ``count`` 0 when none.

    A single global aggregate (partial per task, one tiny merge) gives both
    totals; ``stack`` turns that one row into two, so no join is needed.
    """
    names = [name for name, _ in L.CITIES]
    sums = [F.sum(F.when(F.col(city_col) == name, 1).otherwise(0)).cast("long").alias(f"c{i}") for i, name in enumerate(names)]
    one = labelled.agg(*sums)
    pairs = ", ".join(f"'{n}', coalesce(c{i}, 0L)" for i, n in enumerate(names))
    return one.selectExpr(f"stack({len(names)}, {pairs}) AS (city, count)")


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tweets labelled Delhi and Mumbai."""
    use_utc(spark)
    t = read_tweet_records(spark, tables_dir).select(L.city_of("user_location").alias("city"))
    return totals_by_city(t)


CITY_COUNTS_SQL = (
    "SELECT c.city, count(t.city) AS count FROM (VALUES ('Delhi'), ('Mumbai')) c(city) "
    f"LEFT JOIN (SELECT {S.CITY} AS city FROM tweet_records) t ON t.city = c.city GROUP BY c.city"
)


def verified_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total verified users' tweets labelled Delhi and Mumbai."""
    use_utc(spark)
    t = read_tweet_records(spark, tables_dir)
    t = t.where(L.is_verified("user_verified")).select(L.city_of("user_location").alias("city"))
    return totals_by_city(t)


VERIFIED_CITY_COUNTS_SQL = (
    "SELECT c.city, count(t.city) AS count FROM (VALUES ('Delhi'), ('Mumbai')) c(city) "
    f"LEFT JOIN (SELECT {S.CITY} AS city FROM tweet_records WHERE {S.VERIFIED}) t ON t.city = c.city GROUP BY c.city"
)


def running_counts(labelled: DataFrame, order_by: list[str], **kw) -> DataFrame:
    """Both cities' counts so far, the row itself included, per labelled row
    in ``order_by`` order - computed without a single-task window."""
    return running_aggregate(
        labelled,
        order_by,
        {
            "delhi_count": (F.when(F.col("city") == "Delhi", 1).otherwise(0).cast("long"), "sum"),
            "mumbai_count": (F.when(F.col("city") == "Mumbai", 1).otherwise(0).cast("long"), "sum"),
        },
        **kw,
    )


def running_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Delhi or Mumbai tweet in arrival order, both cities' counts so far."""
    use_utc(spark)
    t = read_tweet_records(spark, tables_dir).select("row_no", L.city_of("user_location").alias("city"))
    t = t.where(F.col("city").isNotNull())
    return running_counts(t, ["row_no"]).select("row_no", "city", "delhi_count", "mumbai_count")


RUNNING_CITY_COUNTS_SQL = (
    "SELECT row_no, city, "
    "sum(CASE WHEN city = 'Delhi' THEN 1 ELSE 0 END) OVER (ORDER BY row_no) AS delhi_count, "
    "sum(CASE WHEN city = 'Mumbai' THEN 1 ELSE 0 END) OVER (ORDER BY row_no) AS mumbai_count "
    f"FROM (SELECT row_no, {S.CITY} AS city FROM tweet_records) WHERE city IS NOT NULL"
)
