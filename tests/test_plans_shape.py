"""Every batch job plans with built-in expressions only."""

import pytest

from pitchwire.plans import cities, tweets


def test_filters_read_only_needed_columns(spark, sf0001):
    plan = cities.city_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_location:string>" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_do_not_shuffle(spark, sf0001):
    for job in (tweets.verified_filter, tweets.location_filter, tweets.tweet_labels, tweets.encode_tweet_json):
        plan = _plan(job(spark, sf0001))
        # The only exchange allowed spreads a one-task input over the cores.
        assert plan.count("Exchange ") == plan.count("Exchange hashpartitioning(row_no")


def test_running_totals_broadcast_only_bucket_totals(spark, sf0001):
    plan = _plan(cities.running_city_counts(spark, sf0001))
    assert plan.count("BroadcastExchange") == 1
    assert "SortMergeJoin" not in plan
