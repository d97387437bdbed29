"""Jobs over empty tables return empty results (or zero totals), not errors."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pitchwire.plans import cities, tweets


@pytest.fixture(scope="module")
def empty(sf0001):
    folder = tempfile.mkdtemp(prefix="pw-empty-", dir=os.environ.get("TMPDIR", "/tmp"))
    for t in ("tweet_records", "ingest_messages", "tweet_files"):
        table = pq.read_table(f"{sf0001}/{t}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{t}.parquet")
    return folder


def test_empty_city_totals(spark, empty):
    assert sorted((r.city, r["count"]) for r in cities.city_counts(spark, empty).collect()) == [("Delhi", 0), ("Mumbai", 0)]
