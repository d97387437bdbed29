"""Bucketed running totals against a plain in-memory computation."""

import random

from pyspark.sql import functions as F

from pitchwire.operators.running import bucket_of, number_rows, quantile_cuts, running_aggregate


def test_running_sum_and_max_many_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # Sparse keys with ties; a few NULL values.
        key = rnd.randrange(0, 50_000)
        rows.append((key, i, rnd.choice([0, 1, 1, 2]), None if i % 97 == 0 else rnd.randrange(1000)))
    df = spark.createDataFrame(rows, "k long, tie long, v long, m long")
    out = running_aggregate(
        df, ["k", "tie"], {"s": (F.col("v"), "sum"), "mx": (F.col("m"), "max")}, rows_per_bucket=100
    ).collect()
    got = {(r.k, r.tie): (r.s, r.mx) for r in out}
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    s, mx = 0, None
    for k, tie, v, m in ordered:
        s += v
        if m is not None:
            mx = m if mx is None else max(mx, m)
        assert got[(k, tie)] == (s, mx)


def test_exclusive_max_and_dense_ids(spark):
    df = spark.createDataFrame([(5, 3), (1, 10), (3, None), (9, 1)], "k long, m long")
    ex = {r.k: r.before for r in running_aggregate(df, ["k"], {"before": (F.col("m"), "max")}, inclusive=False, rows_per_bucket=1).collect()}
    assert ex == {1: None, 3: 10, 5: 10, 9: 10}
    ids = {r.k: r.id for r in number_rows(df, ["k"]).collect()}
    assert ids == {1: 1, 3: 2, 5: 3, 9: 4}


def test_no_single_task_window_over_rows(spark):
    df = spark.range(100).withColumn("v", F.lit(1))
    plan = running_aggregate(df, ["id"], {"s": (F.col("v"), "sum")}, rows_per_bucket=10)._jdf.queryExecution().executedPlan().toString()
    # The only window without partitioning runs over bucket totals.
    assert "Window" in plan and "_pw_bucket" in plan


def test_busy_stretches_are_cut_by_row_count(spark):
    # Nine rows in ten lie in a ten-thousandth of the keys' range.
    rnd = random.Random(3)
    keys = [500_000 + rnd.randrange(1000) for _ in range(9000)] + [rnd.randrange(10_000_000) for _ in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    cuts = quantile_cuts(df, "k", rows_per_bucket=200)
    sizes = [r["count"] for r in df.groupBy(bucket_of("k", cuts)).count().collect()]
    assert len(sizes) >= 45 and max(sizes) < 300
    got = {r.k: r.b for r in df.select("k", bucket_of("k", cuts).alias("b")).collect()}
    assert all(b == sum(c < k for c in cuts) for k, b in got.items())


def test_numbers_per_group_of_any_type_and_size(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["hot"] * 6 + ["b", "é", None]), rnd.choice(["x", "yy", None, "z"]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k string, i long").repartition(5)
    numbered = number_rows(df, ["k", "i"], "n", start=0, within=("g",), size="of").collect()
    got = sorted((r.i, r.n) for r in numbered)
    seen, want = {}, []
    for g, k, i in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2])):
        want.append((i, seen.setdefault(g, 0)))
        seen[g] += 1
    assert got == sorted(want)
    assert all(r.of == seen[r.g] for r in numbered)
    assert number_rows(df.where("false"), ["k"], within=("g",)).count() == 0
