"""Running totals and dense ids over a global order, without one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task. Both operators here cut the order into ranges that hold about
equally many rows, work inside each range, and add what the ranges before it
hold. The cuts are quantiles of the rows themselves, so a burst that puts
most rows into a narrow stretch of keys is cut as finely as it is busy.

:func:`running_aggregate` keeps sums and maxima for a numeric or time key;
:func:`number_rows` numbers rows by keys of any type, within groups of any
size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchwire.session import materialize as materialize_frame

# Rows a bucket should hold on average, and the most buckets ever made.
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 14

_KEY = "_pw_key"
_BUCKET = "_pw_bucket"
_AT = "_pw_at"
# monotonically_increasing_id holds the partition above this many bits.
_ROW_BITS = 33


def quantile_cuts(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> list[int]:
    """Keys that cut ``df`` into ranges of about ``rows_per_bucket`` rows each
    (more where that would take over ``max_buckets`` ranges), ascending.

    The quantiles come from one mergeable sketch per task, ten times finer
    than the ranges. A single key is never cut.
    """
    n_buckets = min(-(-df.count() // rows_per_bucket), max_buckets)
    if n_buckets < 2:
        return []
    shares = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(key, shares, max(10_000, 10 * n_buckets)).alias("cuts")).first().cuts
    return sorted(set(cuts or []))


def bucket_of(key: str, cuts: list[int]) -> Column:
    """How many cuts lie below the key: a binary search, as the list may hold
    thousands. Rows without a key are in the first bucket."""
    if not cuts:
        return F.lit(0)
    # One literal that the optimizer folds, not an expression per cut.
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])

    def advance(below, step):
        return F.when(F.get(bounds, below + step - 1) < F.col(key), below + step).otherwise(below)

    return F.aggregate(steps, F.lit(0), advance)


def running_aggregate(
    df: DataFrame,
    order_by: list[str],
    values: dict[str, tuple[Column, str]],
    inclusive: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    materialize: bool = True,
) -> DataFrame:
    """Add, per row, a running ``sum`` or ``max`` over all rows before it in
    ``order_by`` order (and the row itself when ``inclusive``).

    ``values`` maps an output name to ``(column, "sum" | "max")``. The
    leading order column must be numeric or a timestamp. Rows with a NULL
    leading key sort first, as in an ascending Spark sort. With
    ``materialize`` the input is written once as Parquet to the shared
    checkpoint folder, so upstream work is not repeated per branch.

    Plan: one pass over the leading key for its quantiles, one shuffle of
    the rows by bucket (sorted within each), a partially aggregated shuffle
    of per-bucket totals, and a broadcast of at most ``max_buckets`` small
    rows. Rows with equal leading keys share a bucket, where the later order
    columns part them.
    """
    lead = F.col(order_by[0])
    if dict(df.dtypes)[order_by[0]].startswith("timestamp"):
        lead = F.unix_micros(lead)
    keyed = df.withColumns({_KEY: lead.cast("long")} | {f"_pw_v_{name}": c for name, (c, _) in values.items()})
    if materialize:
        keyed = materialize_frame(keyed, "running")
    tagged = keyed.withColumn(_BUCKET, bucket_of(_KEY, quantile_cuts(keyed, _KEY, rows_per_bucket, max_buckets)))

    def agg(kind: str):
        return F.sum if kind == "sum" else F.max

    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(_BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    local = tagged.select(
        *[c for c in tagged.columns if not c.startswith("_pw_v_")],
        *[agg(kind)(f"_pw_v_{n}").over(w).alias(f"_pw_in_{n}") for n, (_, kind) in values.items()],
    )
    totals = tagged.groupBy(_BUCKET).agg(*[agg(kind)(f"_pw_v_{n}").alias(f"_pw_all_{n}") for n, (_, kind) in values.items()])
    # One row per bucket: a global window over it is small by construction.
    w_prev = Window.partitionBy().orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        _BUCKET,
        *[agg(kind)(f"_pw_all_{n}").over(w_prev).alias(f"_pw_before_{n}") for n, (_, kind) in values.items()],
    )
    out = local.join(F.broadcast(before), _BUCKET, "left")
    for name, (_, kind) in values.items():
        inside, prior = F.col(f"_pw_in_{name}"), F.col(f"_pw_before_{name}")
        if kind == "sum":
            val = F.coalesce(inside, F.lit(0)) + F.coalesce(prior, F.lit(0))
        else:
            val = F.greatest(inside, prior)
        out = out.withColumn(name, val)
    drop = [_KEY, _BUCKET] + [f"_pw_{p}_{n}" for n in values for p in ("in", "before")]
    return out.drop(*drop)


def number_rows(
    df: DataFrame, order_by: list[str], name: str = "id", start: int = 1, within: tuple[str, ...] = (), size: str | None = None
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, with no gaps,
    anew for each group of the ``within`` columns. NULL is a group of its own
    and sorts first; keys may be of any type. ``size`` names a column for the
    number of rows in the group.

    Spark's range partitioner cuts the rows by sampled quantiles of all the
    keys, so a group with most of the rows is spread over many tasks, and one
    order key with many rows is only kept together if nothing tells them
    apart. The rows are shuffled and sorted once and stored; each part then
    adds the rows of its group in the parts before it. Rows equal in every
    key get different numbers in no set order.

    The input is read twice, for the sample and for the rows: store it first
    if it is dear to compute.
    """
    keys = [*within, *order_by]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = materialize_frame(placed.withColumn(_AT, F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn(_BUCKET, F.shiftright(_AT, _ROW_BITS))
    parts = placed.groupBy(_BUCKET, *within).agg(F.min(_AT).alias("_pw_first"), F.count(F.lit(1)).alias("_pw_rows"))
    earlier = Window.partitionBy(*within).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # The number that a group's first row of the part has, less its place.
    shift = F.coalesce(F.sum("_pw_rows").over(earlier), F.lit(0)) + F.lit(start) - F.col("_pw_first")
    groups = [_BUCKET, *within]
    total = F.sum("_pw_rows").over(Window.partitionBy(*within))
    parts = parts.select(*[F.col(c).alias(f"_pw_of_{c}") for c in groups], shift.alias("_pw_shift"), total.alias("_pw_total"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_pw_of_{c}")) for c in groups])
    sizes = [F.col("_pw_total").alias(size)] if size else []
    return placed.join(parts, same).select(*df.columns, (F.col(_AT) + F.col("_pw_shift")).alias(name), *sizes)


def with_audit_columns(df: DataFrame, order_by: list[str], start: int = 1, insert_time: bool = True) -> DataFrame:
    """Add the columns a result table fills itself: an increasing ``id``
    from ``start`` in ``order_by`` order, and the insert ``timestamp``."""
    out = number_rows(df, order_by, "id", start)
    return out.withColumn("timestamp", F.current_timestamp()) if insert_time else out
