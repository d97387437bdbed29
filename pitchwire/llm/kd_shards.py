"""Deal documents into shards of nearly equal bytes by a k-d tree.

Every document is a point: its metadata, each dimension scaled to the same
range. A node of the tree is cut along its widest dimension at the weighted
median of its bytes, until there is one leaf per shard, so a shard holds
documents that are alike. Medians are found by histograms: each round adds up
bytes in a fixed number of bins per node and goes on inside the bin that
holds the median. What reaches the driver is bins per node, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.llm.texts import read_documents
from pitchwire.session import materialize

DIMENSIONS = ("lang", "source", "n_chars")
BINS = 1024
# A key holds 30 bits of metadata, 21 of the text's checksum, so that equal
# texts lie side by side, and 12 of the id, so that large groups can be cut.
META_BITS, TEXT_BITS, ID_BITS = 30, 21, 12
SLOT_BUCKETS = 256


def _number(docs: DataFrame, name: str) -> Column:
    """A dimension as a number: strings by their first four bytes."""
    if dict(docs.dtypes)[name] != "string":
        return F.col(name).cast("double")
    start = F.substring(F.encode(name, "UTF-8"), 1, 4)
    return F.when(F.col(name).isNotNull(), F.conv(F.rpad(F.hex(start), 8, "0"), 16, 10).cast("double"))


def _with_keys(docs: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Add ``keys``, one sortable number per dimension; nulls come first."""
    numbers = [_number(docs, name) for name in dimensions]
    span = docs.agg(*[F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias(f"d{i}") for i, x in enumerate(numbers)]).first()
    tail = F.shiftleft(F.shiftright("text_crc32", 32 - TEXT_BITS), ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    keys = []
    for i, x in enumerate(numbers):
        lo, hi = span[f"d{i}"]["lo"] or 0.0, span[f"d{i}"]["hi"] or 0.0
        value = F.coalesce((x - lo) / ((hi - lo) or 1.0) * ((1 << META_BITS) - 2) + 1, F.lit(0.0)).cast("long")
        keys.append(F.shiftleft(value, TEXT_BITS + ID_BITS) + tail)
    return docs.withColumn("keys", F.array(*keys))


def _of_node(values: dict[int, int]) -> Column:
    """The value for a row's node from a literal map, else null."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("node"))


def _weighted_medians(rows: DataFrame, shares: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each node the ``key`` below which its share of the bytes lies."""
    ends = rows.groupBy("node").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    span = {node: (lo, hi) for node, lo, hi, _ in ends}
    total = {node: size for node, _, _, size in ends}
    below, cuts = dict.fromkeys(span, 0), {}
    while span:
        lo, hi = _of_node({n: x[0] for n, x in span.items()}), _of_node({n: x[1] for n, x in span.items()})
        inside = rows.withColumns({"lo": lo, "hi": hi}).where(F.col("key").between(F.col("lo"), F.col("hi")))
        bins = inside.withColumn("bin", F.expr(f"(key - lo) div ((hi - lo) div {BINS} + 1)")).groupBy("node", "bin")
        found = sorted(bins.agg(F.sum("size"), F.min("key"), F.max("key")).collect())
        span = {}
        for node, _, size, first, last in found:
            if node in cuts or node in span:
                continue
            short = shares[node] * total[node] - below[node]
            if size < short:
                below[node] += size
            elif first == last or min(short, size - short) <= tolerance * total[node]:
                cuts[node] = first if short < size - short else last + 1
            else:
                span[node] = (first, last)
    return cuts


def _descend(rows: DataFrame, axes: dict[int, int], cuts: dict[int, int]) -> DataFrame:
    """Move each row to the half of its node that it lies in."""
    if not cuts:
        return rows
    right = F.get("keys", _of_node(axes)) >= _of_node(cuts)
    return rows.withColumn("node", F.coalesce(2 * F.col("node") + right.cast("int"), F.col("node")))


def _number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0: within hash buckets
    first, then shifted by the counts of the buckets before."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BUCKETS)).cast("int"))
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    numbered = rows.withColumn("slot", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("slot"))


def kd_shards(
    docs: DataFrame, n_shards: int = 8, dimensions: tuple[str, ...] = DIMENSIONS, tolerance: float = 0.001
) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``
    (the row's place in its shard, from 0 without gaps).

    A size is the text's UTF-8 bytes plus 1; a null text has none. The bytes
    of each half stray from their share by ``tolerance`` of the node, or by
    one document where documents are larger. Equal texts with equal metadata
    share a shard unless a cut has to go through their group. Null metadata
    comes first in its dimension. Columns of ``docs`` stay, but for those
    named like an added one, which are replaced. An empty table stays empty.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    kept = docs.columns
    sized = docs.select(
        *[F.col(c) for c in dict.fromkeys(["doc_id", *dimensions])],
        F.struct(*kept).alias("row"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = _with_keys(sized, dimensions).withColumn("node", F.lit(1))
    points = materialize(rows.select("keys", "size", "node"), "kd-points")
    leaves = {1: n_shards}
    while any(n > 1 for n in leaves.values()):
        wide = {node: n for node, n in leaves.items() if n > 1}
        here = points.where(F.col("node").isin(list(wide)))
        widths = [F.shiftright(F.max(F.col("keys")[i]), TEXT_BITS + ID_BITS) - F.shiftright(F.min(F.col("keys")[i]), TEXT_BITS + ID_BITS) for i in range(len(dimensions))]
        axes = {r["node"]: r["axis"] for r in here.groupBy("node").agg((F.array_position(F.array(*widths), F.greatest(*widths)) - 1).cast("int").alias("axis")).collect()}
        shares = {node: (n // 2) / n for node, n in wide.items()}
        cuts = _weighted_medians(here.withColumn("key", F.get("keys", _of_node(axes))), shares, tolerance) if axes else {}
        points, rows = _descend(points, axes, cuts), _descend(rows, axes, cuts)
        leaves = {m: k for node, n in leaves.items() for m, k in ([(2 * node, n // 2), (2 * node + 1, n - n // 2)] if n > 1 else [(node, n)])}
    shard = {node: i for i, node in enumerate(sorted(leaves, key="{:b}".format))}
    placed = rows.withColumn("shard", F.coalesce(_of_node(shard), F.lit(0)))
    return _number_slots(placed).select("row.*", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and each document's slot."""
    dealt = kd_shards(read_documents(spark, tables_dir))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
