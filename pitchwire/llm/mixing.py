"""Mix the sources of a corpus to target weights.

Targets share the corpus size among the sources by weight; no source may
repeat more often than a limit, and what it cannot take goes to the others.
Blocks of equal size are then apportioned to the sources, shard by shard, by
the highest quotients target / (2k - 1) (Sainte-Lague), so every quota is a
whole number of blocks. Each source deals its documents in a seeded order,
from the start again when it runs out, until its quotas are filled.

Order and prefix sums are computed in hash buckets within each source, so a
source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.llm.texts import WORD, read_documents
from pitchwire.session import materialize

BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    Sources in code point order (null last) weigh ``weights``, repeating.
    They share the sum of all sizes by weight, none above ``max_repeats``
    times its size. A source reaches that limit when the common level
    (target per weight) is above limit / weight, so sorting by that ratio
    gives the level in one pass over the sources.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    full = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def block_quotas(targets: DataFrame, block_size: int, n_shards: int) -> DataFrame:
    """Add ``cuts`` to :func:`source_targets`: after each shard, how many
    blocks the source has had to give so far.

    The first H blocks of the mix always go to the H highest quotients, and
    more blocks never take one away, so a shard's quota is the difference of
    two apportionments. Nearly all seats follow from rounding the exact
    share; only the last few per source are ranked.
    """
    totals = Window.partitionBy("shard")
    n, total = F.count(F.lit(1)).over(totals), F.sum("target").over(totals)
    house = F.floor(F.round(total / block_size) * F.col("shard") / n_shards)

    def seats(size):
        return F.greatest(F.floor(F.col("target") * size / F.col("total") + 0.5), F.lit(0))

    shares = (
        targets.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(n_shards))))
        .withColumns({"n": n, "total": F.greatest(total, F.lit(1e-9)), "house": house})
        .withColumn("sure", seats(F.col("house") - F.col("n") / 2))
        .withColumn("open", F.col("house") - F.sum("sure").over(totals))
        .withColumn("most", F.greatest(seats(F.col("house") + F.col("n") / 2), F.col("sure")))
        .withColumn("seat", F.explode(F.sequence("sure", "most")))
        .withColumn("quotient", F.when(F.col("seat") > F.col("sure"), F.col("target") / (2 * F.col("seat") - 1)))
    )
    ranked = Window.partitionBy("shard").orderBy(F.desc_nulls_last("quotient"), F.asc_nulls_last("source"))
    won = F.col("quotient").isNotNull() & (F.row_number().over(ranked) <= F.col("open"))
    by_shard = (
        shares.withColumn("won", won.cast("long"))
        .groupBy("source", "source_size", "target", "shard")
        .agg((F.first("sure") + F.sum("won")).alias("blocks"))
    )
    cuts = F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"])
    return by_shard.groupBy("source", "source_size", "target").agg(cuts.alias("cuts"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 128,
    n_shards: int = 8,
    seed: int = 17,
) -> DataFrame:
    """What a mix takes of each document: ``doc_id, text_hash,
    source, size, source_size, target, pieces, taken``.

    ``pieces`` lists ``shard, pass, from_word, n_words``: the words that a
    shard of the mix takes from the document on one pass over its source;
    ``taken`` adds them up. Size is the number of words; a document without
    words (or text) is never taken. A null source is a source of its own.
    Repeated rows are separate documents. The same rows and seed give the
    same mix. Other columns are not read.
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    ).withColumn("bucket", F.pmod("lot", F.lit(BUCKETS)))
    rows = materialize(rows, "mix-sizes")
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    quotas = block_quotas(source_targets(sizes, weights, max_repeats), block_words, n_shards)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    plan = offsets.alias("o").join(quotas.alias("q"), F.col("o.source").eqNullSafe(F.col("q.source")))
    plan = plan.select(F.col("o.source").alias("of"), F.col("bucket").alias("in"), "offset", "source_size", "target", "cuts")

    before = Window.partitionBy("source", "bucket").orderBy("lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))

    def piece(again, shard):
        """The overlap of one pass over the document with one shard's share
        of the source's words."""
        at = F.col("offset") + F.col("start") + again * F.col("source_size")
        most = F.col("source_size") * max_repeats
        lo = F.when(shard > 0, F.least(F.get("cuts", shard - 1) * block_words, most)).otherwise(F.lit(0))
        hi = F.least(F.get("cuts", shard) * block_words, most)
        first = F.greatest(at, lo)
        return F.struct(
            shard.cast("int").alias("shard"),
            again.cast("int").alias("pass"),
            (first - at).alias("from_word"),
            (F.least(at + F.col("size"), hi) - first).alias("n_words"),
        )

    def passes(again):
        return F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: piece(again, shard))

    pieces = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), passes)), lambda x: x["n_words"] > 0)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, x: total + x["n_words"])
    return placed.withColumn("pieces", pieces).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "pieces", taken.alias("taken")
    )


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as :func:`mix_sources` mixes them, in whole documents: each
    row as often as the mix takes its words, to the nearest whole number.

    Rows are matched by id and text, so repeated rows share their numbers.
    """
    mixed = mix_sources(docs, **options).where("taken > 0")
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    keyed = mixed.groupBy(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"), F.col("source").alias("_from")).agg(times.alias("_times"))
    same = F.col("doc_id").eqNullSafe(F.col("_of")) & (F.col("_text_hash") == F.col("_hash")) & F.col("source").eqNullSafe(F.col("_from"))
    taken = rows.join(keyed.where("_times > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size in words, its source's size and target, and the
    words that the mix takes from it, repeats counted."""
    mixed = mix_sources(read_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.size("pieces").alias("n_pieces"))
