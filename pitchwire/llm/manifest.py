"""A Merkle tree over a dataset: one root that vouches for every row.

Each row is a leaf, the digest of its fields. Leaves stand in order within
their source; every sixteen neighbours are hashed to a parent, and so on up
to one subroot per source, then to one root over the sources. With the
digests beside its way up, anyone can check one row against the root without
the other rows.

A level is built by pivoting: conditional aggregates spread the children of a
parent into sixteen columns. Their concatenation is hashed to the parent; all
but a child's own column are its siblings. Each level is a sixteenth of the
one below, and rows travel with their parents' columns only once, on the way
down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm.texts import read_documents
from pitchwire.operators.running import number_rows
from pitchwire.session import materialize

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_PATH = "array<struct<before: string, after: string>>"


def field(value: Column) -> Column:
    """A value so that no two lists of fields run together to the same text:
    its length in bytes, a colon and the value, or ``-`` for null."""
    value = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row's fields, in lowercase hex as all digests here."""
    return F.sha2(F.concat(*map(field, values)), 256)


def proof_digest(path: Column | str) -> Column:
    """The SHA-256 of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.aggregate(path, F.lit(""), lambda text, x: F.concat(text, x["before"], x["after"])), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to beside the siblings on its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of children: its digest and the children's."""
    slot = F.col("at") % FANOUT
    children = [F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(_SLOTS)]
    run, runs = F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n")
    parents = nodes.where("n > 1").groupBy("tree", run, runs).agg(*children)
    return parents.withColumn("node", F.sha2(F.concat_ws("", *_SLOTS), 256))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (``tree, at, n, node``: position and number of nodes in
    their tree) and each level above them, up to every tree's top."""
    levels = [leaves]
    most = leaves.agg(F.max("n").alias("n")).first().n or 0
    while most > 1:
        levels.append(materialize(_parents(levels[-1]), "tree-level"))
        most = -(-most // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` says of their tree (``tree, top, path``),
    the path extended down to each leaf."""
    of_tree = tops.select(F.col("tree").alias("of_tree"), "top", "path")
    above = None
    for level in reversed(levels):
        kept = [c for c in level.columns if c not in ("top", "path")]
        placed = level.where("n = 1").join(of_tree, F.col("tree") == F.col("of_tree")).select(*kept, "top", "path")
        if above is not None:
            parents = above.select(
                F.col("tree").alias("of_tree"), F.col("at").alias("run"), "top", "path", *[F.col(c).alias(f"next_{c}") for c in _SLOTS]
            )
            own = F.col("at") % FANOUT
            before = F.concat_ws("", *[F.when(own > i, F.col(f"next_{c}")) for i, c in enumerate(_SLOTS)])
            after = F.concat_ws("", *[F.when(own < i, F.col(f"next_{c}")) for i, c in enumerate(_SLOTS)])
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            same = (F.col("tree") == F.col("of_tree")) & (F.floor(F.col("at") / FANOUT) == F.col("run"))
            below = level.where("n > 1").join(parents, same).select(*kept, "top", F.concat(step, "path").alias("path"))
            placed = placed.unionByName(below)
        above = placed
    return above


def build_tree(leaves: DataFrame, group: str = "source", order_by: tuple[str, ...] = ("doc_id",), leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    Within each ``group`` (null is one too) leaves ascend by ``order_by``,
    nulls first, and rows that tie by their digest; equal rows are leaves
    each. Groups ascend by their bytes, null first. A group of one leaf has
    that leaf as its subroot, and a single subroot is the root. ``path``
    holds, from the leaf up, the siblings ``before`` and ``after`` it.
    An empty table gives none. Other columns stay; those of the three names
    above are replaced.
    """
    # The leaves may be dear to compute, so they are stored before they are
    # sorted.
    packed = leaves.select(
        F.struct("*").alias("row"), F.col(group).alias("group"), F.struct(*order_by).alias("key"), F.col(leaf).alias("node")
    )
    packed = materialize(packed, "leaves").withColumn("tree", field(F.col("group")))
    numbered = number_rows(packed, ["key", "node"], "at", start=0, within=("tree",), size="n").drop("key")
    numbered = materialize(numbered, "numbered-leaves")
    levels = _levels(numbered)

    groups = numbered.where("at = 0").select("group", "tree")
    subroots = None
    for level in levels:
        tops = level.where("n = 1").select("tree", F.col("node"))
        subroots = tops if subroots is None else subroots.unionByName(tops)
    subroots = materialize(groups.join(subroots, "tree").select("group", F.col("tree").alias("of"), "node"), "subroots")
    trunk = number_rows(subroots, ["group"], "at", start=0, size="n").withColumn("tree", F.lit("all"))
    trunk_levels = _levels(materialize(trunk, "subroots"))
    root = trunk_levels[-1].select("tree", F.col("node").alias("top"), F.array().cast(_PATH).alias("path"))
    tops = _with_paths(trunk_levels, root)
    tops = tops.select(F.col("of").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")

    placed = _with_paths(levels, tops)
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "path")]
    return placed.select(*kept, "top.subroot", "top.root", "path")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its leaf, the roots above it and the digest of its proof;
    and a drill: every fifth document, drawn by its id, is checked as if its
    capitals had been lower-cased, the others as they are."""
    docs = read_documents(spark, tables_dir)
    drawn = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = leaf_digest(*map(F.col, LEAF_COLUMNS))
    changed = leaf_digest(*map(F.col, LEAF_COLUMNS[:-1]), lowered)
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(drawn, changed).otherwise(leaf).alias("found"))
    tree = build_tree(leaves)
    checked = tree.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), fold("found", "path").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
