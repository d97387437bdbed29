"""Near duplicates by fast similarity sketches.

A text is its set of word shingles. Its sketch has a fixed number of bins:
in each round every shingle is hashed to one bin, the smallest hash of the
earliest round that reaches a bin stays, and after as many rounds as bins
each further round fills one bin for certain. So every bin is filled, and two
sketches agree in as large a share of bins as the sets are similar, within
known bounds. Bands of bins are the keys under which similar texts meet.

Texts with the same set are one node from the start. Under each key all nodes
are compared with the smallest one. Nodes that this leaves in different
components then meet in blocks of finer sketches: each first proposes its most
similar partner outside its component, and once those have joined, all that
are left. So a large group joins long before it becomes a
table of all its pairs. Links count only once the full sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm.components import connected_components
from pitchwire.llm.texts import distinct_shingles, mix64, read_documents
from pitchwire.operators.running import number_rows
from pitchwire.session import materialize

# Five bins of 32 bands: a pair at similarity 0.8 shares no key with a chance
# of 0.0003 %.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
# Bins of the finer sketches: most pairs under 0.7 are told apart from 0.8.
FINE_BINS = 1024
BLOCK = 512
# Partners that a node proposes per pair of blocks, round by round; the last
# round takes all that are left.
PROPOSALS = (1, 2**31)
# Bits of the filter that spares texts without candidates a shuffle; it is
# broadcast, as at most ID_BITS / 64 rows of two numbers.
ID_BITS = 1 << 24
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = np.arange(1, 2 * FINE_BINS + 3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_SET = "a long, b long"


def sketches(values: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of bins per set; ``values`` holds the sets end to end."""
    count = np.diff(first)
    out = np.full((len(count), bins), _EMPTY)
    open_sets = np.flatnonzero(count)
    row = np.repeat(np.arange(len(count)), count)
    for n in range(2 * bins):
        if not len(open_sets):
            break
        code = mix64(values + _SEEDS[n])
        place = (((code >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if n < bins else n - bins
        np.minimum.at(out.ravel(), row * bins + place, (code & np.uint64(0xFFFFFFFF)) | np.uint64(n << 32))
        still = (out[open_sets] == _EMPTY).any(1)
        if not still.all():
            is_open = np.zeros(len(count), bool)
            is_open[open_sets[still]] = True
            open_sets, stay = open_sets[still], is_open[row]
            values, row = values[stay], row[stay]
    return out


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, values, first in distinct_shingles(batch["text"], size):
            row = np.repeat(np.arange(hi - lo), np.diff(first))
            names = []
            for seed in _SEEDS[-2:]:
                total = np.zeros(hi - lo, np.uint64)
                np.add.at(total, row, mix64(values + seed))
                names.append(pa.array(total.view(np.int64)))
            bins = sketches(values, first)
            keys = np.zeros((hi - lo, BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix64(keys + bins[:, k::ROWS] + np.uint64(k + 1))
            keys = mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            columns = [
                batch["doc_id"].slice(lo, hi - lo),
                pa.array(np.diff(first)),
                *names,
                pa.array(list(keys), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set_a", "set_b", "keys"])


def _marks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Finer sketches, one byte a bin."""
    for batch in batches:
        for lo, hi, values, first in distinct_shingles(batch["text"], size):
            marks = mix64(sketches(values, first, FINE_BINS)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, hi - lo), pa.array([x.tobytes() for x in marks], pa.binary())], ["node", "marks"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, values, first in distinct_shingles(batch["text"], size):
            whole = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, hi - lo), pa.array(whole, pa.binary())], ["doc_id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        good = []
        for x, y in zip(batch["set_x"], batch["set_y"], strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((x, y)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            good.append(100 * shared >= percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))


def _least_agreement(percent: int) -> float:
    """Bins in which nearly all pairs at the limit agree: five standard
    deviations below the expected share."""
    p = percent / 100
    return (p - 5 * (p * (1 - p) / FINE_BINS) ** 0.5) * FINE_BINS


def _likely(batches: Iterator[pa.RecordBatch], percent: int, most: int) -> Iterator[pa.RecordBatch]:
    """Pairs across two blocks of nodes that lie in different components and
    whose sizes and sketches allow a link: the ``most`` best of each node.
    ``cut`` says that the node has more. A pair with several common keys
    counts under the first one only, and from one side if both propose."""
    for batch in batches:
        for key, left, right in zip(batch["key"].to_pylist(), batch["apart"], batch["members"], strict=True):
            (ids, n, root, _, keys, marks), (ids2, n2, root2, apart2, keys2, marks2) = map(_block, (left, right))
            band = int(np.flatnonzero(keys[0] == key)[0])
            pairs, cut = [np.zeros((2, 0), np.int64)], []
            for i in range(len(ids)):
                near = np.flatnonzero((root2 != root[i]) & (100 * np.minimum(n2, n[i]) >= percent * np.maximum(n2, n[i])) & (~apart2 | (ids2 > ids[i])))
                near = near[~(keys2[near, :band] == keys[i, :band]).any(1)]
                agree = (marks2[near] == marks[i]).sum(1)
                best = np.argsort(-agree, kind="stable")[: np.count_nonzero(agree >= _least_agreement(percent))]
                near = near[best[:most]]
                pairs.append(np.stack((np.full(len(near), ids[i]), ids2[near])))
                cut += [len(best) > most] * len(near)
            pair = np.concatenate(pairs, 1)
            yield pa.RecordBatch.from_arrays([pa.array(pair.min(0)), pa.array(pair.max(0)), pa.array(cut, pa.bool_())], ["a", "b", "cut"])


def _block(nodes: pa.ListScalar) -> tuple[np.ndarray, ...]:
    *plain, keys, marks = nodes.values.flatten()
    marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, FINE_BINS)
    return *(x.to_numpy(zero_copy_only=False) for x in plain), keys.flatten().to_numpy().reshape(-1, BANDS), marks


def _rows_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is in ``ids``, which are distinct. A bitmap of
    hashed ids drops most others before the shuffle; a semi join would be moved
    ahead of it by the optimizer."""
    code = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, bit = F.shiftright(code, 6), F.expr("shiftleft(1L, int(pmod(xxhash64(doc_id), 64)))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    maybe = docs.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return maybe.select(*docs.columns).join(ids, "doc_id")


def _confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The stored ``pairs`` (``a, b``) of documents whose full sets confirm a
    link."""
    used = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = materialize(_rows_with(docs, used).mapInArrow(partial(_sets, size=size), "doc_id long, shingles binary"), "sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_x")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_y")), "b")
    return materialize(both.select("a", "b", "set_x", "set_y").mapInArrow(partial(_confirmed, percent=percent), _SET), "confirmed")


def _unsettled(met: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``met`` under keys with nodes of several components
    (``roots``). Under a key of two nodes, both have been compared."""
    rooted = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    return rooted.where("met > 2").join(mixed.select("key"), "key", "left_semi")


def _proposals(met: DataFrame, marks: DataFrame, roots: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs under a common key that may link two components, in the columns
    of :func:`_likely`."""
    rest = _unsettled(met, roots).join(marks, "node")
    firsts = roots.select(F.col("node").alias("a"), F.col("root").alias("first_root"))
    rest = rest.join(firsts, "a", "left").withColumn("apart", F.col("root") != F.coalesce("first_root", "a"))
    rest = rest.withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("met") / BLOCK)))
    members = F.collect_list(F.struct("node", "n", "root", "apart", "keys", "marks"))
    blocks = materialize(rest.groupBy("key", "block").agg(members.alias("members")), "blocks")
    apart = blocks.select("key", F.filter("members", lambda x: x["apart"]).alias("apart")).where(F.size("apart") > 0)
    across = apart.join(blocks.select("key", "members"), "key")
    found = across.select("key", "apart", "members").mapInArrow(partial(_likely, percent=percent, most=most), _SET + ", cut boolean")
    return materialize(found.groupBy("a", "b").agg(F.max("cut").alias("cut")), "proposals")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles,
    component_id, kept``.

    Texts are linked when at least ``percent`` of their joint shingles are
    shared; words end at ASCII white space and A-Z count as a-z. A component
    is named by its smallest ``doc_id``, which is kept. A text with fewer
    words than a shingle is one shingle; one without words, or null, is
    linked with nothing, like a row without ``doc_id``, which is kept. Other
    columns are not read; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n long, set_a long, set_b long, keys array<long>"
    described = materialize(docs.mapInArrow(partial(_describe, size=shingle_words), schema), "sketches")
    real = described.where("n > 0 and doc_id is not null")
    same = real.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    classes = materialize(same, "classes")
    nodes = materialize(
        real.join(classes, ["set_a", "set_b"]).where("doc_id = node").select("node", "n", "keys").dropDuplicates(["node"]), "nodes"
    )

    met = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = materialize(met.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("met")).where("met > 1"), "shared-keys")
    met = materialize(met.join(shared, "key"), "met")
    sizes = nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a"))
    pairs = met.where("node != a").select("a", F.col("node").alias("b"), "n").distinct().join(sizes, "a")
    pairs = pairs.where(F.least("n", "n_a") * 100 >= F.greatest("n", "n_a") * percent).select("a", "b")
    tested = materialize(pairs, "pairs")
    links = _confirm(tested, docs, shingle_words, percent)
    roots = connected_components(links)
    open_nodes = _unsettled(met, roots).select(F.col("node").alias("doc_id")).distinct()
    marks = _rows_with(docs, materialize(open_nodes, "open-nodes")).mapInArrow(partial(_marks, size=shingle_words), "node long, marks binary")
    marks = materialize(marks.dropDuplicates(["node"]).join(nodes.select("node", "keys"), "node"), "marks")
    for most in PROPOSALS:
        proposed = _proposals(met, marks, roots, percent, most)
        fresh = materialize(proposed.select("a", "b").join(tested, ["a", "b"], "left_anti"), "pairs")
        if not fresh.isEmpty():
            links = links.unionByName(_confirm(fresh, docs, shingle_words, percent))
            roots = connected_components(links)
            tested = tested.unionByName(fresh)
        if proposed.where("cut").isEmpty():
            break

    named = classes.join(roots, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("root"))
    own = F.when(F.col("n") > 0, F.col("root"))
    out = described.drop("keys").join(named, ["set_a", "set_b"], "left").withColumn("component_id", F.coalesce(own, "doc_id"))
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return out.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`.

    Rows that repeat an id are documents of their own: one goes only if its
    text is a near duplicate. Rows without an id all stay.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        found = near_duplicates(docs, shingle_words, percent)
        return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Numbers tell the rows apart, in the order of their ids.
    rows = number_rows(docs.where("doc_id is not null"), ["doc_id", "text"], "_row")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, percent)
    left = rows.join(found.where(~F.col("kept")).select(F.col("doc_id").alias("_row")), "_row", "left_anti")
    return left.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the documents, by shingles of four words."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=4)
