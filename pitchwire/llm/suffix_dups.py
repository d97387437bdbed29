"""Remove passages that an earlier document holds already.

A byte goes if it lies in a 50-byte string that also starts in a document
with a smaller id. Suffix sorting finds such strings, but no task can sort
the suffixes of a whole corpus, so equal strings must first meet in one
place. Every 50-byte string has one smallest 16-byte piece (by hash, the
leftmost on ties), its anchor; strings in a row that share it make a segment.
Equal strings have equal anchors, so segments are dealt to shards by anchor,
and each shard is sorted on its own by external induced sorting.

Where a common passage meets text that differs per document, an anchor has a
new segment in each of them. Once these outgrow a shard, they are cut into
their strings, and each string is dealt by its own hash: equal ones still
meet, and as they are whole, nothing is left to sort.

Most anchors occur once. A first pass compares short marks of all anchors, so
that only segments whose anchor occurs again are sent. Exact copies of an
earlier text go as a whole and take no part. Texts are stored once, in packs
of documents, and every pass reads them there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm.suffix_sort import sorted_suffixes
from pitchwire.llm.texts import SLICE_BYTES, mix64, read_documents, string_bytes
from pitchwire.session import fresh_dir, materialize

LENGTH, ANCHOR = 50, 16
WINDOWS = LENGTH - ANCHOR + 1
# Bytes of text per group of marks, and per shard to sort if all of it repeats.
MARKED_BYTES, SHARD_BYTES = 64 << 20, 4 << 20
PACK_BYTES = 8 << 20
# Ends a segment; never part of UTF-8.
_STOP = 255
_NO_ID = 2**63 - 1
_PACK = "pack long, ids array<long>, has_id array<boolean>, ends array<long>, digests array<binary>, data binary"
_HALF = np.uint64(32)


def anchors(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of texts that lie end to end: the first string's place,
    how many strings (one starts at each byte), and the anchor's hash."""
    found = []
    for lo in range(0, len(raw) - LENGTH + 1, SLICE_BYTES):
        part = np.ascontiguousarray(raw[lo : lo + SLICE_BYTES + LENGTH - 1])
        n = len(part) - ANCHOR + 1
        halves = [np.ndarray(n, "<u8", part.data, k, (1,)) for k in (0, 8)]
        code = mix64(mix64(halves[0].copy()) + halves[1])
        place = np.uint64((1 << 22) - 1)
        least = (code & ~place) | np.arange(n, dtype=np.uint64)
        reach = 1
        while 2 * reach <= WINDOWS:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: n - WINDOWS + 1], least[WINDOWS - reach :])
        at = (least & place).astype(np.int64)
        whole = np.ones(len(at), bool)
        edge = ends[(ends > lo) & (ends < lo + len(part))] - lo
        cross = (edge[:, None] - np.arange(1, LENGTH)).ravel()
        whole[cross[(cross >= 0) & (cross < len(at))]] = False
        new = whole & np.concatenate(([True], (at[1:] != at[:-1]) | ~whole[:-1]))
        stop = np.concatenate((new[1:] | ~whole[1:], [True])) & whole
        first, last = np.flatnonzero(new), np.flatnonzero(stop)
        found.append((first + lo, last - first + 1, code[at[first]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = TaskContext.get().partitionId() << 32
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.binary()]
    for batch in batches:
        raw, ends = string_bytes(batch["text"])
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + PACK_BYTES, "right")) - 1)
            data, own, stops = raw[ends[lo] : ends[hi]].tobytes(), batch["doc_id"].slice(lo, hi - lo), ends[lo : hi + 1] - ends[lo]
            digests = [xxhash.xxh3_128_digest(data[a:b]) for a, b in pairwise(stops.tolist())]
            row = [name, own.fill_null(_NO_ID).to_pylist(), own.is_valid().to_pylist(), stops[1:], digests, data]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], ["pack", "ids", "has_id", "ends", "digests", "data"])
            lo, name = hi, name + 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each pack's row, its bytes, where its texts end, and which of them
    are copies."""
    for k in range(len(batch)):
        data = batch["data"][k].as_buffer()
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        ends = np.asarray(batch["ends"][k].values)
        copy = np.zeros(len(ends), bool)
        copy[batch["copies"][k].as_py() or []] = True
        yield k, raw, ends, copy


def _own_anchors(raw: np.ndarray, ends: np.ndarray, copy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of the texts that are not copies, and which text has each."""
    first, size, code = anchors(raw, ends)
    owner = np.searchsorted(ends, first, "right")
    own = ~copy[owner]
    return first[own], size[own], code[own], owner[own]


def _by_group(code: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors in the order of their groups, where each group
    starts, the place of every anchor in that order, and how often it is."""
    distinct, which, count = np.unique(code, return_inverse=True, return_counts=True)
    group = (distinct % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(group[order], np.arange(groups + 1)), place[which], count[order]


def _variety(raw: np.ndarray, first: np.ndarray, size: np.ndarray, which: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For every anchor of a pack 0 if it occurs once, else 1 plus the binary
    logarithm, rounded up, of how many different segments have it."""
    rows = np.flatnonzero(count[which] > 1)
    found = (count > 1).astype(np.uint8)
    if len(rows):
        start, last = first[rows], first[rows] + size[rows] + LENGTH - 9
        halves = np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw).data, 0, (1,))
        code = mix64(size[rows].astype(np.uint64))
        for k in range(0, WINDOWS + LENGTH - 1, 8):
            code = mix64(code + halves[np.minimum(start + k, last)])
        order = np.lexsort((code, which[rows]))
        own, code = which[rows][order], code[order]
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (code[1:] != code[:-1])))
        different = np.bincount(own[new], minlength=len(count))
        found += np.ceil(np.log2(np.maximum(different, 1))).astype(np.uint8)
    return found


def _marks(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, raw, ends, copy in _texts(batch):
            first, size, code, _ = _own_anchors(raw, ends, copy)
            distinct, start, which, count = _by_group(code, groups)
            variety = _variety(raw, first, size, which, count)
            short = (distinct >> _HALF).astype(np.uint32)
            full = np.flatnonzero(np.diff(start))
            cut = [(start[g], start[g + 1]) for g in full]
            columns = [
                pa.array(full),
                pa.array(np.full(len(full), batch["pack"][k].as_py())),
                pa.array([short[a:b].tobytes() for a, b in cut], pa.binary()),
                pa.array([variety[a:b].tobytes() for a, b in cut], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "pack", "marks", "variety"])


def _repeated(group: pa.Table, shard_bytes: int) -> pa.Table:
    """Which marks of a group occur in several packs, or often in one, and
    which have more segments than fit in a shard. A pack's first segment does
    not count for that, since a common passage has the same one in all."""
    marks = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["marks"]]
    which, count = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)[1:]
    variety = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in group["variety"]])
    again = (variety > 0) | (count[which] > 1)
    segments = np.bincount(which, np.where(variety > 1, np.exp2(variety - 1.0), 0), len(count))
    wide = (segments * (WINDOWS + LENGTH - 1) > shard_bytes)[which]
    cuts = np.cumsum([len(x) for x in marks])[:-1]
    flags, wide = (pa.array([np.packbits(x).tobytes() if x.any() else b"" for x in np.split(y, cuts)], pa.binary()) for y in (again, wide))
    return pa.table({"part": group["part"], "pack": group["pack"], "flags": flags, "wide": wide})


def _segments(batches: Iterator[pa.RecordBatch], groups: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """The segments whose anchor occurs again: each one's place, or its text
    with the smallest document of the pack that holds it. Those of wide
    anchors are cut into strings, whose own hashes stand for the anchor."""
    for batch in batches:
        for k, raw, ends, copy in _texts(batch):
            first, size, code, owner = _own_anchors(raw, ends, copy)
            distinct, start, place, _ = _by_group(code, groups)
            again, wide = np.zeros(len(distinct), bool), np.zeros(len(distinct), bool)
            for x in batch["flags"][k].as_py() or ():
                a, b = start[x["part"]], start[x["part"] + 1]
                for marked, bits in ((again, x["flags"]), (wide, x["wide"])):
                    if bits:
                        marked[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
            kept, data = np.flatnonzero(again[place]), raw.tobytes()
            strings = np.where(wide[place[kept]], size[kept], 1)
            kept, single = np.repeat(kept, strings), np.repeat(wide[place[kept]], strings)
            step = np.arange(len(kept)) - np.repeat(np.cumsum(strings) - strings, strings)
            first, size, code = first[kept] + step, np.where(single, 1, size[kept]), code[kept].view(np.int64)
            own = [xxhash.xxh64_intdigest(data[a : a + LENGTH]) for a in first[single].tolist()]
            code[single] = np.array(own, np.uint64).view(np.int64)
            doc = np.asarray(batch["ids"][k].values)[owner[kept]]
            cuts = zip(first.tolist(), (first + size + LENGTH - 1).tolist(), strict=True)
            if with_text:
                order = np.argsort(-doc, kind="stable")
                cuts = list(cuts)
                least = {data[slice(*cuts[i])]: i for i in order.tolist()}
                rows = np.fromiter(least.values(), np.int64, len(least))
                yield pa.RecordBatch.from_arrays([pa.array(code[rows]), pa.array(list(least), pa.binary()), pa.array(doc[rows])], ["anchor", "text", "doc"])
            else:
                digest = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in cuts], np.uint64).view(np.int64)
                columns = [np.full(len(kept), batch["pack"][k].as_py(), np.int64), first, size, doc, code, digest]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["pack", "first", "size", "doc", "anchor", "digest"])


def _earlier(group: pa.Table) -> pa.Table:
    """For each distinct segment of a shard a bit per string: set if the
    string is in a document before all that hold the segment."""
    anchor, doc = group["anchor"].to_numpy(), group["doc"].to_numpy()
    covered = np.zeros(len(doc), np.int64)
    _, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
    # A segment that is alone with its anchor has nothing to be compared with.
    rows = np.flatnonzero(count[which] > 1)
    if len(rows):
        texts = [x.as_py() for x in group["text"].take(pa.array(rows))]
        text = np.frombuffer(bytes([_STOP]).join(texts), np.uint8)
        size = np.array([len(x) for x in texts])
        start = np.cumsum(size + 1) - size - 1
        owner = np.repeat(np.arange(len(rows)), size + 1)[:-1]
        least, held = _NO_ID, []
        for block in sorted_suffixes(text, LENGTH):
            at, new = block["at"].astype(np.int64), block["common"] < LENGTH
            docs = doc[rows[owner[at]]]
            held.append((at, docs, new))
        at, docs, new = (np.concatenate(x) for x in zip(*held, strict=True))
        new[0] = True
        heads = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(new))))
        place = at - start[owner[at]]
        hit = (least < docs) & (place + LENGTH <= size[owner[at]])
        np.bitwise_or.at(covered, rows[owner[at[hit]]], np.int64(1) << place[hit])
    digest = [xxhash.xxh64_intdigest(x.as_buffer()) for x in group["text"]]
    digest = pa.array(np.array(digest, np.uint64).view(np.int64))
    return pa.table({"anchor": group["anchor"], "digest": digest, "first_doc": group["doc"], "covered": pa.array(covered)})


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, raw, ends, copy in _texts(batch):
            change = np.zeros(len(raw) + 1, np.int32)
            if batch["gone"][k].is_valid:
                first, covered = (np.asarray(x) for x in batch["gone"][k].values.flatten())
                row, bit = np.nonzero((covered[:, None] >> np.arange(WINDOWS)) & 1)
                np.add.at(change, first[row] + bit, 1)
                np.add.at(change, first[row] + bit + LENGTH, -1)
            start = np.append(0, ends[:-1])
            whole = copy & (ends - start >= LENGTH)
            np.add.at(change, start[whole], 1)
            np.add.at(change, ends[whole], -1)
            gone = np.cumsum(change[:-1]) > 0
            out = []
            for a, b in zip(start, ends, strict=True):
                own = gone[a:b]
                spans = np.count_nonzero(own[1:] & ~own[:-1]) + bool(len(own) and own[0])
                out.append((b - a, np.count_nonzero(own), spans, raw[a:b][~own].tobytes()))
            size, removed, spans, kept = zip(*out, strict=True)
            ids = pa.array(batch["ids"][k].as_py(), pa.int64(), mask=~np.array(batch["has_id"][k].as_py()))
            columns = [ids, *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _deal_packs(docs: DataFrame) -> DataFrame:
    """The texts in packs, stored in buckets so that later joins by pack read
    them where they lie."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, path = f"packs_{uuid.uuid4().hex}", fresh_dir(spark, "packs")
    write = docs.mapInArrow(_packs, _PACK).write.bucketBy(buckets, "pack").option("compression", "zstd")
    write.option("path", path).saveAsTable(name)
    packs = spark.table(name)
    # The frame knows its files and buckets; the catalog need not.
    spark.sql(f"DROP TABLE {name}")
    return packs


def _with_copies(packs: DataFrame) -> DataFrame:
    """Add ``copies``, which texts of a pack an earlier document equals."""
    texts = packs.select("pack", "ids", F.posexplode("digests").alias("row", "digest")).select("pack", "row", "digest", F.get("ids", "row").alias("id"))
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = texts.join(firsts, "digest").where("id > first_id").groupBy("pack").agg(F.collect_list("row").alias("copies"))
    return packs.join(materialize(copies, "copies"), "pack", "left")


def _known_repeats(packs: DataFrame, groups: int, shard_bytes: int) -> DataFrame:
    """The packs with ``flags``, which of their anchors occur again or are
    wide. Packs without any text to compare are left out."""
    marks = packs.select("pack", "ends", "data", "copies").mapInArrow(partial(_marks, groups=groups), "part long, pack long, marks binary, variety binary")

    def repeated(group: pa.Table) -> pa.Table:
        return _repeated(group, shard_bytes)

    flags = marks.groupBy("part").applyInArrow(repeated, "part long, pack long, flags binary, wide binary")
    flags = materialize(flags.groupBy("pack").agg(F.collect_list(F.struct("part", "flags", "wide")).alias("flags")), "flags")
    return packs.select("pack", "ids", "ends", "data", "copies").join(flags, "pack")


def _repeated_texts(known: DataFrame, groups: int) -> DataFrame:
    return known.mapInArrow(partial(_segments, groups=groups, with_text=True), "anchor long, text binary, doc long")


def drop_repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id, text``): ``doc_id,
    n_bytes, n_removed, n_spans, kept`` (UTF-8 bytes, which may begin or end
    inside a character).

    All strings are judged on the texts as given, and none spans two of them.
    A null text is empty; texts under 50 bytes stay whole. Rows with the same
    id take nothing from each other. Rows without an id come after all
    others. Other columns are not read. ``shard_bytes`` of text are sorted at
    a time.
    """
    packs = _with_copies(_deal_packs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")))
    size = packs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    groups, shards = size // MARKED_BYTES + 1, size // shard_bytes + 1
    known = _known_repeats(packs, groups, shard_bytes)
    texts = _repeated_texts(known, groups)
    places = known.mapInArrow(
        partial(_segments, groups=groups, with_text=False), "pack long, first long, size long, doc long, anchor long, digest long"
    )
    # One exchange serves both the distinct segments and the sorting.
    dealt = texts.withColumn("shard", F.pmod("anchor", F.lit(shards))).repartition("shard")
    distinct = dealt.groupBy("shard", "anchor", "text").agg(F.min("doc").alias("doc"))
    earlier = distinct.groupBy("shard").applyInArrow(_earlier, "anchor long, digest long, first_doc long, covered long")
    everything = F.expr("shiftleft(1L, cast(size AS int)) - 1")
    covered = F.when(F.col("doc") > F.col("first_doc"), everything).otherwise(F.col("covered"))
    gone = places.join(earlier, ["anchor", "digest"]).withColumn("covered", covered).where("covered != 0")
    gone = gone.groupBy("pack").agg(F.collect_list(F.struct("first", "covered")).alias("gone"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return packs.join(gone, "pack", "left").select("ids", "has_id", "ends", "data", "copies", "gone").mapInArrow(_strip, schema)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in passages of an earlier
    document, in how many runs, and the SHA-256 of the rest."""
    left = drop_repeated_passages(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
