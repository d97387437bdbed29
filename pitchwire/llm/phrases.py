"""Find phrases of words that belong together, counted exactly.

Counting every phrase of a corpus means shuffling nearly all of it, while a
phrase can only be frequent if the shorter phrases in it are. The method is
Toivonen's: a sample proposes which phrases are frequent. One pass over all
texts then counts those and their negative border, the phrases that the
sample did not propose but whose parts it did. If a phrase of the border
turns out frequent, longer ones that hold it may have been missed. Another
pass then counts all that is made of parts which are known to be frequent or
are counted in this very pass, so that nothing can be missing after it. The
sample decides how much there is to count, never the result.

What the tasks need to know is which phrases were proposed. That is a bitmap
of fixed size over the phrases' hashes. A phrase that meets another one's bit
is counted without need, which changes no count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.llm.texts import mix64, read_documents
from pitchwire.session import materialize

UNKNOWN_LANG = "und"
# Bytes of text that are counted at a time, which bounds a task's memory.
PORTION_BYTES = 1 << 23
# Phrases that are handed to Spark at a time.
BATCH_ROWS = 1 << 16

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
# Every break as a full stop, and A-Z in lower case.
_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b"." * 10 + bytes(range(97, 123)))
_COUNTS = "lang string, phrase string, n long"


@dataclass
class Proposed:
    """Bitmaps of the phrases proposed up to now and up to the pass before."""

    now: np.ndarray | None = None  # None: all phrases
    before: np.ndarray | None = None  # None: there was no pass before


def _marked(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _word_hashes(words, lang: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of the two phrases one word shorter."""
    return mix64(left * np.uint64(3) + right)


def _count_portion(at: np.ndarray, hashes: np.ndarray, proposed: Proposed, longest: int, bit_count: int) -> Iterator[tuple]:
    """Counts of the phrases in a row of words, without those that an earlier
    pass has counted: the words of each phrase, its place in the bitmap, and
    how often it occurs. Word 0 is a break."""
    n, parts = np.bincount(at, minlength=len(hashes)), np.arange(len(hashes), dtype=np.int32)[:, None]
    counted = np.full(len(hashes), proposed.before is not None)
    # ``at`` holds which phrase of this size starts at each word, if any.
    for size in range(1, longest + 1):
        place = (hashes % np.uint64(bit_count)).astype(np.int64)
        now = np.ones(len(place), bool) if proposed.now is None else _marked(proposed.now, place)
        new = ~counted
        if proposed.before is not None:
            # What this pass counts may turn out frequent.
            now |= new
        if size == 1:
            now[0] = new[0] = False
        yield parts[new], place[new], n[new]
        if size == longest or not len(now):
            return
        # Neighbours that share all but their ends make a phrase one longer. It
        # counts if both are proposed, and has been counted if they both were
        # proposed, after being counted themselves, before.
        then = np.zeros(len(place), bool) if proposed.before is None else counted & _marked(proposed.before, place)
        here = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0) & now[at[:-1]] & now[at[1:]])
        which, pairs = pd.factorize(at[here].astype(np.int64) * len(now) + at[here + 1])
        n = np.bincount(which, minlength=len(pairs))
        left, right = np.divmod(pairs, len(now))
        at = np.full(max(len(at) - 1, 0), -1, np.int32)
        at[here] = which
        parts = np.hstack((parts[left], parts[right, -1:]))
        hashes = _joined(hashes[left], hashes[right])
        counted = then[left] & then[right]


def _stretches(text: bytes) -> Iterator[bytes]:
    """A text, cut between pieces where it is very long."""
    at = 0
    while len(text) - at > PORTION_BYTES:
        end = _BREAK.search(text, at + PORTION_BYTES)
        if not end:
            break
        yield text[at : end.start()]
        at = end.end()
    yield text[at:]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The texts of each language as numbered words, a bounded number at a
    time: the language, its words by number, and the numbers in order."""
    size, waiting = 0, {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            if lang not in waiting:
                # Between pieces, and so between texts, stands a word that no
                # text has.
                waiting[lang] = defaultdict(count().__next__), []
                waiting[lang][0][b"."]
            ids, rows = waiting[lang]
            for stretch in _stretches(text.as_py()):
                words = stretch.translate(_PLAIN).replace(b".", b" . ").split()
                words.append(b".")
                rows.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
                size += len(stretch)
            if size > PORTION_BYTES:
                yield from ((x, list(ids), np.concatenate(rows)) for x, (ids, rows) in waiting.items())
                size, waiting = 0, {}
    yield from ((x, list(ids), np.concatenate(rows)) for x, (ids, rows) in waiting.items())


def _sample_counts(batches: Iterator[pa.RecordBatch], longest: int, bit_count: int) -> Iterator[pa.RecordBatch]:
    for lang, words, at in _portions(batches):
        for _, place, n in _count_portion(at, _word_hashes(words, lang), Proposed(), longest, bit_count):
            for lo in range(0, len(n), BATCH_ROWS):
                some = slice(lo, lo + BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(place[some]), pa.array(n[some], pa.int64())], ["place", "n"])


def _full_counts(batches: Iterator[pa.RecordBatch], shared: Broadcast, longest: int, bit_count: int) -> Iterator[pa.RecordBatch]:
    def batch(lang, phrases, n):
        columns = [pa.array([lang] * len(n), pa.string()), phrases, pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    proposed = shared.value
    for lang, words, at in _portions(batches):
        if proposed.before is None:
            yield batch(lang, pa.array([""]), [np.count_nonzero(at)])
        vocabulary = pa.array(words, pa.binary()).cast(pa.string())
        for parts, _, n in _count_portion(at, _word_hashes(words, lang), proposed, longest, bit_count):
            for lo in range(0, len(n), BATCH_ROWS):
                some = parts[lo : lo + BATCH_ROWS]
                phrases = vocabulary.take(pa.array(some[:, 0]))
                for k in range(1, some.shape[1]):
                    phrases = pc.binary_join_element_wise(phrases, vocabulary.take(pa.array(some[:, k])), " ")
                yield batch(lang, phrases, n[lo : lo + BATCH_ROWS])


def _missed(batches: Iterator[pa.RecordBatch], shared: Broadcast, bit_count: int) -> Iterator[pa.RecordBatch]:
    """Places in the bitmap of those phrases that it does not hold."""
    for batch in batches:
        places = [0]
        for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True):
            hashes = _word_hashes(phrase.encode().split(b" "), lang)
            while len(hashes) > 1:
                hashes = _joined(hashes[:-1], hashes[1:])
            places.append(int(hashes[0] % np.uint64(bit_count)))
        place = np.array(places[1:], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(place[~_marked(shared.value.now, place)])], ["place"])


def _mark(bits: np.ndarray, places: DataFrame) -> np.ndarray:
    """A copy of the bitmap with these places set too. At most the bitmap
    itself comes to the driver, in words of 64 bits."""
    word, bit = F.shiftright("place", 6), F.expr("shiftleft(1L, cast(place & 63 AS int))")
    marks = places.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = bits.copy()
    out.view("<i8")[marks["word"].to_numpy()] |= marks["bits"].to_numpy()
    return out


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    sample_share: float = 0.1,
    sample_count: int = 10,
    bit_count: int = 1 << 27,
) -> DataFrame:
    """``lang, size, phrase, n``: every phrase of up to ``longest`` words that
    occurs ``min_count`` times in a language, with its exact count.

    A-Z are lower-cased. Texts are cut at ``.,;:!?`` and line ends into pieces,
    and these at spaces and tabs into words; a phrase lies within a piece, and
    overlapping ones all count. Words are joined by one space. A null
    language is ``und``. Rows of size 0 hold all words of a language, if its
    texts have any place for words. Null texts have none; repeated rows count
    each; other columns are not read.

    ``sample_share`` of the texts propose the phrases they hold at least
    ``sample_count`` times; both, and ``bit_count`` (the size of the bitmap,
    a multiple of 64), change the time taken, not the result.
    """
    texts = docs.where(F.col("text").isNotNull())
    texts = texts.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext
    # The sample need not tell phrases apart that share a place.
    sample = texts.sample(sample_share, seed=17).mapInArrow(lambda x: _sample_counts(x, longest - 1, bit_count), "place long, n long")
    often = sample.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= sample_count)
    proposed, found = Proposed(_mark(np.zeros(bit_count // 8, np.uint8), often)), None
    closed = False
    while not closed:
        shared = context.broadcast(proposed)
        counts = texts.mapInArrow(lambda x, shared=shared: _full_counts(x, shared, longest, bit_count), _COUNTS)
        size = F.when(F.col("phrase") != "", F.size(F.split("phrase", " "))).otherwise(0)
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", size.alias("size"), "phrase", "n")
        frequent = materialize(counts.where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrases")
        found = frequent if found is None else found.unionByName(frequent)
        if proposed.before is not None:
            break
        extendable = frequent.where(F.col("size").between(1, longest - 1)).select("lang", "phrase")
        now = _mark(proposed.now, extendable.mapInArrow(lambda x, shared=shared: _missed(x, shared, bit_count), "place long"))
        closed = np.array_equal(now, proposed.now)
        proposed = Proposed(now, proposed.now)
    return found


def score_collocations(counts: DataFrame, absorbed_percent: int = 50) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two words or more
    in :func:`count_frequent_phrases`.

    A phrase that occurs ``a`` times is cut in two where that speaks most
    against it: the score, ``1000000 a a / (l r)`` rounded down, is lowest
    with its parts' counts ``l`` and ``r``; among equals the first cut counts.
    Phrases are left out if one longer phrase that holds them has at least
    ``absorbed_percent`` of their occurrences. ``n`` counts all words of the
    language.
    """
    words = F.split("phrase", " ")
    longer = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = longer.select("lang", "phrase", "size", "a", "words", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    of = counts.where("size > 0")
    cuts = cuts.join(of.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(of.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals of 38 digits hold the products of counts below 10^16.
    a, l, r = (f"cast({c} AS decimal(16, 0))" for c in "alr")
    score = F.expr(f"{a} * {a} * 1000000 div ({l} * {r})").alias("score")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
    held = inner.groupBy("lang", part(F.col("at"), F.col("k")).alias("phrase")).agg(F.max("a").alias("held"))
    kept = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("held") < absorbed_percent * F.col("a"), F.lit(True)))
    totals = counts.where("size = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """Per language the ``top`` phrases of two or three words that belong
    together most: by score, then by count, then in byte order."""
    scored = score_collocations(count_frequent_phrases(read_documents(spark, tables_dir)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
