"""Find benchmark items inside training documents.

The items form an inverted index with BM25 weights, divided by the score that
an item gets from its own words: 1 means that a passage holds all of them.
Every passage of every document is a query. As in block-max WAND, most
passages are never scored: frequent terms alone cannot reach the threshold,
so only rarer terms open a candidate, and a block of items is scored only if
the largest weights in the block could reach it. What is retrieved counts if the
words of the item's question and answer stand there in order, all but a few:
changing some words does not hide an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchwire.llm.texts import WORD, read_documents, word_slices
from pitchwire.sources.tables import read_table

BLOCK_ITEMS = 16
# Shorter items may stand in any text by chance, so they count only as a line.
SHORT_WORDS = 5
# Words that may be put in or left out before the rest no longer lines up.
SHIFT_WORDS = 4
K1, B = 1.2, 0.75
# Items of one index, which bounds what each task holds; more items make more
# indexes, each applied to all documents.
INDEX_ITEMS = 20_000


def _hashes(texts: list[str]) -> list[np.ndarray]:
    out = []
    for lo, hi, words, bounds in word_slices(pa.array(texts, pa.string())):
        out += [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


@dataclass
class Rarity:
    """How many of all benchmark items hold each word, by sorted hash, and
    the number and mean length of the items."""

    terms: np.ndarray
    spread: np.ndarray
    items: int
    mean_length: float


class ItemIndex:
    """Inverted index of benchmark items, as arrays.

    ``terms`` is sorted; the postings of term t are ``start[t]:start[t + 1]``
    of ``item`` and ``weight``, and likewise of ``block`` and ``block_most``,
    the largest weight of the term in each block of items.
    """

    def __init__(self, rows: list[tuple[int, str]], threshold: float, rarity: Rarity):
        self.short: dict[bytes, list[int]] = {}
        for item_id, text in rows:
            if len(text.encode().split()) < SHORT_WORDS:
                self.short.setdefault(_line(text.encode()), []).append(item_id)
        rows = [row for row in rows if len(row[1].encode().split()) >= SHORT_WORDS]
        texts = [text for _, text in rows]
        self.ids, self.threshold = np.array([item_id for item_id, _ in rows], np.int64), threshold
        self.words = words = _hashes(texts)
        if not rows:
            return
        length = np.array([len(w) for w in words])
        self.longest = int(length.max(initial=1))
        owner = np.repeat(np.arange(len(words)), length)
        pairs, count = np.unique(np.stack((np.concatenate(words).view(np.int64), owner)), axis=1, return_counts=True)
        self.terms, term = np.unique(pairs[0].view(np.uint64), return_inverse=True)
        order = np.lexsort((pairs[1], term))
        term, self.item, count = term[order], pairs[1][order], count[order]
        spread = rarity.spread[np.searchsorted(rarity.terms, self.terms)]
        rare = np.log1p((rarity.items - spread + 0.5) / (spread + 0.5))
        gain = rare[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[self.item] / rarity.mean_length))
        self.weight = gain / np.bincount(self.item, gain, len(words))[self.item]
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))

        cell = term * (len(words) // BLOCK_ITEMS + 1) + self.item // BLOCK_ITEMS
        cells, first = np.unique(cell, return_index=True)
        self.block_most = np.maximum.reduceat(self.weight, first)
        self.block = self.item[first] // BLOCK_ITEMS
        self.block_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1))

        # The most frequent terms that together stay below half the threshold
        # in every item never open a candidate.
        self.rare = np.ones(len(self.terms), bool)
        common = np.zeros(len(words))
        for t in np.argsort(-spread, kind="stable"):
            at = slice(self.start[t], self.start[t + 1])
            if (common[self.item[at]] + self.weight[at]).max() >= threshold / 2:
                break
            common[self.item[at]] += self.weight[at]
            self.rare[t] = False
        self.common_most = np.maximum.reduceat(common, np.arange(0, len(words), BLOCK_ITEMS))

        shape = re.compile(r"[.!?]\s+(?=\S[^.!?]*[.!?]?\s*$)")
        self.question = []
        for text, own in zip(texts, words, strict=True):
            cut = shape.search(text)
            self.question.append(len(text[: cut.end()].encode().split()) if cut else len(own))


def _line(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def _expand(start: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posting places of each of ``terms``, and which term each belongs to."""
    size = start[terms + 1] - start[terms]
    of = np.repeat(np.arange(len(terms)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + start[terms][of], of


def retrieve(index: ItemIndex, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
    """Row, item, score and first word of every passage in which an item
    reaches the threshold, best first for each row and item. Passages start every ``longest`` words and are twice as long, so
    an item lies whole in one of them."""
    found = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    place = np.flatnonzero(index.terms[found] == words)
    term, row = found[place], np.searchsorted(bounds, place, "right") - 1
    step = (place - bounds[row]) // index.longest
    # Each word lies in the passage that starts at its own step and in the
    # one before; steps are numbered through all rows.
    steps = np.maximum(-(-np.diff(bounds) // index.longest), 1) + 1
    first_step = np.cumsum(steps) - steps
    passage = np.concatenate((first_step[row] + step, first_step[row] + step + 1))
    term = np.concatenate((term, term))
    # A repeated word counts once in a query.
    seen = np.unique(passage * len(index.terms) + term)
    passage, term = np.divmod(seen, len(index.terms))

    rare = index.rare[term]
    at, of = _expand(index.block_start, term[rare])
    blocks = len(index.common_most)
    cell, which = np.unique(passage[rare][of] * blocks + index.block[at], return_inverse=True)
    most = np.bincount(which, index.block_most[at], len(cell)) + index.common_most[cell % blocks]
    cell = cell[most >= index.threshold]
    if not len(cell):
        return
    of_passage = np.isin(passage, cell // blocks)
    passage, term = passage[of_passage], term[of_passage]
    at, of = _expand(index.start, term)
    inside = np.isin(passage[of] * blocks + index.item[at] // BLOCK_ITEMS, cell)
    at, of = at[inside], of[inside]
    hit, which = np.unique(passage[of] * len(index.ids) + index.item[at], return_inverse=True)
    score = np.bincount(which, index.weight[at], len(hit))
    passage, item = np.divmod(hit, len(index.ids))
    good = score >= index.threshold
    passage, item, score = passage[good], item[good], score[good]
    row = np.searchsorted(first_step, passage, "right") - 1
    start = np.maximum(passage - first_step[row] - 1, 0) * index.longest
    order = np.lexsort((start, -score, item, row))
    yield from zip(row[order].tolist(), item[order].tolist(), score[order].tolist(), start[order].tolist(), strict=True)


def words_in_order(part: np.ndarray, passage: np.ndarray) -> int:
    """How many words of ``part`` stand in the passage in the same order, near
    the place where most of them line up (their longest common subsequence)."""
    at, where = np.nonzero(part[:, None] == passage[None, :])
    if not len(at):
        return 0
    shift = int(np.bincount(where - at + len(part)).argmax()) - len(part)
    near = passage[max(shift - SHIFT_WORDS, 0) : max(shift + len(part) + SHIFT_WORDS, 0)]
    # One bit per word of ``part``; a bit turns 0 where the sequence grows.
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = left = (1 << len(part)) - 1
    for word in near.tolist():
        hit = left & places.get(word, 0)
        left = ((left + hit) | (left - hit)) & every
    return len(part) - left.bit_count()


def _leaks(index: ItemIndex, column: pa.Array, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item id, score, and the shares of question and answer found."""
    if index.short:
        for row, text in enumerate(column.cast(pa.large_binary())):
            lines = {_line(x) for x in (text.as_py() or b"").split(b"\n")}
            yield from ((row, item_id, 1.0, 1.0, 1.0) for x in sorted(lines & index.short.keys()) for item_id in index.short[x])
    if not len(index.ids):
        return
    for lo, _, words, bounds in word_slices(column):
        found = None
        for row, item, score, start in retrieve(index, words, bounds):
            if found == (row, item):
                continue
            passage = words[bounds[row] : bounds[row + 1]][start : start + 2 * index.longest]
            own, cut = index.words[item], index.question[item]
            parts = [x for x in (own[:cut], own[cut:]) if len(x)]
            there = [words_in_order(x, passage) for x in parts]
            shares = [n / len(x) for n, x in zip(there, parts, strict=True)]
            if sum(there) >= overlap * len(own) and min(shares) >= overlap / 2:
                found = row, item
                yield lo + row, int(index.ids[item]), score, shares[0], shares[-1] if len(own) > cut else 1.0


def _report(batches: Iterator[pa.RecordBatch], index: ItemIndex, overlap: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(_leaks(index, batch["text"], overlap))
        row, item, score, question, answer = zip(*rows, strict=True) if rows else ((),) * 5
        columns = [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, pa.int64())]
        columns += [pa.array(x, pa.float64()) for x in (score, question, answer)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def _clean(batches: Iterator[pa.RecordBatch], index: ItemIndex, overlap: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(len(batch), bool)
        keep[[row for row, *_ in _leaks(index, batch["text"], overlap)]] = False
        yield batch.filter(pa.array(keep))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in _hashes(batch["text"].to_pylist()):
            terms = np.unique(words).view(np.int64)
            lengths = np.where(np.arange(len(terms)) == 0, len(words), 0)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(lengths)], ["term", "words"])


def word_rarity(items: DataFrame) -> Rarity:
    """Over all items, so an item's scores do not depend on how the items are
    dealt to indexes. One number per different word comes to the driver."""
    terms = items.mapInArrow(_distinct_words, "term long, words long").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("words"))
    table, total = terms.toArrow(), max(items.count(), 1)
    hashes = table["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Rarity(hashes[order], table["n"].to_numpy()[order], total, max(int(table["words"].to_numpy().sum()), 1) / total)


def item_indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """Indexes of the benchmark ``items`` (``item_id, text``), a bounded
    number of items each. Items without an id or words are left out."""
    rows = items.select(F.col("item_id").cast("long"), "text").where(F.col("item_id").isNotNull() & F.col("text").rlike(WORD)).distinct()
    rarity, part = word_rarity(rows), []
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        part.append(tuple(row))
        if len(part) == INDEX_ITEMS:
            yield ItemIndex(part, threshold, rarity)
            part = []
    if part:
        yield ItemIndex(part, threshold, rarity)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """Which of ``items`` (``item_id, text``) lie in which of ``docs``
    (``doc_id, text``): ``doc_id, item_id, score, question_overlap,
    answer_overlap``.

    ``threshold`` is the share of an item's own BM25 score that a passage
    must reach. ``overlap`` is the share of the item's words that must stand
    there in order; question and answer (the item's last sentence) may lie
    apart and must each have half that share. Items of under five words must
    be a line of the document. Null and empty texts match nothing. Rows
    that repeat an id are searched each; other columns are not read.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = None
    for index in item_indexes(items, threshold):
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_report, index=index, overlap=overlap), schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """``docs`` without the rows in which :func:`find_leaks` finds an item."""
    schema = T.StructType(docs.schema.fields)
    for index in item_indexes(items, threshold):
        docs = docs.mapInArrow(partial(_clean, index=index, overlap=overlap), schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
