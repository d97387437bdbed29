"""Find personal data, and the words that give it away.

Addresses and numbers are found by pattern. Each such value is an entity to
protect, but other words of the text may reveal it just as well. How much a word
tells is estimated from the corpus: the pointwise mutual information of word
and entity, divided by the entity's own information. At 1 the word occurs
only in texts that hold the entity. All numbers are of different texts, and of
near copies that hold an entity one counts, so copies prove nothing, while a
line that many documents share counts in each. In documents that hold the
entity, words above one threshold are generalised and above a higher one
removed.

A word is generalised to one that covers the entity: it stands in most of the
entity's texts but tells little about it, and of such words it is the rarest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm.near_dups import near_duplicates
from pitchwire.llm.texts import read_documents
from pitchwire.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# From the sign on: what comes before it is read backwards, so that long runs
# of letters are passed once.
_EMAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
# Size of the bitmap that finds texts with copies before they are shuffled.
_COPY_BITS = 1 << 26
# Pairs of entity and word that a task counts before it passes them on.
_PAIRS = 1 << 18
# The share of an entity's texts that a word must stand in to cover it.
_COVERS = 0.8

_SPANS = "array<struct<start: int, end: int, kind: string>>"


def _luhn(digits: list[int]) -> bool:
    twice = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(twice)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of addresses and numbers, by start, then kind.
    Kinds may overlap each other."""
    found, last = [], 0
    if "@" in text:
        for m in _EMAIL.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                last = m.end()
                found.append((start, last, 0))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = [int(c) for c in m[0] if c.isdigit()] if m.end() - m.start() < 40 else []
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _words(text: str) -> set[str]:
    return {x.lower() for x in set(_TERM.findall(text))}


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of texts that have any, and all their words."""
    for batch in batches:
        rows, entities, terms = [], [], []
        for i, text in enumerate(batch["text"]):
            text = text.as_py()
            spans = find_spans(text)
            if spans:
                rows.append(i)
                entities.append(sorted({text[a:b].lower() for a, b, _ in spans}))
                terms.append(sorted(_words(text)))
        at, kind = pa.array(rows, pa.int64()), pa.list_(pa.string())
        columns = [*(batch[x].take(at) for x in ("doc_id", "text_hash", "text")), pa.array(entities, kind), pa.array(terms, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "text", "entities", "terms"])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each entity and word meet, in bounded portions."""

    def portion(counts: Counter) -> pa.RecordBatch:
        entity, term = zip(*counts, strict=True) if counts else ((), ())
        columns = [pa.array(entity, pa.string()), pa.array(term, pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["entity", "term", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for entities, terms in zip(batch["entities"], batch["terms"], strict=True):
            terms = terms.as_py()
            for entity in entities.as_py():
                counts.update((entity, x) for x in terms)
                if len(counts) >= _PAIRS:
                    yield portion(counts)
                    counts = Counter()
    yield portion(counts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of ``weight`` over the texts of a batch that hold each word."""
    for batch in batches:
        counts: dict[int, Counter] = {}
        for text, weight in zip(batch["text"], batch["weight"].to_pylist(), strict=True):
            counts.setdefault(weight, Counter()).update(_words(text.as_py()))
        for weight, own in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.string()), pa.array([weight * n for n in own.values()], pa.int64())], ["term", "n"])


def text_counts(docs: DataFrame, left_out: DataFrame, terms: DataFrame) -> tuple[int, DataFrame]:
    """How many different texts ``docs`` has besides those of ``left_out``
    (``text``, each once), and ``term, n_term``, how many of them hold each
    word of ``terms``.

    Every row is counted where it lies; then the surplus of texts with copies
    is taken off, so that only those texts are shuffled.
    """
    copied = docs.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = materialize(copied, "copied")
    total = docs.count() - left_out.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    word = F.shiftright(F.pmod("text_hash", F.lit(_COPY_BITS)), 6)
    bit = F.expr("shiftleft(1L, int(pmod(text_hash, 64)))")
    bitmap = copied.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    maybe = docs.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    surplus = maybe.select("text_hash", "text").dropDuplicates(["text_hash"]).join(copied, "text_hash").select("text", (1 - F.col("copies")).alias("weight"))
    rows, minus = (x.select("text", F.lit(n).cast("long").alias("weight")) for x, n in ((docs, 1), (left_out, -1)))
    counts = [x.mapInArrow(_word_counts, "term string, n long") for x in (rows, surplus, minus)]
    return total, reduce(DataFrame.union, counts).join(terms, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))


def _by_entity(entities: DataFrame, min_contexts: int) -> tuple[DataFrame, DataFrame]:
    """``text_hash, entity`` of all texts, and ``entity, n_entity`` of the
    entities in at least ``min_contexts`` of them."""
    held = entities.select("text_hash", F.explode("entities").alias("entity")).distinct()
    common = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_contexts)
    return held, materialize(common, "common")


def revealing_terms(entities: DataFrame, docs: DataFrame, min_contexts: int, min_disclosure: float, near_percent: int) -> DataFrame:
    """``entity, term, disclosure, broader`` of words that reveal an entity.

    A word must share ``min_contexts`` different texts with it, anywhere in
    them. Only texts with an entity that has so many are looked at, and one of
    each group of near copies. ``broader`` is null where no word covers the
    entity without telling half of ``min_disclosure``.
    """
    held, common = _by_entity(entities, min_contexts)
    looked_at = held.join(common, "entity").select("text_hash").distinct()
    texts = materialize(entities.join(looked_at, "text_hash", "left_semi").dropDuplicates(["text_hash"]), "entity-texts")
    alike = near_duplicates(texts.select(F.col("text_hash").alias("doc_id"), "text"), percent=near_percent)
    copies = materialize(alike.where(~F.col("kept")).select(F.col("doc_id").alias("text_hash")), "near-copies")
    held, common = _by_entity(texts.join(copies, "text_hash", "left_anti"), min_contexts)

    named = held.join(common, "entity").groupBy("text_hash").agg(F.collect_list("entity").alias("entities"))
    both = named.join(texts.select("text_hash", "terms"), "text_hash").select("entities", "terms")
    pairs = both.mapInArrow(_together, "entity string, term string, n long").groupBy("entity", "term").agg(F.sum("n").alias("together"))
    # Stored, so that its size is known and few words need no shuffle of all.
    pairs = materialize(pairs.where(F.col("together") >= min_contexts), "pairs")
    total, words = text_counts(docs, texts.join(copies, "text_hash").select("text"), pairs.select("term"))
    own = F.log(total / F.col("n_entity"))
    shared = F.log(total * F.col("together") / (F.col("n_entity") * F.col("n_term")))
    judged = pairs.join(common, "entity").join(words, "term").where(own > 0).withColumn("disclosure", shared / own)
    judged = materialize(judged, "judged")
    covering = judged.where((F.col("together") >= _COVERS * F.col("n_entity")) & (F.col("disclosure") < min_disclosure / 2))
    broader = covering.groupBy("entity").agg(F.min(F.struct("n_term", "term"))["term"].alias("broader"))
    telling = judged.where(F.col("disclosure") >= min_disclosure)
    return telling.join(broader, "entity", "left").select("entity", "term", "disclosure", "broader")


_CLEAN = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
        ("text", pa.string()),
    ]
)


def _untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without any entity, as they are."""
    for batch in batches:
        plain = batch.filter(pa.array([not find_spans(x.as_py()) for x in batch["text"]], pa.bool_()))
        yield pa.RecordBatch.from_arrays([plain["doc_id"], pa.array([[]] * len(plain), _CLEAN.field("spans").type), plain["text"]], schema=_CLEAN)


def _sanitised(batches: Iterator[pa.RecordBatch], remove_at: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_spans, texts = [], []
        for text, told in zip(batch["text"], batch["told"], strict=True):
            text, told = text.as_py(), {x["term"]: x["most"] for x in told.as_py() or ()}
            spans, clean, last = find_spans(text), [], 0
            if told:
                edges = [(0, 0), *((a, b) for a, b, _ in spans), (len(text), len(text))]
                taken = sorted(edges)
                reach = [taken[0]]
                for a, b in taken[1:]:
                    reach.append((a, max(b, reach[-1][1])))
                for (_, lo), (hi, _) in pairwise(reach):
                    if lo < hi:
                        spans += [(*m.span(), "term") for m in _TERM.finditer(text, lo, hi) if m[0].lower() in told]
                spans.sort(key=lambda x: (x[0], KINDS.index(x[2])))
            for a, b, kind in spans:
                if a >= last:
                    most = told[text[a:b].lower()] if kind == "term" else {"disclosure": 0, "broader": None}
                    clean += [text[last:a], "" if most["disclosure"] >= remove_at else f"[{most['broader'] or kind}]"]
                last = max(last, b)
            all_spans.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            texts.append("".join(clean) + text[last:])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(all_spans, _CLEAN.field("spans").type), pa.array(texts, pa.string())], schema=_CLEAN)


def sanitise(docs: DataFrame, min_contexts: int = 5, generalise_at: float = 0.8, remove_at: float = 0.95, near_percent: int = 80) -> DataFrame:
    """``docs`` (``doc_id, text``) without personal data: ``doc_id, spans,
    text``.

    ``spans`` lists ``start, end, kind`` of what was found, in code points of
    the given text; in ``text`` a kind's name in brackets stands there. For a
    word that reveals an entity it is a broader word, or ``term`` where there
    is none, and nothing if the word tells at least ``remove_at``. Texts that
    share ``near_percent`` of their joint five-word shingles are near copies,
    also through others. A null text is empty.
    Every row counts as a document; rows with the same or no id are told
    apart by their text. Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    entities = materialize(docs.mapInArrow(_entities, "doc_id long, text_hash long, text string, entities array<string>, terms array<string>"), "entities")
    telling = revealing_terms(entities, docs, min_contexts, generalise_at, near_percent)
    held = entities.select("doc_id", "text_hash", F.explode("entities").alias("entity"))
    told = held.join(telling, "entity").groupBy("doc_id", "text_hash", "term").agg(F.max(F.struct("disclosure", "broader")).alias("most"))
    told = told.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("term", "most")).alias("told"))
    # Only documents with an entity are joined, so that all others stay where they lie.
    both = entities.join(told, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left")
    schema = f"doc_id long, spans {_SPANS}, text string"
    cleaned = both.select("doc_id", "text", "told").mapInArrow(partial(_sanitised, remove_at=remove_at), schema)
    return docs.select("doc_id", "text").mapInArrow(_untouched, schema).union(cleaned)


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: what was found, as counts, a digest of the addresses and
    numbers, and a list of all spans."""

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "term")
    return sanitise(read_documents(spark, tables_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), F.sha2("text", 256).alias("clean_sha256")
    )
