"""Language identification by a small recurrent network over bytes.

Two gated recurrent units read a text's UTF-8 bytes, one in each direction,
and their states give every byte a probability per language; a document's
probabilities are the mean over its bytes. Long texts are read in windows, so
all bytes count and memory stays bounded. The network is trained with numpy,
by backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchwire.llm.texts import SLICE_BYTES, read_documents, string_bytes
from pitchwire.session import materialize

UNKNOWN = "und"
WINDOW_BYTES = 64
STATES = 8
_BATCH = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(unit: dict, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each of the ``steps`` (time by batch) of bytes; with
    ``keep`` also what the backward pass needs."""
    size = unit["U"].shape[0]
    h = np.zeros((steps.shape[1], size), np.float32)
    out, trace = np.empty((*steps.shape, size), np.float32), []
    for t, byte in enumerate(steps):
        x, a = unit["W"][byte], h @ unit["U"]
        gates = _sigmoid(x[:, : 2 * size] + a[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + r * a[:, 2 * size :])
        if keep:
            trace.append((h, z, r, new, a[:, 2 * size :]))
        h = new + z * (h - new)
        out[t] = h
    return out, trace


def _learn(unit: dict, steps: np.ndarray, trace: list, d_out: np.ndarray) -> dict:
    """Gradients of one unit, back through time."""
    size = unit["U"].shape[0]
    d_u, d_x = np.zeros_like(unit["U"]), np.empty((*steps.shape, 3 * size), np.float32)
    d_h = np.zeros_like(d_out[0])
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, new, a = trace[t]
        d_h = d_h + d_out[t]
        d_new = d_h * (1 - z) * (1 - new**2)
        d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * a * r * (1 - r)
        d_x[t] = np.concatenate((d_z, d_r, d_new), 1)
        d_a = np.concatenate((d_z, d_r, d_new * r), 1)
        d_u += h.T @ d_a
        d_h = d_h * z + d_a @ unit["U"].T
    seen = np.zeros((steps.size, 256), np.float32)
    seen[np.arange(steps.size), steps.ravel()] = 1
    return {"W": seen.T @ d_x.reshape(-1, 3 * size), "U": d_u}


def _position_probabilities(model: dict, steps: np.ndarray) -> np.ndarray:
    ahead, back = _read(model["ahead"], steps)[0], _read(model["back"], steps[::-1])[0][::-1]
    scores = ahead @ model["A"] + back @ model["B"] + model["c"]
    scores = np.exp(scores - scores.max(2, keepdims=True))
    return scores / scores.sum(2, keepdims=True)


def train(windows: list[bytes], labels: list[str], rounds: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 7) -> dict:
    """Fit a network to labelled pieces of text. The result is a plain
    dictionary of arrays and the sorted ``languages``."""
    languages = sorted(set(labels))
    if not languages:
        return {"languages": []}
    rng = np.random.default_rng(seed)
    data = np.zeros((len(windows), WINDOW_BYTES), np.uint8)
    for row, text in zip(data, windows, strict=True):
        row[: len(text)] = np.frombuffer(text[:WINDOW_BYTES], np.uint8)
    real = (np.arange(WINDOW_BYTES) < np.array([[len(x)] for x in windows])).astype(np.float32)
    target = np.searchsorted(languages, labels)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    units = {k: {"W": start(256, 3 * STATES), "U": start(STATES, 3 * STATES)} for k in ("ahead", "back")}
    model = units | {"A": start(STATES, len(languages)), "B": start(STATES, len(languages)), "c": np.zeros(len(languages), np.float32)}
    weights = [*(units[k][w] for k in ("ahead", "back") for w in "WU"), model["A"], model["B"], model["c"]]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for n in range(1, rounds + 1):
        pick = rng.integers(0, len(data), batch)
        steps, mask = data[pick].T, real[pick].T[..., None]
        ahead, trace_a = _read(units["ahead"], steps, keep=True)
        back, trace_b = _read(units["back"], steps[::-1], keep=True)
        back = back[::-1]
        scores = ahead @ model["A"] + back @ model["B"] + model["c"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        error = scores / scores.sum(2, keepdims=True)
        error[:, np.arange(batch), target[pick]] -= 1
        error *= mask / mask.sum()
        flat = error.reshape(-1, len(languages))
        ahead_u = _learn(units["ahead"], steps, trace_a, error @ model["A"].T)
        back_u = _learn(units["back"], steps[::-1], trace_b, (error @ model["B"].T)[::-1])
        slopes = [*(u[w] for u in (ahead_u, back_u) for w in "WU"), ahead.reshape(-1, STATES).T @ flat, back.reshape(-1, STATES).T @ flat, flat.sum(0)]
        size = np.sqrt(sum(float((g**2).sum()) for g in slopes))
        step = rate * min(1.0, 2 * (1 - n / (rounds + 1)))
        for w, g, m, v in zip(weights, slopes, mean, square, strict=True):
            g = g / max(1.0, size)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= step * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    return model | {"languages": languages}


def document_probabilities(model: dict, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean language probabilities of texts that lie end to end in ``raw``."""
    length = np.diff(ends)
    windows = -(-length // WINDOW_BYTES)
    of = np.repeat(np.arange(len(length)), windows)
    first = np.cumsum(windows) - windows
    start = ends[of] + (np.arange(len(of)) - first[of]) * WINDOW_BYTES
    size = np.minimum(ends[of + 1] - start, WINDOW_BYTES)
    sums = np.zeros((len(length), len(model["languages"])))
    for lo in range(0, len(of), _BATCH):
        at, n = start[lo : lo + _BATCH], size[lo : lo + _BATCH]
        place = np.arange(WINDOW_BYTES)[:, None]
        steps = np.where(place < n, raw[np.minimum(at + place, len(raw) - 1)], 0)
        chance = _position_probabilities(model, steps)
        np.add.at(sums, of[lo : lo + _BATCH], (chance * (place < n)[..., None]).sum(0))
    return sums / np.maximum(length, 1)[:, None]


def _label(batches: Iterator[pa.RecordBatch], model: dict, columns: list[str]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model["languages"], UNKNOWN], object)
    for batch in batches:
        raw, ends = string_bytes(batch["text"])
        best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
        lo = 0
        while lo < len(batch) and len(names) > 1:
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + SLICE_BYTES, "right")) - 1)
            chance = document_probabilities(model, raw[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo])
            best[lo:hi], score[lo:hi] = chance.argmax(1), chance.max(1)
            lo = hi
        wordless = [not (x.is_valid and any(map(str.isalpha, x.as_py()))) for x in batch["text"]]
        best[wordless], score[wordless] = len(names) - 1, 0
        out = [*(batch[c] for c in columns), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))]
        yield pa.RecordBatch.from_arrays(out, [*columns, "lang_pred", "score"])


def training_windows(labelled: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """A piece of text from each of up to ``per_language`` documents of every
    language, drawn by hash. Only these pieces reach the driver."""
    lots = 16
    lot, place = F.xxhash64("doc_id", "text"), F.xxhash64("text")
    rows = labelled.where(F.col("lang").isNotNull() & (F.char_length("text") > 0)).select(
        "lang",
        lot.alias("lot"),
        F.pmod(lot, F.lit(lots)).alias("part"),
        F.substring(F.col("text"), (F.pmod(place, F.greatest(F.char_length("text") - WINDOW_BYTES + 1, F.lit(1))) + 1).cast("int"), F.lit(WINDOW_BYTES)).alias("piece"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy("lot", "piece"))
    drawn = rows.withColumn("rank", rank).where(F.col("rank") <= -(-per_language // lots)).orderBy("lang", "lot", "piece").collect()
    return [r["piece"].encode() for r in drawn], [r["lang"] for r in drawn]


def label_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 1600, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learnt from the
    ``text`` and ``lang`` of ``labelled``.

    ``per_language`` bounds the documents of each language that are learnt
    from; every byte of every document is labelled. A text that is null or
    has no letter is ``und`` with score 0, as is every text if nothing is
    labelled. ``columns`` (default: all) are kept. A prediction depends on
    the text alone.
    """
    return _labelled_by(train(*training_windows(labelled, per_language)), docs, columns)


def _labelled_by(model: dict, docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = [c for c in columns or docs.columns if c not in ("lang_pred", "score")]
    kept = [docs.schema[c] for c in columns]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    run: Callable = partial(_label, model=model, columns=columns)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def in_taught_languages(docs: DataFrame, per_language: int = 1600, loss: float = 0.005) -> DataFrame:
    """The rows of ``docs`` (``text, lang``) in a language that the labelled
    ones among them teach.

    A network that must choose spreads its probability over several languages
    when it reads one it was never taught, or no language at all. So a text
    goes if its score lies under the limit that all but ``loss`` of labelled
    texts reach which are never learnt from, a fifth of all by their content.
    Texts without a letter go too. If nothing is labelled, every row stays.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    lot = F.crc32(F.col("text").cast("binary"))
    model = train(*training_windows(labelled.where(lot % 5 != 0), per_language))
    if not model["languages"]:
        return docs
    # Columns of the same names as the labels step aside.
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("lang_pred", "score")}
    known = materialize(_labelled_by(model, docs.withColumnsRenamed(aside)), "languages").where(F.col("lang_pred") != UNKNOWN)
    judged = known.where(F.col("lang").isNotNull() & (lot % 5 == 0)).select("score")
    # So many of the lowest scores reach up to the limit.
    lowest = max(1, math.ceil(loss * judged.count()))
    limit = judged.orderBy("score").limit(lowest).agg(F.max("score")).first()[0] or 0.0
    kept = known.where(F.col("score") >= limit)
    return kept.drop("lang_pred", "score").withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out."""
    docs = read_documents(spark, tables_dir)
    labelled = label_languages(docs, docs.where(~is_held_out(F.col("doc_id"))), columns=["doc_id"])
    return labelled.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
