"""Drop lines that many documents share, such as menus and licence notes.

Every distinct normalised line of a document becomes one row of its hash;
counting those rows counts the documents that hold the line. The hashes over
the limit are joined back to the documents that hold them, and each document
is put together again from its other lines, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm.texts import SPACE, read_documents
from pitchwire.session import materialize

_KEYED = "doc_id long, text_hash long, line_a long, line_b long"


def line_key(line: bytes) -> bytes:
    """A line as it is compared: outer white space off, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, counts = [], []
        for text in batch["text"]:
            keys = set(map(line_key, text.as_py().split(b"\n"))) - {b""}
            digests += map(xxhash.xxh3_128_digest, keys)
            counts.append(len(keys))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        columns = [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "line_a", "line_b"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, common in zip(batch["text"], batch["common"], strict=True):
            lines = text.as_py().split(b"\n")
            kept = lines
            if common.is_valid:
                known = {(x["line_a"], x["line_b"]) for x in common.as_py()}
                halves = np.frombuffer(b"".join(xxhash.xxh3_128_digest(line_key(x)) for x in lines), np.int64).reshape(-1, 2)
                kept = [x for x, h in zip(lines, halves.tolist(), strict=True) if tuple(h) not in known]
            texts.append(b"\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        columns = [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` (``doc_id, text``) without the lines that at least
    ``min_documents`` rows hold: ``doc_id, text, n_lines, n_dropped``.

    Texts split at line feeds. A null or empty text is one empty line; empty
    lines are never dropped. Rows with the same or no ``doc_id`` each count
    as a document. Other columns are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    keys = materialize(rows.mapInArrow(_distinct_lines, _KEYED), "line-keys")
    common = keys.groupBy("line_a", "line_b").count().where(F.col("count") >= min_documents).drop("count")
    held = (
        keys.join(common, ["line_a", "line_b"])
        .groupBy(F.col("doc_id").alias("held_id"), F.col("text_hash").alias("held_hash"))
        .agg(F.collect_set(F.struct("line_a", "line_b")).alias("common"))
    )
    same = rows["doc_id"].eqNullSafe(held["held_id"]) & (rows["text_hash"] == held["held_hash"])
    joined = rows.join(held, same, "left").select("doc_id", "text", "common")
    return joined.mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def common_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents
    share, and the SHA-256 of the text without those."""
    kept = drop_common_lines(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
