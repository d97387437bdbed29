"""Count the tokens of texts as a byte-level BPE tokenizer gives them.

Such a tokenizer never joins anything across the border before white space,
so a text's count is the sum over its pieces: words with the space before
them, and other runs of white space. Few pieces make up most of any text.
Each text is therefore cut into pieces where it lies, and their lengths are
looked up in two tiers:

* a compact table of frequent pieces, broadcast once (its size is bounded);
* a cache in each worker, which encodes a piece when it first meets it.

Only the counts leave a task: no piece is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchwire.llm.texts import read_documents

# The characters with Unicode's White_Space property.
_SPACES = r"\u0009-\u000D \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECE = rf" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
_PIECES = re.compile(PIECE).findall
_WORD_END = re.compile(rf"(?<=[^{_SPACES}])(?=[{_SPACES}])")

# Texts are cut into pieces this many characters at a time, and this many
# texts are looked up together; both only bound a task's memory.
WINDOW = 1 << 20
SLICE_ROWS = 256
# Longer pieces are rare and are encoded each time; the cache starts afresh
# when it is full.
LONGEST_KEPT = 32
CACHE_PIECES = 1 << 18


@lru_cache(2)
def _tokenizer(definition: str) -> tuple[Tokenizer, re.Pattern | None, dict[str, int]]:
    """The tokenizer, the strings that are tokens of their own wherever they
    stand, and this worker's cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    own = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
    return tokenizer, re.compile("|".join(map(re.escape, own))) if own else None, {}


def _check(definition: str) -> None:
    parts = json.loads(definition)
    cutter = parts["pre_tokenizer"] or {}
    plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex") and not cutter.get("add_prefix_space")
    odd = [t for t in parts["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
    if not plain or parts["normalizer"] or odd:
        raise ValueError("only byte-level tokenizers that cut texts at white space and leave them as they are can be counted piece by piece")


def _windows(text: str) -> Iterator[str]:
    """A text in parts that end with a word, before white space."""
    at = 0
    while len(text) - at > WINDOW:
        end = _WORD_END.search(text, at + WINDOW)
        if not end:
            break
        yield text[at : end.start()]
        at = end.start()
    yield text[at:] if at else text


def _lengths(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[int]:
    return map(len, tokenizer.encode_batch(pieces, add_special_tokens=False))


def _count_batches(batches: Iterator[pa.RecordBatch], definition: Broadcast, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, own, cache = _tokenizer(definition.value)
    table = frequent.value
    for batch in batches:
        counts = []
        for lo in range(0, batch.num_rows, SLICE_ROWS):
            pieces, totals = [], []
            for text in batch["text"].slice(lo, SLICE_ROWS).to_pylist():
                found = Counter()
                # A text's end and a token of its own both end white space.
                parts = own.split(text or "") if own else [text or ""]
                for part in parts:
                    for window in _windows(part):
                        found.update(_PIECES(window))
                pieces.append(found)
                totals.append(len(parts) - 1)
            if len(cache) > CACHE_PIECES:
                cache.clear()
            new = list({p for found in pieces for p in found if p not in table and p not in cache})
            known = dict(zip(new, _lengths(tokenizer, new), strict=True))
            cache.update((p, n) for p, n in known.items() if len(p) <= LONGEST_KEPT)
            for found, total in zip(pieces, totals, strict=True):
                for p, times in found.items():
                    n = table.get(p) or known.get(p) or cache[p]
                    total += times * n
                counts.append(total)
        sizes = pc.binary_length(batch["text"].cast(pa.large_binary())).fill_null(0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def frequent_pieces(docs: DataFrame, sample_rows: int, size: int) -> list[str]:
    """About the ``size`` most frequent short pieces in a sample of texts.

    Each task keeps a sketch of bounded size and only sketches are merged.
    """
    rows = docs.select("text").where(F.col("text").isNotNull())
    share = min(1.0, sample_rows / max(rows.count(), 1))
    pieces = rows.sample(share, seed=17).select(F.explode(F.regexp_extract_all("text", F.lit(PIECE), 0)).alias("piece"))
    top = pieces.where(F.length("piece") <= LONGEST_KEPT).agg(F.expr(f"approx_top_k(piece, {size}, {4 * size})").alias("top"))
    return [x["item"] for x in top.first().top or []]


def count_tokens(docs: DataFrame, tokenizer_file: str, sample_rows: int = 20_000, table_size: int = 20_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``docs``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; others
    are refused. Counts are those of its library without begin, end or other
    added tokens, truncation or padding. A string that the file lists as a
    token of its own counts as that one token, as it does by default there.
    A null or empty text has none. Repeated rows are counted each; other
    columns are not read.

    The table of frequent pieces comes from ``sample_rows`` texts. It only
    decides where a length is looked up, never what it is.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    _check(definition)
    frequent = frequent_pieces(docs, sample_rows, table_size)
    table = dict(zip(frequent, _lengths(_tokenizer(definition)[0], frequent), strict=True))
    context = docs.sparkSession.sparkContext
    shared, shared_table = context.broadcast(definition), context.broadcast(table)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _count_batches(batches, shared, shared_table), "doc_id long, n_bytes long, n_tokens long"
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its bytes, its tokens and whether it has more of them
    than a context window of ``limit``. The tokenizer's folder defaults to
    the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
