"""Shared pieces of the corpus operators: table access and word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchwire.sources.tables import read_table

# ASCII white space; everything else belongs to a word.
SPACE = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Bytes hashed at a time, which bounds the memory of a task.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 12

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# An odd number whose powers stand for the places of a word's bytes.
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64) * _PLACE)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and its n + 1 offsets.
    Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def hash_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes and start places of the white-space separated words in
    one run of bytes, A-Z counted as a-z."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[raw], [True]))))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), start
    # Each word is the sum of its bytes' codes times powers of an odd number,
    # counted from the word's start.
    first = np.zeros(len(raw), np.int64)
    first[start] = start
    letters = np.arange(len(raw)) - np.maximum.accumulate(first)
    longest = int((end - start).max())
    powers = np.empty(max(longest, 1) + 1, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(np.full(len(powers) - 1, _PLACE), out=powers[1:])
    codes = _BYTE_CODE[_LOWER[raw]]
    codes[_IS_SPACE[raw]] = 0
    codes *= powers[np.minimum(letters, longest)]
    return mix64(np.add.reduceat(codes, start) + (end - start).astype(np.uint64)), start


def word_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a column of texts, a slice of rows at a time: first and
    last row (exclusive), the hashes, and each row's first word in them. A
    text longer than a slice is hashed in pieces that end at white space."""
    raw, ends = string_bytes(column)
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = max(lo + 1, min(lo + SLICE_ROWS, int(np.searchsorted(ends, ends[lo] + SLICE_BYTES, "right")) - 1))
        part = raw[ends[lo] : ends[hi]]
        if hi == lo + 1 and len(part) > 2 * SLICE_BYTES:
            spaces = np.flatnonzero(_IS_SPACE[part])
            cuts, hashes = [0], []
            while len(part) - cuts[-1] > SLICE_BYTES:
                at = np.searchsorted(spaces, cuts[-1] + SLICE_BYTES)
                if at == len(spaces):
                    break
                cuts.append(int(spaces[at]))
            for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True):
                hashes.append(hash_words(part[a:b])[0])
            words = np.concatenate(hashes)
            yield lo, hi, words, np.array([0, len(words)])
        else:
            # A space between texts keeps the last word of one apart from the
            # first of the next.
            rows = np.arange(hi - lo)
            joined = np.full(len(part) + hi - lo, 32, np.uint8)
            shift = np.repeat(rows, np.diff(ends[lo : hi + 1]))
            joined[np.arange(len(part)) + shift] = part
            words, start = hash_words(joined)
            yield lo, hi, words, np.searchsorted(start, np.append(ends[lo:hi] - ends[lo] + rows, len(joined)))
        lo = hi


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that stays inside one text, and
    each text's first one. A text with fewer words has one run of them all;
    a text without words has none. Order and repeats are kept."""
    count = np.diff(bounds)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(runs)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], runs) + np.repeat(bounds[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    out = np.zeros(len(place), np.uint64)
    for k in range(size):
        at = place + k
        inside = at < stop
        word = words[np.minimum(at, len(words) - 1)] if len(words) else out
        out = np.where(inside, mix64(out + word + np.uint64(k + 1)), out)
    return out, first


def distinct_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The set of shingles of every text, a slice of rows at a time: first
    and last row (exclusive), sorted 52-bit hashes, each row's first one."""
    for lo, hi, words, bounds in word_slices(column):
        shingles, first = shingle_hashes(words, bounds, size)
        row = np.repeat(np.arange(hi - lo, dtype=np.uint64), np.diff(first))
        keyed = np.sort((row << np.uint64(52)) | (shingles >> np.uint64(12)))
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))] if len(keyed) else keyed
        first = np.searchsorted(keyed, np.arange(hi - lo, dtype=np.uint64) << np.uint64(52))
        yield lo, hi, keyed & np.uint64((1 << 52) - 1), np.append(first, len(keyed))
