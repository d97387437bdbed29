"""External induced suffix sorting with common prefixes.

Suffixes that start a rise after a fall are sorted first, by naming the
substrings between them and sorting the string of names, recursively while it
is large. They induce the order of all others: suffixes are taken in order,
and each hands the one before it to the queue of its first character. The
queues, read by character and arrival, are the priority queue; what exceeds
the memory limit waits on disk. Each entry carries how much it has in common
with the one before it in its queue: one more character than the least such
value among the suffixes taken in between.

Whole queues are handled at a time as arrays, not one suffix after another.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

_ENTRY = np.dtype([("at", "<u4"), ("common", "u1")])
_BLOCK = 1 << 17
_LOG = np.zeros(_BLOCK + 2, np.int64)
for _i in range(1, 18):
    _LOG[1 << _i :] += 1


class _Memory:
    """How many entries wait in memory; the rest is in a file that only this
    process sees and that vanishes with it."""

    def __init__(self, limit: int):
        self.free, self.file = limit, None

    def put(self, entries: np.ndarray) -> np.ndarray | tuple[int, int]:
        if len(entries) <= self.free:
            self.free -= len(entries)
            return entries
        self.file = self.file or tempfile.TemporaryFile()
        start = self.file.seek(0, 2)
        self.file.write(entries.tobytes())
        return start, len(entries)

    def get(self, kept: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(kept, np.ndarray):
            return kept
        self.file.seek(kept[0])
        return np.frombuffer(self.file.read(kept[1] * _ENTRY.itemsize), _ENTRY)


class _Queues:
    """One queue per first character."""

    def __init__(self, memory: _Memory):
        self.memory, self.parts = memory, {}

    def add(self, char: int, entries: np.ndarray) -> None:
        if char not in self.parts:
            entries["common"][0] = 0
        self.parts.setdefault(char, []).append(self.memory.put(entries))

    def blocks(self, char: int, back: bool = False) -> Iterator[np.ndarray]:
        """The entries of a queue in blocks, also those that arrive while it
        is read; ``back`` reads from the end."""
        parts, k = self.parts.get(char, []), 0
        while k < len(parts):
            block, size = [], 0
            while k < len(parts) and size < _BLOCK:
                block.append(self.memory.get(parts[-1 - k] if back else parts[k]))
                size += len(block[-1])
                k += 1
            whole = np.concatenate(block[::-1] if back else block)
            for lo in range(0, len(whole), _BLOCK):
                yield whole[len(whole) - min(lo + _BLOCK, len(whole)) : len(whole) - lo] if back else whole[lo : lo + _BLOCK]


def _least(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The least of ``values[lo:hi + 1]`` for each pair of places."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.append(np.minimum(table[-1][:-half], table[-1][half:]), table[-1][-half:]))
    level = _LOG[hi - lo + 1]
    flat = np.concatenate(table)
    return np.minimum(flat[level * len(values) + lo], flat[level * len(values) + hi + 1 - (1 << level)])


class _Inducer:
    """Hands on the suffixes before those taken, of one type."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queues: _Queues, depth: int):
        self.text, self.wanted, self.queues, self.depth = text, wanted, queues, depth
        # The least common prefix since a character's queue last got a suffix.
        self.since = np.zeros(int(text.max()) + 1 if depth else 0, np.uint8)

    def take(self, at: np.ndarray, common: np.ndarray) -> None:
        before = at.astype(np.int64) - 1
        source = np.flatnonzero((before >= 0) & self.wanted[before])
        if not len(source):
            if self.depth:
                np.minimum(self.since, common.min(), out=self.since)
            return
        char = self.text[before[source]]
        order = np.argsort(char, kind="stable")
        source, char = source[order], char[order]
        first = np.flatnonzero(np.concatenate(([True], char[1:] != char[:-1])))
        entries = np.zeros(len(source), _ENTRY)
        entries["at"] = before[source]
        if self.depth:
            start = np.concatenate(([0], source[:-1] + 1))
            start[first] = 0
            least, own = _least(common, start, source), char[first]
            least[first] = np.minimum(least[first], self.since[own])
            entries["common"] = np.minimum(least + np.uint8(1), self.depth)
            np.minimum(self.since, common.min(), out=self.since)
            last = source[np.append(first[1:], len(source)) - 1] + 1
            inside = last < len(common)
            self.since[own] = 254
            self.since[own[inside]] = _least(common, last[inside], np.full(inside.sum(), len(common) - 1))
        for lo, hi in zip(first, np.append(first[1:], len(source)), strict=True):
            self.queues.add(int(char[lo]), entries[lo:hi])


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Characters that the suffixes at ``a`` and ``b`` have in common."""
    out, going = np.zeros(len(a), np.uint8), np.arange(len(a))
    for k in range(depth):
        x, y = a[going] + k, b[going] + k
        going = going[(x < len(text)) & (y < len(text))]
        going = going[text[a[going] + k] == text[b[going] + k]]
        out[going] += 1
    return out


def _names(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each start to the next, inclusive."""
    length = np.append(starts[1:] - starts[:-1] + 1, len(text) - starts[-1])
    code = np.append(2 * text.astype(np.int64) + rising + 1, np.zeros(3, np.int64))
    bits = int(code.max()).bit_length()
    rank, going, k = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(going):
        key = np.zeros(len(going), np.int64)
        for j in range(k, k + (step := max(1, min(4, 62 // bits)))):
            key = (key << bits) | np.where(j < length[going], code[np.minimum(starts[going] + j, len(text))], 0)
        order = np.lexsort((key, rank[going]))
        group, key = rank[going][order], key[order]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new_key = new_group | np.concatenate(([True], key[1:] != key[:-1]))
        place = np.arange(len(going))
        start = np.maximum.accumulate(np.where(new_group, place, 0))
        own = np.maximum.accumulate(np.where(new_key, place, 0))
        rank[going[order]] = group + own - start
        k += step
        alone = new_key & np.append(new_key[1:], True)
        going = np.sort(going[order][~alone])
        going = going[length[going] > k]
    return rank


def _sorted_starts(text: np.ndarray, rising: np.ndarray, starts: np.ndarray, depth: int, memory: int) -> np.ndarray:
    """``starts`` in the order of their suffixes."""
    rank = _names(text, rising, starts)
    if len(starts) > memory:
        names = np.unique(rank, return_inverse=True)[1]
        return starts[np.concatenate([x["at"] for x in sorted_suffixes(names, 0, memory)])]
    # In memory, ranks of twice as many names follow from pairs of ranks; a
    # name is at least one character, so the depth bounds the rounds.
    reach = 1
    while reach < (depth or len(starts)):
        key = rank * (len(starts) + 1) + np.append(rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64))[: len(rank)]
        values, rank = np.unique(key, return_inverse=True)
        if len(values) == len(starts):
            break
        reach *= 2
    return starts[np.argsort(rank, kind="stable")]


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = 1 << 22) -> Iterator[np.ndarray]:
    """The suffixes of ``text`` (small whole numbers) in order, in blocks of
    ``at`` and ``common``: how many characters, up to ``depth``, a suffix has
    in common with the one before it.

    Suffixes that agree in ``depth`` characters come in any order; depth 0
    sorts them fully and gives no common prefixes. ``memory`` bounds the
    queue entries, and names, that are held outside the disk.
    """
    if not len(text):
        return
    n = len(text)
    change = np.where(text[1:] == text[:-1], n - 1, np.arange(n - 1))
    change = np.append(np.minimum.accumulate(change[::-1])[::-1], n - 1)
    rising = np.append(text[1:] > text[:-1], False)[change]
    run = np.minimum(change - np.arange(n) + 1, 254).astype(np.uint8)
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(starts):
        starts = _sorted_starts(text, rising, starts, depth, memory)
    common = np.append(np.zeros(1, np.uint8), _shared(text, starts[:-1], starts[1:], depth)) if len(starts) else starts.astype(np.uint8)
    chars = np.unique(text)
    bounds = np.append(0, np.searchsorted(text[starts], chars, "right"))
    store = _Memory(memory)
    falls, rises = _Queues(store), _Queues(store)

    def meet(last: int | None, at: np.ndarray, common: np.ndarray) -> np.ndarray:
        """The common part of a falling and a rising suffix is the shorter of
        the runs that they start with."""
        common = common.copy()
        common[0] = 0 if last is None else min(run[last], run[at[0]], depth)
        return common

    inducer = _Inducer(text, ~rising, falls, depth)
    falls.add(int(text[-1]), np.array([(n - 1, 0)], _ENTRY))
    for c, lo, hi in zip(chars.tolist(), bounds[:-1], bounds[1:], strict=True):
        last = None
        for block in falls.blocks(c):
            inducer.take(block["at"], block["common"])
            last = int(block["at"][-1])
        for k in range(lo, hi, _BLOCK):
            at, shared = starts[k : min(k + _BLOCK, hi)], common[k : min(k + _BLOCK, hi)]
            inducer.take(at, meet(last, at, shared) if k == lo else shared)

    inducer = _Inducer(text, rising, rises, depth)
    for c in chars.tolist()[::-1]:
        last, after = None, None
        for block in rises.blocks(c):
            inducer.take(block["at"], block["common"])
            last = int(block["at"][-1])
        for block in falls.blocks(c, back=True):
            at = block["at"][::-1]
            shared = np.append(np.uint8(0) if after is None else after, block["common"][:0:-1])
            inducer.take(at, meet(last, at, shared) if after is None else shared)
            after = block["common"][0]

    for c in chars.tolist():
        last = None
        for block in falls.blocks(c):
            yield block
            last = int(block["at"][-1])
        after = None
        for block in rises.blocks(c, back=True):
            out = block[::-1].copy()
            out["common"][1:] = block["common"][:0:-1]
            out["common"][0] = after if after is not None else 0 if last is None else min(run[last], run[out["at"][0]], depth)
            after = block["common"][0]
            yield out
