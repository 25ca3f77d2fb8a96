"""Sort the suffixes of a text by external induced sorting, with their common prefixes.

Suffixes that start a rise after a fall (the sparse ones) are sorted first: an induction
over their starts alone orders the pieces between them, pieces get names by that order,
and the much shorter text of names is sorted in turn. From the sparse suffixes, one scan
upwards and one downwards induce the order of all others. Waiting suffixes stand in one
queue per first byte as tuples of position and common prefix; queues keep a part in
memory and the rest on disk, and are read and written strictly in order. Common prefixes
are carried along and counted up to a limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np

from terrace.llm.words import prefix_hashes, span_hashes

TUPLE = np.dtype([("at", "<i4"), ("common", "u1")])
MEMORY = 1 << 20
BLOCK = 1 << 19


class Queue:
    """Tuples in the order of their keys; what exceeds MEMORY bytes waits on disk."""

    def __init__(self) -> None:
        self.file = None

    def put(self, tuples: np.ndarray) -> None:
        if self.file is None:
            self.file = SpooledTemporaryFile(MEMORY)
        self.file.write(tuples.tobytes())

    def take(self, backwards: bool = False, keep: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of tuples; what is put meanwhile waits for the next call."""
        file = self.file
        if file is None:
            return
        if not keep:
            self.file = None
        n = file.tell() // TUPLE.itemsize
        starts = range(0, n, BLOCK)
        for start in reversed(starts) if backwards else starts:
            file.seek(start * TUPLE.itemsize)
            tuples = np.frombuffer(file.read(min(BLOCK, n - start) * TUPLE.itemsize), TUPLE)
            yield tuples["at"].astype(np.int64), tuples["common"].copy()
        if not keep:
            file.close()


class Scan:
    """One direction of induction: puts the suffix before each scanned one into its queue."""

    def __init__(self, text: np.ndarray, rising: np.ndarray, wanted: bool, limit: int) -> None:
        self.text, self.rising, self.wanted, self.limit = text, rising, wanted, limit
        self.queues = [Queue() for _ in range(256)]
        self.least = np.full(256, -1, np.int16)  # of common prefixes since each queue's last entry

    def feed(self, at: np.ndarray, common: np.ndarray) -> None:
        """Scan suffixes in order; common: with the one scanned before."""
        before = at - 1
        found = np.flatnonzero((at > 0) & (self.rising[before] == self.wanted))
        first = self.text[before[found]]
        order = np.argsort(first, kind="stable")
        found, first = found[order], first[order]
        edges = np.flatnonzero(np.diff(first.astype(np.int16), prepend=-1, append=256)) if len(first) else np.zeros(1, int)
        tuples = tuples_of(before[found], np.zeros(len(found), np.uint8))
        if self.limit:
            # The common prefix of two neighbours in a queue is one more than the least in between here.
            padded, n = np.append(common, np.uint8(255)), len(common)
            since = np.concatenate([[0], found[:-1] + 1])[:len(found)]
            since[edges[:-1]] = 0
            least = _least(padded, since, found + 1).astype(np.int16)
            bytes_found = first[edges[:-1]]
            least[edges[:-1]] = np.minimum(least[edges[:-1]], self.least[bytes_found])
            tuples["common"] = np.minimum(least + 1, self.limit)
            self.least = np.minimum(self.least, common.min())
            self.least[bytes_found] = _least(padded, found[edges[1:] - 1] + 1, np.full(len(bytes_found), n))
        for start, end in zip(edges[:-1], edges[1:]):
            self.queues[first[start]].put(tuples[start:end])


def tuples_of(at: np.ndarray, common: np.ndarray) -> np.ndarray:
    tuples = np.empty(len(at), TUPLE)
    tuples["at"], tuples["common"] = at, common
    return tuples


def _least(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least of values[start:end] for each pair, or values[start] where that is empty."""
    if not len(starts):
        return values[:0]
    return np.minimum.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]


def _common(text: np.ndarray, a: int, b: int, limit: int) -> int:
    """Length of the common prefix of two suffixes, up to limit."""
    size = min(limit, len(text) - max(a, b))
    differ = np.flatnonzero(text[a:a + size] != text[b:b + size])
    return int(differ[0]) if len(differ) else size


def induce(text: np.ndarray, rising: np.ndarray, sparse: np.ndarray, common: np.ndarray,
           limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes from the sorted sparse ones, in descending order, in blocks.

    Yields positions and each one's common prefix with the next larger suffix.
    """
    up, falls = Scan(text, rising, False, limit), [Queue() for _ in range(256)]
    lasts = np.full(256, -1)
    edges = np.searchsorted(text[sparse], np.arange(257))
    for byte in range(256):
        while up.queues[byte].file is not None:
            for at, shared in up.queues[byte].take():
                falls[byte].put(tuples_of(at, shared))
                lasts[byte] = at[-1]
                up.feed(at, shared)
        for start in range(edges[byte], edges[byte + 1], BLOCK):
            end = min(start + BLOCK, edges[byte + 1])
            shared = common[start:end].copy()
            if start == edges[byte]:
                shared[0] = _common(text, lasts[byte], sparse[start], limit) if limit and lasts[byte] >= 0 else 0
            up.feed(sparse[start:end], shared)
    down = Scan(text, rising, True, limit)
    for byte in range(255, -1, -1):
        last = -1
        while down.queues[byte].file is not None:
            for at, shared in down.queues[byte].take():
                yield at, shared
                down.feed(at, shared)
                last = at[-1]
        carried = _common(text, last, lasts[byte], limit) if limit and last >= 0 and lasts[byte] >= 0 else 0
        for at, shared in falls[byte].take(backwards=True):
            at, below = at[::-1], shared[::-1]
            above = np.concatenate([[carried], below[:-1]]).astype(np.uint8)
            carried = below[-1]
            yield at, above
            down.feed(at, above)
    yield np.array([len(text) - 1]), np.zeros(1, np.uint8)


def _rank_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Order of the suffixes of a text of names by their first reach names at least."""
    rank, step = names.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank[order] = new
        step *= 2
        if step >= min(reach, len(rank)) or new[-1] == len(rank) - 1:
            return order


def _common_prefixes(sums: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in order, up to limit."""
    length, n = np.zeros(len(order), np.int64), len(sums) - 1
    a, b = order[:-1], order[1:]
    step = 1 << limit.bit_length() - 1
    while step:
        end = length[1:] + step
        fits = np.flatnonzero((np.maximum(a, b) + end <= n) & (end <= limit))
        same = span_hashes(sums, a[fits] + length[1:][fits], a[fits] + end[fits]) == span_hashes(
            sums, b[fits] + length[1:][fits], b[fits] + end[fits])
        length[1:][fits[same]] += step
        step //= 2
    return length.astype(np.uint8)


def sorted_suffixes(text: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes of text in descending order of their first limit bytes at least, in blocks.

    text: bytes that end with the only 0; limit: below 255. Yields positions and each one's
    common prefix with the suffix before it, up to limit.
    """
    n = len(text)
    change = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    rising = np.ones(n, bool)
    rising[:-1] = text[change] < text[np.minimum(change + 1, n - 1)]
    sparse = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(sparse) > 1:
        is_sparse = np.zeros(n, bool)
        is_sparse[sparse] = True
        start = sparse[np.argsort(text[sparse], kind="stable")]
        found = [at[is_sparse[at]] for at, _ in induce(text, rising, start, np.zeros(len(start), np.uint8), 0)]
        pieces = np.concatenate(found)[::-1]
        sums = prefix_hashes(text)
        number = np.searchsorted(sparse, pieces)
        ends = np.append(sparse[1:] + 1, n)[number]
        piece = span_hashes(sums, pieces, ends) + (ends - pieces).astype(np.uint64)
        names = np.empty(len(sparse), np.int64)
        names[number] = np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
        order = sparse[_rank_names(names, limit)]
        common = _common_prefixes(sums, order, limit)
    else:
        order, common = sparse, np.zeros(len(sparse), np.uint8)
    yield from induce(text, rising, order, common, limit)
