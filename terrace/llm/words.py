"""Vectorised words and hashes over Arrow batches, and tables written between steps.

Words are runs of bytes other than space and tab to carriage return. All hashes are
64-bit polynomial hashes of the UTF-8 bytes, so equal words hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.session import run_folder

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df to a fresh shared folder and read it back: later steps survive lost executors."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, n of them at least."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a batch in runs of about a megabyte of text: (rows, their bytes, row offsets in these bytes)."""
    text = batch.column(column).cast(pa.large_string()).fill_null("")
    n = len(text)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8) if n and offsets[-1] else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        end = min(end, n)
        yield batch.slice(start, end - start), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, signs: bool = True,
                ending: int = 0) -> tuple[np.ndarray, ...]:
    """Hash of each word in order, and for each row the number of words before it (rows + 1 values).

    lower reads A-Z as a-z; without signs, ASCII punctuation separates words like spaces.
    ending adds a third array: the hash of each word's last bytes, so many at most.
    """
    if lower:
        data = _LOWER[data]
    inner = ~(_SPACE if signs else _SIGN)[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inner[edges]
    last[edges - 1] = inner[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = prefix_hashes(data)
    found = span_hashes(sums, starts, ends), np.searchsorted(starts, offsets)
    return (*found, span_hashes(sums, np.maximum(starts, ends - ending), ends)) if ending else found


def signed(h: np.ndarray) -> pa.Array:
    """Unsigned hashes as the long values Spark keeps."""
    return pa.array(h.view(np.int64))
