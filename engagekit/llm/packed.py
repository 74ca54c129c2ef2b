"""Whole columns of text as flat arrays.

A batch of texts arrives as one buffer of bytes and one array of offsets.
These helpers keep that form, so that a pass over a corpus costs a few array
operations for each block of texts and nothing for each word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK = 1 << 16
#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: The ASCII white space that separates words: tab to carriage return, and space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII upper case to lower case, every other byte as it is.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; one offset more
    than texts.  A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data and len(column) else np.empty(0, np.uint8)), at


def blocks(at: np.ndarray, limit: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of up to 16,384 texts that together have at most ``limit`` bytes, or one text."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, first + (1 << 14), n)
        yield first, last
        first = last


def words(data: np.ndarray, at: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a longest run of bytes that aren't white
    space, or not marked in ``between``) in texts that lie back to back, and the
    first word of each text."""
    inside = ~between[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    joints = at[(at > 0) & (at < len(data))]
    before[joints] = after[joints - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at, "left")


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair; equal runs of values
    have equal hashes wherever they stand."""
    up, down = powers(1 << max(10, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every n values in a row."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (n - span)], values[n - span :]) if span < n else values


def window_groups(values: np.ndarray, at: np.ndarray, size: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Divide all windows of ``size`` values into groups around shared anchors.

    The anchor of a window is the run of ``anchor`` values in it with the least
    hash.  Neighbouring windows mostly share their anchor, so a group is a
    stretch of window starts.  What is in a window alone decides its anchor:
    equal windows have equal anchors, wherever they stand, and one needs to
    compare only groups of the same anchor.

    values: one 64-bit value for each unit (byte or word) of texts that lie
    back to back; at: where each text starts.  Yields, block by block: index of
    the text, first window start within it, number of windows, hash of the
    anchor, and hash of the whole stretch with the anchor's place in it."""
    low = np.uint64(24)
    for c in range(0, max(0, len(values) - size + 1), BLOCK):
        part = values[c : c + BLOCK + size - 1]
        n = len(part)
        up, down = powers(2 * BLOCK if n < 2 * BLOCK else 1 << n.bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(part * up[:n], out=sums[1:])
        runs = scramble((sums[anchor:] - sums[: n - anchor + 1]) * down[: n - anchor + 1])
        marked = (runs >> low << low) | np.arange(len(runs), dtype=np.uint64)
        place = (sliding_least(marked, size - anchor + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        whole = np.ones(len(place), bool)  # windows that don't run over the end of a text
        first, last = np.searchsorted(at, (c, c + n), "right")
        for end in (at[first : last + 1] - c).tolist():
            whole[max(0, end - size + 1) : max(0, end)] = False
        cuts = np.flatnonzero((place[1:] != place[:-1]) | (whole[1:] != whole[:-1])) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(place)]])
        begin, end = begin[whole[begin]], end[whole[begin]]
        x = place[begin]
        text = np.searchsorted(at, c + begin, "right") - 1
        stretch = scramble((sums[end - 1 + size] - sums[begin]) * down[begin] + (x - begin).astype(np.uint64))
        yield text, c + begin - at[text], end - begin, runs[x], stretch


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the same label, the least of theirs."""
    while True:
        x, y = label[a], label[b]
        if (same := x == y).all():
            return
        a, b, x, y = a[~same], b[~same], x[~same], y[~same]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python a thousand rows at a time instead of Spark's usual
    ten thousand, as a text may be long.  A setting of the session's own stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(rows))
