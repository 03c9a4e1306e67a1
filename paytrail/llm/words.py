"""Vectorised access to the words of an Arrow text column.

Word operators run inside Spark tasks on Arrow batches.  Reading words from
the column's byte buffer with numpy costs a few nanoseconds per byte, so the
operators can afford to look at every word of every whole text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words, lines and shingles are compared by 64-bit
hashes.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _BYTE[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Texts(NamedTuple):
    """Some consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte spans found in a block; those of row ``i`` are ``rows[i]`` up to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``most`` bytes; a longer text comes whole and alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def texts_of(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; others can't clash with what they add."""
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def part(column: pa.Array, texts: Texts) -> pa.Array:
    """The rows of another column that belong to a block."""
    return column.slice(texts.first, len(texts.offsets) - 1)


def spans(outside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Runs of bytes that aren't ``outside``, cut where a row begins."""
    n = len(outside)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.ones(n, bool)
    before[1:] = outside[:-1]
    starts = np.flatnonzero(~outside & (before | cut[:-1]))
    after = np.ones(n, bool)
    after[:-1] = outside[1:]
    ends = np.flatnonzero(~outside & (after | cut[1:])) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def words(texts: Texts) -> Spans:
    """The words of each row."""
    return spans(IS_SPACE[texts.data], texts.offsets)


def lines(texts: Texts) -> Spans:
    """The lines of each row that aren't empty."""
    return spans(texts.data == 10, texts.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; with ``lower``, A-Z count as a-z.  Spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    table = _LOWER if lower else _BYTE
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        base, stop = int(starts[at]), int(ends[end - 1])
        up, down = _powers(stop - base + 1)
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(table[data[base:stop]] * up[: stop - base], out=sums[1:])
        s, e = starts[at:end] - base, ends[at:end] - base
        out[at:end] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = end
    return out


_kept: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; those for ordinary blocks are kept."""
    if n <= BLOCK_BYTES + 1:
        if not _kept:
            _kept.extend(_power_table(x, BLOCK_BYTES + 1) for x in (_BASE, _INVERSE))
        return _kept[0], _kept[1]
    return _power_table(_BASE, n), _power_table(_INVERSE, n)


def _power_table(x: np.uint64, n: int) -> np.ndarray:
    table = np.full(n, x, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and where each row's begin.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    counts = np.diff(rows)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    total = int(at[-1])
    first = np.arange(total) + np.repeat(rows[:-1] - at[:-1], n)
    length = np.repeat(np.minimum(counts, width), n)
    out = np.zeros(total, np.uint64)
    short = bool((counts < width).any())
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[first + k] * np.uint64(pow(int(_BASE), k, 1 << 64))
        out += np.where(k < length, part, np.uint64(0)) if short else part
    return mix(out + length.astype(np.uint64)), at
