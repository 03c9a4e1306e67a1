"""Work done once per distinct piece of text instead of once per occurrence.

Natural text repeats its words.  A task keeps what it has worked out for each
distinct piece (token ids, token counts, scores) and looks the pieces of later
texts up by their hash.  The table has a limit in bytes, however many values a
piece has: when it is full it starts afresh, which costs time but never changes
a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Given the distinct new pieces, returns all their values in one array and how many each piece has.
Compute = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class SegmentTable:
    """Values of distinct byte pieces, found by hash."""

    def __init__(self, compute: Compute, dtype: type, most_bytes: int = 64 << 20):
        self._compute, self._dtype, self._most = compute, dtype, most_bytes
        self._reset()

    def _reset(self) -> None:
        self._keys, self._places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.values, self.offsets = np.empty(0, self._dtype), np.zeros(1, np.int64)

    @property
    def nbytes(self) -> int:
        return self._keys.nbytes + self._places.nbytes + self.values.nbytes + self.offsets.nbytes

    def find(self, hashes: np.ndarray, piece: Callable[[int], bytes]) -> np.ndarray:
        """The place of each hash in the table; ``piece(i)`` gives the bytes behind ``hashes[i]``."""
        codes, distinct = pd.factorize(hashes)
        at, known = self._search(distinct)
        if not known.all():
            if self.nbytes > self._most:
                self._reset()
                known[:] = False
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._add(distinct[~known], [piece(i) for i in first[~known].tolist()])
            at, _ = self._search(distinct)
        return self._places[at][codes] if len(codes) else np.empty(0, np.int64)

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return at, self._keys[at] == hashes

    def _add(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        values, counts = self._compute(pieces)
        places = np.arange(len(hashes)) + len(self.offsets) - 1
        self.values = np.concatenate([self.values, values.astype(self._dtype, copy=False)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
        keys, all_places = np.concatenate([self._keys, hashes]), np.concatenate([self._places, places])
        order = np.argsort(keys)
        self._keys, self._places = keys[order], all_places[order]

    def gather(self, places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values behind ``places``, one after another, and where those of each row begin."""
        begin = self.offsets[places]
        counts = self.offsets[places + 1] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = self.values[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], counts)]
        return out, ends[rows]


def ship(spark: SparkSession, path: str) -> str:
    """Send a local vocabulary file to the executors; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]
