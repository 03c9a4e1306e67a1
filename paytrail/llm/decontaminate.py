"""Find benchmark items that leaked into training documents.

A short item inside a long document shares only a tiny part of the document's
shingles, so ordinary MinHash misses it.  Here documents are put into classes
by size, and the number of hash bins grows with the class: each bin keeps its
smallest shingle hash, about half of all shingles whatever the document's
length.  An item is looked up by its own bin minima for that class.  Pairs
that share one are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm import words as W

MATCHES = "doc_id long, item_id long, item_shingles long, shared long"
#: Items with fewer shingles than this look at every shingle of a document: half of them could miss too easily.
SMALL_ITEM = 24
#: Text of the items that one pass over the documents looks for.
PASS_BYTES = 8 << 20


class Items(NamedTuple):
    """Shingle sets of some items that have the same shingle width."""

    width: int
    ids: list
    sets: list[np.ndarray]

    def keys(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted lookup hashes for documents with ``2 ** bits`` bins, and the item behind each."""
        chosen = [x if len(x) < SMALL_ITEM else minima(x, bits) for x in self.sets]
        keys = np.concatenate([np.empty(0, np.uint64), *chosen])
        owner = np.repeat(np.arange(len(chosen)), [len(x) for x in chosen])
        order = np.argsort(keys, kind="stable")
        return keys[order], owner[order]


def minima(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The smallest of the sorted ``hashes`` in each of ``2 ** bits`` bins."""
    if not len(hashes) or not bits:
        return hashes[:1]
    bins = hashes >> np.uint64(64 - bits)
    return hashes[np.concatenate([[True], bins[1:] != bins[:-1]])]


def _items(table: pa.Table, width: int) -> list[Items]:
    """Items by shingle width: one with fewer words than ``width`` is matched as one run of all its words."""
    by_width: dict[int, Items] = {}
    ids = table["item_id"].to_pylist()
    for block in W.blocks(table["text"]):
        w = W.words(block)
        hashes = W.hash_spans(block.data, w.starts, w.ends, lower=True)
        found, at = W.shingles(hashes, w.rows, width)
        for i, n in enumerate(np.diff(w.rows).tolist()):
            if n:
                own = by_width.setdefault(min(n, width), Items(min(n, width), [], []))
                own.ids.append(ids[block.first + i])
                own.sets.append(np.unique(found[at[i] : at[i + 1]]))
    return list(by_width.values())


def _search(items: list[Items], at_least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    every = {x.width: np.unique(np.concatenate([s for s in x.sets if len(s) < SMALL_ITEM] or [np.empty(0, np.uint64)])) for x in items}
    for batch in batches:
        rows: list[tuple] = []
        for block in W.blocks(batch["text"]):
            w = W.words(block)
            hashes = W.hash_spans(block.data, w.starts, w.ends, lower=True)
            docs = W.part(batch["doc_id"], block).to_pylist()
            for own in items:
                found, at = W.shingles(hashes, w.rows, own.width)
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    if a == b or w.rows[i + 1] - w.rows[i] < own.width:
                        continue
                    full = np.unique(found[a:b])
                    bits = len(full).bit_length()
                    if (own.width, bits) not in kept:
                        kept[own.width, bits] = own.keys(bits)
                    keys, owner = kept[own.width, bits]
                    looked = minima(full, bits)
                    if len(every[own.width]):
                        looked = np.concatenate([looked, _both(full, every[own.width])])
                    hits = np.searchsorted(keys, looked)
                    hits = np.unique(looked[keys[np.minimum(hits, len(keys) - 1)] == looked]) if len(keys) else hits[:0]
                    if len(hits):
                        low, high = np.searchsorted(keys, hits), np.searchsorted(keys, hits, "right")
                        for k in np.unique(np.concatenate([owner[x:y] for x, y in zip(low, high)])).tolist():
                            shared = len(_both(own.sets[k], full))
                            if shared >= at_least * len(own.sets[k]):
                                rows.append((docs[i], own.ids[k], len(own.sets[k]), shared))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "item_id", "item_shingles", "shared"])


def _both(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The values of ``few`` that sorted ``many`` holds."""
    return few[many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few] if len(many) else few[:0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, at_least: float = 0.8, width: int = 5) -> DataFrame:
    """Pairs of document and benchmark item where the document holds ``at_least`` of the item's word shingles.

    Letters A-Z match in either case.  The items are looked for in passes of
    bounded size over all documents, so a benchmark of any size works.  Items
    and documents without words match nothing.  Rows with equal ids and equal
    counts appear once.
    """
    items = benchmark.select(benchmark["item_id"].cast("long"), benchmark["text"].cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(size // PASS_BYTES)
    found = []
    for k in range(passes):
        own = _items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow(), width)
        shared = docs.sparkSession.sparkContext.broadcast(own)
        found.append(W.texts_of(docs).mapInArrow(lambda batches, shared=shared: _search(shared.value, at_least, batches), MATCHES))
    return reduce(DataFrame.unionAll, found).distinct().withColumn("containment", F.col("shared") / F.col("item_shingles"))


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null ids stay."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")
