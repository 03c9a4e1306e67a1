"""Find and remove long passages that several documents share, with a sparse suffix array.

A full suffix array has an entry for every word of the corpus.  This one keeps
only the suffixes that begin at content-selected positions: in every run of
:data:`WINDOW` neighbouring word 8-grams, the one with the smallest hash.  Equal
passages select equal positions, and every passage of :data:`LEAST` words has
one within its first :data:`WINDOW` words.

Suffixes are sorted by their first words; those whose first words occur in no
other document are dropped.  Neighbours are then compared over stretches of
:data:`LEAST` words that reach from the shared start ever further to the right
and less to the left, so each match is extended as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.session import fresh_folder

LEAST, WINDOW, GRAM = 50, 34, 8
#: Words from a selected position to the end of any passage of ``LEAST`` words that begins at most ``WINDOW`` - 1 words before.
HEAD = LEAST - WINDOW
LEFT, RIGHT = WINDOW - 1, LEAST
#: Suffixes with the same first words that one task compares; beyond, Spark aggregates their stretches.
GROUP = 200_000
#: Suffixes that a task gathers before it compares them, whole groups at a time.
GATHER = 10_000
_WEIGHTS = W.mix(np.arange(1, LEFT + RIGHT + 1, dtype=np.uint64)) | np.uint64(1)


def _spread(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``width`` values, at the run's first place; runs end with the array."""
    out, have = x.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = best(out[:-step], out[step:])
        have += step
    return out


def _selected(grams: np.ndarray) -> np.ndarray:
    """Places of the smallest value in any full window; places near a document's ends may be selected besides."""
    if len(grams) < WINDOW:
        return np.arange(0)
    least = _spread(grams, WINDOW, np.minimum)[: len(grams) - WINDOW + 1]
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    return np.flatnonzero(_spread(padded, WINDOW, np.maximum)[: len(grams)] == grams)


def _suffixes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (word number) and ``head`` (hash of the next words) of each selected suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block)
                hashes = W.hash_spans(block.data, w.starts, w.ends, lower=True)
                grams, at = W.shingles(hashes, w.rows, GRAM)
                heads, head_at = W.shingles(hashes, w.rows, HEAD)
                found = _selected(grams)
                row = np.searchsorted(at, found, "right") - 1
                place = found - at[row]
                room = place + HEAD <= np.diff(w.rows)[row]
                row, place = row[room], place[room]
                docs_here = W.part(batch["doc_id"], block).take(pa.array(row))
                yield pa.record_batch([docs_here, pa.array(place, pa.int32()), pa.array(heads[head_at[row] + place].view(np.int64))], ["doc_id", "place", "head"])

    return W.texts_of(docs).mapInArrow(run, "doc_id long, place int, head long")


def _contexts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``around``: hashes of the words from ``LEFT`` before each place to ``RIGHT`` after it, four bytes each.

    Zero stands for a place outside the document and equals nothing.  Text that
    a document repeats has one row with all its ``places``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block)
                short = (W.hash_spans(block.data, w.starts, w.ends, lower=True) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                lists = W.part(batch["places"], block)
                inner = lists.flatten()
                place = inner.field("place").to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                heads = inner.field("head").to_numpy()
                for a in range(0, len(row), 10_000):
                    part = slice(a, a + 10_000)
                    at = (w.rows[row[part]] + place[part])[:, None] + np.arange(-LEFT, RIGHT)
                    inside = (at >= w.rows[row[part]][:, None]) & (at < w.rows[row[part] + 1][:, None])
                    around = np.where(inside, short[np.clip(at, 0, len(short) - 1)], np.uint32(0))
                    keys = (around * _WEIGHTS).sum(axis=1, dtype=np.uint64) + W.mix(row[part])
                    _, first, back, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                    around = around[first]
                    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * around.shape[1]), len(around), [None, pa.py_buffer(around.tobytes())])
                    ends = np.concatenate([[0], np.cumsum(times)])
                    own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[part][np.argsort(back, kind="stable")], pa.int32()))
                    columns = {"head": pa.array(heads[part][first]), "doc_id": W.part(batch["doc_id"], block).take(pa.array(row[part][first]))}
                    yield pa.record_batch(columns | {"places": own, "around": raw.cast(pa.binary())})

    of_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("place", "head")).alias("places"))
    return W.texts_of(docs).join(of_doc, "doc_id").mapInArrow(run, "head long, doc_id long, places array<int>, around binary")


def _stretches(batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each of the ``WINDOW`` stretches of ``LEAST`` words that hold the place: its hash in every row, 0 if it leaves the document."""
    around = batch["around"].combine_chunks() if isinstance(batch, pa.Table) else batch["around"]
    size = 4 * (LEFT + RIGHT)
    words = np.frombuffer(around.buffers()[2], np.uint32, len(around) * (LEFT + RIGHT), around.offset * size).reshape(len(around), -1)
    base = 0x9E3779B97F4A7C15
    total, gone = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
    drop = np.uint64(pow(base, LEAST, 1 << 64))
    for k in range(LEFT + RIGHT):
        total = total * np.uint64(base) + W.mix(words[:, k])
        gone += words[:, k] == 0
        if k >= LEAST:
            total -= W.mix(words[:, k - LEAST]) * drop
            gone -= words[:, k - LEAST] == 0
        if k >= LEAST - 1:
            yield np.where(gone > 0, np.uint64(0), W.mix(total + np.uint64(k)) | np.uint64(1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans shared by rows with the same first words; rows come sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows and held and sum(b.num_rows for b in held) > GATHER:
            last = held[-1]["head"][-1].as_py()
            same = int(np.searchsorted(batch["head"].to_numpy(), last, "right"))
            if same < batch.num_rows:
                yield _shared(pa.Table.from_batches([*held, batch.slice(0, same)]))
                held, batch = [], batch.slice(same)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _shared(pa.Table.from_batches(held))


def _shared(table: pa.Table) -> pa.RecordBatch:
    docs, places = table["doc_id"].to_numpy(), table["places"].combine_chunks()
    ids, docs = np.unique(docs, return_inverse=True)
    docs = docs.astype(np.int32)
    lowest = np.empty((len(docs), WINDOW), np.int32)
    shared = np.zeros((len(docs), WINDOW), bool)
    for k, keys in enumerate(_stretches(table)):
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        sizes = np.diff(np.append(starts, len(order)))
        low, high = np.minimum.reduceat(docs[order], starts), np.maximum.reduceat(docs[order], starts)
        lowest[order, k] = np.repeat(low, sizes)
        shared[order, k] = np.repeat((low < high) & (ranked[starts] != 0), sizes)
    # neighbouring stretches with the same first document make one span
    begins, ends = shared.copy(), shared.copy()
    joined = shared[:, 1:] & shared[:, :-1] & (lowest[:, 1:] == lowest[:, :-1])
    begins[:, 1:] &= ~joined
    ends[:, :-1] &= ~joined
    (row, first), (_, last) = np.nonzero(begins), np.nonzero(ends)
    # a span for each place with this context
    begin, times = places.offsets.to_numpy()[row], np.diff(places.offsets.to_numpy())[row]
    at = np.arange(times.sum()) + np.repeat(begin - np.concatenate([[0], np.cumsum(times)[:-1]]).astype(np.int64), times)
    row, first, last = (np.repeat(x, times) for x in (row, first, last))
    start = places.values.to_numpy()[at] - LEFT + first
    columns = [ids[docs[row]], start.astype(np.int32), (start + last - first + LEAST).astype(np.int32), ids[lowest[row, first]]]
    return pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "end", "first_doc"])


def _common_stretches(contexts: DataFrame) -> DataFrame:
    """The same spans for groups of any size: Spark finds the first document of each stretch, tasks adding up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, keys in enumerate(_stretches(batch)):
                yield pa.record_batch([batch["doc_id"], batch["places"], pa.array(np.full(len(keys), k, np.int32)), pa.array(keys.view(np.int64))], ["doc_id", "places", "k", "stretch"])

    each = contexts.mapInArrow(run, "doc_id long, places array<int>, k int, stretch long").where("stretch != 0")
    each.write.parquet(folder := fresh_folder(contexts.sparkSession, "stretches"))
    each = contexts.sparkSession.read.parquet(folder)
    firsts = each.groupBy("stretch").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    found = each.join(firsts, "stretch").select("doc_id", "k", F.explode("places").alias("place"), "first_doc")
    start = F.col("place") + F.col("k") - LEFT
    return found.select("doc_id", start.alias("start"), (start + LEAST).alias("end"), "first_doc")


def _merged(spans: DataFrame) -> DataFrame:
    """Join spans of a document that overlap and have the same first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["spans"]
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, end = (lists.flatten().field(k).to_numpy().astype(np.int64) + (row << 32) for k in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[: len(start)])
            last = np.append(new[1:], len(start))[: len(new)] - 1
            own = pa.array(row[order][new])
            edges = [pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (start[new], reach[last])]
            yield pa.record_batch([batch["doc_id"].take(own), *edges, batch["first_doc"].take(own)], ["doc_id", "start", "end", "first_doc"])

    lists = spans.groupBy("doc_id", "first_doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return lists.mapInArrow(run, "doc_id long, start int, end int, first_doc long")


def shared_passages(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``first_doc`` of passages of 50 words or more that another document has too.

    ``start`` and ``end`` count words from 0; spans with different first
    documents may overlap and together cover all that a document shares.  ``first_doc`` is the smallest id among
    the documents that share the span.  Letters A-Z match in either case.
    Repeats inside one document, rows that repeat an id, null and short texts
    don't count.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    _suffixes(docs).write.parquet(folder := fresh_folder(spark, "suffixes"))
    suffixes = spark.read.parquet(folder)
    heads = suffixes.groupBy("head").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    heads.where("low < high").select("head", "n").write.parquet(folder := fresh_folder(spark, "heads"))
    heads = spark.read.parquet(folder)
    contexts = _contexts(docs, suffixes.join(heads.where(F.col("n") <= group), "head").select("doc_id", "place", "head"))
    found = contexts.repartition("head").sortWithinPartitions("head").mapInArrow(_compare, "doc_id long, start int, end int, first_doc long")
    common = heads.where(F.col("n") > group)
    if not common.isEmpty():
        found = found.unionAll(_common_stretches(_contexts(docs, suffixes.join(common, "head").select("doc_id", "place", "head"))))
    return _merged(found)


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with each shared passage left only in the first document that has it.

    All columns and all rows stay, also those that repeat an id; only ``text``
    changes, where words are cut with the white space after them.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for block in W.blocks(texts):
            w = W.words(block)
            for i, own in enumerate(W.part(spans, block).to_pylist()):
                edges = np.append(w.starts[w.rows[i] : w.rows[i + 1]], block.offsets[i + 1])
                text, at, last = [], int(block.offsets[i]), len(edges) - 1
                for s in sorted(own or [], key=lambda s: (s["start"], s["end"])):
                    text.append(block.data[at : max(at, int(edges[min(s["start"], last)]))].tobytes())
                    at = max(at, int(edges[min(s["end"], last)]))
                out.append(b"".join([*text, block.data[at : block.offsets[i + 1]].tobytes()]).decode())
        return pa.array(out, pa.string())

    later = passages.where("doc_id > first_doc").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(later, docs["doc_id"] == later["_id"], "left")
    # other texts don't leave the JVM
    changed = cut(F.when(F.col("_spans").isNotNull(), docs["text"]), later["_spans"])
    text = F.when(F.col("_spans").isNotNull(), changed).otherwise(docs["text"])
    return joined.select(*[text.alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns])
