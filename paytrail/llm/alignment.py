"""How the tokens of two vocabularies line up, in each text and over the whole corpus.

Both vocabularies spell the same bytes, so tokens are intervals.  Sorted by
where they begin, with a running maximum of their ends, they fall into groups
wherever a token begins at that maximum: there both sides end a token.  Tokens
of one group are linked.  Counting in how many documents two ids are linked
gives the usual counterpart of an id in the other vocabulary.

``A`` is a byte-level BPE vocabulary, given the text with a blank before it;
``B`` is a SentencePiece model, which puts that blank there itself.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.llm.pieces import PieceEncoder
from paytrail.llm.segments import ship
from paytrail.llm.token_files import ByteLevelEncoder
from paytrail.session import fresh_folder

#: Groups with more pairs than this are expanded by distinct ids.
_FEW = 64
#: Bytes of text aligned at a time, and bytes behind one stored row.
_STEP, _STORED_BYTES = 1 << 19, 8 << 20
_STORE = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
    "pairs array<long>, docs array<int>, links array<int>, entries array<int>, times array<long>"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


_STORED = {
    c.split()[0]: pa.list_({"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split("<")[1][:-1]]) for c in _STORE.split(", ")[1:]
}


def _as_one_row(values: np.ndarray | list, kind: pa.DataType) -> pa.Array:
    """A list column with ``values`` as its only row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind.value_type))


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact sums of the values of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[rows])


class Spelling:
    """The bytes of each token."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._at = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self._data[np.arange(sizes.sum()) + np.repeat(self._at[ids] - np.cumsum(sizes) + sizes, sizes)]


def byte_level_spelling(path: str) -> Spelling:
    """A byte-level vocabulary writes printable Latin-1 bytes as they are and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    ids = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    tokens = [b""] * (max(ids.values()) + 1)
    for t, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in t)
    return Spelling(tokens)


def piece_spelling(encoder: PieceEncoder) -> Spelling:
    """Pieces spell their own text with U+2581 as a blank; ``<0x0A>`` spells one byte."""
    library = encoder.library
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    return Spelling([bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


class Aligned(NamedTuple):
    """The tokens of a block of texts in the order of their groups, in each group A's before B's."""

    ids: np.ndarray
    is_b: np.ndarray
    group: np.ndarray
    starts: np.ndarray
    rows: np.ndarray  # where each text's tokens begin
    group_row: np.ndarray


class Aligner:
    """Encodes texts with both vocabularies and groups their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self._a, self._b = ByteLevelEncoder(a_path), PieceEncoder(b_path)
        self._spell_a, self._spell_b = byte_level_spelling(a_path), piece_spelling(self._b)
        digits = np.array([f",{i}".encode() for i in range(max(len(self._spell_a.sizes), len(self._spell_b.sizes)))])
        self._digits = digits.view(np.uint8).reshape(len(digits), -1)

    def align(self, texts: W.Texts) -> Aligned:
        """Texts that are empty, or that either side doesn't spell exactly, have no tokens."""
        lengths = np.diff(texts.offsets)
        exact = lengths > 0
        offsets = texts.offsets + np.concatenate([[0], np.cumsum(exact)])
        data = np.insert(texts.data, texts.offsets[:-1][exact], 32)
        lengths = np.diff(offsets)
        sides = []
        for encoder, spelling, given in ((self._a, self._spell_a, W.Texts(0, data, offsets)), (self._b, self._spell_b, texts)):
            ids, rows = encoder.encode(given)
            row = np.repeat(np.arange(len(lengths)), np.diff(rows))
            exact &= np.diff(np.concatenate([[0], np.cumsum(spelling.sizes[ids])])[rows]) == lengths
            sides.append((ids, row, spelling))
        which, given = np.flatnonzero(exact), data[np.repeat(exact, lengths)]
        wrong = np.concatenate([np.flatnonzero(s.spell(ids[exact[row]]) != given) for ids, row, s in sides])
        exact[which[np.searchsorted(np.cumsum(lengths[which]), wrong, "right")]] = False
        return self._group([(ids[exact[row]], row[exact[row]], s.sizes[ids[exact[row]]]) for ids, row, s in sides], len(lengths))

    @staticmethod
    def _group(sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int) -> Aligned:
        """Merge the intervals of both sides; texts follow one another, so none shares a group with the next."""
        ids, row, size = (np.concatenate(c) for c in zip(*sides))
        ends = np.concatenate([np.cumsum(s) for _, _, s in sides])
        is_b = np.arange(len(ids)) >= len(sides[0][0])
        order = np.lexsort((is_b, ends - size))
        starts, ends = (ends - size)[order], ends[order]
        breaks = np.ones(len(order), bool)
        breaks[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
        group = np.cumsum(breaks) - 1
        again = np.argsort(group * 2 + is_b[order], kind="stable")
        order, group, starts = order[again], group[again], starts[again]
        return Aligned(ids[order].astype(np.int64), is_b[order], group, starts, np.searchsorted(row[order], np.arange(n + 1)), row[order][breaks])

    @staticmethod
    def links(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked ids as ``a << 32 | b``, the text of each and how often it has them: once for each text and pair."""
        groups = len(found.group_row)
        n_a = np.bincount(found.group[~found.is_b], minlength=groups)
        n_b = np.bincount(found.group[found.is_b], minlength=groups)
        first = np.cumsum(n_a + n_b) - n_a - n_b
        few = np.flatnonzero(n_a * n_b <= _FEW)
        pairs = (n_a * n_b)[few]
        of = np.repeat(few, pairs)
        place = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b = found.ids[first[of] + place // n_b[of]], found.ids[first[of] + n_a[of] + place % n_b[of]]
        keys, rows, times = [a << 32 | b], [found.group_row[of]], [np.ones(len(of), np.int64)]
        for g in np.flatnonzero(n_a * n_b > _FEW).tolist():
            at, middle, end = first[g], first[g] + n_a[g], first[g] + n_a[g] + n_b[g]
            (a, of_a), (b, of_b) = (np.unique(x, return_counts=True) for x in (found.ids[at:middle], found.ids[middle:end]))
            keys.append((a[:, None] << 32 | b).ravel())
            times.append((of_a[:, None] * of_b).ravel())
            rows.append(np.full(len(keys[-1]), found.group_row[g]))
        summed = pd.DataFrame({"row": np.concatenate(rows), "key": np.concatenate(keys), "times": np.concatenate(times)})
        summed = summed.groupby(["row", "key"], as_index=False)["times"].sum()
        return summed["key"].to_numpy(), summed["row"].to_numpy(), summed["times"].to_numpy()

    def spelled(self, found: Aligned) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        text = self._digits[found.ids]
        opens = np.ones(len(found.ids), bool)
        opens[1:] = found.group[1:] != found.group[:-1]
        turns = found.is_b.copy()
        turns[1:] &= ~found.is_b[:-1]
        text[opens, 0], text[turns, 0] = ord(";"), ord("|")
        sizes = np.concatenate([[0], np.cumsum((text > 0).sum(1))])[found.rows]
        joined = text[text > 0].tobytes()
        return [joined[a + 1 : b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(names: tuple[str, str]) -> Aligner:
    if names not in _aligners:
        _aligners[names] = Aligner(*(SparkFiles.get(n) for n in names))
    return _aligners[names]


def aligned_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id`` and ``groups`` of each text: the byte where each begins, counting the blank put before the text, and its ids on both sides."""
    names = ship(docs.sparkSession, a_path), ship(docs.sparkSession, b_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                found = aligner.align(block)
                out = []
                for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
                    cuts = np.flatnonzero(np.diff(found.group[a:b], prepend=-1)).tolist()
                    own = [(found.starts[a + x] - found.starts[a], found.ids[a + x : a + y], found.is_b[a + x : a + y]) for x, y in zip(cuts, [*cuts[1:], b - a])]
                    out.append([{"start": int(s), "a": ids[~is_b].tolist(), "b": ids[is_b].tolist()} for s, ids, is_b in own])
                kind = pa.list_(pa.struct({"start": pa.int64(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}))
                yield pa.record_batch({"doc_id": W.part(batch["doc_id"], block), "groups": pa.array(out, kind)})

    return W.texts_of(docs).mapInArrow(run, "doc_id long, groups array<struct<start: long, a: array<int>, b: array<int>>>")


def _figures(aligner: Aligner, block: W.Texts) -> dict[str, np.ndarray | list]:
    """What is stored of a few texts, with the links still by ids."""
    found = aligner.align(block)
    keys, row, times = aligner.links(found)
    texts = np.arange(len(found.rows))
    n_b = np.diff(np.concatenate([[0], np.cumsum(found.is_b)])[found.rows])
    return {
        "n_a": np.diff(found.rows) - n_b,
        "n_b": n_b,
        "n_groups": np.diff(np.searchsorted(found.group_row, texts)),
        "n_links": _sums(times, np.searchsorted(row, texts)),
        "groups_sha256": [hashlib.sha256(s).hexdigest() if s else "" for s in aligner.spelled(found)],
        "links": np.diff(np.searchsorted(row, texts)),
        "keys": keys,
        "times": times,
    }


def _packed(number: int, held: list[dict]) -> pa.RecordBatch:
    """One stored row for the figures of several megabytes of text."""
    lists = {c: [x for h in held for x in h[c]] if isinstance(held[0][c], list) else np.concatenate([h[c] for h in held]) for c in held[0]}
    lists["entries"], lists["pairs"] = pd.factorize(lists.pop("keys"))
    lists["docs"] = np.bincount(lists["entries"], minlength=len(lists["pairs"]))
    return pa.record_batch([pa.array([number]), *(_as_one_row(lists[c], kind) for c, kind in _STORED.items())], ["block", *_STORED])


def store_links(docs: DataFrame, folder: str, a_path: str, b_path: str) -> None:
    """Align every text and write the links, one row for some megabytes of text, into a new folder.

    A row holds each distinct pair of ids once, with the number of its
    documents, so the corpus-wide counts need one row for each block and pair.
    """
    names = ship(docs.sparkSession, a_path), ship(docs.sparkSession, b_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, held, room = _aligner(names), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for block in W.blocks(batch["text"], _STEP):
                held.append(_figures(aligner, block) | {"doc_ids": W.part(batch["doc_id"], block).to_pylist()})
                room += len(block.data)
                if room >= _STORED_BYTES:
                    yield _packed(number, held)
                    number, held, room = number + 1, [], 0
        if held:
            yield _packed(number, held)

    # Parquet writers and readers hold many rows at once, which are large here, so each has a file of its own
    W.texts_of(docs).mapInArrow(run, _STORE).write.option("maxRecordsPerFile", 1).parquet(folder)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked pair of ids: ``pair`` (``a << 32 | b``), ``a``, ``b``, the ``documents`` that link it, and ``is_best``.

    ``is_best`` marks the counterparts of ``a`` that are linked in the most documents.
    """
    held = spark.read.schema(_STORE).parquet(folder).select(F.explode(F.arrays_zip("pairs", "docs")).alias("x"))
    counts = held.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.docs").alias("documents"))
    counts = counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b"), "documents")
    # an id has at most as many counterparts as the other vocabulary has tokens
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def _judge(stored: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    block = {c: stored[c].combine_chunks().flatten() for c in stored.column_names if c != "block"}
    entries, times, links = (block[c].to_numpy() for c in ("entries", "times", "links"))
    rows = np.concatenate([[0], np.cumsum(links)])
    documents, is_best = np.zeros(len(block["pairs"]), np.int64), np.zeros(len(block["pairs"]), bool)
    place = counts["place"].to_numpy()
    documents[place], is_best[place] = counts["documents"].to_numpy(), counts["is_best"].to_numpy()
    found = [pa.array(_sums(times * x[entries], rows)) for x in (is_best, documents)]
    columns = [block[c] for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*columns, *found, block["groups_sha256"]], _RESULT.replace(",", "").split()[::2])


def alignment_digests(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row for each document on how its tokens in both vocabularies line up.

    * ``n_a``, ``n_b``, ``n_groups``: its tokens on both sides and their groups;
    * ``n_links``: pairs of an A and a B token in one group;
    * ``n_best``: links between an A id and what it is linked with in most documents of the corpus;
    * ``count_sum``: the sum, over its links, of the documents that link the same ids;
    * ``groups_sha256``: digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a vocabulary doesn't spell exactly
    (such as texts with U+2581), have no tokens: zeros and an empty digest.
    Repeated rows and null ids are kept and count each; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    store_links(docs, stored := fresh_folder(spark, "token-links"), a_path, b_path)
    blocks = spark.read.schema(_STORE).parquet(stored)
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    counts = wanted.join(token_links(spark, stored), "pair").select(F.col("block").alias("of"), "place", "documents", "is_best")
    return blocks.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_judge, _RESULT)
