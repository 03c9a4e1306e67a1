"""Token-id files: every document's ids compressed on their own with one shared dictionary.

Short documents compress badly alone.  A zstandard dictionary trained on the
ids of some documents gives each frame the common patterns for free, so any
document can be read without its neighbours.

A data set is a folder of Parquet files, which Spark writes to any storage:

* ``dictionary``: one row with the dictionary and its hash;
* ``blocks``: one row for about a megabyte of frames.  ``payload`` holds the
  frames one after another and ``frames`` the offset at which each begins;
  ``doc_ids`` and ``counts`` name the documents and their numbers of ids.
  ``part`` and ``part_start`` place the block in the whole: ids before it are
  those of earlier parts and ``part_start`` more.

Ids are little-endian unsigned integers of ``width`` bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.llm.segments import SegmentTable, ship

PAYLOAD_BYTES = 1 << 20
BLOCKS = "part int, block int, part_start long, tokens long, width int, dictionary string, doc_ids array<long>, counts array<int>, frames array<int>, payload binary"

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), list(b".,;:!?|()[]{}\"#*-_/"))
_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary, looked up by word.

    Text is cut only where the vocabulary's own split pattern always cuts: at
    a single space or line break between visible characters and between a
    letter and a following mark.  The tokenizers library encodes each distinct
    piece once.

    With ``special``, strings of special tokens inside a text get their ids, as
    the library does unless told otherwise; else they are ordinary text.
    """

    def __init__(self, path: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = tokenizers.Tokenizer.from_file(path)
        library.encode_special_tokens = not special
        tokens = [t.content.encode() for t in library.get_added_tokens_decoder().values()] if special else []
        self._special = re.compile(b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))) if tokens else None
        self.size = library.get_vocab_size()

        def compute(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [x.ids for x in library.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)]
            counts = np.array([len(x) for x in found], np.int64)
            return np.fromiter((i for x in found for i in x), np.int64, int(counts.sum())), counts

        self._words = SegmentTable(compute, np.int32)

    def encode(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where each row's begin."""
        data, offsets = texts.data, texts.offsets
        wide = (data >= 0xC3) & (data <= 0xDF)  # first bytes of two-byte characters, none of them white space
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        visible = _VISIBLE[data]
        before[1:] = visible[:-1]
        before[2:] |= wide[:-2]
        after[:-1] = visible[1:] | wide[1:]
        alone = before & after
        starts = alone & (data == 32)
        breaks = alone & (data == 10)
        starts |= breaks
        starts[1:] |= breaks[:-1]
        starts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        for found in self._special.finditer(data) if self._special else ():
            a, b = found.span()
            if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b - 1, "right"):  # not across two texts
                starts[a:b] = False
                starts[a] = True
                starts[b : b + 1] = True
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(starts)
        ends = np.append(begins[1:], len(data))[: len(begins)]
        hashes = W.hash_spans(data, begins, ends)
        places = self._words.find(hashes, lambda i: data[begins[i] : ends[i]].tobytes())
        return self._words.gather(places, np.searchsorted(begins, offsets))


_encoders: dict[str, ByteLevelEncoder] = {}


def _encoder(name: str) -> ByteLevelEncoder:
    if name not in _encoders:
        _encoders[name] = ByteLevelEncoder(SparkFiles.get(name), special=True)
    return _encoders[name]


def _width(size: int, end_id: int) -> int:
    return 2 if max(size - 1, end_id) < 1 << 16 else 4


def _spread(ids: np.ndarray, most: int = 8000, pieces: int = 8) -> list[np.ndarray]:
    """All ids of a short document, or ``most`` of a long one in pieces from its beginning to its end."""
    if len(ids) <= most:
        return [ids]
    own = most // pieces
    return [ids[a : a + own] for a in np.linspace(0, len(ids) - own, pieces).astype(np.int64).tolist()]


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, sample: int = 2000, size: int = 64 << 10) -> DataFrame:
    """One row with a zstandard dictionary trained on the id arrays of ``sample`` documents.

    The sample is the documents with the smallest hash of their id, each with
    up to 8,000 ids from all over it.  Too few ids to train on serve as the dictionary
    themselves, and an empty table gives one without content.
    """
    name = ship(docs.sparkSession, tokenizer_path)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                ids, rows = encoder.encode(block)
                ids = ids.astype(f"<u{_width(encoder.size, end_id)}")
                pieces = [x.tobytes() for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()) for x in _spread(ids[a:b])]
                yield pa.record_batch({"piece": pa.array(pieces, pa.binary())})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [x for batch in batches for x in batch["piece"].to_pylist()]
        try:
            content = zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            content = b"".join(samples)[:size]
        yield pa.record_batch({"hash": pa.array([hashlib.sha256(content).hexdigest()]), "content": pa.array([content], pa.binary())})

    # the ids are chosen before any text is fetched, and only short pieces of texts meet in one task
    texts = W.texts_of(docs)
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    pieces = texts.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(pick, "piece binary")
    return pieces.repartition(1).mapInArrow(train, "hash string, content binary")


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, add ``end_id`` to each and write the ids in ascending ``doc_id`` order.

    ``folder`` must be new.  Null and empty texts have only the end id;
    repeated rows are written each.
    """
    spark = docs.sparkSession
    name = ship(spark, tokenizer_path)
    train_dictionary(docs, tokenizer_path, end_id).write.parquet(f"{folder}/dictionary")
    digest, content = next(iter(spark.read.parquet(f"{folder}/dictionary").collect()), ("", b""))
    content = bytes(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(name), TaskContext.get().partitionId()
        width = _width(encoder.size, end_id)
        shared = _dictionary(content)
        press = zstandard.ZstdCompressor(level=1, write_content_size=True, **({"dict_data": shared} if shared else {}))
        ids, counts, frames, room, block, before = [], [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "block": block, "part_start": before, "tokens": sum(counts), "width": width, "dictionary": digest}
            row |= {"doc_ids": ids, "counts": counts, "frames": np.cumsum([0, *map(len, frames)]).tolist(), "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_TYPES)

        for batch in batches:
            for texts in W.blocks(batch["text"]):
                found, rows = encoder.encode(texts)
                found = found.astype(f"<u{width}")
                end = np.array([end_id], f"<u{width}").tobytes()
                for doc, a, b in zip(W.part(batch["doc_id"], texts).to_pylist(), rows[:-1].tolist(), rows[1:].tolist()):
                    frame = press.compress(found[a:b].tobytes() + end)
                    ids.append(doc), counts.append(b - a + 1), frames.append(frame)
                    room += len(frame) + 16
                    if room >= PAYLOAD_BYTES:
                        yield packed()
                        before += sum(counts)
                        ids, counts, frames, room, block = [], [], [], 0, block + 1
        if ids:
            yield packed()

    ordered = W.texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{folder}/blocks")


_BLOCK_TYPES = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32()), ("dictionary", pa.string())]
    + [("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("frames", pa.list_(pa.int32())), ("payload", pa.binary())]
)


def _read(spark: SparkSession, folder: str, blocks: DataFrame, ids: bool) -> DataFrame:
    """Unpack frames: the ids of each document, or only their CRC-32 as unsigned 32-bit integers."""
    content = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_with = {}
        for k, v in content.items():
            shared = _dictionary(v)
            open_with[k] = zstandard.ZstdDecompressor(**({"dict_data": shared} if shared else {}))
        for batch in batches:
            for row in batch.to_pylist():
                tool, at, payload = open_with[row["dictionary"]], row["frames"], memoryview(row["payload"])
                arrays = (np.frombuffer(tool.decompress(payload[a:b]), f"<u{row['width']}").astype("<u4") for a, b in zip(at[:-1], at[1:]))
                last = [x.tolist() for x in arrays] if ids else [zlib.crc32(x.tobytes()) for x in arrays]
                starts = np.cumsum([row["start"], *row["counts"]])[:-1]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["counts"], pa.int64())]
                yield pa.record_batch([*columns, pa.array(last, pa.list_(pa.int64()) if ids else pa.int64())], ["doc_id", "start", "n_tokens", "last"])

    kind = "ids array<long>" if ids else "ids_crc32 long"
    name = kind.split()[0]
    out = blocks.select("start", "width", "dictionary", "doc_ids", "counts", "frames", "payload").mapInArrow(run, f"doc_id long, start long, n_tokens long, {kind.replace(name, 'last')}")
    return out.withColumnRenamed("last", name)


def _placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in the whole data set before each."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # one row for each task that wrote the files, so the running sum and the broadcast stay small
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("own"))
    before = F.sum("own").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = totals.select(F.col("part"), F.coalesce(before, F.lit(0)).alias("earlier"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("part_start"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: each document's place, number of ids and CRC-32 (ids as little-endian unsigned 32-bit integers)."""
    return _read(spark, folder, _placed_blocks(spark, folder), ids=False)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents; only the blocks that hold them are unpacked."""
    held = F.arrays_overlap("doc_ids", F.array(*[F.lit(int(i)).cast("long") for i in doc_ids]))
    return _read(spark, folder, _placed_blocks(spark, folder).where(held), ids=True).where(F.col("doc_id").isin([int(i) for i in doc_ids]))
