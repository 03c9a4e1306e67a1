"""Exact copies, found by exchanging compressed fingerprints before any text moves.

Each part of the corpus sorts short fingerprints of its texts and sends them,
Golomb-coded, to the owners of their value ranges.  An owner answers with a
bitmap of those that another part sent as well.  Only texts behind such
fingerprints, or repeated within their part, are suspects; these are shuffled
and compared byte for byte.  A text held by a third of all documents is one
fingerprint in each part and one row for each task when texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.session import fresh_folder

#: Fingerprints have this many bits more than the number of documents needs: 1 text in 64 is a false suspect.
SPARE_BITS = 6
OWNED = 2_000_000
_CHUNK = 1 << 20
_MESSAGES = "owner int, part long, n int, low int, gaps binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Code distinct ascending integers by their gaps: high parts in unary, then the ``low`` lowest bits of each."""
    gaps = np.diff(values, prepend=0)
    low = max(0, int(values[-1] // len(values)).bit_length() - 1)
    unary = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> low) + 1) - 1] = 1
    rest = np.concatenate([(gaps >> k & 1).astype(np.uint8) for k in range(low)]) if low else np.empty(0, np.uint8)
    return low, np.packbits(np.concatenate([unary, rest])).tobytes()


def golomb_decode(n: int, low: int, data: bytes) -> np.ndarray:
    """The ``n`` integers behind :func:`golomb_encode`."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    ones = np.flatnonzero(bits)[:n]
    gaps = np.diff(ones, prepend=-1) - 1 << low
    at = int(ones[-1]) + 1
    for k in range(low):
        gaps += bits[at + k * n : at + (k + 1) * n].astype(np.int64) << k
    return np.cumsum(gaps)


def _send(prints: DataFrame, owners: int, bits: int) -> DataFrame:
    """One message for each part and owner; a part is up to a million fingerprints of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, room = TaskContext.get().partitionId() << 32, [], 0

        def messages() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            # a text that repeats within the part goes twice: once as usual, once in a message of its own
            rows = []
            for k, own in enumerate((found, found[times > 1])):
                owner = (own * owners) >> bits if bits < 32 else ((own >> bits - 32) * owners) >> 32
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(own)]):
                    low, gaps = golomb_encode(own[a:b])
                    rows.append((int(owner[a]), part + k, b - a, low, gaps))
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _MESSAGES.replace(",", "").split()[::2])

        for batch in batches:
            held.append(batch["print"].to_numpy(zero_copy_only=False))
            room += len(held[-1])
            if room >= _CHUNK:
                yield messages()
                part, held, room = part + 2, [], 0
        if room:
            yield messages()

    return prints.select("print").mapInArrow(run, _MESSAGES)


_TYPES = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's bitmap for each message: which of its fingerprints came in another message too."""
    rows = messages.to_pylist()
    sent = np.concatenate([golomb_decode(r["n"], r["low"], r["gaps"]) for r in rows])
    _, code, times = np.unique(sent, return_inverse=True, return_counts=True)
    bits = np.split(times[code] > 1, np.cumsum([r["n"] for r in rows])[:-1])
    answers = pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())
    return messages.select(["owner", "part"]).append_column("repeated", answers)


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a part reads from its answers: the fingerprints that occur elsewhere."""
    for batch in batches:
        found = [np.empty(0, np.int64)]
        for r in batch.to_pylist():
            own = golomb_decode(r["n"], r["low"], r["gaps"])
            found.append(own[np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["n"]).astype(bool)])
        yield pa.record_batch({"print": pa.array(np.unique(np.concatenate(found)), pa.int64())})


def suspect_prints(prints: DataFrame, rows: int, bits: int) -> DataFrame:
    """Distinct values of ``print`` (non-negative, below ``2**bits``) that more than one of the ``rows`` rows has."""
    spark = prints.sparkSession
    owners = 1 + max(rows // OWNED, min(rows // 10_000, 64))
    _send(prints, owners, bits).write.parquet(sent := fresh_folder(spark, "fingerprints"))
    messages = spark.read.schema(_MESSAGES).parquet(sent)
    answers = messages.groupBy("owner").applyInArrow(_answer, "owner int, part long, repeated binary")
    return messages.join(answers, ["owner", "part"]).mapInArrow(_suspects, "print long").distinct()


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the group of equal texts that it belongs to.

    * ``doc_id``, ``text_sha256``: as given, and the digest of the text in UTF-8;
    * ``keep_id``: the largest ``doc_id`` among equal texts; ``group_size``: their number;
    * ``kept``: true for one row of each group, one with ``keep_id``.

    Null texts equal empty ones.  Rows without an id are kept only if no equal
    text has one; of rows with the same id and text one is kept.  An empty
    table gives an empty result.  Other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    hashed = F.xxhash64("text").alias("hash")
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), hashed, F.monotonically_increasing_id().alias("row"))
    digests.write.parquet(stored := fresh_folder(spark, "text-digests"))
    digests = spark.read.schema("doc_id long, digest binary, hash long, row long").parquet(stored)
    rows = digests.count()
    bits = min(62, rows.bit_length() + SPARE_BITS)
    short = F.shiftrightunsigned("hash", 64 - bits).alias("print")

    suspects = suspect_prints(digests.select(short), rows, bits)
    compared = texts.select("text", hashed).select("text", short).join(suspects, "print", "left_semi").groupBy("text").count()
    equal = compared.where("count > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"))
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = digests.join(equal, "digest", "left_semi").groupBy("digest")
    groups = groups.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max_by("row", rank).alias("keep_row"))
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept; ids must be unique and not null."""
    dropped: Any = exact_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
