"""Phrase mining with exact counts, by prefix-free parsing.

Text is cut into chunks wherever a word's content says so, so the same passage
gives the same chunks wherever it stands.  Neighbouring chunks overlap by one
word less than the longest phrase; a phrase belongs to the chunk that it begins
in before the overlap.  Each distinct chunk is then searched once and its
phrases count as often as the chunk occurs.

Words are runs of bytes other than blank and tab, in lower case (A-Z only).  No
phrase goes across a line end or one of ``. , ; : ! ?``.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.session import fresh_folder

#: One word in 16 opens a chunk; without one, a chunk ends after 64 words.
OPENING, MOST_WORDS = 16, 64
FILTER_BITS = 28
_COUNTS = "lang string, phrase string, size int, times long"

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[9] = 32
_CLEAN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_OUTSIDE = np.isin(np.arange(256), [10, 32])


def _chunks(texts: W.Texts, overlap: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All chunks of a block, words joined by blanks; the number of words that each owns, and its row."""
    data = _CLEAN[texts.data]
    found = W.spans(_OUTSIDE[data], texts.offsets)
    starts, ends, n = found.starts, found.ends, len(found.starts)
    if not n:
        return [], np.empty(0, np.int64), np.empty(0, np.int64)
    # joined by single blanks, each word begins where those before it end
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size + 1)])
    joined = np.full(at[-1], 32, np.uint8)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    joined[inside] = data[~_OUTSIDE[data]]
    # a piece of text ends at a mark or with its row
    marks = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(n, bool)
    opens[1:] = marks[starts[1:]] > marks[ends[:-1]]
    opens[found.rows[:-1][np.diff(found.rows) > 0]] = True
    piece_ends = np.append(np.flatnonzero(opens)[1:], n)
    piece = np.cumsum(opens) - 1
    cut = opens | (W.hash_spans(data, starts, ends) % np.uint64(OPENING) == 0)
    since = np.arange(n) - np.maximum.accumulate(np.where(cut, np.arange(n), 0))
    first = np.flatnonzero(cut | (since % MOST_WORDS == 0))
    own_end = np.append(first[1:], n)
    last = np.minimum(own_end + overlap, piece_ends[piece[first]])
    text = joined.tobytes()
    slices = [text[a:b] for a, b in zip(at[first].tolist(), (at[last] - 1).tolist())]
    return slices, own_end - first, np.searchsorted(found.rows, first, "right") - 1


def parse(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary of distinct chunks for each ``lang``: ``chunk``, the words it ``owns`` and its ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                chunks, owns, rows = _chunks(block, longest - 1)
                langs = W.part(batch["lang"], block).dictionary_encode()
                codes = langs.indices.to_numpy()[rows] if len(rows) else rows
                counted = Counter(zip(codes.tolist(), chunks, owns.tolist()))
                if counted:
                    lang, chunk, own = zip(*counted)
                    columns = [langs.dictionary.take(pa.array(lang)), pa.array(chunk, pa.binary()).cast(pa.string())]
                    yield pa.record_batch([*columns, pa.array(own, pa.int32()), pa.array(counted.values(), pa.int64())], ["lang", "chunk", "owns", "times"])

    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string"))
    parsed = texts.mapInArrow(run, "lang string, chunk string, owns int, times long")
    return parsed.groupBy("lang", "chunk", "owns").agg(F.sum("times").alias("times"))


def _slots(langs: pa.Array, of: np.ndarray, hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Where the phrases of ``size`` words that begin at the words ``first`` stand in the filter; ``of`` gives the row of each."""
    names = langs.dictionary_encode()
    own = np.array([zlib.crc32(x.encode()) for x in names.dictionary.to_pylist()], np.uint64)
    mixed = own[names.indices.to_numpy()][of]
    for k in range(size):
        mixed = W.mix(mixed + hashes[first + k])
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter(frequent: DataFrame, size: int) -> np.ndarray:
    """A bitmap of 32 MB, whatever the corpus, with the places of all ``frequent`` phrases of ``size`` words set."""
    page = 1 << 19

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["phrase"]):
                found = W.spans(block.data == 32, block.offsets)
                hashes = W.hash_spans(block.data, found.starts, found.ends)
                slots = _slots(W.part(batch["lang"], block), np.arange(len(block.offsets) - 1), hashes, found.rows[:-1], size)
                yield pa.record_batch({"page": pa.array(slots // page, pa.int32()), "place": pa.array(slots % page, pa.int32())})

    def bits(places: pa.Table) -> pa.Table:
        own = np.zeros(page, np.uint8)
        own[places["place"].to_numpy()] = 1
        return pa.table({"page": places["page"][:1], "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    pages = frequent.mapInArrow(places, "page int, place int").distinct().groupBy("page").applyInArrow(bits, "page int, bits binary")
    whole = np.zeros((1 << FILTER_BITS) // page * (page // 8), np.uint8).reshape(-1, page // 8)
    for row in pages.toLocalIterator():
        whole[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def _count(parsed: DataFrame, sizes: list[int], parts: Broadcast | None) -> DataFrame:
    """Phrases of the given ``sizes``; with a filter ``parts``, only those whose first and last words but one may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["chunk"]):
                lang, times, owns = (W.part(batch[c], block) for c in ("lang", "times", "owns"))
                found, text, owns = W.spans(block.data == 32, block.offsets), block.data.tobytes(), owns.to_numpy()
                chunk = np.repeat(np.arange(len(owns)), np.diff(found.rows))
                own = np.flatnonzero(np.arange(len(chunk)) - found.rows[chunk] < owns[chunk])
                hashes = W.hash_spans(block.data, found.starts, found.ends) if parts else None
                for size in sizes:
                    first = own[own + size <= found.rows[chunk[own] + 1]]
                    for k in range(2) if parts else ():
                        slots = _slots(lang, chunk[first], hashes, first + k, size - 1)
                        first = first[(parts.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)]
                    of = pa.array(chunk[first])
                    phrases = [text[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first + size - 1].tolist())]
                    yield from _summed(lang.take(of), pa.array(phrases, pa.binary()), times.take(of), size)
                if 1 in sizes:
                    yield from _summed(lang, pa.repeat(pa.scalar(b""), len(lang)), pa.array(times.to_numpy() * owns), 0)

    found = parsed.mapInArrow(run, _COUNTS)
    return found.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))


def _summed(lang: pa.Array, phrase: pa.Array, times: pa.Array, size: int) -> list[pa.RecordBatch]:
    summed = pa.table({"lang": lang, "phrase": phrase, "times": times}).group_by(["lang", "phrase"], use_threads=False).aggregate([("times", "sum")])
    columns = [summed["lang"], summed["phrase"].cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), len(summed)), summed["times_sum"]]
    return pa.table(columns, ["lang", "phrase", "size", "times"]).to_batches()


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and the ``times`` it occurs, for phrases of up to ``longest`` words.

    Only phrases that occur ``least`` times are returned.  The phrase without
    words occurs once for each word.  A phrase can't be frequent unless both
    its parts without the last and the first word are; from three words on,
    others are left out before they are counted.
    """
    spark = docs.sparkSession
    parse(docs, longest).write.parquet(parsed := fresh_folder(spark, "parsed-chunks"))
    chunks = spark.read.schema("lang string, chunk string, owns int, times long").parquet(parsed)
    folders: list[str] = []
    for size in range(2, longest + 1):
        parts = spark.sparkContext.broadcast(_filter(spark.read.schema(_COUNTS).parquet(folders[-1]).where(F.col("size") == size - 1), size - 1)) if folders else None
        found = _count(chunks, [size] if folders else [1, 2], parts).where(F.col("times") >= least)
        found.write.parquet(target := fresh_folder(spark, "phrases"))
        folders.append(target)
    return spark.read.schema(_COUNTS).parquet(*folders)


def best_phrases(counts: DataFrame, covered: int, top: int) -> DataFrame:
    """Score and rank the phrases of :func:`frequent_phrases`; see :func:`collocations`."""
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    inner = "explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' ')))))"
    longer = found.where("size > 2").select("lang", F.expr(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * covered)

    cuts = free.select("lang", "phrase", "a", F.expr("explode(sequence(1, size - 1))").alias("cut"), "words", "size").selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') AS first", "array_join(slice(words, cut + 1, size - cut), ' ') AS rest"
    )
    for part, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("times").alias(times)), ["lang", part])
    # 14 digits hold the words of any corpus, and the products stay within the 38 digits of exact decimals
    score = "1000000 * (CAST(a AS decimal(14,0)) * CAST(a AS decimal(14,0))) div (CAST(l AS decimal(14,0)) * CAST(r AS decimal(14,0)))"
    best = cuts.withColumn("score", F.expr(score)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words for each ``lang`` whose parts occur together unusually often.

    * ``a``: how often the phrase occurs, overlaps included; at least ``least``;
    * ``l``, ``r``: how often its first and its last part occur, cut where ``score`` is lowest (then earliest);
    * ``n``: all words of the language; ``score``: ``1000000 * a * a / (l * r)``, rounded down.

    A phrase is left out if ``covered`` percent of its occurrences lie in one
    longer phrase.  ``rank`` goes by score, then ``a``, then the phrase in byte
    order.  Null texts count as empty and null languages as ``und``; an empty
    table gives an empty result.  Repeated rows count each time.
    """
    return best_phrases(frequent_phrases(docs, longest, least), covered, top)
