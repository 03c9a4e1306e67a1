"""Deal documents into shards of near-equal bytes, with equal texts in one shard.

Groups of equal texts are put in order, largest first, and the shards are
consecutive runs of groups.  The smallest shard capacity that works is found by
search: a capacity works if filling one shard after another up to it uses no
more than the wanted number of shards.  Only totals of single groups reach the
driver; filling, numbering and joining are Spark queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.words import texts_of
from paytrail.operators.ranking import global_rank, running_totals
from paytrail.session import fresh_folder

#: Capacities that one pass tries at once.
PROBES = 32


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes and one more; a null text counts as
    empty.  Shards are numbered from 0, the slots in each shard from 0 without
    gaps, by ``doc_id``; repeated rows each have a slot.  A group larger than
    an even share has a shard of its own.  With fewer groups than shards some
    shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = texts_of(docs).select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("same"))
    rows.write.parquet(folder := fresh_folder(spark, "shard-rows"))
    rows = spark.read.schema(rows.schema).parquet(folder)
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    # written in order, so that the statistics of the files lead each probe to a few of them
    running_totals(groups, [F.desc("bytes"), F.asc("same")], {"before": "bytes"}).write.parquet(folder := fresh_folder(spark, "shard-groups"))
    groups = spark.read.schema("same string, bytes long, before long").parquet(folder)
    cuts = _cuts(groups, shards)
    shard = sum((F.when(F.col("before") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    placed = rows.join(groups.select("same", shard.alias("shard")), "same").drop("same")
    ranked = global_rank(placed, [F.asc("shard"), F.asc_nulls_first("doc_id"), F.asc("text_crc32"), F.asc("size")], "slot")
    sizes = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    before = [sum(sizes.get(k, 0) for k in range(n)) for n in range(shards)]
    first = F.element_at(F.array(*[F.lit(b).cast("long") for b in before]), F.col("shard") + 1)
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1 - first).alias("slot"))


def _cuts(groups: DataFrame, shards: int) -> list[int]:
    """Where shards 1, 2, ... begin, in bytes of the ordered groups."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    largest = [r["bytes"] for r in groups.orderBy("before").select("bytes").limit(shards).collect()]
    cuts, start = [], 0
    while largest and len(cuts) < shards - 1 and largest[0] * (shards - len(cuts)) > total - start:
        start += largest.pop(0)
        cuts.append(start)
    left = shards - len(cuts)
    if not largest or left == 1:
        return cuts
    low = max(largest[0], -(-(total - start) // left))
    high = low + largest[0]
    found = _fill(groups, start, [high], left, largest[0])[0]
    while low < high:
        step = max(1, (high - low) // PROBES)
        tried = list(range(low, high, step))[: PROBES + 1]
        ends = _fill(groups, start, tried, left, largest[0])
        works = [k for k, x in enumerate(ends) if x[-1] >= total]
        if works:
            found, high = ends[works[0]], tried[works[0]]
        low = tried[(works[0] if works else len(tried)) - 1] + 1 if not works or works[0] else high
    return cuts + found[:-1]


def _fill(groups: DataFrame, start: int, capacities: list[int], shards: int, largest: int) -> list[list[int]]:
    """Where each of ``shards`` shards ends if it takes groups up to a capacity; one list for each capacity."""
    end = F.col("before") + F.col("bytes")
    ends: list[list[int]] = [[] for _ in capacities]
    at = [start] * len(capacities)
    for _ in range(shards):
        limits = [a + c for a, c in zip(at, capacities)]
        # the last group that fits begins less than two groups before the limit
        near = groups.where(F.col("before").between(min(limits) - 2 * largest, max(limits)))
        row = near.agg(*[F.max(F.when(end <= x, end)).alias(f"c{k}") for k, x in enumerate(limits)]).first()
        at = [max(a, found or 0) for a, found in zip(at, row)]
        for own, a in zip(ends, at):
            own.append(a)
    return ends
