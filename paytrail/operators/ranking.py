"""Global ranking and running totals without funnelling rows through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sends every row to a
single task.  Here the rows are range-partitioned on the sort key, numbered
inside each range, and each range adds the totals of all earlier ranges -- a
table with one row per partition, so its size is bounded by the partition
count, not by the data.

The ranges are written to the session's checkpoint folder before they are
counted.  Spark chooses range bounds from a sample, so planning the same
ranges twice could split the rows differently and give gaps or repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.session import fresh_folder

_IN_PARTITION = (1 << 33) - 1


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, str], partitions: int | None = None) -> DataFrame:
    """Add for each ``name: column`` in ``sums`` the total of ``column`` over all earlier rows.

    ``order`` holds sort expressions such as ``F.desc("x")`` and must be a total
    order, with ties broken by a unique column.  ``column`` is a whole number
    that is never null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the id counts rows within a partition from 0 and carries the partition's number in its upper bits
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    folder = fresh_folder(spark, "ranked")
    placed.write.parquet(folder)
    stored = spark.read.schema(placed.schema).parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    totals = stored.groupBy("_part").agg(*[F.sum(c).alias(f"_own_{k}") for k, c in sums.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_own_{k}").over(earlier), F.lit(0)).alias(f"_before_{k}") for k in sums])
    above = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inner = {k: F.col("_place").bitwiseAND(_IN_PARTITION) if c == "_one" else F.coalesce(F.sum(c).over(above), F.lit(0)) for k, c in sums.items()}
    out = stored.withColumns(inner).join(F.broadcast(offsets), "_part")
    out = out.withColumns({k: (F.col(k) + F.col(f"_before_{k}")).cast("long") for k in sums})
    return out.drop("_part", "_place", *[f"_before_{k}" for k in sums])


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, which must be a total order."""
    counted = running_totals(df.withColumn("_one", F.lit(1)), order, {name: "_one"}, partitions)
    return counted.withColumn(name, F.col(name) + 1).drop("_one")


def head_rows(df: DataFrame, n: int, order: str = "line_no") -> DataFrame:
    """The first ``n`` rows in file order, for previews.

    Spark plans this as a top-k (each task keeps its own ``n`` best), so the
    driver receives at most ``n`` rows per task.
    """
    return df.orderBy(order).limit(n)
