"""What the marketplace will pay out on the coming settlement dates, learned from how earlier sales were paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.cleaning import OUT_MONEY, quoted
from paytrail.plans.overview import column_date
from paytrail.sources.schemas import settlement_date_columns


def _by_date(sums: DataFrame, dates: list[str], *keys: str) -> DataFrame:
    """One row for each settlement-date column instead of one column each."""
    cells = F.array(*[F.struct(column_date(F.lit(d)).alias("settlement_date"), F.col(quoted(d)).alias("paid")) for d in dates])
    return sums.select(*keys, F.inline(cells))


def payout_forecast(sales: DataFrame, fwd: DataFrame, as_of: dt.date) -> DataFrame:
    """``expected_sum`` and ``actual_sum`` of every settlement date after ``as_of``.

    Money comes some days after a sale was packed.  For each number of days,
    the share of the packed value that was paid then is learned from all
    settlement dates up to ``as_of``; what has been packed by then is expected
    to follow it.  Payments that match no packed sale are spread alike.  Only
    lines uploaded for ``as_of``'s month or earlier are learned from.  Sales yet
    to come are not guessed, so far dates come out low.
    """
    dates = settlement_date_columns(fwd.columns)
    if not dates:
        return fwd.sparkSession.createDataFrame([], "settlement_date date, expected_sum decimal(20,2), actual_sum decimal(20,2)")
    known = F.try_to_date(F.concat(F.lit("1 "), "report_month"), "d MMMM yyyy") <= F.lit(as_of)
    sums = [F.coalesce(F.sum(F.col(quoted(d)).cast("decimal(38,4)")), F.lit(0)).alias(d) for d in dates]

    sales = sales.where(known & (F.col("packed_day") <= F.lit(as_of)))
    packed = sales.groupBy("packed_day").agg(F.sum("seller_price").alias("value"))
    packets = sales.where("packet_id IS NOT NULL").groupBy("packet_id").agg(F.min("packed_day").alias("packed_day"))
    # payments are added up per packet first, so each packet is joined once
    paid = fwd.where(known).groupBy("packet_id").agg(*sums).join(packets, "packet_id", "left").groupBy("packed_day").agg(*sums)
    paid = _by_date(paid, dates, "packed_day")

    # from here on there is a row for each day and date at most
    days = packed.select("packed_day", "value", F.explode(F.array(*[column_date(F.lit(d)) for d in dates])).alias("settlement_date"))
    days = days.join(paid, ["packed_day", "settlement_date"], "left").withColumn("lag", F.datediff("settlement_date", "packed_day")).where("lag >= 0")
    past = F.col("settlement_date") <= F.lit(as_of)
    shares = days.where(past).groupBy("lag").agg(F.try_divide(F.sum(F.coalesce("paid", F.lit(0))).cast("double"), F.sum("value").cast("double")).alias("share"))
    traced = F.sum(F.when(F.col("packed_day").isNotNull(), F.col("paid")))
    scale = paid.where(past).agg(F.coalesce(F.try_divide(F.sum("paid").cast("double"), traced.cast("double")), F.lit(1.0)).alias("scale"))
    expected = days.where(~past).join(shares, "lag").groupBy("settlement_date").agg(F.sum(F.col("value").cast("double") * F.col("share")).alias("expected"))

    actual = _by_date(fwd.agg(*sums), dates).where(~past)
    # one row has the scale
    out = actual.join(expected, "settlement_date", "left").join(F.broadcast(scale))
    guess = F.coalesce(F.col("expected") * F.col("scale"), F.lit(0))
    return out.select("settlement_date", guess.cast(OUT_MONEY).alias("expected_sum"), F.col("paid").cast(OUT_MONEY).alias("actual_sum"))
