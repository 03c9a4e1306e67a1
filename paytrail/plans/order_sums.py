"""What one month's reports say about each order, in rows that add up over months.

A ledger over many months then reads a few rows for each order and month
instead of all payment lines.  Amounts keep the reports' four places, so adding
months gives the same cents as adding lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.plans.ledger import FORWARD_SUMS, REVERSE_SUMS, keyed_by_order, ledger_from_parts
from paytrail.sources.reports import ReportSet

_TEXTS = ("order_status", "payment_method", "article_type")
_SUMS = ("ctt", "logistics", "add_pre", "add_post", "actual", "pending")

#: ``line_no`` and ``value`` are those of an order's first sales line (its price) or of its last return line.
ORDER_SUMS = ", ".join(
    ["source string", "order_id string", "line_no long", "value decimal(18,4)", *[f"{c} string" for c in _TEXTS], *[f"{c} decimal(28,4)" for c in _SUMS]]
)


def order_sums(reports: ReportSet) -> DataFrame:
    """For each report and order one row: its sums of a payment report, its first sale or its last return."""
    types = dict(c.split(" ") for c in ORDER_SUMS.split(", "))

    def rows(source: str, lines: DataFrame, columns: list[str], **found: str) -> DataFrame:
        grouped = keyed_by_order(lines, (), columns).groupBy("order_id").agg(*[F.expr(e).alias(n) for n, e in found.items()])
        known = {c: c for c in grouped.columns} | {"source": f"'{source}'"}
        if "first" in found:
            known |= {c: f"first.{c}" for c in ("line_no", "value", *_TEXTS)}
        return grouped.selectExpr(*[f"CAST({known.get(n, 'NULL')} AS {t}) AS {n}" for n, t in types.items()])

    first = f"min_by(struct(line_no, seller_price AS value, {', '.join(_TEXTS)}), line_no)"
    parts = [rows("sales_sheet", reports.sales, ["line_no", "seller_price", *_TEXTS], first=first)]
    for source, lines, names in (("pg_forward", reports.fwd, FORWARD_SUMS), ("pg_reverse", reports.rev, REVERSE_SUMS)):
        parts.append(rows(source, lines, [names[c] for c in _SUMS], **{c: f"sum({names[c]})" for c in _SUMS}))
    for source, lines, value in (("rto_report", reports.rto, "rto_value"), ("rt_report", reports.rt, "rt_value")):
        parts.append(rows(source, lines, ["line_no", value], line_no="max(line_no)", value=f"max_by({value}, line_no)"))
    return reduce(DataFrame.unionByName, parts)


def _paid() -> dict[str, str]:
    """What the rows of an order add up to in the payment and return reports, by column."""
    found = {f"{p}_{c}": f"sum({c}) FILTER (WHERE source = '{s}')" for p, s in (("f", "pg_forward"), ("r", "pg_reverse")) for c in _SUMS}
    for name, source in (("rto", "rto_report"), ("rt", "rt_report")):
        found[f"{name}_value"] = f"max_by(value, line_no) FILTER (WHERE source = '{source}')"
        found[f"_in_{name}"] = f"count_if(source = '{source}') > 0"
    return found


def ledger_of_sold(sums: DataFrame) -> DataFrame:
    """The order ledger of every order with a sale in ``sums``, from one pass over them.

    An order's sale is its first sales line over all months of ``sums``.
    """
    fields = f"struct(value AS seller_price, {', '.join(_TEXTS)})"
    found = {"first": f"min_by({fields}, line_no) FILTER (WHERE source = 'sales_sheet')", "_sold": "count_if(source = 'sales_sheet') > 0"}
    orders = sums.groupBy("order_id").agg(*[F.expr(e).alias(n) for n, e in (found | _paid()).items()])
    return ledger_from_parts(orders.where("_sold").select("*", "first.*"))


def ledger_of_month(sums: DataFrame) -> DataFrame:
    """The order ledger of one month's sums, which have one row for each report and order.

    An order then has one sale, which is joined to what its other rows add up
    to; those are numbers, so Spark adds them up without sorting.
    """
    sold = sums.where("source = 'sales_sheet'").select("order_id", F.col("value").alias("seller_price"), *_TEXTS)
    return ledger_from_sums(sold, sums)


def ledger_from_sums(sold: DataFrame, sums: DataFrame) -> DataFrame:
    """The order ledger of the ``sold`` orders over all payments and returns in ``sums``."""
    paid = sums.where("source <> 'sales_sheet'").groupBy("order_id").agg(*[F.expr(e).alias(n) for n, e in _paid().items()])
    return ledger_from_parts(sold.join(paid, "order_id", "left"))
