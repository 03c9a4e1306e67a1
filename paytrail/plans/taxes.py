"""What the marketplace withheld in taxes and gave back, for the seller's tax return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.plans.sql_common import FWD, REV

_FIELDS = ("report_month", "shipping_state", "seller_product_amount", "tcs_amount", "tds_amount")


def _each_packet_once(lines: DataFrame, side: str) -> DataFrame:
    """The first line of each packet, and every line without a packet id."""
    fields = ", ".join(_FIELDS)
    first = lines.where("packet_id IS NOT NULL").groupBy("packet_id").agg(F.expr(f"min_by(struct({fields}), line_no)").alias("first"))
    counted = first.select("first.*").unionByName(lines.where("packet_id IS NULL").select(*_FIELDS))
    return counted.withColumn("side", F.lit(side))


def tax_credit_statement(fwd: DataFrame, rev: DataFrame) -> DataFrame:
    """Per upload month and shipping state: amounts sold and returned, and both taxes withheld, given back and left to claim.

    A payment that is reported again, even in a later month, counts once, so
    no tax is claimed twice.  States are exact text; null is a state of its own.
    """
    both = _each_packet_once(fwd, "sold").unionByName(_each_packet_once(rev, "returned"))

    def total(column: str, side: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE side = '{side}'), 0)"

    figures = {"sold_sum": total("seller_product_amount", "sold"), "returned_sum": total("seller_product_amount", "returned")}
    for tax in ("tcs", "tds"):
        withheld, returned = f"-{total(f'{tax}_amount', 'sold')}", total(f"{tax}_amount", "returned")
        figures |= {f"{tax}_withheld": withheld, f"{tax}_returned": returned, f"{tax}_credit": f"{withheld} - {returned}"}
    return both.groupBy("report_month", "shipping_state").agg(*[F.expr(f"CAST({e} AS DECIMAL(20,2))").alias(n) for n, e in figures.items()])


def _counted_sql(lines: str, sign: int) -> str:
    return f"""SELECT report_month, shipping_state, {sign} AS side, seller_product_amount AS amount, tcs_amount AS tcs, tds_amount AS tds
FROM ({lines}) QUALIFY packet_id IS NULL OR row_number() OVER (PARTITION BY packet_id ORDER BY line_no) = 1"""


TAX_CREDIT_STATEMENT_SQL = f"""WITH c AS ({_counted_sql(FWD, 1)} UNION ALL {_counted_sql(REV, -1)}),
s AS (
  SELECT report_month, shipping_state,
    sum(CASE WHEN side = 1 THEN amount ELSE 0 END) AS sold_sum, sum(CASE WHEN side = -1 THEN amount ELSE 0 END) AS returned_sum,
    sum(CASE WHEN side = 1 THEN -tcs ELSE 0 END) AS tcs_withheld, sum(CASE WHEN side = -1 THEN tcs ELSE 0 END) AS tcs_returned,
    sum(CASE WHEN side = 1 THEN -tds ELSE 0 END) AS tds_withheld, sum(CASE WHEN side = -1 THEN tds ELSE 0 END) AS tds_returned
  FROM c GROUP BY ALL
)
SELECT report_month, shipping_state, sold_sum::DECIMAL(20,2) AS sold_sum, returned_sum::DECIMAL(20,2) AS returned_sum,
  tcs_withheld::DECIMAL(20,2) AS tcs_withheld, tcs_returned::DECIMAL(20,2) AS tcs_returned, (tcs_withheld - tcs_returned)::DECIMAL(20,2) AS tcs_credit,
  tds_withheld::DECIMAL(20,2) AS tds_withheld, tds_returned::DECIMAL(20,2) AS tds_returned, (tds_withheld - tds_returned)::DECIMAL(20,2) AS tds_credit
FROM s"""
