"""Money to claim from the marketplace, and the proof that the order ledger accounts for every report line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.cleaning import OUT_MONEY, out_money
from paytrail.plans.bank import UNCREDITED_ORDERS_SQL
from paytrail.plans.ledger import ledger_sql_ctes
from paytrail.plans.sql_common import REV

# A gap up to this amount is not worth a claim.
CLAIM_TOLERANCE = 2


def _packets_by_order(*reports: DataFrame) -> DataFrame:
    """Each order's packet ids over all ``reports``, in order and joined by commas."""
    pairs = None
    for lines in reports:
        own = lines.where("order_release_id IS NOT NULL AND packet_id IS NOT NULL").selectExpr("order_release_id AS order_id", "packet_id")
        pairs = own if pairs is None else pairs.unionByName(own)
    return pairs.groupBy("order_id").agg(F.array_join(F.array_sort(F.collect_set("packet_id")), ",").alias("packet_ids"))


def claims(
    ledger: DataFrame, uncredited: DataFrame, sales: DataFrame, fwd: DataFrame, rev: DataFrame, rto: DataFrame, rt: DataFrame, tolerance: float = CLAIM_TOLERANCE
) -> DataFrame:
    """One row per order and reason to claim more than ``tolerance``, with the packets to name in the claim.

    ``Unpaid`` and ``Short paid`` come from the order ledger, less what is
    still pending; orders that the courier brought back are left out.  ``Not
    credited`` are payments whose transfer never reached the bank.  ``No return
    found`` are deductions for orders that neither return report knows;
    exchanges don't count.  An order can have several reasons.
    """
    unpaid = F.when(F.col("payment_status") == "Not Received", "Unpaid").otherwise("Short paid")
    owed = ledger.where(~F.col("order_type").contains(" + RTO")).select("order_id", unpaid.alias("reason"), (F.col("fwd_difference") - F.col("fwd_pending")).alias("amount"))
    missing = uncredited.select("order_id", F.lit("Not credited").alias("reason"), F.col("missing_sum").alias("amount"))
    taken = rev.where("order_release_id IS NOT NULL AND NOT return_type <=> 'exchange'").groupBy("order_release_id").agg((-F.sum("total_actual_settlement")).alias("amount"))
    for returned in (rto, rt):
        taken = taken.join(returned.where("order_release_id IS NOT NULL").select("order_release_id"), "order_release_id", "left_anti")
    deducted = taken.select(F.col("order_release_id").alias("order_id"), F.lit("No return found").alias("reason"), "amount")

    found = owed.unionByName(missing).unionByName(deducted).where(F.col("amount") > tolerance)
    named = found.join(_packets_by_order(sales, fwd, rev), "order_id", "left")
    return named.select("order_id", "reason", out_money(F.col("amount")).alias("amount"), F.coalesce("packet_ids", F.lit("")).alias("packet_ids"))


#: The amount that stands for a line of each report.
LINE_AMOUNTS = {
    "sales_sheet": "seller_price",
    "pg_forward": "total_actual_settlement",
    "pg_reverse": "total_actual_settlement",
    "rto_report": "rto_value",
    "rt_report": "rt_value",
}
#: The line of an order that the ledger takes its amount from; it adds up all lines of the other reports.
_COUNTED_LINE = {"sales_sheet": "min_by", "rto_report": "max_by", "rt_report": "max_by"}


def ledger_tie_out(reports: dict[str, DataFrame]) -> DataFrame:
    """Where the lines of each report went: ``lines`` and ``amount_sum`` per report and placement.

    ``In ledger`` lines make up the order ledger's amounts.  The others have no
    order id, belong to an order that was never sold, or are a sale or return
    listed again.  ``reports`` has the five canonical reports by name.  All
    lines are stacked and added up per order in one shuffle, so an order with
    very many lines arrives as one row from each task.
    """
    stacked = None
    for name, amount in LINE_AMOUNTS.items():
        own = reports[name].select(F.lit(name).alias("report"), F.col("order_release_id").alias("order_id"), "line_no", F.col(amount).alias("amount"))
        stacked = own if stacked is None else stacked.unionByName(own)

    sums, rows = [], []
    for name in LINE_AMOUNTS:
        own = f"FILTER (WHERE report = '{name}')"
        sums += [f"count(*) {own} AS {name}_lines", f"coalesce(sum(amount) {own}, 0) AS {name}_sum"]
        lines, total = f"{name}_lines", f"{name}_sum"
        sold = "CASE WHEN order_id IS NULL THEN 'No order id' WHEN sales_sheet_lines = 0 THEN 'Order not sold' ELSE 'In ledger' END"
        if name in _COUNTED_LINE:
            sums.append(f"{_COUNTED_LINE[name]}(amount, line_no) {own} AS {name}_counted")
            others = f"order_id IS NOT NULL AND sales_sheet_lines > 0 AND {lines} > 1"
            rows.append((name, "'Other line of the order'", f"if({others}, {lines} - 1, 0)", f"{total} - {name}_counted"))
            lines, total = f"if({others}, 1, {lines})", f"if({others}, {name}_counted, {total})"
        rows.append((name, sold, lines, total))
    structs = [f"struct('{n}' AS report, {p} AS placement, {k} AS lines, CAST({s} AS DECIMAL(38,4)) AS amount)" for n, p, k, s in rows]
    by_order = stacked.groupBy("order_id").agg(*map(F.expr, sums))
    placed = by_order.selectExpr(f"inline(array({', '.join(structs)}))").where("lines > 0")
    return placed.groupBy("report", "placement").agg(F.sum("lines").alias("lines"), F.sum("amount").cast(OUT_MONEY).alias("amount_sum"))


#: What the 'In ledger' lines of a report must add up to.
LEDGER_TOTALS = {"sales_sheet": "seller_price", "pg_forward": "fwd_received", "rto_report": "rto_value", "rt_report": "rt_value"}


class TieOutError(RuntimeError):
    """The order ledger's totals differ from the lines that they are made of."""


def check_tie_out(tie_out: DataFrame, ledger: DataFrame) -> DataFrame:
    """``tie_out`` again, if its 'In ledger' sums are the totals of ``ledger``; else raises ``TieOutError``.

    Each order may be rounded by half a cent.  The tie-out has 20 rows at most.
    """
    rows = tie_out.collect()
    totals = ledger.agg(F.count("*").alias("orders"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LEDGER_TOTALS.values()]).first()
    counted = {r["report"]: r["amount_sum"] for r in rows if r["placement"] == "In ledger"}
    for report, column in LEDGER_TOTALS.items():
        gap = abs(counted.get(report, 0) - totals[column])
        if 200 * gap > totals["orders"] + 1:
            raise TieOutError(f"the ledger's {column} is {totals[column]}, but its lines in {report} add up to {counted.get(report, 0)}")
    return tie_out.sparkSession.createDataFrame(rows, tie_out.schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables.
# ---------------------------------------------------------------------------

CLAIMS_SQL = f"""WITH {ledger_sql_ctes()}, uncredited AS ({UNCREDITED_ORDERS_SQL}),
reverse_lines AS ({REV}),
found AS (
  SELECT order_id, CASE WHEN payment_status = 'Not Received' THEN 'Unpaid' ELSE 'Short paid' END AS reason, fwd_difference - fwd_pending AS amount
  FROM ledger WHERE order_id NOT IN (SELECT order_release_id FROM o WHERE order_release_id IS NOT NULL)
  UNION ALL SELECT order_id, 'Not credited', missing_sum FROM uncredited
  UNION ALL SELECT order_release_id, 'No return found', -sum(CASE WHEN return_type = 'exchange' THEN 0 ELSE total_actual_settlement END)
  FROM reverse_lines WHERE order_release_id IS NOT NULL AND order_release_id NOT IN (
    SELECT order_release_id FROM o WHERE order_release_id IS NOT NULL UNION SELECT order_release_id FROM t WHERE order_release_id IS NOT NULL)
  GROUP BY 1
),
packets AS (
  SELECT order_release_id AS order_id, string_agg(DISTINCT packet_id, ',' ORDER BY packet_id) AS packet_ids
  FROM (SELECT order_release_id, packet_id FROM s UNION ALL SELECT order_release_id, packet_id FROM f UNION ALL SELECT order_release_id, packet_id FROM r)
  WHERE packet_id IS NOT NULL GROUP BY 1
)
SELECT order_id, reason, CAST(amount AS DECIMAL(20,2)) AS amount, coalesce(packet_ids, '') AS packet_ids
FROM found LEFT JOIN packets USING (order_id) WHERE amount > 2"""

LEDGER_TIE_OUT_SQL = f"""WITH {ledger_sql_ctes()},
lines AS (
  SELECT 'sales_sheet' AS report, order_release_id AS id, seller_price AS amount, row_number() OVER (PARTITION BY order_release_id ORDER BY line_no) AS place FROM s
  UNION ALL SELECT 'pg_forward', order_release_id, total_actual_settlement, 1 FROM f
  UNION ALL SELECT 'pg_reverse', order_release_id, total_actual_settlement, 1 FROM r
  UNION ALL SELECT 'rto_report', order_release_id, rto_value, row_number() OVER (PARTITION BY order_release_id ORDER BY line_no DESC) FROM o
  UNION ALL SELECT 'rt_report', order_release_id, rt_value, row_number() OVER (PARTITION BY order_release_id ORDER BY line_no DESC) FROM t
)
SELECT report, CASE WHEN id IS NULL THEN 'No order id' WHEN id NOT IN (SELECT order_id FROM base) THEN 'Order not sold'
  WHEN place > 1 THEN 'Other line of the order' ELSE 'In ledger' END AS placement, count(*) AS lines, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM lines GROUP BY ALL"""
