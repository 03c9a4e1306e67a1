"""The order ledger: for each sold order, was the seller paid what was owed?

The ledger is built from five per-order aggregates -- the order's first sales
line, its forward payment sums, its reverse payment sums and its last courier
and customer return lines -- joined on the order id.  Each aggregate has one
row per key, so the joins never multiply rows, and every aggregate combines
map-side before its shuffle, so an order (or a month) holding a large share
of all lines is reduced per task before it reaches one reducer.

``scope`` columns widen the key: with ``("report_month",)`` on every side the
ledger is worked month by month (the stored monthly snapshot); with the
scope on the sales side only, each sales month is reconciled against all
payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.cleaning import OUT_MONEY, out_money
from paytrail.functions.numeric import percent_of_at_least_one
from paytrail.functions.text import in_list, matches_any
from paytrail.plans.sql_common import FWD, REV, RT, RTO, SALES

# Gap in rupees up to which a forward payment counts as received.
DEFAULT_TOLERANCE = 2

LEDGER_COLUMNS = (
    "order_id",
    "order_type",
    "seller_price",
    "order_status",
    "payment_method",
    "article_type",
    "rto_value",
    "rt_value",
    "fwd_calculated",
    "fwd_received",
    "fwd_difference",
    "fwd_pending",
    "rev_deducted",
    "rev_pending",
    "net_amount",
    "payment_status",
)

_BASE_FIELDS = ("seller_price", "order_status", "payment_method", "article_type", "SKU", "invoiceamount")


def keyed_by_order(lines: DataFrame, scope: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Lines with a non-null order id, projected to the scope, the id as ``order_id`` and ``columns``."""
    return lines.where("order_release_id IS NOT NULL").selectExpr(
        *scope, "order_release_id AS order_id", *dict.fromkeys(columns)
    )


def order_base(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One master row per sold order, from the order's first sales line.

    The first line is the one with the smallest ``line_no``; its values are
    taken whole, nulls included, so a null there is not filled from a later
    line.  Lines without an order id are left out.
    """
    keys = [*scope, "order_id"]
    first = F.expr(f"min_by(struct(line_no, {', '.join(_BASE_FIELDS)}), line_no)").alias("first")
    return (
        keyed_by_order(sales, scope, ["line_no", *_BASE_FIELDS])
        .groupBy(*keys)
        .agg(first)
        .selectExpr(
            *keys,
            "first.line_no AS first_line_no",
            "CAST(first.seller_price AS DECIMAL(20,2)) AS seller_price",
            "first.order_status AS order_status",
            "first.payment_method AS payment_method",
            "first.article_type AS article_type",
            "first.SKU AS SKU",
            "CAST(first.invoiceamount AS DECIMAL(20,2)) AS invoiceamount",
        )
    )


def last_return_values(returns: DataFrame, value: str, scope: Sequence[str] = ()) -> DataFrame:
    """Per order id of a return report: the value on its last line (largest ``line_no``)."""
    keys = [*scope, "order_id"]
    return (
        keyed_by_order(returns, scope, ["line_no", value])
        .groupBy(*keys)
        .agg(F.expr(f"max_by({value}, line_no)").alias(value))
    )


def _tags(base_keys: DataFrame, rto: DataFrame, rt: DataFrame, payment_scope: Sequence[str]) -> DataFrame:
    join_keys = [*payment_scope, "order_id"]
    rto_last = last_return_values(rto, "rto_value", payment_scope).selectExpr("*", "true AS _in_rto")
    rt_last = last_return_values(rt, "rt_value", payment_scope).selectExpr("*", "true AS _in_rt")
    return base_keys.join(rto_last, join_keys, "left").join(rt_last, join_keys, "left")


def _order_type() -> F.Column:
    return F.concat(
        F.lit("Sale"),
        F.when(F.coalesce(F.col("_in_rto"), F.lit(False)), F.lit(" + RTO")).otherwise(F.lit("")),
        F.when(F.coalesce(F.col("_in_rt"), F.lit(False)), F.lit(" + RT")).otherwise(F.lit("")),
    )


def order_type_tags(
    sales: DataFrame, rto: DataFrame, rt: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Tag each sold order with courier-return and customer-return membership.

    ``order_type`` is ``Sale`` followed by `` + RTO`` and `` + RT`` as the id
    occurs in each return report; ``rto_value`` and ``rt_value`` come from the
    id's last line there, else 0.  Return ids with no sales line give no row.
    """
    keys = [*scope, "order_id"]
    base_keys = order_base(sales, scope).select(*keys)
    return _tags(base_keys, rto, rt, scope).select(
        *keys,
        _order_type().alias("order_type"),
        out_money(F.coalesce(F.col("rto_value"), F.lit(0))).alias("rto_value"),
        out_money(F.coalesce(F.col("rt_value"), F.lit(0))).alias("rt_value"),
    )


FORWARD_SUMS = {
    "ctt": "total_commission_plus_tcs_tds_deduction",
    "logistics": "total_logistics_deduction",
    "add_pre": "forwardAdditionalCharges_prepaid",
    "add_post": "forwardAdditionalCharges_postpaid",
    "actual": "total_actual_settlement",
    "expected": "total_expected_settlement",
    "pending": "amount_pending_settlement",
}

REVERSE_SUMS = {
    "ctt": "total_commission_plus_tcs_tds_deduction",
    "logistics": "total_logistics_deduction",
    "add_pre": "reverseAdditionalCharges_prepaid",
    "add_post": "reverseAdditionalCharges_postpaid",
    "actual": "total_actual_settlement",
    "pending": "amount_pending_settlement",
}


def _sums_by_order(lines: DataFrame, sums: dict[str, str], scope: Sequence[str]) -> DataFrame:
    keys = [*scope, "order_id"]
    return (
        keyed_by_order(lines, scope, list(sums.values()))
        .groupBy(*keys)
        .agg(*[F.expr(f"CAST(sum({src}) AS DECIMAL(20,2))").alias(name) for name, src in sums.items()])
    )


def forward_by_order(fwd: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Forward charges and settlements summed per order, repeated lines included."""
    return _sums_by_order(fwd, FORWARD_SUMS, scope)


def reverse_by_order(rev: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Reverse charges and settlements summed per order, repeated lines included."""
    return _sums_by_order(rev, REVERSE_SUMS, scope)


def build_ledger(
    sales: DataFrame,
    fwd: DataFrame,
    rev: DataFrame,
    rto: DataFrame,
    rt: DataFrame,
    sales_scope: Sequence[str] = (),
    payment_scope: Sequence[str] = (),
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Ledger rows keyed by ``sales_scope + order_id``; see ``order_settlement``.

    ``payment_scope`` must be a subset of ``sales_scope``: payments and
    returns are matched to a sales key on ``payment_scope + order_id``.
    """
    if not set(payment_scope) <= set(sales_scope):
        raise ValueError("payment scope must be part of the sales scope")
    join_keys = [*payment_scope, "order_id"]
    base = order_base(sales, sales_scope)
    f = forward_by_order(fwd, payment_scope).selectExpr(*join_keys, *[f"{c} AS f_{c}" for c in FORWARD_PARTS])
    r = reverse_by_order(rev, payment_scope).selectExpr(*join_keys, *[f"{c} AS r_{c}" for c in REVERSE_PARTS])
    joined = _tags(base, rto, rt, payment_scope).join(f, join_keys, "left").join(r, join_keys, "left")
    return ledger_from_parts(joined, sales_scope, tolerance)


# Per-order sums the ledger formulas read, forward and reverse.
FORWARD_PARTS = ("ctt", "logistics", "add_pre", "add_post", "actual", "pending")
REVERSE_PARTS = ("ctt", "logistics", "add_pre", "add_post", "pending")


def ledger_from_parts(parts: DataFrame, scope: Sequence[str] = (), tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Apply the ledger formulas to one row of per-order parts.

    Status, the first rule that holds: nothing received and nothing pending
    is Not Received; money pending on either side is Pending; a gap within
    the tolerance is Received; a shortfall above it is Pending; an
    overpayment is Received.

    ``parts`` has ``order_id``, the first sales line's ``seller_price``,
    ``order_status``, ``payment_method`` and ``article_type``, return
    membership flags ``_in_rto`` / ``_in_rt`` with the last ``rto_value`` /
    ``rt_value``, and the forward (``f_*``) and reverse (``r_*``) sums; a
    missing sum counts as 0.  Batch and streaming ledgers share this step.
    """

    def z(name: str) -> str:
        return f"coalesce(CAST({name} AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2)))"

    def money2(expr: str) -> str:
        return f"CAST({expr} AS DECIMAL(20,2))"

    staged = parts.selectExpr(
        *scope,
        "order_id",
        "concat('Sale', CASE WHEN coalesce(_in_rto, false) THEN ' + RTO' ELSE '' END,"
        " CASE WHEN coalesce(_in_rt, false) THEN ' + RT' ELSE '' END) AS order_type",
        f"{money2('seller_price')} AS seller_price",
        "order_status",
        "payment_method",
        "article_type",
        f"{money2('coalesce(rto_value, 0)')} AS rto_value",
        f"{money2('coalesce(rt_value, 0)')} AS rt_value",
        money2(
            f"{money2('seller_price')} - abs({z('f_ctt')}) - abs({z('f_logistics')})"
            f" - abs({z('f_add_pre')}) - abs({z('f_add_post')})"
        )
        + " AS fwd_calculated",
        f"{z('f_actual')} AS fwd_received",
        f"{z('f_pending')} AS fwd_pending",
        money2(f"abs({z('r_ctt')}) - abs({z('r_logistics')}) + abs({z('r_add_pre')}) + abs({z('r_add_post')})")
        + " AS rev_deducted",
        f"{z('r_pending')} AS rev_pending",
    )
    tol = repr(float(tolerance))
    return staged.selectExpr(
        *scope,
        *LEDGER_COLUMNS[:10],
        f"{money2('fwd_calculated - fwd_received')} AS fwd_difference",
        "fwd_pending",
        "rev_deducted",
        "rev_pending",
        f"{money2('fwd_received - rev_deducted')} AS net_amount",
        "CASE WHEN fwd_received = 0 AND fwd_pending = 0 THEN 'Not Received'"
        " WHEN fwd_pending > 0 OR rev_pending > 0 THEN 'Pending'"
        f" WHEN abs(fwd_calculated - fwd_received) <= {tol} THEN 'Received'"
        f" WHEN fwd_calculated - fwd_received > {tol} THEN 'Pending'"
        " ELSE 'Received' END AS payment_status",
    )


def order_settlement(
    sales: DataFrame,
    fwd: DataFrame,
    rev: DataFrame,
    rto: DataFrame,
    rt: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """The order ledger: one row per sold order.

    ``fwd_calculated`` is the seller price less the absolute forward charges
    (commission with taxes, logistics, two additional charges);
    ``fwd_received`` and ``fwd_pending`` are the forward settlement and pending
    sums; ``rev_deducted`` is what returns took back; ``net_amount`` is what
    the seller kept.  Orders with payments but no sales line never appear.
    """
    return build_ledger(sales, fwd, rev, rto, rt, tolerance=tolerance)


def settlement_kpis(ledger: DataFrame) -> DataFrame:
    """One headline row over ledger rows: counts by type and status, share received, money at risk."""
    t, s = F.col("order_type"), F.col("payment_status")
    money0 = F.lit(0).cast(OUT_MONEY)
    return ledger.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(t == "Sale").alias("sale_only_orders"),
        F.count_if(t.contains(" + RTO")).alias("rto_orders"),
        F.count_if(t.endswith(" + RT")).alias("rt_orders"),
        F.count_if(t.contains("RT")).alias("any_return_orders"),
        F.count_if(s == "Received").alias("received"),
        F.count_if(s == "Pending").alias("pending"),
        F.count_if(s == "Not Received").alias("not_received"),
        out_money(F.coalesce(F.sum(F.when(s == "Not Received", F.col("seller_price"))), money0)).alias("price_at_risk"),
        out_money(F.coalesce(F.sum(F.when(s == "Pending", F.col("fwd_pending"))), money0)).alias("fwd_pending_total"),
        out_money(F.coalesce(F.sum("net_amount"), money0)).alias("net_total"),
    ).select(
        "orders",
        "sale_only_orders",
        "rto_orders",
        "rt_orders",
        "any_return_orders",
        "received",
        "pending",
        "not_received",
        percent_of_at_least_one(F.col("received"), F.col("orders")).alias("received_pct"),
        "price_at_risk",
        "fwd_pending_total",
        "net_total",
    )


def settlement_search(
    ledger: DataFrame,
    types: Sequence[str] | None,
    statuses: Sequence[str] | None,
    pattern: str | None = None,
    min_diff: float = 0,
) -> DataFrame:
    """Ledger rows by order type, status, order-id pattern and minimum absolute difference.

    All four tests must hold.  An empty list keeps nothing, an empty pattern
    keeps all, and ``min_diff`` 0 turns its test off.
    """
    keep = in_list(F.col("order_type"), types) & in_list(F.col("payment_status"), statuses)
    keep = keep & matches_any([F.col("order_id")], pattern)
    if min_diff > 0:
        keep = keep & (F.abs(F.col("fwd_difference")) > F.lit(min_diff))
    return ledger.where(keep)


def not_received_orders(ledger: DataFrame) -> DataFrame:
    """Sold orders with nothing received and nothing pending on the forward side."""
    return ledger.where(F.col("payment_status") == "Not Received").select(
        "order_id", "order_type", "order_status", "payment_method", "seller_price", "rto_value", "rt_value"
    )


def pending_orders(ledger: DataFrame) -> DataFrame:
    """Sold orders whose payment is pending or short, with both sides' amounts."""
    return ledger.where(F.col("payment_status") == "Pending").select(
        "order_id",
        "order_type",
        "order_status",
        "seller_price",
        "fwd_calculated",
        "fwd_received",
        "fwd_difference",
        "fwd_pending",
        "rev_deducted",
        "rev_pending",
        "net_amount",
    )


def exception_totals(ledger: DataFrame) -> DataFrame:
    """Alert figures: unpaid orders and price at risk, pending orders and pending money."""
    s = F.col("payment_status")
    money0 = F.lit(0).cast(OUT_MONEY)

    def total(cond, name):
        return out_money(F.coalesce(F.sum(F.when(cond, F.col(name))), money0))

    return ledger.agg(
        F.count_if(s == "Not Received").alias("not_received_orders"),
        total(s == "Not Received", "seller_price").alias("price_at_risk"),
        F.count_if(s == "Pending").alias("pending_orders"),
        total(s == "Pending", "fwd_pending").alias("fwd_pending_total"),
        total(s == "Pending", "rev_pending").alias("rev_pending_total"),
    )


def settlement_summary(ledger: DataFrame) -> DataFrame:
    """Ledger totals per (order type, payment status) pair."""
    sums = {
        "price_sum": "seller_price",
        "received_sum": "fwd_received",
        "fwd_pending_sum": "fwd_pending",
        "deducted_sum": "rev_deducted",
        "net_sum": "net_amount",
        "rto_value_sum": "rto_value",
        "rt_value_sum": "rt_value",
    }
    return ledger.groupBy("order_type", "payment_status").agg(
        F.count(F.lit(1)).alias("orders"), *[out_money(F.sum(src)).alias(name) for name, src in sums.items()]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables, used to test the above.
# ---------------------------------------------------------------------------

def ledger_sql_ctes(sales_scoped: bool = False, payments_scoped: bool = False, sales_filter: str = "TRUE") -> str:
    """CTEs ``base``, ``fs``, ``rs``, ``tags`` and ``ledger`` of the reference ledger query.

    With ``sales_scoped`` every CTE carries a ``scope`` column (the sales
    line's upload month); with ``payments_scoped`` too, payments and returns
    are matched within the same month.  ``sales_filter`` restricts the sales
    lines.
    """
    s_scope = "report_month" if sales_scoped else "''"
    p_scope = "report_month" if payments_scoped else "''"
    on = "USING (scope, order_id)" if payments_scoped else "USING (order_id)"

    def side(name: str) -> str:
        return name if payments_scoped else f"(SELECT * EXCLUDE (scope) FROM {name})"

    return f"""
s AS ({SALES}),
f AS ({FWD}),
r AS ({REV}),
o AS ({RTO}),
t AS ({RT}),
base AS (
  SELECT {s_scope} AS scope, order_release_id AS order_id, line_no AS first_line_no,
         CAST(seller_price AS DECIMAL(20,2)) AS seller_price, order_status, payment_method,
         article_type, SKU, CAST(invoiceamount AS DECIMAL(20,2)) AS invoiceamount
  FROM s WHERE order_release_id IS NOT NULL AND ({sales_filter})
  QUALIFY row_number() OVER (PARTITION BY {s_scope}, order_release_id ORDER BY line_no) = 1
),
fs AS (
  SELECT {p_scope} AS scope, order_release_id AS order_id,
    CAST(sum(total_commission_plus_tcs_tds_deduction) AS DECIMAL(20,2)) AS ctt,
    CAST(sum(total_logistics_deduction) AS DECIMAL(20,2)) AS logistics,
    CAST(sum(forwardAdditionalCharges_prepaid) AS DECIMAL(20,2)) AS add_pre,
    CAST(sum(forwardAdditionalCharges_postpaid) AS DECIMAL(20,2)) AS add_post,
    CAST(sum(total_actual_settlement) AS DECIMAL(20,2)) AS actual,
    CAST(sum(total_expected_settlement) AS DECIMAL(20,2)) AS expected,
    CAST(sum(amount_pending_settlement) AS DECIMAL(20,2)) AS pending
  FROM f WHERE order_release_id IS NOT NULL GROUP BY 1, 2
),
rs AS (
  SELECT {p_scope} AS scope, order_release_id AS order_id,
    CAST(sum(total_commission_plus_tcs_tds_deduction) AS DECIMAL(20,2)) AS ctt,
    CAST(sum(total_logistics_deduction) AS DECIMAL(20,2)) AS logistics,
    CAST(sum(reverseAdditionalCharges_prepaid) AS DECIMAL(20,2)) AS add_pre,
    CAST(sum(reverseAdditionalCharges_postpaid) AS DECIMAL(20,2)) AS add_post,
    CAST(sum(total_actual_settlement) AS DECIMAL(20,2)) AS actual,
    CAST(sum(amount_pending_settlement) AS DECIMAL(20,2)) AS pending
  FROM r WHERE order_release_id IS NOT NULL GROUP BY 1, 2
),
rto_last AS (
  SELECT {p_scope} AS scope, order_release_id AS order_id, rto_value FROM o WHERE order_release_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {p_scope}, order_release_id ORDER BY line_no DESC) = 1
),
rt_last AS (
  SELECT {p_scope} AS scope, order_release_id AS order_id, rt_value FROM t WHERE order_release_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {p_scope}, order_release_id ORDER BY line_no DESC) = 1
),
tags AS (
  SELECT b.scope, b.order_id,
    'Sale' || CASE WHEN o.order_id IS NOT NULL THEN ' + RTO' ELSE '' END
           || CASE WHEN t.order_id IS NOT NULL THEN ' + RT' ELSE '' END AS order_type,
    CAST(coalesce(o.rto_value, 0) AS DECIMAL(20,2)) AS rto_value,
    CAST(coalesce(t.rt_value, 0) AS DECIMAL(20,2)) AS rt_value
  FROM base b LEFT JOIN {side("rto_last")} o {on}
              LEFT JOIN {side("rt_last")} t {on}
),
calc AS (
  SELECT b.scope, b.order_id, g.order_type, b.seller_price, b.order_status, b.payment_method, b.article_type,
    g.rto_value, g.rt_value,
    CAST(b.seller_price - abs(coalesce(fs.ctt, 0)) - abs(coalesce(fs.logistics, 0))
         - abs(coalesce(fs.add_pre, 0)) - abs(coalesce(fs.add_post, 0)) AS DECIMAL(20,2)) AS fwd_calculated,
    CAST(coalesce(fs.actual, 0) AS DECIMAL(20,2)) AS fwd_received,
    CAST(coalesce(fs.pending, 0) AS DECIMAL(20,2)) AS fwd_pending,
    CAST(abs(coalesce(rs.ctt, 0)) - abs(coalesce(rs.logistics, 0)) + abs(coalesce(rs.add_pre, 0))
         + abs(coalesce(rs.add_post, 0)) AS DECIMAL(20,2)) AS rev_deducted,
    CAST(coalesce(rs.pending, 0) AS DECIMAL(20,2)) AS rev_pending
  FROM base b JOIN tags g USING (scope, order_id)
    LEFT JOIN {side("fs")} fs {on}
    LEFT JOIN {side("rs")} rs {on}
),
ledger AS (
  SELECT scope, order_id, order_type, seller_price, order_status, payment_method, article_type, rto_value, rt_value,
    fwd_calculated, fwd_received, CAST(fwd_calculated - fwd_received AS DECIMAL(20,2)) AS fwd_difference,
    fwd_pending, rev_deducted, rev_pending, CAST(fwd_received - rev_deducted AS DECIMAL(20,2)) AS net_amount,
    CASE
      WHEN fwd_received = 0 AND fwd_pending = 0 THEN 'Not Received'
      WHEN fwd_pending > 0 OR rev_pending > 0 THEN 'Pending'
      WHEN abs(fwd_calculated - fwd_received) <= 2 THEN 'Received'
      WHEN fwd_calculated - fwd_received > 2 THEN 'Pending'
      ELSE 'Received'
    END AS payment_status
  FROM calc
)
"""


# Column list of the ledger in reference SQL, without the scope column.
LEDGER_SQL_COLUMNS = ", ".join(LEDGER_COLUMNS)

_LEDGER_CTES = ledger_sql_ctes()

ORDER_BASE_SQL = f"WITH {_LEDGER_CTES} SELECT * EXCLUDE (scope) FROM base"

ORDER_TYPE_TAGS_SQL = f"WITH {_LEDGER_CTES} SELECT * EXCLUDE (scope) FROM tags"

FORWARD_BY_ORDER_SQL = f"WITH {_LEDGER_CTES} SELECT * EXCLUDE (scope) FROM fs"

REVERSE_BY_ORDER_SQL = f"WITH {_LEDGER_CTES} SELECT * EXCLUDE (scope) FROM rs"

ORDER_SETTLEMENT_SQL = f"WITH {_LEDGER_CTES} SELECT {LEDGER_SQL_COLUMNS} FROM ledger"

SETTLEMENT_KPIS_SQL = f"""WITH {_LEDGER_CTES}
SELECT count(*) AS orders,
  count(*) FILTER (WHERE order_type = 'Sale') AS sale_only_orders,
  count(*) FILTER (WHERE order_type LIKE '% + RTO%') AS rto_orders,
  count(*) FILTER (WHERE order_type LIKE '% + RT') AS rt_orders,
  count(*) FILTER (WHERE order_type LIKE '%RT%') AS any_return_orders,
  count(*) FILTER (WHERE payment_status = 'Received') AS received,
  count(*) FILTER (WHERE payment_status = 'Pending') AS pending,
  count(*) FILTER (WHERE payment_status = 'Not Received') AS not_received,
  count(*) FILTER (WHERE payment_status = 'Received') * 100.0 / greatest(count(*), 1) AS received_pct,
  CAST(coalesce(sum(seller_price) FILTER (WHERE payment_status = 'Not Received'), 0) AS DECIMAL(20,2)) AS price_at_risk,
  CAST(coalesce(sum(fwd_pending) FILTER (WHERE payment_status = 'Pending'), 0) AS DECIMAL(20,2)) AS fwd_pending_total,
  CAST(coalesce(sum(net_amount), 0) AS DECIMAL(20,2)) AS net_total
FROM ledger"""

SETTLEMENT_SEARCH_SQL = f"""WITH {_LEDGER_CTES}
SELECT {LEDGER_SQL_COLUMNS} FROM ledger
WHERE order_type IN ('Sale + RT', 'Sale + RTO + RT') AND payment_status IN ('Pending', 'Received')
  AND regexp_matches(order_id, '00', 'i') AND abs(fwd_difference) > 100"""

NOT_RECEIVED_ORDERS_SQL = f"""WITH {_LEDGER_CTES}
SELECT order_id, order_type, order_status, payment_method, seller_price, rto_value, rt_value
FROM ledger WHERE payment_status = 'Not Received'"""

PENDING_ORDERS_SQL = f"""WITH {_LEDGER_CTES}
SELECT order_id, order_type, order_status, seller_price, fwd_calculated, fwd_received, fwd_difference,
  fwd_pending, rev_deducted, rev_pending, net_amount
FROM ledger WHERE payment_status = 'Pending'"""

EXCEPTION_TOTALS_SQL = f"""WITH {_LEDGER_CTES}
SELECT count(*) FILTER (WHERE payment_status = 'Not Received') AS not_received_orders,
  CAST(coalesce(sum(seller_price) FILTER (WHERE payment_status = 'Not Received'), 0) AS DECIMAL(20,2)) AS price_at_risk,
  count(*) FILTER (WHERE payment_status = 'Pending') AS pending_orders,
  CAST(coalesce(sum(fwd_pending) FILTER (WHERE payment_status = 'Pending'), 0) AS DECIMAL(20,2)) AS fwd_pending_total,
  CAST(coalesce(sum(rev_pending) FILTER (WHERE payment_status = 'Pending'), 0) AS DECIMAL(20,2)) AS rev_pending_total
FROM ledger"""

SETTLEMENT_SUMMARY_SQL = f"""WITH {_LEDGER_CTES}
SELECT order_type, payment_status, count(*) AS orders,
  CAST(sum(seller_price) AS DECIMAL(20,2)) AS price_sum,
  CAST(sum(fwd_received) AS DECIMAL(20,2)) AS received_sum,
  CAST(sum(fwd_pending) AS DECIMAL(20,2)) AS fwd_pending_sum,
  CAST(sum(rev_deducted) AS DECIMAL(20,2)) AS deducted_sum,
  CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_sum,
  CAST(sum(rto_value) AS DECIMAL(20,2)) AS rto_value_sum,
  CAST(sum(rt_value) AS DECIMAL(20,2)) AS rt_value_sum
FROM ledger GROUP BY 1, 2"""
