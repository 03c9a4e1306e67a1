"""Monthly close, snapshots and reconciliation of new months against history.

A seller closes each month by saving its five reports and its order ledger.
Payments and returns often arrive one or two months after the sale, so a
sale that was unpaid in its own month's snapshot can be settled later; the
all-months reconciliation and the new-month reconciliation catch that by
matching a month's sales against payments of every month.

The month-scoped ledgers are single plans: the month is part of the
grouping and join key, never a driver-side loop over months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.cleaning import OUT_MONEY, out_money
from paytrail.functions.numeric import percent_of_at_least_one
from paytrail.functions.text import in_list
from paytrail.plans.ledger import (
    FORWARD_PARTS,
    FORWARD_SUMS,
    LEDGER_COLUMNS,
    LEDGER_SQL_COLUMNS,
    REVERSE_PARTS,
    REVERSE_SUMS,
    build_ledger,
    keyed_by_order,
    ledger_from_parts,
    ledger_sql_ctes,
    order_base,
)
from paytrail.plans.order_sums import ledger_from_sums, ledger_of_month, ledger_of_sold, order_sums
from paytrail.session import checkpoint_root, has_checkpoint_dir
from paytrail.sources import history as H
from paytrail.sources.reports import ReportSet


_FORWARD_PARTS_SOURCES = {name: FORWARD_SUMS[name] for name in FORWARD_PARTS}
_REVERSE_PARTS_SOURCES = {name: REVERSE_SUMS[name] for name in REVERSE_PARTS}


class EmptyHistoryError(ValueError):
    """The stored payments chosen for a reconciliation are empty."""


def settlement_snapshot(reports: ReportSet) -> DataFrame:
    """Each upload month's ledger from only that month's lines, stamped for storage.

    A sale of month M paid in a later month is Not Received here.  One row
    per (month_label, order_id); ``saved_at`` is the default close time of
    the month.
    """
    ledger = build_ledger(*reports.tables(), sales_scope=("report_month",), payment_scope=("report_month",))
    return ledger.withColumnRenamed("report_month", "month_label").select(
        *LEDGER_COLUMNS, "month_label", H.default_close_time(F.col("month_label")).alias("saved_at")
    )


def all_months_reconciliation(reports: ReportSet) -> DataFrame:
    """Each sales month's orders reconciled against payments and returns of every month.

    One row per (sales_month, order_id); an order sold in two months appears
    under each.  Payments are aggregated once per order and joined to every
    sales month.
    """
    ledger = build_ledger(*reports.tables(), sales_scope=("report_month",), payment_scope=())
    return ledger.withColumnRenamed("report_month", "sales_month").select(*LEDGER_COLUMNS, "sales_month")


def _month_index(label: F.Column) -> F.Column:
    day = F.to_date(F.concat(F.lit("1 "), label), "d MMMM yyyy")
    return F.year(day) * 12 + F.month(day)


def payment_lag_by_month(reports: ReportSet) -> DataFrame:
    """Per sales month: orders by how many upload months their first payment took.

    An order's first payment is the earliest upload month of a forward line
    that settled money (non-zero actual settlement).  ``same_month`` counts
    orders paid in (or before) their sales month, ``next_month`` one month
    later, ``later`` two or more months later and ``unpaid`` orders with no
    settling forward line.  Aggregates only: one row per order meets one
    row per (sales month, order).
    """
    paid = (
        keyed_by_order(reports.fwd.where(F.col("total_actual_settlement") != 0), (), ["report_month"])
        .groupBy("order_id")
        .agg(F.min(_month_index(F.col("report_month"))).alias("_first_paid"))
    )
    base = order_base(reports.sales, ("report_month",)).select("report_month", "order_id")
    lag = F.col("_first_paid") - _month_index(F.col("report_month"))
    return (
        base.join(paid, "order_id", "left")
        .groupBy(F.col("report_month").alias("sales_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(lag <= 0).alias("same_month"),
            F.count_if(lag == 1).alias("next_month"),
            F.count_if(lag >= 2).alias("later"),
            F.count_if(F.col("_first_paid").isNull()).alias("unpaid"),
        )
        .orderBy(_month_index(F.col("sales_month")))
    )


def month_and_all_months(reports: ReportSet) -> tuple[DataFrame, DataFrame]:
    """The monthly snapshot and the all-months reconciliation from one pass over the reports.

    Payments and returns are aggregated once per (upload month, order) and,
    when the session names a checkpoint folder, checkpointed there (this
    runs those jobs now); the all-months figures roll the month rows up per
    order (sums of exact, unrounded month sums; the last return line is the
    month row with the largest last line).  Each payment report is then
    scanned and shuffled once for both ledgers, and both read the small
    aggregates.
    """
    month = ("report_month",)
    keys = ["report_month", "order_id"]
    base = order_base(reports.sales, month)

    def sums(lines: DataFrame, parts: dict[str, str], prefix: str) -> DataFrame:
        return (
            keyed_by_order(lines, month, list(parts.values()))
            .groupBy(*keys)
            .agg(*[F.sum(src).alias(prefix + name) for name, src in parts.items()])
        )

    def last(lines: DataFrame, value: str, flag: str) -> DataFrame:
        return (
            keyed_by_order(lines, month, ["line_no", value])
            .groupBy(*keys)
            .agg(F.max_by(value, "line_no").alias(value), F.max("line_no").alias("_last_" + value))
            .withColumn(flag, F.lit(True))
        )

    spark = reports.sales.sparkSession
    shared = has_checkpoint_dir(spark)
    if shared:
        checkpoint_root(spark)

    def once(df: DataFrame) -> DataFrame:
        # Without a checkpoint folder the plan stays lazy; Spark then reads each report per ledger.
        return df.checkpoint() if shared else df

    f_m = once(sums(reports.fwd, _FORWARD_PARTS_SOURCES, "f_"))
    r_m = once(sums(reports.rev, _REVERSE_PARTS_SOURCES, "r_"))
    o_m = once(last(reports.rto, "rto_value", "_in_rto"))
    t_m = once(last(reports.rt, "rt_value", "_in_rt"))

    def per_month(df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in df.columns if c.startswith("_last_")])

    snapshot_parts = (
        base.join(per_month(o_m), keys, "left")
        .join(per_month(t_m), keys, "left")
        .join(f_m, keys, "left")
        .join(r_m, keys, "left")
    )
    snapshot = ledger_from_parts(snapshot_parts, month).withColumnRenamed("report_month", "month_label")
    snapshot = snapshot.select(*LEDGER_COLUMNS, "month_label", H.default_close_time(F.col("month_label")).alias("saved_at"))

    def roll_sums(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in keys]
        return df.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in cols])

    def roll_last(df: DataFrame, value: str, flag: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.max_by(value, "_last_" + value).alias(value), F.lit(True).alias(flag)
        )

    final_parts = (
        base.join(roll_last(o_m, "rto_value", "_in_rto"), "order_id", "left")
        .join(roll_last(t_m, "rt_value", "_in_rt"), "order_id", "left")
        .join(roll_sums(f_m), "order_id", "left")
        .join(roll_sums(r_m), "order_id", "left")
    )
    final = ledger_from_parts(final_parts, month).withColumnRenamed("report_month", "sales_month")
    return snapshot, final.select(*LEDGER_COLUMNS, "sales_month")


def late_settled_orders(snapshot: DataFrame, all_months: DataFrame) -> DataFrame:
    """Orders unpaid or pending in their month's snapshot that later payments settle."""
    month = snapshot.where(F.col("payment_status").isin("Not Received", "Pending")).select(
        F.col("month_label").alias("sales_month"),
        "order_id",
        F.col("payment_status").alias("month_status"),
        F.col("fwd_received").alias("month_received"),
        F.col("fwd_difference").alias("month_difference"),
    )
    final = all_months.where(F.col("payment_status") == "Received").select(
        "sales_month",
        "order_id",
        F.col("payment_status").alias("final_status"),
        F.col("fwd_received").alias("final_received"),
        F.col("fwd_difference").alias("final_difference"),
    )
    return month.join(final, ["sales_month", "order_id"], "inner").select(
        "sales_month",
        "order_id",
        "month_status",
        "final_status",
        "month_received",
        "final_received",
        "month_difference",
        "final_difference",
    )


def settlement_progress_by_month(snapshot: DataFrame, all_months: DataFrame) -> DataFrame:
    """Per sales month: orders by own-month status and by status against all payments.

    ``settled_later`` counts orders not Received in their own month's
    snapshot that are Received once payments of every month are matched.
    Both inputs have one row per (month, order), so the join never
    multiplies rows.
    """
    month = snapshot.select(
        F.col("month_label").alias("sales_month"),
        "order_id",
        F.col("payment_status").alias("m_status"),
        F.col("net_amount").alias("m_net"),
    )
    final = all_months.select(
        "sales_month", "order_id", F.col("payment_status").alias("f_status"), F.col("net_amount").alias("f_net")
    )
    both = month.join(final, ["sales_month", "order_id"], "inner")
    m, f = F.col("m_status"), F.col("f_status")
    zero = F.lit(0).cast(OUT_MONEY)
    return (
        both.groupBy("sales_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(m == "Received").alias("month_received"),
            F.count_if(m == "Pending").alias("month_pending"),
            F.count_if(m == "Not Received").alias("month_not_received"),
            F.count_if(f == "Received").alias("final_received"),
            F.count_if(f == "Pending").alias("final_pending"),
            F.count_if(f == "Not Received").alias("final_not_received"),
            F.count_if((m != "Received") & (f == "Received")).alias("settled_later"),
            out_money(F.coalesce(F.sum("m_net"), zero)).alias("month_net"),
            out_money(F.coalesce(F.sum("f_net"), zero)).alias("final_net"),
        )
        .orderBy("sales_month")
    )


def monthly_close(
    reports: ReportSet, month: str, saved_at: dt.datetime, store: H.HistoryStore
) -> list[tuple[str, str, int]]:
    """Save one month's five reports and its ledger, log each non-empty save, return rows per table.

    Only lines whose ``report_month`` is ``month`` are used.  All six tables of
    the month are replaced at once, when everything is written; a table
    without lines then has none for the month.  The ledger is built from what
    the reports as stored add up to for each order.
    """
    saves = _stage_reports(reports.for_month(month), month, saved_at, store)
    saves.append(store.stage(ledger_of_month(_staged_sums(saves, store)), H.LEDGER_TABLE, month, saved_at))
    store.publish(saves)
    return [(s.table_name, s.month_label, s.rows) for s in saves if s.rows and s.table_name != H.SUMS_TABLE]


def _stage_reports(reports: ReportSet, month: str, saved_at: dt.datetime, store: H.HistoryStore) -> list[H.Save]:
    """Write a month's five reports, and then what each order's lines in them add up to."""
    tables = dict(zip((H.SALES_TABLE, H.FORWARD_TABLE, H.REVERSE_TABLE, H.RTO_TABLE, H.RT_TABLE), reports.tables()))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        saves = list(pool.map(lambda t: store.stage(tables[t], t, month, saved_at), tables))
    return [*saves, store.stage(order_sums(_staged(saves, store)), H.SUMS_TABLE, month, saved_at)]


def _staged(saves: list[H.Save], store: H.HistoryStore) -> ReportSet:
    return ReportSet(*(store.open(s.table_name, [s.save] if s.rows else []) for s in saves[:5]))


def _staged_sums(saves: list[H.Save], store: H.HistoryStore) -> DataFrame:
    return store.open(H.SUMS_TABLE, [saves[5].save] if saves[5].rows else [])


def close_all_so_far(reports: ReportSet, month: str, saved_at: dt.datetime, store: H.HistoryStore) -> DataFrame:
    """Save a month's reports and the ledger of every order sold up to then, against all payments up to then.

    ``reports`` hold that month's lines only.  Earlier months come from their
    stored order sums.  ``previous_status`` is an order's status at the close
    before, null at its first.  Everything is published at once, and a rerun
    replaces the month.
    """
    saves = _stage_reports(reports, month, saved_at, store)
    earlier = [m for m in store.months(H.SUMS_TABLE) if H.month_start(m) < H.month_start(month)]
    sums = _staged_sums(saves, store)
    if earlier:
        sums = sums.unionByName(store.scan(H.SUMS_TABLE, earlier))
    ledger = ledger_of_sold(sums)
    if closed := [m for m in store.months(H.CLOSED_TABLE) if m in earlier]:
        before = store.scan(H.CLOSED_TABLE, closed[-1:]).select("order_id", F.col("payment_status").alias("previous_status"))
        ledger = ledger.join(before, "order_id", "left")
    else:
        ledger = ledger.withColumn("previous_status", F.lit(None).cast("string"))
    saves.append(store.stage(ledger, H.CLOSED_TABLE, month, saved_at))
    store.publish(saves)
    return closed_ledgers(store, [month])


def closed_ledgers(store: H.HistoryStore, months: Sequence[str] | None = None) -> DataFrame:
    """The ledgers of chosen closes (none means all), each with all orders sold up to then."""
    closed = store.scan(H.CLOSED_TABLE, months)
    return closed.select(F.col("month_label").alias("closed_month"), *LEDGER_COLUMNS, "previous_status")


def close_result(spark: SparkSession, written: list[tuple[str, str, int]]) -> DataFrame:
    """Rows written per table by a monthly close, as a DataFrame."""
    return spark.createDataFrame(written, "table_name string, month_label string, rows bigint")


def new_month_reconciliation(
    new_sales: DataFrame,
    store: H.HistoryStore,
    fwd_months: Sequence[str] | None = None,
    rev_months: Sequence[str] | None = None,
) -> DataFrame:
    """Reconcile a new month's sales against stored payments of chosen months (none means all).

    Payments and returns are read as the sums for each order that every month's
    close stores.  Courier and customer returns follow the forward months.  Fails when the
    chosen forward or reverse history is empty.
    """
    paid = store.scan(H.SUMS_TABLE, fwd_months).where("source IN ('pg_forward', 'rto_report', 'rt_report')")
    deducted = store.scan(H.SUMS_TABLE, rev_months).where("source = 'pg_reverse'")
    for side, table, months in (("forward", H.FORWARD_TABLE, fwd_months), ("reverse", H.REVERSE_TABLE, rev_months)):
        if store.scan(table, months).isEmpty():
            raise EmptyHistoryError(f"no stored {side} payments for the chosen months")
    return ledger_from_sums(order_base(new_sales), paid.unionByName(deducted))


def save_new_month(ledger: DataFrame, store: H.HistoryStore, month: str, saved_at: dt.datetime) -> int:
    """Merge a new-month reconciliation into the stored ledger of ``month`` and log the save.

    Stored rows of the orders it covers are replaced, other rows stay; a
    rerun leaves the history unchanged.
    """
    return store.replace_orders(ledger.select(*LEDGER_COLUMNS), month, saved_at)


def reconcile_and_save_new_month(
    new_sales: DataFrame,
    store: H.HistoryStore,
    month: str,
    saved_at: dt.datetime,
    fwd_months: Sequence[str] | None = None,
    rev_months: Sequence[str] | None = None,
) -> DataFrame:
    """Reconcile a new month's sales against stored payments, save the result, return it.

    The reconciliation is checkpointed to the session's checkpoint folder,
    so it is computed once: the saved rows and the returned rows are the
    same.
    """
    checkpoint_root(store.spark)
    ledger = new_month_reconciliation(new_sales, store, fwd_months, rev_months).checkpoint(eager=True)
    save_new_month(ledger, store, month, saved_at)
    return ledger


def new_month_kpis(ledger: DataFrame) -> DataFrame:
    """Orders, counts per status, received share, price at risk and net of a reconciliation."""
    s = F.col("payment_status")
    zero = F.lit(0).cast(OUT_MONEY)
    return ledger.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(s == "Received").alias("received"),
        F.count_if(s == "Pending").alias("pending"),
        F.count_if(s == "Not Received").alias("not_received"),
        out_money(F.coalesce(F.sum(F.when(s == "Not Received", F.col("seller_price"))), zero)).alias("price_at_risk"),
        out_money(F.coalesce(F.sum("net_amount"), zero)).alias("net_total"),
    ).select(
        "orders",
        "received",
        "pending",
        "not_received",
        percent_of_at_least_one(F.col("received"), F.col("orders")).alias("received_pct"),
        "price_at_risk",
        "net_total",
    )


def rows_with_status(ledger: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    """Ledger rows whose status is in the list; an empty list keeps nothing."""
    return ledger.where(in_list(F.col("payment_status"), statuses))


def history_kpis(history: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Rows, counts per status and net over stored ledger rows of chosen months (none means all)."""
    s = F.col("payment_status")
    return (
        history.where(in_list(F.col("month_label"), months, empty_keeps_all=True))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(s == "Received").alias("received"),
            F.count_if(s == "Pending").alias("pending"),
            F.count_if(s == "Not Received").alias("not_received"),
            out_money(F.coalesce(F.sum("net_amount"), F.lit(0).cast(OUT_MONEY))).alias("net_total"),
        )
    )


def monthly_payment_summary(history: DataFrame) -> DataFrame:
    """Per stored month: orders, counts per status, and net, received and deducted totals."""
    s = F.col("payment_status")
    return (
        history.groupBy("month_label")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(s == "Received").alias("received"),
            F.count_if(s == "Pending").alias("pending"),
            F.count_if(s == "Not Received").alias("not_received"),
            out_money(F.sum("net_amount")).alias("net_sum"),
            out_money(F.sum("fwd_received")).alias("received_sum"),
            out_money(F.sum("rev_deducted")).alias("deducted_sum"),
        )
        .orderBy("month_label")
    )


def history_orders(history: DataFrame, months: Sequence[str] | None, statuses: Sequence[str] | None) -> DataFrame:
    """Stored ledger rows of chosen months (none means all) and statuses (none keeps nothing)."""
    keep = in_list(F.col("month_label"), months, empty_keeps_all=True) & in_list(F.col("payment_status"), statuses)
    return history.where(keep).select(*LEDGER_COLUMNS, "month_label", "saved_at")


def saved_months(catalog: DataFrame) -> DataFrame:
    """Per saved month: rows logged over all its saves and the number of saves; by label."""
    return (
        catalog.groupBy("month_label")
        .agg(F.sum("rows").cast("long").alias("rows_logged"), F.count(F.lit(1)).alias("saves"))
        .orderBy("month_label")
    )


def list_saved_reports(catalog: DataFrame) -> DataFrame:
    """The save catalog, newest first."""
    return catalog.select("table_name", "month_label", "rows", "saved_at").orderBy(
        F.desc("saved_at"), "table_name"
    )


def browse_history(store: H.HistoryStore, table: str, month: str | None = None) -> DataFrame:
    """One stored table for one month (or all months), reading only that month's partition."""
    df = store.scan(table, [month] if month else None)
    if table == H.LEDGER_TABLE:
        return df.select(*LEDGER_COLUMNS, "month_label", "saved_at")
    return df


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables.
# ---------------------------------------------------------------------------

# Default close time of a month label in DuckDB: 00:00 UTC on the 5th of the next month.
CLOSE_TIME_SQL = "(strptime('1 ' || {label}, '%d %B %Y') + INTERVAL 1 MONTH + INTERVAL 4 DAY)"

SETTLEMENT_SNAPSHOT_SQL = f"""WITH {ledger_sql_ctes(sales_scoped=True, payments_scoped=True)}
SELECT {LEDGER_SQL_COLUMNS}, scope AS month_label, {CLOSE_TIME_SQL.format(label="scope")} AS saved_at
FROM ledger"""

ALL_MONTHS_RECONCILIATION_SQL = f"""WITH {ledger_sql_ctes(sales_scoped=True, payments_scoped=False)}
SELECT {LEDGER_SQL_COLUMNS}, scope AS sales_month FROM ledger"""

LATE_SETTLED_ORDERS_SQL = f"""WITH
snap AS ({SETTLEMENT_SNAPSHOT_SQL}),
every AS ({ALL_MONTHS_RECONCILIATION_SQL})
SELECT e.sales_month, e.order_id, m.payment_status AS month_status, e.payment_status AS final_status,
  m.fwd_received AS month_received, e.fwd_received AS final_received,
  m.fwd_difference AS month_difference, e.fwd_difference AS final_difference
FROM snap m JOIN every e ON m.month_label = e.sales_month AND m.order_id = e.order_id
WHERE m.payment_status IN ('Not Received', 'Pending') AND e.payment_status = 'Received'"""

SETTLEMENT_PROGRESS_BY_MONTH_SQL = f"""WITH
snap AS ({SETTLEMENT_SNAPSHOT_SQL}),
every AS ({ALL_MONTHS_RECONCILIATION_SQL})
SELECT e.sales_month, count(*) AS orders,
  count(*) FILTER (WHERE m.payment_status = 'Received') AS month_received,
  count(*) FILTER (WHERE m.payment_status = 'Pending') AS month_pending,
  count(*) FILTER (WHERE m.payment_status = 'Not Received') AS month_not_received,
  count(*) FILTER (WHERE e.payment_status = 'Received') AS final_received,
  count(*) FILTER (WHERE e.payment_status = 'Pending') AS final_pending,
  count(*) FILTER (WHERE e.payment_status = 'Not Received') AS final_not_received,
  count(*) FILTER (WHERE m.payment_status <> 'Received' AND e.payment_status = 'Received') AS settled_later,
  CAST(coalesce(sum(m.net_amount), 0) AS DECIMAL(20,2)) AS month_net,
  CAST(coalesce(sum(e.net_amount), 0) AS DECIMAL(20,2)) AS final_net
FROM snap m JOIN every e ON m.month_label = e.sales_month AND m.order_id = e.order_id
GROUP BY e.sales_month ORDER BY e.sales_month"""

PAYMENT_LAG_BY_MONTH_SQL = f"""WITH {ledger_sql_ctes(sales_scoped=True)},
paid AS (
  SELECT order_release_id AS order_id,
    min(year(strptime('1 ' || report_month, '%d %B %Y')) * 12 + month(strptime('1 ' || report_month, '%d %B %Y'))) AS first_paid
  FROM f WHERE order_release_id IS NOT NULL AND total_actual_settlement <> 0 GROUP BY 1
),
lagged AS (
  SELECT b.scope AS sales_month,
    p.first_paid - (year(strptime('1 ' || b.scope, '%d %B %Y')) * 12 + month(strptime('1 ' || b.scope, '%d %B %Y'))) AS lag,
    p.first_paid
  FROM base b LEFT JOIN paid p USING (order_id)
)
SELECT sales_month, count(*) AS orders,
  count(*) FILTER (WHERE lag <= 0) AS same_month,
  count(*) FILTER (WHERE lag = 1) AS next_month,
  count(*) FILTER (WHERE lag >= 2) AS later,
  count(*) FILTER (WHERE first_paid IS NULL) AS unpaid
FROM lagged GROUP BY 1 ORDER BY strptime('1 ' || sales_month, '%d %B %Y')"""
