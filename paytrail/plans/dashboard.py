"""Recompute every dashboard report for one upload in one run.

The five reports are parsed once and written as typed Parquet under the
output folder; the order ledger, the packet matching, the SKU figures and
the bank legs, which several reports read, are written once too.  Every
report then reads those tables, so the raw text is parsed a single time
however many reports are built, and a lost executor only costs the stage it
was running, never a recomputation from the raw files.  Each report is
written to its own folder; the result lists rows per report.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paytrail.plans import bank, catalog, charges, geography, history, ledger, overview, packets, products, returns, sales
from paytrail.sources.reports import ReportSet

Builder = Callable[[ReportSet, dict[str, DataFrame]], DataFrame]

# Reports of the dashboard, by output name; each reads the typed reports and shared results.
REPORTS: dict[str, Builder] = {
    "overview_kpis": lambda r, d: overview.overview_kpis(r.fwd, r.rev),
    "article_mix": lambda r, d: overview.article_mix(r.fwd),
    "payment_mode_split": lambda r, d: overview.payment_mode_split(r.fwd),
    "settlement_calendar": lambda r, d: overview.settlement_calendar(r.fwd, r.rev),
    "packet_recon_summary": lambda r, d: packets.packet_recon_summary(d["packet_reconciliation"]),
    "forward_reverse_overlap": lambda r, d: packets.forward_reverse_overlap(r.fwd, r.rev),
    "sales_kpis": lambda r, d: sales.sales_kpis(r.sales),
    "order_status_breakdown": lambda r, d: sales.order_status_breakdown(r.sales),
    "payment_method_split": lambda r, d: sales.payment_method_split(r.sales),
    "article_revenue": lambda r, d: sales.article_revenue(r.sales),
    "daily_order_trend": lambda r, d: sales.daily_order_trend(r.sales),
    "state_sales": lambda r, d: sales.state_sales(r.sales),
    "return_kpis": lambda r, d: returns.return_kpis(r.rev),
    "return_type_breakdown": lambda r, d: returns.return_type_breakdown(r.rev),
    "article_returns": lambda r, d: returns.article_returns(r.rev),
    "article_return_rate": lambda r, d: returns.article_return_rate(r.fwd, r.rev),
    "return_details": lambda r, d: returns.return_details(r.rev),
    "state_forward": lambda r, d: geography.state_forward(r.fwd),
    "state_returns": lambda r, d: geography.state_returns(r.rev),
    "zone_forward": lambda r, d: geography.zone_forward(r.fwd),
    "zone_returns": lambda r, d: geography.zone_returns(r.rev),
    "charge_totals": lambda r, d: charges.charge_totals(r.fwd),
    "commission_by_article": lambda r, d: charges.commission_by_article(r.fwd),
    "order_charges": lambda r, d: charges.order_charges(r.fwd),
    "utr_summary": lambda r, d: bank.utr_summary(d["utr_ledger"]),
    "utr_kpis": lambda r, d: bank.utr_kpis(d["utr_ledger"]),
    "utr_month_summary": lambda r, d: bank.utr_month_summary(d["utr_ledger"]),
    "top_skus": lambda r, d: products.top_skus(d["sku_performance"]),
    "high_return_skus": lambda r, d: products.high_return_skus(d["sku_performance"]),
    "settlement_kpis": lambda r, d: ledger.settlement_kpis(d["order_settlement"]),
    "exception_totals": lambda r, d: ledger.exception_totals(d["order_settlement"]),
    "settlement_summary": lambda r, d: ledger.settlement_summary(d["order_settlement"]),
    "not_received_orders": lambda r, d: ledger.not_received_orders(d["order_settlement"]),
    "pending_orders": lambda r, d: ledger.pending_orders(d["order_settlement"]),
    "filter_option_values": lambda r, d: catalog.filter_option_values(r),
    "table_row_counts": lambda r, d: catalog.table_row_counts(r.named()),
    "repeated_payment_lines": lambda r, d: packets.repeated_payment_lines(r.fwd),
    "payment_lag_by_month": lambda r, d: history.payment_lag_by_month(r),
}


# Results several reports read; each is written once and read back.
SHARED: dict[str, Callable[[ReportSet], DataFrame]] = {
    "order_settlement": lambda r: ledger.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt),
    "packet_reconciliation": lambda r: packets.packet_reconciliation(r.fwd, r.sales),
    "sku_performance": lambda r: products.sku_performance(r.fwd, r.rev),
    "utr_ledger": lambda r: bank.utr_ledger(r.fwd),
}


def _write(df: DataFrame, path: str, name: str) -> int:
    seen = Observation(f"rows_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def refresh_dashboard(reports: ReportSet, out: str, parallel: int = 4) -> DataFrame:
    """Write every dashboard report under ``out`` and return ``(report, rows, path)`` rows.

    Reports of one stage are independent, so up to ``parallel`` of them run
    as concurrent Spark jobs; small reports then share the cluster instead
    of leaving it idle between jobs.
    """
    spark = reports.sales.sparkSession
    out = out.rstrip("/")

    def run_all(items: dict[str, DataFrame], folder: str) -> list[tuple[str, int, str]]:
        def one(item):
            name, df = item
            path = f"{folder}/{name}"
            return name, _write(df, path, name), path

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return list(pool.map(one, items.items()))

    written = run_all(reports.named(), f"{out}/typed")
    typed = {name: spark.read.parquet(path) for name, _, path in written}
    stored = ReportSet(
        sales=typed["sales_sheet"], fwd=typed["pg_forward"], rev=typed["pg_reverse"], rto=typed["rto_report"], rt=typed["rt_report"]
    )
    shared_written = run_all({name: build(stored) for name, build in SHARED.items()}, out)
    shared = {name: spark.read.parquet(path) for name, _, path in shared_written}
    reports_written = run_all({name: build(stored, shared) for name, build in REPORTS.items()}, out)
    rows = written + shared_written + reports_written
    return spark.createDataFrame(rows, "report string, rows bigint, path string")
