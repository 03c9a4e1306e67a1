"""Runnable jobs: each takes a session and an upload folder and returns a report.

An upload folder holds the five raw reports as Parquet (``sales_sheet``,
``pg_forward``, ``pg_reverse`` and the optional ``rto_report`` and
``rt_report``).  Every job loads them through the canonical loaders and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.cleaning import OUT_MONEY
from paytrail.plans import bank, catalog, charges, claims, forecast, geography, history, overview, packets, products, returns, sales, taxes
from paytrail.plans import ledger as L
from paytrail.session import fresh_folder
from paytrail.sources import csv_files, files, workbooks
from paytrail.sources import reports as raw_reports
from paytrail.sources.history import HistoryStore, close_time, month_start
from paytrail.sources.reports import REPORT_FILES, ReportSet, UploadFolder, load_bank_statement, load_report_set, read_raw_report
from paytrail.sources.schemas import SALES_PRICE_ALIASES


def _reports(spark: SparkSession, folder: str) -> UploadFolder:
    return UploadFolder(spark, folder)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    r = _reports(spark, folder)
    return L.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt)


# --- order ledger ----------------------------------------------------------


def order_base(spark: SparkSession, folder: str) -> DataFrame:
    """One master row per sold order, from its first sales line."""
    return L.order_base(_reports(spark, folder).sales)


def order_type_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Courier-return and customer-return tags of each sold order."""
    r = _reports(spark, folder)
    return L.order_type_tags(r.sales, r.rto, r.rt)


def forward_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Forward charges and settlements per order."""
    return L.forward_by_order(_reports(spark, folder).fwd)


def reverse_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse charges and settlements per order."""
    return L.reverse_by_order(_reports(spark, folder).rev)


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """The order ledger."""
    return _ledger(spark, folder)


def settlement_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger headline figures."""
    return L.settlement_kpis(_ledger(spark, folder))


def settlement_search(spark: SparkSession, folder: str) -> DataFrame:
    """Returned orders with a large gap whose id contains ``00``."""
    return L.settlement_search(
        _ledger(spark, folder),
        types=["Sale + RT", "Sale + RTO + RT"],
        statuses=["Pending", "Received"],
        pattern="00",
        min_diff=100,
    )


def not_received_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no forward payment and nothing pending."""
    return L.not_received_orders(_ledger(spark, folder))


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payment is pending or short."""
    return L.pending_orders(_ledger(spark, folder))


def exception_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Alert figures of the ledger."""
    return L.exception_totals(_ledger(spark, folder))


def settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger totals per order type and status."""
    return L.settlement_summary(_ledger(spark, folder))


# --- loading ---------------------------------------------------------------


def load_forward_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forward payment report in canonical typed form."""
    return _reports(spark, folder).fwd


def load_reverse_report(spark: SparkSession, folder: str) -> DataFrame:
    """The reverse payment report in canonical typed form."""
    return _reports(spark, folder).rev


def load_sales_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sales sheet in canonical typed form."""
    return _reports(spark, folder).sales


def load_rto_report(spark: SparkSession, folder: str) -> DataFrame:
    """The courier return-to-origin report in canonical form."""
    return _reports(spark, folder).rto


def load_rt_report(spark: SparkSession, folder: str) -> DataFrame:
    """The customer return report in canonical form."""
    return _reports(spark, folder).rt


def filter_option_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct filter choices of the upload."""
    return catalog.filter_option_values(load_report_set(spark, folder))


def unreadable_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amount cells of all five reports that count as 0 because their text is no number."""
    raw = {name: read_raw_report(spark, folder, name, optional=name in ("rto_report", "rt_report")) for name in REPORT_FILES.values()}
    return catalog.unreadable_amounts({name: df for name, df in raw.items() if df is not None})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per report and upload month."""
    return catalog.table_row_counts(load_report_set(spark, folder).named())


# --- overview --------------------------------------------------------------


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the period."""
    r = _reports(spark, folder)
    return overview.overview_kpis(r.fwd, r.rev)


def article_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Forward lines and sales value per article type."""
    return overview.article_mix(_reports(spark, folder).fwd)


def payment_mode_split(spark: SparkSession, folder: str) -> DataFrame:
    """Prepaid versus cash on delivery."""
    return overview.payment_mode_split(_reports(spark, folder).fwd)


def settlement_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Money settled per settlement date."""
    r = _reports(spark, folder)
    return overview.settlement_calendar(r.fwd, r.rev)


# --- packets ---------------------------------------------------------------


def packet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Forward payment lines matched to sales lines by packet."""
    r = _reports(spark, folder)
    return packets.packet_reconciliation(r.fwd, r.sales)


def packet_recon_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Four counts of the packet reconciliation."""
    return packets.packet_recon_summary(packet_reconciliation(spark, folder))


def packet_recon_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatched and pending packets whose ids match ``inv<digits>-001``."""
    return packets.packet_recon_search(
        packet_reconciliation(spark, folder),
        statuses=["Amount Mismatch", "PG Only - Settlement Pending"],
        pattern=r"inv\d+-001",
    )


def forward_reverse_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every forward line paired with every reverse line of its order."""
    r = _reports(spark, folder)
    return packets.forward_reverse_overlap(r.fwd, r.rev)


def overlap_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and net effect of the forward-reverse overlap."""
    r = _reports(spark, folder)
    return packets.overlap_totals(r.fwd, r.rev)


def returned_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with both forward and reverse lines."""
    r = _reports(spark, folder)
    return packets.returned_order_ids(r.fwd, r.rev)


# --- sales -----------------------------------------------------------------


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline sales figures."""
    return sales.sales_kpis(_reports(spark, folder).sales)


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines per order status."""
    return sales.order_status_breakdown(_reports(spark, folder).sales)


def payment_method_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sales packets per payment method."""
    return sales.payment_method_split(_reports(spark, folder).sales)


def article_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales revenue per article type."""
    return sales.article_revenue(_reports(spark, folder).sales)


def daily_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Packets and invoice value per packed day."""
    return sales.daily_order_trend(_reports(spark, folder).sales)


def state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Packets and invoice value per state of the sales sheet."""
    return sales.state_sales(_reports(spark, folder).sales)


# --- returns ---------------------------------------------------------------


def return_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline return figures."""
    return returns.return_kpis(_reports(spark, folder).rev)


def return_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per return type."""
    return returns.return_type_breakdown(_reports(spark, folder).rev)


def article_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per article type."""
    return returns.article_returns(_reports(spark, folder).rev)


def article_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate per article type."""
    r = _reports(spark, folder)
    return returns.article_return_rate(r.fwd, r.rev)


def return_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every reverse line for export."""
    return returns.return_details(_reports(spark, folder).rev)


# --- geography -------------------------------------------------------------


def state_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Forward orders and settlement per shipping state."""
    return geography.state_forward(_reports(spark, folder).fwd)


def state_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per shipping state."""
    return geography.state_returns(_reports(spark, folder).rev)


def zone_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Forward lines per shipment zone."""
    return geography.zone_forward(_reports(spark, folder).fwd)


def zone_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines per shipment zone."""
    return geography.zone_returns(_reports(spark, folder).rev)


# --- charges ---------------------------------------------------------------


def charge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total marketplace charges."""
    return charges.charge_totals(_reports(spark, folder).fwd)


def commission_by_article(spark: SparkSession, folder: str) -> DataFrame:
    """Commission per article type."""
    return charges.commission_by_article(_reports(spark, folder).fwd)


def order_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line charges of lines whose order or packet id contains ``555``."""
    return charges.order_charges(_reports(spark, folder).fwd, pattern="555")


def tax_credit_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Taxes withheld and given back per month and state."""
    r = _reports(spark, folder)
    return taxes.tax_credit_statement(r.fwd, r.rev)


# --- bank settlements ------------------------------------------------------


def utr_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bank-transfer leg."""
    return bank.utr_ledger(_reports(spark, folder).fwd)


def utr_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transfers, dates and amount."""
    return bank.utr_kpis(utr_ledger(spark, folder))


def utr_search(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose UTR contains ``py`` settled on 2026-02-04."""
    return bank.utr_search(utr_ledger(spark, folder), pattern="py", date="2026-02-04")


def utr_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-UTR first date, legs and amount."""
    return bank.utr_summary(utr_ledger(spark, folder))


def utr_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank transfer and settlement month: legs, orders and amount."""
    return bank.utr_month_summary(utr_ledger(spark, folder))


def bank_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of the forward report against the bank statement."""
    return bank.bank_reconciliation(utr_ledger(spark, folder), load_bank_statement(read_raw_report(spark, folder, "bank_statement")))


def uncredited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders reported as paid whose transfer never reached the bank."""
    return bank.uncredited_orders(utr_ledger(spark, folder), load_bank_statement(read_raw_report(spark, folder, "bank_statement")))


def claims_file(spark: SparkSession, folder: str) -> DataFrame:
    """All money to claim from the marketplace, exported as a headed CSV file and read back from it."""
    r = _reports(spark, folder)
    ledger = L.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt)
    missing = bank.uncredited_orders(bank.utr_ledger(r.fwd), load_bank_statement(read_raw_report(spark, folder, "bank_statement")))
    path = f"{fresh_folder(spark, 'claims')}/claims"
    return export_proved(claims.claims(ledger, missing, r.sales, r.fwd, r.rev, r.rto, r.rt), path)


def ledger_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Where every report line went; raises ``TieOutError`` if the ledger's totals aren't made of its lines."""
    r = load_report_set(spark, folder)
    lines = {name: getattr(r, key) for key, name in REPORT_FILES.items()}
    return claims.check_tie_out(claims.ledger_tie_out(lines), L.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt))


def payout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Payouts expected after March 2026 beside what was paid."""
    r = _reports(spark, folder)
    return forecast.payout_forecast(r.sales, r.fwd, dt.date(2026, 3, 31))


# --- products --------------------------------------------------------------


def sku_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-SKU sales, settlement and returns."""
    r = _reports(spark, folder)
    return products.sku_performance(r.fwd, r.rev)


def sku_search(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose code contains ``st10400``."""
    return products.sku_search(sku_performance(spark, folder), "st10400")


def top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """The ten SKUs with the highest sales amount."""
    return products.top_skus(sku_performance(spark, folder), k=10)


def high_return_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs returned unusually often."""
    return products.high_return_skus(sku_performance(spark, folder), rate=50, min_orders=3)


# --- month-scoped ledgers --------------------------------------------------


def settlement_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload month's own ledger, stamped with month label and close time."""
    return history.settlement_snapshot(load_report_set(spark, folder))


def all_months_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales month reconciled against payments of every month."""
    return history.all_months_reconciliation(load_report_set(spark, folder))


def late_settled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders unpaid in their month that later payments settle."""
    return history.late_settled_orders(*history.month_and_all_months(load_report_set(spark, folder)))


def settlement_progress_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales month, own-month status against status over all payments."""
    return history.settlement_progress_by_month(*history.month_and_all_months(load_report_set(spark, folder)))


def payment_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales month, how many upload months orders waited for their first payment."""
    return history.payment_lag_by_month(load_report_set(spark, folder))


def repeated_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Forward packets reported on more than one payment line."""
    return packets.repeated_payment_lines(_reports(spark, folder).fwd)


def _store(reports: ReportSet, root: str) -> dict[str, str]:
    written = {}
    for name, df in reports.named().items():
        path = f"{root.rstrip('/')}/{name}"
        files.write_canonical(df, path)
        written[name] = path
    return written


def ingest_uploads(spark: SparkSession, folder: str, canonical_root: str) -> dict[str, str]:
    """Load an upload folder and store each canonical report partitioned by upload month.

    Rerunning replaces only the months present in the upload.  Returns the
    path written per report.
    """
    return _store(load_report_set(spark, folder), canonical_root)


def ingest_csv_files(exported: DataFrame, ranks: DataFrame, canonical_root: str) -> dict[str, str]:
    """Load exported CSV files (see ``sources.csv_files``) and store the five reports as ``ingest_uploads`` does.

    Nothing is written if a file lacks a required column.
    """
    return _store(csv_files.load_csv_files(exported, ranks), canonical_root)


def ingest_workbooks(spark: SparkSession, path: str, report: str, canonical_root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Load the workbooks of one report, store it partitioned by upload month and return the stored table.

    ``report`` is ``sales_sheet``, ``rto_report`` or ``rt_report``.
    """
    load = {"sales_sheet": workbooks.load_sales_workbooks, "rto_report": workbooks.load_rto_workbooks, "rt_report": workbooks.load_rt_workbooks}
    found = load[report](spark, path, pattern=pattern)
    files.write_canonical(found, target := f"{canonical_root.rstrip('/')}/{report}")
    return spark.read.schema(found.schema).parquet(target).select(*found.columns)


def close_month(spark: SparkSession, folder: str, history_root: str, month: str) -> DataFrame:
    """Save one month of an upload folder and its ledger as history: rows written for each table."""
    store = HistoryStore(spark, history_root)
    return history.close_result(spark, history.monthly_close(load_report_set(spark, folder), month, close_time(month), store))


def reconcile_month(spark: SparkSession, folder: str, history_root: str, month: str) -> DataFrame:
    """Reconcile a month's sales with the stored payments of all months, save the result and return it.

    A sales sheet without a seller price is taken at its invoice amount.
    """
    prices = (*SALES_PRICE_ALIASES, "invoiceamount")
    sales = raw_reports.load_sales_sheet(read_raw_report(spark, folder, "sales_sheet"), price_aliases=prices).where(F.col("report_month") == month)
    return history.reconcile_and_save_new_month(sales, HistoryStore(spark, history_root), month, close_time(month))


def close_month_from_files(spark: SparkSession, folder: str, history_root: str, month: str) -> DataFrame:
    """Close a month from the CSV files in ``portal_files``: the ledger of all orders sold up to then.

    Only the month's own files are read; earlier months come from the history.
    """
    exported = read_raw_report(spark, folder, "portal_files")
    reports = csv_files.load_csv_files(exported.where(F.col("report_month") == month), csv_files.file_ranks(exported), complete=False)
    return history.close_all_so_far(reports, month, close_time(month), HistoryStore(spark, history_root))


def close_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Close every month in ``portal_files`` in calendar order and list the ledger of each close."""
    root = fresh_folder(spark, "closes")
    months = [r["report_month"] for r in read_raw_report(spark, folder, "portal_files").select("report_month").distinct().collect()]
    for month in sorted(months, key=month_start):
        close_month_from_files(spark, folder, root, month)
    return history.closed_ledgers(HistoryStore(spark, root))


#: Reports that sellers export whole, and the amount that is summed over each file.
EXPORTED_AMOUNTS = {
    "order_settlement": "net_amount",
    "packet_reconciliation": "seller_product_amount",
    "return_details": "total_actual_settlement",
    "order_charges": "total_actual_settlement",
}


class ExportError(RuntimeError):
    """An exported file doesn't hold the report it was written from."""


def export_checked(report: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write a report as headed CSV and read it back: its rows, and how many are missing and extra."""
    spark = report.sparkSession
    # kept once, so that the file is compared with the very rows it was written from
    report.write.parquet(kept := fresh_folder(spark, "export"))
    rows = spark.read.schema(report.schema).parquet(kept)
    files.export_report(rows, path)
    back = files.read_export(spark, path, rows.schema)
    return back, *files.compare_rows(rows, back).first()


def export_proved(report: DataFrame, path: str) -> DataFrame:
    """Write a report as headed CSV and return its rows as read back; raises ``ExportError`` if they differ."""
    back, missing, extra = export_checked(report, path)
    if missing or extra:
        raise ExportError(f"{path} lacks {missing} rows and has {extra} others")
    return back


def export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full reports as CSV and prove that each file reads back as its report.

    Raises ``ExportError`` if a file differs.
    """
    r, root, found = _reports(spark, folder), fresh_folder(spark, "exports"), []
    reports = {
        "order_settlement": L.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt),
        "packet_reconciliation": packets.packet_reconciliation(r.fwd, r.sales),
        "return_details": returns.return_details(r.rev),
        "order_charges": charges.order_charges(r.fwd, pattern=""),
    }
    for name, report in reports.items():
        back, missing, extra = export_checked(report, f"{root}/{name}")
        if missing or extra:
            raise ExportError(f"{root}/{name} lacks {missing} rows of {name} and has {extra} others")
        total = F.coalesce(F.sum(EXPORTED_AMOUNTS[name]), F.lit(0)).cast(OUT_MONEY)
        found.append((name, *back.agg(F.count("*"), total).first(), missing, extra))
    columns = "report string, rows bigint, amount_sum decimal(20,2), missing_rows bigint, extra_rows bigint"
    return spark.createDataFrame(found, columns).select("report", "rows", "missing_rows", "extra_rows", "amount_sum")


def ledger_from_tables(spark: SparkSession, canonical_root: str) -> DataFrame:
    """The order ledger over stored reports, written beside them as ``order_settlement``; a rerun replaces it."""
    r = files.read_report_tables(spark, canonical_root)
    path = f"{canonical_root.rstrip('/')}/order_settlement"
    L.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reports of ``portal_files`` as canonical tables and list every record as it was stored.

    Each record has its place (``file_no``, ``record_no``), ids and ``amount``: the
    price of a sale, the settlement of a payment or the value of a return.
    ``settled_sum`` adds up its settlement-date columns.
    """
    exported = read_raw_report(spark, folder, "portal_files")
    ranks, root = csv_files.file_ranks(exported), fresh_folder(spark, "csv-reports")
    ingest_csv_files(exported, ranks, root)
    return catalog.stored_records(files.read_report_tables(spark, root), ranks)


def files_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """From the CSV files in ``portal_files`` to the order ledger, by way of stored tables."""
    exported, root = read_raw_report(spark, folder, "portal_files"), fresh_folder(spark, "csv-ledger")
    ingest_csv_files(exported, csv_files.file_ranks(exported), root)
    return ledger_from_tables(spark, root)


def export(spark: SparkSession, folder: str, report: str, path: str, fmt: str = "csv") -> None:
    """Run one report of this module over an upload folder and write all its rows to ``path``.

    ``fmt`` is ``csv`` (headed) or ``parquet``; nothing is capped.
    """
    job = globals().get(report)
    if job is None or report.startswith("_") or report in ("export", "ingest_uploads"):
        raise ValueError(f"unknown report {report!r}")
    files.export_report(job(spark, folder), path, fmt=fmt)
