"""Build small raw report tables for tests.

All values are made up for the tests.  Cells are text, as a portal export
would give them; ``line_no`` is numbered in the order rows are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paytrail.sources.reports import (
    ReportSet,
    load_forward_report,
    load_reverse_report,
    load_rt_report,
    load_rto_report,
    load_sales_sheet,
)


def raw(spark: SparkSession, columns: list[str], rows: list[tuple], month: str = "January 2026", start: int = 1) -> DataFrame:
    """Text cells under ``columns``, plus ``line_no`` and ``report_month``."""
    schema = StructType(
        [StructField("line_no", LongType()), StructField("report_month", StringType())]
        + [StructField(c, StringType()) for c in columns]
    )
    data = [(start + i, month, *[None if v is None else str(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


FWD_LEDGER_COLS = [
    "order_release_id",
    "packet_id",
    "total_commission_plus_tcs_tds_deduction",
    "total_logistics_deduction",
    "forwardAdditionalCharges_prepaid",
    "forwardAdditionalCharges_postpaid",
    "total_actual_settlement",
    "amount_pending_settlement",
    "seller_product_amount",
]
REV_LEDGER_COLS = [
    "order_release_id",
    "total_commission_plus_tcs_tds_deduction",
    "total_logistics_deduction",
    "reverseAdditionalCharges_prepaid",
    "reverseAdditionalCharges_postpaid",
    "amount_pending_settlement",
    "total_actual_settlement",
]
SALES_COLS = ["order_release_id", "order_id", "packet_id", "seller_price", "invoiceamount", "order_status", "payment_method"]
RTO_COLS = ["courier_code", "awb_number", "order_release_id", "rto_value"]
RT_COLS = ["return_request_id", "return_reason", "order_release_id", "rt_value"]


def report_set(spark, sales_rows, fwd_rows, rev_rows, rto_rows=(), rt_rows=()) -> ReportSet:
    return ReportSet(
        sales=load_sales_sheet(raw(spark, SALES_COLS, list(sales_rows))),
        fwd=load_forward_report(raw(spark, FWD_LEDGER_COLS, list(fwd_rows))),
        rev=load_reverse_report(raw(spark, REV_LEDGER_COLS, list(rev_rows))),
        rto=load_rto_report(raw(spark, RTO_COLS, list(rto_rows))),
        rt=load_rt_report(raw(spark, RT_COLS, list(rt_rows))),
    )


def by_key(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
