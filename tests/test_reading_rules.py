"""Reading rules for dirty cells, and loader binding and validation."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytrail.functions.cleaning import clean_id, money, packed_day
from paytrail.sources.reports import (
    MissingColumnError,
    load_forward_report,
    load_reverse_report,
    load_rt_report,
    load_rto_report,
    load_sales_sheet,
)
from tests.helpers import raw

MONEY_CASES = [
    ("935.20", Decimal("935.2")),
    ("-87", Decimal("-87")),
    (" 12.50 ", Decimal("12.5")),
    ("\t7\t", Decimal("7")),
    ("1e3", Decimal("1000")),
    ("+5", Decimal("5")),
    ("", Decimal("0")),
    ("NA", Decimal("0")),
    ("NaN", Decimal("0")),
    ("-", Decimal("0")),
    ("abc", Decimal("0")),
    ("n/a", Decimal("0")),
    ("1,200.00", Decimal("0")),
    ("Infinity", Decimal("0")),
    (None, Decimal("0")),
]


def test_money_cells(spark):
    df = spark.createDataFrame([(v,) for v, _ in MONEY_CASES], "s string")
    got = [r[0] for r in df.select(money(F.col("s"))).collect()]
    assert got == [e for _, e in MONEY_CASES]


def test_ids_trimmed_and_blank_is_null(spark):
    df = spark.createDataFrame([(" 123 ",), ("\t0123",), ("",), ("  ",), (None,), ("12 3",)], "s string")
    got = [r[0] for r in df.select(clean_id(F.col("s"))).collect()]
    assert got == ["123", "0123", None, None, None, "12 3"]


def test_packed_day_formats(spark):
    cases = ["2026-01-02", "2026-01-02 10:11:12", " 2026-03-04 ", "05-02-2026 10:00", "unknown", None, "2026-02-30", "2026-1-2"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [None if r[0] is None else r[0].isoformat() for r in df.select(packed_day(F.col("s"))).collect()]
    assert got == ["2026-01-02", "2026-01-02", "2026-03-04", None, None, None, None, None]


def test_forward_requires_columns(spark):
    with pytest.raises(MissingColumnError):
        load_forward_report(raw(spark, ["order_release_id", "packet_id", "seller_product_amount"], [("1", "p", "5")]))


def test_forward_absent_money_is_zero_and_load_is_idempotent(spark):
    df = raw(spark, ["order_release_id", "packet_id", "seller_product_amount", "total_actual_settlement", "Settlement_on_2026_01_07"],
             [(" 1 ", "0p", "10", "abc", "3")])
    once = load_forward_report(df)
    row = once.first()
    assert row["order_release_id"] == "1" and row["packet_id"] == "0p"
    assert row["total_commission"] == Decimal("0") and row["total_actual_settlement"] == Decimal("0")
    assert row["Settlement_on_2026_01_07"] == Decimal("3")
    twice = load_forward_report(once)
    assert twice.collect() == once.collect()
    assert twice.columns == once.columns


def test_reverse_requires_columns(spark):
    with pytest.raises(MissingColumnError):
        load_reverse_report(raw(spark, ["order_release_id"], [("1",)]))


def test_sales_binding_by_alias_and_position(spark):
    cols = ["Order_Release_Id", "packet_id", "Seller_Price"]
    s = load_sales_sheet(raw(spark, cols, [(" 9 ", "p", "12.5")])).first()
    assert s["order_release_id"] == "9" and s["seller_price"] == Decimal("12.5")
    with pytest.raises(MissingColumnError):
        load_sales_sheet(raw(spark, ["order_release_id", "packet_id"], [("1", "p")]))
    wide = [f"c{i}" for i in range(50)]
    row = tuple(str(i) for i in range(50))
    s2 = load_sales_sheet(raw(spark, wide, [row])).first()
    # Sixth column (index 5) is the order id and the 47th (index 46) the price, counting line_no and report_month.
    assert s2["order_release_id"] == "3" and s2["seller_price"] == Decimal("44")


def test_sales_clashing_case_headers(spark):
    cols = ["order_release_id", "seller_price", "Seller_Price"]
    s = load_sales_sheet(raw(spark, cols, [("1", "10", "20")])).first()
    assert s["seller_price"] == Decimal("10")


def test_return_reports_bind_by_position_and_default_empty(spark):
    rto = load_rto_report(raw(spark, ["courier_code", "awb_number", "order_release_id", "rto_reason", "rto_value"],
                              [("c", "a", " 77 ", None, "1,2")]))
    r = rto.first()
    assert r["order_release_id"] == "77" and r["rto_value"] == Decimal("0")
    empty = load_rto_report(None, spark=spark)
    assert empty.count() == 0 and "rto_value" in empty.columns
    rt = load_rt_report(None, spark=spark)
    assert rt.count() == 0 and "customer_comment" in rt.columns


def test_comment_text_passes_byte_for_byte(spark):
    # Made-up customer comment with accents, mixed scripts and a long tail.
    text = "Tissu abîmé — रंग अलग है " + "x" * 3000
    rt = load_rt_report(raw(spark, ["return_request_id", "return_reason", "order_release_id", "customer_comment", "rt_value"],
                            [("r", "why", "5", text, "12")]))
    assert rt.first()["customer_comment"] == text
