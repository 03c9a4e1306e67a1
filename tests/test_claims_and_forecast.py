"""Claims, the tie-out of report lines and the payout forecast on small made-up reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paytrail.plans import claims, ledger
from paytrail.plans.forecast import payout_forecast
from paytrail.sources.reports import REPORT_FILES, load_forward_report, load_reverse_report, load_sales_sheet
from tests.helpers import FWD_LEDGER_COLS, REV_LEDGER_COLS, raw, report_set


def small_reports(spark):
    sales = [("1", "1", "p2", 100, 100, "C", "on"), ("1", "1", " p1", 40, 40, "C", "on"), ("2", "2", "q", 80, 80, "C", "on"), ("3", "3", None, 60, 60, "RTO", "on"), (None, "", "z", 5, 5, "C", "on")]
    fwd = [("2", "q", 0, 0, 0, 0, 50, 10, 80), ("9", "n", 0, 0, 0, 0, 7, 0, 7)]
    return report_set(spark, sales, fwd, [("9", 0, 0, 0, 0, 0, "-30")], [("c", "a", "3", 1), ("c", "a", "3", 2)])


def test_each_reason_to_claim(spark):
    r = small_reports(spark)
    rev = load_reverse_report(
        raw(spark, [*REV_LEDGER_COLS, "return_type", "packet_id"], [("9", 0, 0, 0, 0, 0, "-30", None, "n"), ("2", 0, 0, 0, 0, 0, "-30", "exchange", "q"), ("3", 0, 0, 0, 0, 0, "-30", None, "x")])
    )
    missing = spark.createDataFrame([("2", Decimal(50)), ("1", Decimal(2))], "order_id string, missing_sum decimal(20,2)")
    book = ledger.order_settlement(r.sales, r.fwd, rev, r.rto, r.rt)
    got = {tuple(x) for x in claims.claims(book, missing, r.sales, r.fwd, rev, r.rto, r.rt).collect()}
    assert got == {
        ("1", "Unpaid", Decimal(100), "p1,p2"),
        ("2", "Short paid", Decimal(20), "q"),
        ("2", "Not credited", Decimal(50), "q"),
        ("9", "No return found", Decimal(30), "n"),
    }


def test_every_line_has_its_place(spark):
    r = small_reports(spark)
    found = claims.ledger_tie_out({name: getattr(r, key) for key, name in REPORT_FILES.items()})
    book = ledger.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt)
    got = {(x.report, x.placement): (x.lines, int(x.amount_sum)) for x in claims.check_tie_out(found, book).collect()}
    assert got == {
        ("sales_sheet", "In ledger"): (3, 240),
        ("sales_sheet", "Other line of the order"): (1, 40),
        ("sales_sheet", "No order id"): (1, 5),
        ("pg_forward", "In ledger"): (1, 50),
        ("pg_forward", "Order not sold"): (1, 7),
        ("pg_reverse", "Order not sold"): (1, -30),
        ("rto_report", "In ledger"): (1, 2),
        ("rto_report", "Other line of the order"): (1, 1),
    }
    with pytest.raises(claims.TieOutError, match="fwd_received"):
        claims.check_tie_out(found, book.where("order_id <> '2'").unionByName(book.where("order_id = '2'").withColumn("fwd_received", book.fwd_received - 1)))


def test_later_lines_change_only_what_was_paid(spark):
    dates = ["Settlement_on_2026_03_18", "Settlement_on_2026_03_25", "Settlement_on_2026_04_01"]
    columns = ["order_release_id", "order_id", "packet_id", "seller_price", "order_packed_date"]
    sold = raw(spark, columns, [("1", "1", "a", 100, "2026-03-11"), ("2", "2", "b", 300, "2026-03-18"), ("3", "3", "c", 200, "2026-03-25"), ("4", "4", "d", 0, "unknown")], month="March 2026")
    nothing = ["0"] * (len(FWD_LEDGER_COLS) - 2)
    paid = raw(spark, [*FWD_LEDGER_COLS, *dates], [("1", "a", *nothing, 60, 0, 0), ("2", "b", *nothing, 0, 180, 0)], month="March 2026")
    later = raw(spark, [*FWD_LEDGER_COLS, *dates], [("3", "c", *nothing, 0, 900, 110)], month="April 2026", start=9)

    def forecast(sales, fwd):
        return [tuple(x) for x in payout_forecast(load_sales_sheet(sales), load_forward_report(fwd), dt.date(2026, 3, 31)).collect()]

    day = dt.date(2026, 4, 1)
    assert forecast(sold, paid) == [(day, Decimal(120), Decimal(0))]
    assert forecast(sold, paid.union(later)) == [(day, Decimal(120), Decimal(110))]
    assert forecast(sold.limit(0), later) == [(day, Decimal(0), Decimal(110))]
    assert forecast(sold, paid.limit(0)) == [(day, Decimal(0), Decimal(0))]
