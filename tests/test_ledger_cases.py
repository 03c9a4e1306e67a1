"""Hand-worked ledger and packet cases, one order or packet per rule."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paytrail.plans import ledger
from tests.helpers import by_key, report_set
from paytrail.sources.reports import load_forward_report, load_sales_sheet


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# Forward rows: order, packet, ctt, logistics, add_pre, add_post, actual, pending, amount.
FWD = [
    ("G1", "p1", -150, -50, 0, 0, 800, 0, 1000),
    ("G2", "p2", -150, -50, 0, 0, 798, 0, 1000),
    ("G3", "p3", -150, -50, 0, 0, 797.99, 0, 1000),
    ("G4", "p4", -150, -50, 0, 0, 850, 0, 1000),
    ("G6", "p6", -150, -50, 0, 0, 0, 800, 1000),
    ("G7", "p7", -150, -50, 0, 0, 0, 0, 1000),
    ("G8", "p8", -150, -50, -10, -5, 785, 0, 1000),
    ("G9", "p9", -150, -50, 0, 0, 800, 0, 1000),
    ("G10", "p10a", -150, -50, 0, 0, 800, 0, 1000),
    ("G10", "p10b", 30, -50, 0, 0, 400, 0, 500),
    ("G12", "p12", -150, -50, 0, 0, 800, 0, 1000),
]
# Reverse rows: order, ctt, logistics, add_pre, add_post, pending, actual.
REV = [
    ("G7", 0, 0, 0, 0, 40, 0),
    ("G8", 150, -60, -10, 0, 0, -100),
    ("G9", 20, -60, 0, 0, 40, -10),
]
# Sales rows: order, order id, packet, price, invoice, status, method.
SALES = [
    ("G1", "G1", "p1", 1000, 1000, "C", "on"),
    ("G2", "G2", "p2", 1000, 1000, "C", "on"),
    ("G3", "G3", "p3", 1000, 1000, "C", "on"),
    ("G4", "G4", "p4", 1000, 1000, "C", "on"),
    ("G5", "G5", "p5", 1000, 1000, "RTO", "cod"),
    ("G6", "G6", "p6", 1000, 1000, "C", "on"),
    ("G7", "G7", "p7", 1000, 1000, "C", "on"),
    ("G8", "G8", "p8", 1000, 1000, "C", "on"),
    ("G9", "G9", "p9", 1000, 1000, "C", "on"),
    ("G10", "G10", "p10a", 1000, 1000, "C", "on"),
    ("G10", "G10", "p10b", 500, 500, "SH", "cod"),
    ("G11", "G11", "p11", "abc", 1000, "C", "on"),
]
RTO = [("c1", "a1", "G5", 300), ("c1", "a2", "G5", 400), ("c1", "a3", "G9", 5)]
RT = [("r1", "size", "G8", 1000), ("r2", "size", "G9", 7)]

EXPECTED = {
    # order: type, calculated, difference, deducted, net, status
    "G1": ("Sale", 800, 0, 0, 800, "Received"),
    "G2": ("Sale", 800, 2, 0, 798, "Received"),
    "G3": ("Sale", 800, 2.01, 0, 797.99, "Pending"),
    "G4": ("Sale", 800, -50, 0, 850, "Received"),
    "G5": ("Sale + RTO", 1000, 1000, 0, 0, "Not Received"),
    "G6": ("Sale", 800, 800, 0, 0, "Pending"),
    "G7": ("Sale", 800, 800, 0, 0, "Not Received"),
    "G8": ("Sale + RT", 785, 0, 100, 685, "Received"),
    "G9": ("Sale + RTO + RT", 800, 0, -40, 840, "Pending"),
    "G10": ("Sale", 780, -420, 0, 1200, "Received"),
    "G11": ("Sale", 0, 0, 0, 0, "Not Received"),
}


@pytest.fixture(scope="module")
def ledger_rows(spark):
    r = report_set(spark, SALES, FWD, REV, RTO, RT)
    return ledger.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt)


def test_each_rule_gives_its_status(ledger_rows):
    rows = by_key(ledger_rows, "order_id")
    assert set(rows) == set(EXPECTED), "an order with payments but no sale must not appear"
    for order, (otype, calc, diff, deducted, net, status) in EXPECTED.items():
        row = rows[order]
        assert row["order_type"] == otype, order
        assert row["fwd_calculated"] == D(calc), order
        assert row["fwd_difference"] == D(diff), order
        assert row["rev_deducted"] == D(deducted), order
        assert row["net_amount"] == D(net), order
        assert row["payment_status"] == status, order


def test_last_return_line_gives_the_value(ledger_rows):
    rows = by_key(ledger_rows, "order_id")
    assert rows["G5"]["rto_value"] == D(400)
    assert rows["G9"]["rto_value"] == D(5) and rows["G9"]["rt_value"] == D(7)
    assert rows["G1"]["rto_value"] == D(0)


def test_multi_line_order_takes_first_line_price(ledger_rows):
    rows = by_key(ledger_rows, "order_id")
    assert rows["G10"]["seller_price"] == D(1000)
    assert rows["G10"]["order_status"] == "C"


def test_headline_figures(ledger_rows):
    k = ledger.settlement_kpis(ledger_rows).first().asDict()
    assert (k["orders"], k["received"], k["pending"], k["not_received"]) == (11, 5, 3, 3)
    assert k["price_at_risk"] == D(2000)
    assert k["fwd_pending_total"] == D(800)
    assert k["net_total"] == D(5970.99)
    assert (k["sale_only_orders"], k["rto_orders"], k["rt_orders"], k["any_return_orders"]) == (8, 2, 2, 3)
    assert k["received_pct"] == pytest.approx(5 / 11 * 100)


def test_summary_adds_up_to_headline(ledger_rows):
    summary = ledger.settlement_summary(ledger_rows).collect()
    assert sum(r["orders"] for r in summary) == 11
    at_risk = sum(r["price_sum"] for r in summary if r["payment_status"] == "Not Received")
    assert at_risk == D(2000)
    e = ledger.exception_totals(ledger_rows).first()
    assert (e["not_received_orders"], e["pending_orders"]) == (3, 3)
    assert e["rev_pending_total"] == D(40)


def test_search_filters_all_hold(ledger_rows):
    out = ledger.settlement_search(ledger_rows, ["Sale", "Sale + RT"], ["Received"], pattern="g1", min_diff=0)
    assert {r["order_id"] for r in out.collect()} == {"G1", "G10"}
    assert ledger.settlement_search(ledger_rows, [], ["Received"]).count() == 0
    big = ledger.settlement_search(ledger_rows, ["Sale"], ["Received", "Pending"], pattern="", min_diff=100)
    assert {r["order_id"] for r in big.collect()} == {"G6", "G10"}


# Packet cases: packet, forward amount, pending, invoice.
PACKETS = [("a", 100, 0, 101.99), ("b", 100, 0, 102), ("c", 100, 80, 100), ("d", 100, 80, None), ("e", 100, 0, None), ("f", None, None, 100)]
PACKET_STATUS = {
    "a": "Matched",
    "b": "Amount Mismatch",
    "c": "Matched",
    "d": "PG Only - Settlement Pending",
    "e": "PG Only - Settled",
    "f": "Sales Only - Not in PG",
}
