"""Edge rules of the reports: null keys, one-sided groups, ties, UTR legs and date columns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from paytrail.operators.ranking import global_rank
from paytrail.plans import catalog, overview
from paytrail.plans.taxes import tax_credit_statement
from paytrail.sources.reports import load_forward_report, load_reverse_report
from tests.helpers import raw
from pyspark.sql import functions as F


def _fwd(spark, cols, rows, **kw):
    base = ["order_release_id", "packet_id", "seller_product_amount", "total_actual_settlement"]
    return load_forward_report(raw(spark, base + cols, rows, **kw))


def _rev(spark, cols, rows):
    return load_reverse_report(raw(spark, ["order_release_id", "total_actual_settlement"] + cols, rows))


def test_ranking_ties_and_global_rank(spark):
    df = spark.createDataFrame(
        [(f"S{i:03d}", i % 7, float(i % 5)) for i in range(200)], "sku_code string, orders long, amount_sum double"
    ).repartition(6)
    order = [F.desc("amount_sum"), F.desc("orders"), F.asc("sku_code")]
    ranked = [r["sku_code"] for r in global_rank(df, order, partitions=5).orderBy("rank").collect()]
    expected = [r["sku_code"] for r in df.orderBy(*order).collect()]
    assert ranked == expected
    ranks = [r["rank"] for r in global_rank(df, order, partitions=5).collect()]
    assert sorted(ranks) == list(range(1, 201))


def test_calendar_dates_on_either_side(spark):
    fwd = _fwd(spark, ["Settlement_on_2026_01_07", "Settlement_on_2026_01_14", "Settlement_on_2025_12_31"],
               [("1", "a", 1, 1, "10", "0", "5"), ("2", "b", 1, 1, "20", "0", "-5")])
    rev = _rev(spark, ["Settlement_on_2026_01_07", "Settlement_on_2026_02_04"], [("1", -1, "-30", "-4")])
    got = {r["settlement_date"].isoformat(): (r["forward_sum"], r["reverse_sum"], r["net_sum"]) for r in overview.settlement_calendar(fwd, rev).collect()}
    # 2026-01-14 is zero on both sides and left out; 2025-12-31 sums to 0 forward and is absent in reverse.
    assert got == {"2026-01-07": (Decimal("30.00"), Decimal("-30.00"), Decimal("0.00")), "2026-02-04": (Decimal("0.00"), Decimal("-4.00"), Decimal("-4.00"))}


def test_overview_handles_empty_forward(spark):
    fwd = _fwd(spark, [], [])
    rev = _rev(spark, [], [("1", -10)])
    k = overview.overview_kpis(fwd, rev).first()
    assert k["forward_rows"] == 0 and k["return_rows"] == 1
    assert k["return_rate_pct"] is None and k["mean_amount"] is None
    assert k["reverse_settled_abs"] == Decimal("10.00") and k["net_settled"] == Decimal("-10.00")
    modes = {r["mode"]: r["share_pct"] for r in overview.payment_mode_split(fwd).collect()}
    assert modes == {"Prepaid (Online)": None, "Postpaid (COD)": None}


def test_storage_names_are_sanitized(spark):
    from paytrail.sources.reports import sanitize_columns

    df = spark.createDataFrame([(1, 2, 3)], "`Amount (Rs)` int, `Zone/Region` int, plain int")
    assert sanitize_columns(df).columns == ["Amount_Rs", "Zone_Region", "plain"]


def test_unreadable_amounts_lists_cells_as_given(spark):
    columns = ["order_release_id", "packet_id", "seller_product_amount", "total_actual_settlement"]
    cells = raw(spark, columns, [("1", "a", " 1,200.00 ", "1e3"), ("2", "b", " ", "NaN"), ("3", "c", None, " 12.50 ")])
    got = {(r["line_no"], r["column_name"], r["cell_text"]) for r in catalog.unreadable_amounts({"pg_forward": cells}).collect()}
    assert got == {(1, "seller_product_amount", " 1,200.00 "), (2, "total_actual_settlement", "NaN")}


def test_a_payment_reported_again_claims_no_tax_twice(spark):
    # made-up packets: p1 is reported again a month later, and two lines have no packet id
    columns = ["order_release_id", "packet_id", "shipping_state", "seller_product_amount", "tcs_amount", "tds_amount", "total_actual_settlement"]
    january = raw(spark, columns, [("1", "p1", "Goa", 100, "-5", "-1", 1), ("2", None, "Goa", 50, "-2", "NA", 1), ("3", " ", None, 10, "-1", "-1", 1)])
    february = raw(spark, columns, [("1", " p1", "Goa", 100, "-5", "-1", 1)], month="February 2026", start=9)
    back = raw(spark, columns, [("1", "p1", "Goa", 40, "2", "1", -1)], month="February 2026")
    found = tax_credit_statement(load_forward_report(january.union(february)), load_reverse_report(back)).collect()
    got = {(r.report_month, r.shipping_state): tuple(map(int, tuple(r)[2:])) for r in found}
    assert got == {
        ("January 2026", "Goa"): (150, 0, 7, 0, 7, 1, 0, 1),
        ("January 2026", None): (10, 0, 1, 0, 1, 1, 0, 1),
        ("February 2026", "Goa"): (0, 40, 0, 2, -2, 0, 1, -1),
    }
