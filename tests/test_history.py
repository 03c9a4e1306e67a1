"""History store: monthly close, reruns, month pruning, upserts and new-month reconciliation."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.plans import history as P
from paytrail.sources import history as H
from paytrail.sources.reports import ReportSet, load_report_set
from tests.compare import rows_of_spark

UTC = dt.timezone.utc


def _months(reports: ReportSet) -> list[str]:
    labels = {r[0] for r in reports.sales.select("report_month").distinct().collect()}
    return sorted(labels, key=lambda m: dt.datetime.strptime("1 " + m, "%d %B %Y"))


def _close(month: str) -> dt.datetime:
    d = dt.datetime.strptime("1 " + month, "%d %B %Y")
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.datetime(y, m, 5, tzinfo=UTC)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    reports = load_report_set(spark, small)
    s = H.HistoryStore(spark, str(tmp_path_factory.mktemp("history")))
    for m in _months(reports):
        P.monthly_close(reports, m, _close(m), s)
    return s


def test_stored_ledger_equals_snapshot(spark, small, store):
    stored = rows_of_spark(store.scan(H.LEDGER_TABLE).select(*P.LEDGER_COLUMNS, "month_label", "saved_at"))
    snapshot = rows_of_spark(jobs.settlement_snapshot(spark, small))
    assert sorted(stored, key=str) == sorted(snapshot, key=str)


def test_close_twice_replaces_the_month(spark, small, store):
    reports = load_report_set(spark, small)
    month = _months(reports)[0]
    before = store.scan(H.FORWARD_TABLE, [month]).count()
    entries = store.catalog().count()
    written = P.monthly_close(reports, month, _close(month), store)
    assert store.scan(H.FORWARD_TABLE, [month]).count() == before
    assert dict((t, n) for t, _, n in written)[H.FORWARD_TABLE] == before
    assert store.catalog().count() == entries + len(written)


def test_a_table_without_lines_is_cleared_for_the_month(spark, small, tmp_path):
    reports, at = load_report_set(spark, small), _close("March 2026")
    store = H.HistoryStore(spark, str(tmp_path / "history"))
    for month in ("February 2026", "March 2026"):
        P.monthly_close(reports, month, at, store)
    others = store.scan(H.RT_TABLE, ["February 2026"]).count()
    without = dataclasses.replace(reports, rt=reports.rt.where("report_month <> 'March 2026'"))
    written = P.monthly_close(without, "March 2026", at, store)
    assert H.RT_TABLE not in {t for t, _, _ in written} and len(written) == 5
    assert store.scan(H.RT_TABLE, ["March 2026"]).count() == 0 and store.scan(H.RT_TABLE).count() == others > 0
    assert store.catalog().where("rows = 0").count() == 0


def test_a_close_that_stops_leaves_the_old_month(spark, small, tmp_path, monkeypatch):
    reports, at = load_report_set(spark, small), _close("March 2026")
    store = H.HistoryStore(spark, str(tmp_path / "history"))
    P.monthly_close(reports, "March 2026", at, store)
    before = {t: store.scan(t).count() for t in H.STORED_TABLES}
    half = ReportSet(*(t.where("line_no % 2 = 0") for t in reports.tables()))
    stage = store.stage

    def stop_at_ledger(df, table, month, saved_at):
        if table == H.LEDGER_TABLE:
            raise RuntimeError("stopped")
        return stage(df, table, month, saved_at)

    monkeypatch.setattr(store, "stage", stop_at_ledger)
    with pytest.raises(RuntimeError, match="stopped"):
        P.monthly_close(half, "March 2026", at, store)
    assert {t: store.scan(t).count() for t in H.STORED_TABLES} == before
    monkeypatch.undo()
    P.monthly_close(half, "March 2026", at, store)
    assert all(0 < store.scan(t).count() < before[t] for t in H.STORED_TABLES)


def test_month_filter_prunes_partitions(store):
    plan = store.scan(H.LEDGER_TABLE, ["March 2026"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "March 2026" in plan


def test_saved_months_and_catalog_order(store):
    months = P.saved_months(store.catalog()).collect()
    assert [r["month_label"] for r in months] == sorted(r["month_label"] for r in months)
    listed = P.list_saved_reports(store.catalog()).collect()
    stamps = [r["saved_at"] for r in listed]
    assert stamps == sorted(stamps, reverse=True)


def test_upsert_replaces_only_covered_orders_and_is_idempotent(spark, small, store, tmp_path):
    reports = load_report_set(spark, small)
    sales = reports.sales.where(F.col("report_month") == "March 2026")
    new = P.new_month_reconciliation(sales, store)
    stamp = dt.datetime(2026, 4, 10, tzinfo=UTC)
    other_before = rows_of_spark(store.scan(H.LEDGER_TABLE).where(F.col("month_label") != "March 2026"))
    n = P.save_new_month(new, store, "March 2026", stamp)
    after_once = rows_of_spark(store.scan(H.LEDGER_TABLE))
    P.save_new_month(new, store, "March 2026", stamp)
    after_twice = rows_of_spark(store.scan(H.LEDGER_TABLE))
    assert sorted(after_once, key=str) == sorted(after_twice, key=str)
    assert P.save_new_month(new.where("false"), store, "March 2026", stamp) == 0
    assert store.scan(H.LEDGER_TABLE).count() == len(after_twice)
    march = store.scan(H.LEDGER_TABLE, ["March 2026"])
    assert march.where(F.col("saved_at") == F.lit(stamp)).count() == n == new.count()
    assert sorted(rows_of_spark(store.scan(H.LEDGER_TABLE).where(F.col("month_label") != "March 2026")), key=str) == sorted(
        other_before, key=str
    )


def test_new_month_reconciliation_equals_ledger_over_same_lines(spark, small, store):
    reports = load_report_set(spark, small)
    sales = reports.sales.where(F.col("report_month") == "March 2026")
    got = rows_of_spark(P.new_month_reconciliation(sales, store))
    want = rows_of_spark(
        jobs.L.order_settlement(sales, reports.fwd, reports.rev, reports.rto, reports.rt)
    )
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_payment_history_fails(spark, small, store):
    sales = load_report_set(spark, small).sales
    with pytest.raises(P.EmptyHistoryError):
        P.new_month_reconciliation(sales, store, fwd_months=["December 1999"])


def test_all_months_and_late_settled(spark, small):
    reports = load_report_set(spark, small)
    snap = P.settlement_snapshot(reports)
    every = P.all_months_reconciliation(reports)
    assert snap.count() == every.count()
    late = P.late_settled_orders(snap, every).collect()
    assert all(r["final_status"] == "Received" and r["month_status"] in ("Not Received", "Pending") for r in late)


def test_stored_inputs_keep_every_canonical_column(spark, small, store):
    reports = load_report_set(spark, small)
    for table, df in ((H.FORWARD_TABLE, reports.fwd), (H.REVERSE_TABLE, reports.rev), (H.SALES_TABLE, reports.sales),
                      (H.RTO_TABLE, reports.rto), (H.RT_TABLE, reports.rt)):
        stored = store.scan(table)
        assert set(df.columns) <= set(stored.columns), table
        assert {"month_label", "saved_at"} <= set(stored.columns)


def test_shared_pass_equals_separate_ledgers(spark, data_root):
    reports = load_report_set(spark, os.path.join(data_root, "odd"))
    snap, every = P.month_and_all_months(reports)
    assert sorted(rows_of_spark(snap), key=str) == sorted(rows_of_spark(P.settlement_snapshot(reports)), key=str)
    assert sorted(rows_of_spark(every), key=str) == sorted(rows_of_spark(P.all_months_reconciliation(reports)), key=str)


def test_shared_pass_without_checkpoint_folder(spark, small, monkeypatch):
    reports = load_report_set(spark, small)
    with_folder = P.month_and_all_months(reports)
    monkeypatch.setattr(P, "has_checkpoint_dir", lambda session: False)
    lazy = P.month_and_all_months(reports)
    for a, b in zip(with_folder, lazy):
        assert sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


def test_threads_publish_one_after_the_other(spark, scratch):
    store = H.HistoryStore(spark, f"{scratch}/shared")
    months = ["January 2026", "February 2026", "March 2026"]
    saves = [H.Save(H.SALES_TABLE, m, 1, H.close_time(m), m) for m in months]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda s: store.publish([s]), saves))
    assert sorted(r["number"] for r in store._entries().collect()) == [1, 2, 3]


def test_a_close_reads_the_reports_once_for_its_ledger(spark, small, tmp_path, monkeypatch):
    reports = load_report_set(spark, small)
    store = H.HistoryStore(spark, str(tmp_path / "history"))
    stage, read = store.stage, {}

    def noting(df, table, month, saved_at):
        read[table] = df.inputFiles()
        return stage(df, table, month, saved_at)

    monkeypatch.setattr(store, "stage", noting)
    P.monthly_close(reports, "March 2026", _close("March 2026"), store)
    assert read[H.LEDGER_TABLE] and all(f"/{H.SUMS_TABLE}/" in f for f in read[H.LEDGER_TABLE])
