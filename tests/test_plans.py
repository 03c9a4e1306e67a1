"""Plan shape: no Python evaluation, no cross joins, pruned scans and pushed filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.sources.reports import load_report_set

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.zone_returns(spark, sf0001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert schema.startswith("ReadSchema: struct<shipment_zone_classification:string>")


def test_month_filter_reaches_the_scan(spark, sf0001):
    reports = load_report_set(spark, sf0001).for_month("March 2026")
    plan = _plan(reports.fwd.select("line_no"))
    assert "PushedFilters: [IsNotNull(report_month), EqualTo(report_month,March 2026)]" in plan


def test_a_months_ledger_adds_up_without_sorting(spark, sf0001):
    from paytrail.plans.order_sums import ledger_of_month, ledger_of_sold, order_sums

    sums = order_sums(load_report_set(spark, sf0001).for_month("March 2026")).localCheckpoint()
    ledger = ledger_of_month(sums)
    assert "SortAggregate" not in _plan(ledger)
    assert sorted(map(str, ledger.collect())) == sorted(map(str, ledger_of_sold(sums).collect()))


def test_results_survive_repartitioning(spark, sf0001):
    r = load_report_set(spark, sf0001)
    from paytrail.plans.ledger import order_settlement

    a = order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt)
    b = order_settlement(*(t.repartition(7, F.rand(seed=3)) for t in r.tables()))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
