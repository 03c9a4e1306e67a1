"""The command-line entry: listing reports and exporting one."""

from __future__ import annotations

import os

import pytest

from paytrail import jobs
from paytrail.__main__ import _reports, main
from paytrail.plans.ledger import LEDGER_COLUMNS
from paytrail.sources.history import CLOSED_TABLE, LEDGER_TABLE, STORED_TABLES, HistoryStore


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == _reports()
    assert {"order_settlement", "packet_reconciliation", "utr_ledger", "late_settled_orders"} <= set(listed)
    assert "export" not in listed and "ingest_uploads" not in listed


def test_exports_a_report(spark, sf0001, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["settlement_kpis", sf0001, out]) == 0
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = "".join(open(os.path.join(out, f)).read() for f in parts).strip().splitlines()
    assert lines[0].startswith("orders,sale_only_orders") and len(lines) == 2


def test_ingests_typed_tables(spark, sf0001, scratch):
    root = os.path.join(scratch, "typed")
    assert main(["ingest", sf0001, root]) == 0
    back = spark.read.parquet(os.path.join(root, "pg_forward"))
    assert "report_month" in back.columns and back.count() > 0


def test_closes_and_reconciles_months(spark, sf0001, scratch, capsys):
    root, rows = os.path.join(scratch, "history"), {}
    for month in ("January 2026", "February 2026"):
        assert main(["close", sf0001, root, "--month", month]) == 0
        rows[month] = dict(line.split(f"\t{month}\t") for line in capsys.readouterr().out.splitlines())
    assert set(rows["January 2026"]) == set(STORED_TABLES) and int(rows["January 2026"][LEDGER_TABLE]) > 0
    assert main(["reconcile", sf0001, root, "--month", "January 2026"]) == 0
    counts = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert sum(map(int, counts.values())) == int(rows["January 2026"][LEDGER_TABLE])
    with pytest.raises(SystemExit):
        main(["close", sf0001, root])


def test_closing_files_month_by_month_ends_at_the_whole_ledger(spark, sf0001, scratch, capsys):
    months, root = ["January 2026", "February 2026", "March 2026", "April 2026"], os.path.join(scratch, "history")
    whole = {r.order_id: tuple(r) for r in jobs.files_to_ledger(spark, sf0001).collect()}
    statuses: list[dict[str, str]] = [{}]
    for month in [*months, months[-1]]:
        assert main(["close-files", sf0001, root, "--month", month]) == 0
        closed = HistoryStore(spark, root).scan(CLOSED_TABLE, [month]).select(*LEDGER_COLUMNS, "previous_status").collect()
        before = statuses[min(len(statuses), len(months)) - 1]  # the last month is closed twice
        assert {r.order_id: r.previous_status for r in closed if r.previous_status} == before
        assert len({r.order_id for r in closed}) == len(closed)
        statuses.append({r.order_id: r.payment_status for r in closed})
    assert statuses[-1] == statuses[-2]
    assert {r.order_id: tuple(r)[:-1] for r in closed} == whole
