"""Exported reports read back as they were, and a changed file is found out.  All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paytrail import jobs
from paytrail.sources import files

SCHEMA = "id string, note string, amount decimal(20,2), day date, at timestamp, n bigint"
TEXTS = [None, "", " ", '"', '""', ",", "\n", "a\r\nb", "\r", " edge\t", "é中😀", "\\", "\\N", "null", "#x", "'", '\\"', "a\\", '",\n"', "00", "-"]
ROWS = [(a, b, Decimal("1.20"), dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 3, 4, 5, 600), 7) for a in TEXTS for b in TEXTS]


def test_every_text_survives(spark, scratch):
    report = spark.createDataFrame(ROWS + ROWS[:50] + [(None,) * 6], SCHEMA)
    back, missing, extra = jobs.export_checked(report.repartition(3), f"{scratch}/out")
    assert (missing, extra) == (0, 0)
    assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=9))] * 2), min_size=1, max_size=60))
def test_random_text_survives(spark, tmp_path_factory, rows):
    report = spark.createDataFrame(rows, "a string, b string")
    assert jobs.export_checked(report, str(tmp_path_factory.mktemp("export") / "out"))[1:] == (0, 0)


def test_a_changed_cell_and_a_lost_repeat_are_found(spark):
    report = spark.createDataFrame(ROWS[:5] * 3, SCHEMA)
    changed = spark.createDataFrame(ROWS[:5] * 2 + ROWS[:4] + [("x", *ROWS[4][1:])], SCHEMA)
    assert tuple(files.compare_rows(report, changed).first()) == (1, 1)
    assert tuple(files.compare_rows(report, report.limit(14)).first()) == (1, 0)
    swapped = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert tuple(files.compare_rows(swapped.limit(1), swapped.where("a IS NOT NULL")).first()) == (1, 1)


def test_an_empty_report_has_a_header_and_no_rows(spark, scratch):
    back, missing, extra = jobs.export_checked(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert (back.count(), missing, extra) == (0, 0, 0)
    written = [open(f"{scratch}/none/{f}").read() for f in os.listdir(f"{scratch}/none") if f.startswith("part-")]
    assert written == ["id,note,amount,day,at,n\n"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_full_reports_are_exported(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.report: tuple(r)[1:] for r in jobs.export_round_trip(spark, path).collect()}
    assert set(got) == set(jobs.EXPORTED_AMOUNTS) and all(r[1:3] == (0, 0) for r in got.values())
    count = {t: duckdb.sql(f"SELECT count(*) FROM '{path}/{t}.parquet'").fetchall()[0][0] for t in ("pg_forward", "pg_reverse")}
    assert (got["order_charges"][0], got["return_details"][0]) == (count["pg_forward"], count["pg_reverse"])
