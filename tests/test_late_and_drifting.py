"""Late stream lines, reruns after a compaction, months with other dates, large rankings, remote paths."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.operators.ranking import global_rank
from paytrail.sources.history import HistoryStore
from paytrail.sources.reports import report_path


def test_stored_months_keep_their_own_dates(spark, scratch):
    store, at = HistoryStore(spark, scratch), dt.datetime(2026, 3, 5)
    for month, date in (("January 2026", "2026_01_07"), ("February 2026", "2026_02_04")):
        store.save(spark.createDataFrame([(1, 5.0)], f"line_no long, Settlement_on_{date} double"), "pg_forward", month, at)
    rows = {r.month_label: (r.Settlement_on_2026_01_07, r.Settlement_on_2026_02_04) for r in store.scan("pg_forward").collect()}
    assert rows == {"January 2026": (5.0, 0.0), "February 2026": (0.0, 5.0)}


def test_a_million_written_ranks_have_no_gaps(spark, scratch):
    rows = spark.range(0, 1_000_000, 1, 7).select(F.xxhash64("id").alias("x"), F.concat(F.lit("text "), "id").alias("t"))
    global_rank(rows, [F.asc("x")]).write.parquet(f"{scratch}/ranked")
    found = spark.read.parquet(f"{scratch}/ranked").agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (1_000_000, 1, 1_000_000)


def test_remote_addresses_stay_as_they_are():
    assert report_path("s3://bucket/x/", "pg_forward") == "s3://bucket/x/pg_forward.parquet"
    assert report_path("hdfs://host:1/x", "pg_forward") == "hdfs://host:1/x/pg_forward.parquet"


def test_a_report_needs_only_its_own_table(spark, sf0001, scratch):
    shutil.copy(f"{sf0001}/pg_reverse.parquet", f"{scratch}/pg_reverse.parquet")
    assert jobs.zone_returns(spark, scratch).count() > 0
