"""CSV files with drifting headers, against Python's csv module.  All small files are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import random
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.plans import ledger
from paytrail.sources import csv_files
from paytrail.sources.files import read_report_tables
from paytrail.sources.reports import MissingColumnError
from tests.helpers import by_key

FILES = "file_no long, report_month string, report string, file_name string, content string"
EDGES = " \t\r\n\f\v"


def money(text: str | None) -> Decimal:
    try:
        value = Decimal((text or "").strip(EDGES))
    except InvalidOperation:
        return Decimal(0)
    return value if value.is_finite() else Decimal(0)


def plain_records(files) -> dict[tuple[int, int], tuple]:
    """What each record should be stored as, read with Python's csv module."""
    out = {}
    for f in files:
        header, *rows = list(csv.reader(io.StringIO(f.content, newline="")))
        for n, row in enumerate(rows, 1):
            cell = dict(zip(header, row))
            order = next((cell[c] for c in ("order_release_id", "Order_Release_Id") if c in cell), None)
            amount = cell.get("seller_price", cell.get("Seller_Price")) if f.report == "sales_sheet" else cell.get("total_actual_settlement")
            if f.report in ("rto_report", "rt_report"):
                at, value_at = (4, 64) if f.report == "rto_report" else (5, 54)
                order, amount = row[at], row[value_at]
            sku = cell.get("SKU" if f.report == "sales_sheet" else "sku_code") or None
            settled = sum((money(v) for k, v in cell.items() if k.startswith("Settlement_on_")), Decimal(0))
            packet = (cell.get("packet_id") or "").strip(EDGES) or None
            comment = (cell.get("customer_comment") or None) if f.report == "rt_report" else None
            out[f.file_no, n] = (f.report, f.report_month, order.strip(EDGES) or None, packet, sku, money(amount), settled, comment)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_stored_as_the_csv_module_reads_it(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    files = spark.read.parquet(f"{path}/portal_files.parquet")
    got = {(r.file_no, r.record_no): tuple(r)[2:] for r in jobs.csv_report_ingest(spark, path).collect()}
    assert got == plain_records(files.collect())


def made_up(spark, rng: random.Random | None = None):
    sales = [(f"{i % 7}", f"{i}.50", 'said "no", twice\r\nand\nleft' if i % 3 else "") for i in range(12)]
    parts = [("sales_sheet", ["order_release_id", "seller_price", "state"], sales)]
    parts += [("pg_forward", ["packet_id", "total_actual_settlement", "seller_product_amount", "order_release_id", "Settlement_on_2026_01_07"], [(str(i), "9", "9", str(i), "9") for i in range(5)])]
    parts += [("pg_reverse", ["order_release_id", "total_actual_settlement"], [("1", "-4")])]
    rows = []
    for report, header, records in parts:
        cut = rng.randint(0, len(records)) if rng else 0
        for own in ([records[:cut], records[cut:]] if rng else [records]):
            out = io.StringIO()
            csv.writer(out, quoting=csv.QUOTE_ALL if len(own) % 2 else csv.QUOTE_MINIMAL, lineterminator="\r\n" if len(own) % 3 else "\n").writerows([header, *own])
            rows.append((len(rows) * 10 - 50, "January 2026", report, f"file-{len(rows)}", out.getvalue()))
    return rows


def ledger_of(spark, rows):
    files = spark.createDataFrame(rows, FILES)
    r = csv_files.load_csv_files(files, csv_files.file_ranks(files))
    return by_key(ledger.order_settlement(r.sales, r.fwd, r.rev, r.rto, r.rt), "order_id")


def test_cutting_and_shuffling_files_changes_nothing(spark):
    whole = ledger_of(spark, made_up(spark))
    assert whole["0"]["seller_price"] == Decimal("0.50") and whole["1"]["fwd_received"] == 9
    for seed in range(3):
        rng = random.Random(seed)
        rows = made_up(spark, rng)
        rng.shuffle(rows)
        assert ledger_of(spark, rows) == whole


def test_text_with_quotes_and_line_breaks_is_kept(spark):
    files = spark.createDataFrame(made_up(spark), FILES)
    states = [r.state for r in csv_files.load_csv_files(files, csv_files.file_ranks(files)).sales.orderBy("line_no").collect()]
    assert states == ['said "no", twice\r\nand\nleft' if i % 3 else None for i in range(12)]


def test_a_file_without_a_required_column_is_named_and_nothing_is_written(spark, scratch):
    rows = made_up(spark) + [(99, "May 2026", "pg_forward", "bad-file", "order_release_id,packet_id\n1,2\n")]
    files = spark.createDataFrame(rows, FILES)
    with pytest.raises(MissingColumnError, match="bad-file lacks the column seller_product_amount"):
        jobs.ingest_csv_files(files, csv_files.file_ranks(files), f"{scratch}/root")
    assert not os.path.exists(f"{scratch}/root")
    with pytest.raises(MissingColumnError, match="no pg_reverse files"):
        some = files.where("report <> 'pg_reverse' AND file_no < 99")
        csv_files.load_csv_files(some, csv_files.file_ranks(some))


def test_a_rerun_replaces_its_months_and_keeps_others(spark, scratch):
    def ingest(month, price):
        rows = [(n, month, report, name, text.replace("0.50", price)) for n, _, report, name, text in made_up(spark)]
        files = spark.createDataFrame(rows, FILES)
        jobs.ingest_csv_files(files, csv_files.file_ranks(files), f"{scratch}/shop")

    for month, price in (("January 2026", "1.50"), ("February 2026", "2.50"), ("February 2026", "3.50")):
        ingest(month, price)
    stored = read_report_tables(spark, f"{scratch}/shop")
    assert {(r.report_month, r["count"]) for r in stored.sales.groupBy("report_month").count().collect()} == {("January 2026", 12), ("February 2026", 12)}
    assert stored.sales.where("report_month = 'February 2026'").agg(F.min("seller_price")).first()[0] == Decimal("1.50")
    assert stored.rto.count() == 0
    first = jobs.ledger_from_tables(spark, f"{scratch}/shop").count()
    assert jobs.ledger_from_tables(spark, f"{scratch}/shop").count() == first == 7


def test_files_of_a_folder_are_numbered_by_name(spark, scratch):
    for name, text in (("b.csv", "order_release_id,total_actual_settlement\n2,2\n"), ("a.csv", '"total_actual_settlement","order_release_id"\r\n"1","1\n"\r\n')):
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    files = csv_files.read_csv_files(spark, scratch, "pg_reverse", "May 2026").union(spark.createDataFrame(made_up(spark)[:2], FILES))
    found = csv_files.load_csv_files(files, csv_files.file_ranks(files)).rev.orderBy("line_no").collect()
    assert [(r.order_release_id, r.total_actual_settlement, r.report_month) for r in found] == [("1", 1, "May 2026"), ("2", 2, "May 2026")]
