"""CSV and workbook sources, and report export, checked by exact round trips."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from paytrail.sources.files import export_report, read_report_csv
from paytrail.sources.reports import MissingColumnError, load_sales_sheet
from paytrail.sources.workbooks import column_index, column_names, load_rt_workbooks, load_rto_workbooks, read_workbooks, sheet_rows

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _workbook(sheet_xml: str, shared: list[str], second_sheet_first: bool = False) -> bytes:
    """A small workbook whose first sheet is ``sheet_xml``; values are made up for the test."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    order = ('<sheet name="B" sheetId="2" r:id="rId2"/><sheet name="A" sheetId="1" r:id="rId1"/>'
             if second_sheet_first else '<sheet name="A" sheetId="1" r:id="rId1"/>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{order}</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/other.xml" Type="x"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_NS}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{_NS}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


SHEET = (
    f'<worksheet xmlns="{_NS}"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>seller_price</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>499.5</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t> 0042 </t></is></c><c r="B3" t="b"><v>1</v></c><c r="C3" t="s"><v>3</v></c></row>'
    "</sheetData></worksheet>"
)
SHARED = ["order_release_id", "packet_id", "1001", "NA"]


def test_column_letters():
    assert [column_index(c) for c in ("A", "Z", "AA", "AU", "BM")] == [0, 25, 26, 46, 64]


def test_sheet_cells_keep_positions():
    rows = list(sheet_rows(_workbook(SHEET, SHARED)))
    assert rows == [["order_release_id", "packet_id", "seller_price"], ["1001", None, "499.5"], [" 0042 ", "TRUE", "NA"]]


def test_first_sheet_follows_workbook_order():
    rows = list(sheet_rows(_workbook(SHEET, SHARED, second_sheet_first=True)))
    assert rows == [["other"]]


def test_workbook_folder_to_sales_table(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "jan.xlsx"), "wb") as fh:
        fh.write(_workbook(SHEET, SHARED))
    table = read_workbooks(spark, folder)
    assert table.columns[:3] == ["order_release_id", "packet_id", "seller_price"]
    sales = load_sales_sheet(table, report_month="January 2026").orderBy("line_no").collect()
    assert [(r["line_no"], r["order_release_id"], str(r["seller_price"])) for r in sales] == [
        (1, "1001", "499.5000"),
        (2, "0042", "0.0000"),
    ]


def _text_sheet(rows: list[dict[str, str]]) -> str:
    """A sheet with the given text per column letter and row."""
    lines = []
    for n, row in enumerate(rows, start=1):
        cells = "".join(f'<c r="{c}{n}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in row.items())
        lines.append(f'<row r="{n}">{cells}</row>')
    return f'<worksheet xmlns="{_NS}"><sheetData>{"".join(lines)}</sheetData></worksheet>'


def test_blank_and_repeated_headers_keep_their_columns():
    assert column_names(["a", None, "a", "", "b"]) == ["a", "column_2", "a_3", "column_4", "b"]
    assert len(set(column_names(["a_3", "b", "a", "a", "a_4"]))) == 5


@pytest.mark.parametrize(
    ("load", "order", "value", "value_name"), [(load_rto_workbooks, "E", "BM", "rto_value"), (load_rt_workbooks, "F", "BC", "rt_value")]
)
def test_return_workbooks_bind_by_column(spark, scratch, load, order, value, value_name):
    # made-up returns; B and C repeat a header, D and most others have none
    header = {"A": "courier", "B": "note", "C": "note", order: "id", value: "worth"}
    sheet = _text_sheet([header, {"C": "5", order: " 0017 ", value: "12.5"}, {"A": "x", order: "18", value: "NA"}])
    os.makedirs(folder := os.path.join(scratch, value_name))
    with open(os.path.join(folder, "returns.xlsx"), "wb") as fh:
        fh.write(_workbook(sheet, []))
    rows = load(spark, folder, "2026-02").orderBy("line_no").collect()
    assert [(r["line_no"], r["report_month"], r["order_release_id"], str(r[value_name])) for r in rows] == [
        (1, "2026-02", "0017", "12.5000"),
        (2, "2026-02", "18", "0.0000"),
    ]


def test_workbooks_with_different_headers_keep_all_ids(spark, scratch):
    # made-up returns: the same column has another name in each workbook
    os.makedirs(folder := os.path.join(scratch, "drift"))
    for name, title, order in (("a", "id", "111"), ("b", "order no", "222")):
        sheet = _text_sheet([{"A": title if name == "b" else "x", "E": title}, {"E": order}])
        with open(os.path.join(folder, f"{name}.xlsx"), "wb") as fh:
            fh.write(_workbook(sheet, []))
    assert [r["order_release_id"] for r in load_rto_workbooks(spark, folder).orderBy("line_no").collect()] == ["111", "222"]


def test_a_workbook_without_an_order_id_is_refused(spark, scratch):
    os.makedirs(folder := os.path.join(scratch, "narrow"))
    with open(os.path.join(folder, "narrow.xlsx"), "wb") as fh:
        fh.write(_workbook(_text_sheet([{"A": "courier"}, {"A": "made up"}]), []))
    with pytest.raises(MissingColumnError, match="narrow.xlsx"):
        load_rto_workbooks(spark, folder)


def test_csv_round_trip_keeps_text_and_order(spark, scratch):
    # Made-up report lines with padding, quotes and a leading zero.
    rows = [("0123", ' "quoted", text ', "12.50"), (" 77\t", "", "NA"), ("5", "plain", "1e3")]
    src = spark.createDataFrame(rows, "order_release_id string, note string, amount string").coalesce(1)
    out = os.path.join(scratch, "export")
    export_report(src, out, single_file=True)
    back = read_report_csv(spark, out)
    got = [(r["line_no"], r["order_release_id"], r["amount"]) for r in back.orderBy("line_no").collect()]
    assert [g[0] for g in got] == [1, 2, 3]
    assert [g[1] for g in got] == ["0123", " 77\t", "5"]
    assert [g[2] for g in got] == ["12.50", "NA", "1e3"]


def test_canonical_rerun_replaces_only_loaded_months(spark, scratch, sf0001):
    from pyspark.sql import functions as F

    from paytrail import jobs
    from paytrail.sources.files import read_canonical, write_canonical

    fwd = jobs.load_forward_report(spark, sf0001)
    path = os.path.join(scratch, "fwd")
    write_canonical(fwd, path)
    before = {r["report_month"]: r["count"] for r in read_canonical(spark, path).groupBy("report_month").count().collect()}
    feb = fwd.where(F.col("report_month") == "February 2026").limit(3)
    write_canonical(feb, path)
    after = {r["report_month"]: r["count"] for r in read_canonical(spark, path).groupBy("report_month").count().collect()}
    assert after["February 2026"] == 3
    assert {m: n for m, n in after.items() if m != "February 2026"} == {m: n for m, n in before.items() if m != "February 2026"}
    assert read_canonical(spark, path, ["January 2026"]).count() == before["January 2026"]


@pytest.mark.parametrize("name", ["order_settlement", "packet_reconciliation", "return_details", "order_charges"])
def test_export_all_rows_round_trip(spark, scratch, sf0001, name):
    from paytrail import jobs

    report = getattr(jobs, name)(spark, sf0001)
    out = os.path.join(scratch, name)
    export_report(report, out)
    back = read_report_csv(spark, out, number_lines=False)
    assert back.columns == report.columns
    as_text = report.select([report[c].cast("string").alias(c) for c in report.columns])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, as_text.collect()), key=str)


def test_export_job_writes_every_row(spark, scratch, sf0001):
    from paytrail import jobs

    out = os.path.join(scratch, "ledger_csv")
    jobs.export(spark, sf0001, "order_settlement", out)
    back = read_report_csv(spark, out, number_lines=False)
    assert back.count() == jobs.order_settlement(spark, sf0001).count()
    with pytest.raises(ValueError):
        jobs.export(spark, sf0001, "no_such_report", out)


def test_csv_months_with_different_date_columns(spark, scratch):
    from paytrail.sources.reports import load_forward_report

    # Made-up payment lines; each month's export names its own settlement dates.
    jan = os.path.join(scratch, "jan.csv")
    feb = os.path.join(scratch, "feb.csv")
    with open(jan, "w") as fh:
        fh.write("order_release_id,packet_id,seller_product_amount,total_actual_settlement,Settlement_on_2026_01_07\n")
        fh.write("1,p1,100,90,90\n2,p2,50,45,45\n")
    with open(feb, "w") as fh:
        fh.write("packet_id,order_release_id,seller_product_amount,total_actual_settlement,Settlement_on_2026_02_04\n")
        fh.write("p3,3,70,60,60\n")
    table = read_report_csv(spark, [jan, feb])
    fwd = load_forward_report(table, report_month="February 2026")
    rows = {r["order_release_id"]: r for r in fwd.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["3"]["packet_id"] == "p3" and str(rows["3"]["Settlement_on_2026_02_04"]) == "60.0000"
    assert str(rows["1"]["Settlement_on_2026_02_04"]) == "0.0000"
    assert sorted(r["line_no"] for r in rows.values()) == [1, 2, 3]
