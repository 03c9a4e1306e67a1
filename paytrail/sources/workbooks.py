"""Spreadsheet (.xlsx) reports: first sheet, first row as header, every cell as text.

Spark has no workbook reader, so files are read with the ``binaryFile``
source and decoded on the executors by ``mapInPandas`` -- one task per file,
files spread over the cluster.  A workbook is a zip archive and cannot be
split, so one file is the unit of parallelism.

Decoding follows the Office Open XML layout: the workbook part names the
first sheet, its relationship gives the sheet part, cells are shared
strings, inline strings, booleans or numbers, and skipped cells keep their
column positions.  Numbers are kept as the text the file stores.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paytrail.functions.cleaning import quoted
from paytrail.operators.ranking import global_rank
from paytrail.sources import schemas as S
from paytrail.sources.reports import load_rt_report, load_rto_report, load_sales_sheet, require_places

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _CELL, _INLINE, _TEXT, _VALUE = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "is", "t", "v"))
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """Zero-based index of a column name such as ``A`` or ``AU``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheets")
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.findall("m:si", _NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    return out


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        if node is None:
            return None
        if len(node) == 1 and node[0].tag == _TEXT and not len(node[0]):
            return node[0].text or ""
        return "".join(t.text or "" for t in node.iter(_TEXT))
    value = cell.find(_VALUE)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell text, positions kept."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        part = _first_sheet_part(z)
        places: dict[str, int] = {}  # of the columns seen, by their letters
        with z.open(part) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != _ROW:
                    continue
                values: list[str | None] = []
                next_col = 0
                for cell in elem.iterfind(_CELL):
                    ref = cell.get("r", "")
                    letters = ref.rstrip("0123456789")
                    if letters not in places and _CELL_REF.match(ref):
                        places[letters] = column_index(letters)
                    col = places[letters] if letters != ref and letters in places else next_col
                    if col >= len(values):
                        values.extend([None] * (col + 1 - len(values)))
                    values[col] = _cell_text(cell, shared)
                    next_col = col + 1
                yield values
                elem.clear()


def column_names(header: list[str | None]) -> list[str]:
    """A name for every column of a sheet, so that none changes its place.

    A blank header is named by its position (``column_3``); a repeated one has
    its position added (``amount_7``), and the first keeps its name.
    """
    names: list[str] = []
    for place, title in enumerate(header, start=1):
        name = title or f"column_{place}"
        while name in names:
            name = f"{name}_{place}"
        names.append(name)
    return names


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            first = next(iter(sheet_rows(content)), [])
            out.append({"path": path, "header": column_names(first)})
        yield pd.DataFrame(out, columns=["path", "header"])


def _decode(columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content)
                header = next(rows, None)
                if header is None:
                    continue
                names = column_names(header)
                records = []
                for i, row in enumerate(rows, start=1):
                    if not any(v not in (None, "") for v in row):
                        continue
                    rec = {c: None for c in columns}
                    for name, value in zip(names, row):
                        if name in rec:
                            rec[name] = value
                    rec["_source_file"] = path
                    rec["_sheet_row"] = i
                    records.append(rec)
                    if len(records) >= 10000:
                        yield pd.DataFrame(records, columns=[*columns, "_source_file", "_sheet_row"])
                        records = []
                if records:
                    yield pd.DataFrame(records, columns=[*columns, "_source_file", "_sheet_row"])

    return run


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """All workbooks under ``path`` as one text table, columns named by their headers.

    Workbooks may have different headers; the result has every header seen,
    in first-seen order, null where a file lacks it.  Blank and repeated headers
    keep their column (see ``column_names``), so the columns of the first file
    stand where they stand in its sheet.  ``_source_file`` and
    ``_sheet_row`` say where each row came from.  When no ``line_no`` header
    exists, one is assigned in (file, row) order.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    files = files.select("path", "content")
    headers = files.mapInPandas(_headers, "path string, header array<string>")
    names = (
        headers.select("path", F.posexplode("header").alias("pos", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("path", "pos")).alias("first_seen"))
    )
    # One row per distinct header name: bounded by the report's column count, not by its rows.
    seen = [r["name"] for r in names.orderBy("first_seen").collect()]
    schema = StructType(
        [StructField(c, StringType()) for c in seen]
        + [StructField("_source_file", StringType()), StructField("_sheet_row", LongType())]
    )
    table = files.mapInPandas(_decode(seen), schema)
    if "line_no" not in seen:
        table = global_rank(table, [F.asc("_source_file"), F.asc("_sheet_row")], name="line_no")
    return table


def _decode_bound(places: dict[str, tuple[tuple[str, ...], int | None]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content)
                header = column_names(next(rows, []))
                at = [S.place_of(header, *place) for place in places.values()]
                filled = ((i, row) for i, row in enumerate(rows, start=1) if any(row))
                while some := list(islice(filled, 10_000)):
                    cells = {c: [(row[k] or None) if k is not None and k < len(row) else None for _, row in some] for c, k in zip(places, at)}
                    yield pd.DataFrame(cells | {"_source_file": path, "_sheet_row": [i for i, _ in some]}, dtype=object)

    return run


def read_report_workbooks(spark: SparkSession, path: str, report: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks of one report as text, each column found where its own workbook has it.

    Names differ between workbooks, and some reports are bound by position, so
    columns are bound before the workbooks are put together.  An empty cell is
    null.  A workbook that lacks a required column raises ``MissingColumnError``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path).select("path", "content")
    # the different headers of a report: some for each month, whatever the number of workbooks
    headers = files.mapInPandas(_headers, "path string, header array<string>").groupBy("header").agg(F.min("path").alias("path")).collect()
    for h in headers:
        require_places(report, h["header"], h["path"])
    places = {c: ((c,), None) for c in ("line_no", "report_month") if any(c in h["header"] for h in headers)} | S.column_places(report)
    schema = ", ".join(f"{quoted(c)} string" for c in places) + ", _source_file string, _sheet_row long"
    table = files.mapInPandas(_decode_bound(places), schema)
    return table if "line_no" in places else global_rank(table, [F.asc("_source_file"), F.asc("_sheet_row")], name="line_no")


def load_sales_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The canonical sales table from a folder of sales workbooks."""
    return load_sales_sheet(read_report_workbooks(spark, path, "sales_sheet", pattern))


def load_rto_workbooks(spark: SparkSession, path: str, report_month: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """The canonical courier return table from a folder of workbooks: order id in column E, value in BM."""
    return load_rto_report(_in_order(read_report_workbooks(spark, path, "rto_report", pattern)), report_month)


def load_rt_workbooks(spark: SparkSession, path: str, report_month: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """The canonical customer return table from a folder of workbooks: order id in column F, value in BC."""
    return load_rt_report(read_report_workbooks(spark, path, "rt_report", pattern), report_month)


def _in_order(raw: DataFrame) -> DataFrame:
    """Courier returns in the order of their canonical columns, as their loader finds the order id by position."""
    return raw.select(*[c if c in raw.columns else F.lit(None).cast("string").alias(c) for c in S.RTO_COLUMNS])
