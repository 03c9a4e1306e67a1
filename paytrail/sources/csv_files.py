"""Reports from whole CSV files whose headers differ.

A portal splits a month's report into several files, and moves, renames or
drops columns between months.  So every file's columns are bound by its own
header first, and only then do files form one report.  Splitting a file into
records and cells takes a few built-in functions: text between quotes is every
second part of the file cut at its quotes, and only outside it do commas and
line ends separate.  A file is the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.cleaning import quoted
from paytrail.operators.ranking import global_rank
from paytrail.sources import reports as R
from paytrail.sources import schemas as S

# Two code points that Unicode keeps out of texts mark where cells and records end.
_CELL, _RECORD = "￾", "￿"

#: ``line_no`` of a record: its file's rank in the upper bits, its own number in these lower ones.
RECORD_BITS = 32

_LOADERS = {
    "sales_sheet": R.load_sales_sheet,
    "pg_forward": R.load_forward_report,
    "pg_reverse": R.load_reverse_report,
    "rto_report": R.load_rto_report,
    "rt_report": R.load_rt_report,
}


def _records(content: Column) -> Column:
    """The records of a CSV text as an array, blank lines left out; quotes stay."""
    text = F.regexp_replace(content, "^﻿", "")
    parts = F.transform(F.split(text, '"'), lambda x, i: F.when(i % 2 == 0, F.translate(F.replace(x, F.lit("\r\n"), F.lit("\n")), ",\n", _CELL + _RECORD)).otherwise(x))
    return F.filter(F.split(F.array_join(parts, '"'), _RECORD), lambda r: r != "")


def _cells(record: Column) -> Column:
    """The cells of a record without their quotes; an empty cell is null."""
    def bare(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(cell, F.lit('"')), inner).otherwise(cell)

    return F.transform(F.split(record, _CELL), lambda c: F.nullif(bare(c), F.lit("")))


def _place(header: Column, aliases: tuple[str, ...], position: int | None) -> Column:
    """Where a column stands in a file, from 0: by the first name found, else by position; null if it has none."""
    by_name = [F.nullif(F.array_position(header, name), F.lit(0)) - 1 for name in aliases]
    by_position = [F.when(F.size(header) > position, F.lit(position))] if position is not None else []
    return F.coalesce(*by_name, *by_position).cast("int")


def read_csv_files(spark: SparkSession, path: str, report: str, report_month: str) -> DataFrame:
    """The CSV files under ``path`` as files of one ``report`` and month, numbered by name, for :func:`load_csv_files`."""
    whole = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    found = whole.select("value", F.col("_metadata.file_path").alias("file_name"))
    numbered = global_rank(found, [F.asc("file_name")], name="file_no")
    return numbered.select("file_no", F.lit(report_month).alias("report_month"), F.lit(report).alias("report"), "file_name", F.col("value").alias("content"))


def _layouts(files: DataFrame) -> dict[str, dict[tuple[str, ...], str]]:
    """The different headers of each report, with a file that has each: some for each month, whatever the number of records."""
    header = _cells(F.get(_records(F.col("content")), F.lit(0))).alias("header")
    found: dict[str, dict[tuple[str, ...], str]] = {name: {} for name in _LOADERS}
    for r in files.select("report", header, "file_name").groupBy("report", "header").agg(F.min("file_name").alias("file")).collect():
        if r["report"] not in found:
            raise ValueError(f"{r['file']} belongs to an unknown report {r['report']!r}")
        found[r["report"]][tuple(x or "" for x in r["header"] or ())] = r["file"]
    return found


def file_ranks(files: DataFrame) -> DataFrame:
    """``file_no`` and ``file_rank``, which counts the files from 1 in that order."""
    return global_rank(files.select(F.col("file_no").cast("long")), [F.asc("file_no")], name="file_rank")


def record_places(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Lines of a loaded report with the ``file_no`` each came from and its ``record_no`` there, from 1."""
    placed = lines.withColumn("file_rank", F.shiftright("line_no", RECORD_BITS)).join(ranks, "file_rank").drop("file_rank")
    return placed.withColumn("record_no", F.col("line_no").bitwiseAND((1 << RECORD_BITS) - 1))


def load_csv_files(files: DataFrame, ranks: DataFrame, complete: bool = True) -> R.ReportSet:
    """The five canonical reports from CSV files of any number of months.

    ``files`` has a row for each file: ``file_no`` (a unique number that orders
    the files), ``report_month``, ``report``, ``file_name`` and its whole text as
    ``content``; ``ranks`` comes from :func:`file_ranks`.  ``line_no`` follows the
    files' order and then the records', so cutting a file in two changes no order of lines.  Amounts that a file
    has no column for are 0, and every month's settlement-date columns are kept.

    A file without a required column raises ``MissingColumnError``, as does a
    missing sales, forward or reverse report unless ``complete`` is false.
    Other missing reports are empty.
    """
    layouts = _layouts(files)
    loaded = {}
    for key, report in R.REPORT_FILES.items():
        bound = S.column_places(report)
        for header, file in layouts[report].items():
            R.require_places(report, header, file)
        if not layouts[report] and complete and key not in ("rto", "rt"):
            raise R.MissingColumnError(f"there are no {report} files")
        dates = S.settlement_date_columns({name for header in layouts[report] for name in header})
        bound |= {name: ((name,), None) for name in dates}
        loaded[key] = _LOADERS[report](_bind(files.where(F.col("report") == report).join(ranks, "file_no"), bound))
    return R.ReportSet(**loaded)


def _bind(files: DataFrame, bound: dict[str, tuple[tuple[str, ...], int | None]]) -> DataFrame:
    """All records of some files as text columns, each found where the record's own file has it."""
    split = files.select("file_rank", "report_month", _records(F.col("content")).alias("records"))
    header = _cells(F.get("records", F.lit(0)))
    # found once for each file: the records are taken apart only afterwards
    placed = split.select("file_rank", "report_month", "records", header.alias("header")).select(
        "file_rank", "report_month", F.array(*[_place(F.col("header"), *b) for b in bound.values()]).alias("places"), F.expr("slice(records, 2, size(records))").alias("records")
    )
    cells = placed.select("file_rank", "report_month", "places", F.posexplode("records").alias("at", "record")).select(
        "file_rank", "report_month", "places", "at", _cells(F.col("record")).alias("cells")
    )
    line_no = (F.shiftleft("file_rank", RECORD_BITS) + F.col("at") + 1).alias("line_no")
    texts = [f"get(cells, places[{i}]) AS {quoted(name)}" for i, name in enumerate(bound)]
    return cells.select(line_no, "report_month", *map(F.expr, texts))
