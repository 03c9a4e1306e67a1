"""Delimited-text reports in, exported reports out.

Portal exports are headed CSV files.  Every cell is read as text (no type
inference, so ``0123`` keeps its zero and ``NA`` stays text for the money
rule to judge).  Reports whose header layout drifts between months (the
per-date settlement columns are named after their dates) are read one
layout at a time and combined by column name.

When a file carries no ``line_no`` column, lines are numbered in file
order across all files: by file path, then by the split's start offset,
then by position inside the split (ids taken right at the scan, before any
shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paytrail.functions.cleaning import quoted
from paytrail.operators.ranking import global_rank
from paytrail.sources.reports import REPORT_FILES, RT_SCHEMA, RTO_SCHEMA, ReportSet, empty_report
from paytrail.sources.schemas import settlement_date_columns


def read_report_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False, number_lines: bool = True
) -> DataFrame:
    """Read headed CSV report files as all-text columns.

    ``multiline`` allows quoted cells with line breaks; it stops Spark from
    splitting a file across tasks, so it is off unless needed.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("multiLine", str(bool(multiline)).lower())
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    # One header per file (a short job that reads its first line), resolved a few at a time.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(path_list)))) as pool:
        headers = list(pool.map(lambda p: tuple(reader.csv(p).columns), path_list))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for p, header in zip(path_list, headers):
        layouts.setdefault(header, []).append(p)
    frames = []
    for header, group in layouts.items():
        df = reader.csv(group).withColumns(
            {
                "_source_file": F.col("_metadata.file_path"),
                "_block": F.col("_metadata.file_block_start"),
                "_file_offset": F.monotonically_increasing_id(),
            }
        )
        frames.append(df)
    table = frames[0]
    for f in frames[1:]:
        table = table.unionByName(f, allowMissingColumns=True)
    if number_lines and "line_no" not in table.columns:
        order = [F.asc("_source_file"), F.asc("_block"), F.asc("_file_offset")]
        table = global_rank(table, order, name="line_no")
    elif not number_lines:
        table = table.drop("_source_file")
    return table.drop("_block", "_file_offset")


def export_report(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Write a report with a header row (CSV) or as Parquet.

    ``single_file`` gathers the output into one part file; use it only for
    reports whose size is bounded (summaries, top-k lists).
    """
    out = df.coalesce(1) if single_file else df
    if fmt == "csv":
        (
            out.write.mode("overwrite")
            .option("header", "true")
            .option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    elif fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")


#: Stands for quoted empty text while a file is read: no text holds this code point, and null is an empty cell.
_EMPTY_TEXT = "\uffff"


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An exported CSV report with its own types back; null and empty text stay apart, and text keeps its line breaks."""
    text = StructType([StructField(f.name, StringType()) for f in schema])
    cells = (
        spark.read.schema(text)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("maxCharsPerColumn", "-1")
        .option("emptyValue", _EMPTY_TEXT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return cells.select(*[F.when(F.col(quoted(f.name)) != _EMPTY_TEXT, F.col(quoted(f.name))).when(F.col(quoted(f.name)).isNotNull(), F.lit("")).cast(f.dataType).alias(f.name) for f in schema])


def compare_rows(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row: how many rows of ``expected`` are ``missing_rows`` from ``found``, and how many there are ``extra_rows``.

    Whole rows count, repeated ones each time.  Both sides become hashes of
    128 bits that are summed by value, so no row is joined with another.
    """

    def hashed(df: DataFrame, sign: int) -> DataFrame:
        # nulls are marked, as a row hash skips them
        cells = [x for c in df.columns for x in (F.col(quoted(c)), F.isnull(quoted(c)))]
        return df.select(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b"), F.lit(sign).alias("n"))

    left = hashed(expected, 1).unionAll(hashed(found, -1)).groupBy("a", "b").agg(F.sum("n").alias("n"))
    more, less = F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))
    return left.agg(F.coalesce(more, F.lit(0)).alias("missing_rows"), F.coalesce(less, F.lit(0)).alias("extra_rows"))


def write_canonical(df: DataFrame, path: str) -> None:
    """Store a canonical report partitioned by ``report_month``.

    Dynamic partition overwrite replaces only the months present in ``df``;
    months loaded earlier and absent now are left as they are, so loading one
    new month never rewrites the rest of the table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_month")
        .parquet(path)
    )


def fill_absent_dates(df: DataFrame) -> DataFrame:
    """Nothing was settled on a date that a month's report has no column for."""
    return df.withColumns({c: F.coalesce(c, F.lit(0).cast(df.schema[c].dataType)) for c in settlement_date_columns(df.columns)})


def read_canonical(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """A stored canonical report, for the chosen months (partition-pruned) or all."""
    df = fill_absent_dates(spark.read.option("basePath", path).option("mergeSchema", "true").parquet(path))
    if months:
        df = df.where(F.col("report_month").isin(list(months)))
    return df


def read_report_tables(spark: SparkSession, root: str) -> ReportSet:
    """The five canonical reports that :func:`write_canonical` stored under ``root``, each in a folder with its name.

    Return reports that were never stored are empty; the others must exist.
    """
    loaded = {}
    for key, name in REPORT_FILES.items():
        try:
            loaded[key] = read_canonical(spark, f"{root.rstrip('/')}/{name}")
        except AnalysisException as exc:
            if key not in ("rto", "rt") or exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            loaded[key] = empty_report(spark, RTO_SCHEMA if key == "rto" else RT_SCHEMA)
    return ReportSet(**loaded)
