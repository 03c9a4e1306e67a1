"""Turn raw report tables into the canonical typed reports.

A raw report is any DataFrame whose cells are text as exported (Parquet,
CSV or a decoded workbook).  Columns are bound by name, by alias or by
position from ``df.columns`` -- metadata only, no data is touched -- and then
cast in one projection, so loading is a single narrow stage per report.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paytrail.functions.cleaning import MONEY, clean_id_sql, money_sql, packed_day_sql, quoted, strip_edges_sql
from paytrail.sources import schemas as S


# Column metadata flag set on a canonical column the raw report did not have.
ABSENT = "absent_in_report"


def was_absent(df: DataFrame, name: str) -> bool:
    """True when ``name`` was filled in because the raw report lacked it."""
    return bool(df.schema[name].metadata.get(ABSENT, False))


# Columns that the file readers add behind a report's own; no report column is bound to them by position.
ADDED_COLUMNS = ("line_no", "_source_file", "_sheet_row")


class MissingColumnError(ValueError):
    """A report lacks a column the job cannot do without."""


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Column names fit for storage: parentheses dropped, spaces and ``/`` become ``_``.

    Parquet does not accept some characters in column names; report headers
    sometimes carry them (``Amount (Rs)``, ``Zone/Region``).
    """
    names = [c.replace("(", "").replace(")", "").replace(" ", "_").replace("/", "_") for c in df.columns]
    return df.toDF(*names) if names != df.columns else df


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Mark rows with the report they came from (``_type``, e.g. ``Forward`` or ``Return``)."""
    return df.withColumn("_type", F.lit(label))


def _require(df: DataFrame, names, report: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"{report} report lacks required column(s): {', '.join(missing)}")


def _positional(df: DataFrame) -> DataFrame:
    """Give every column a unique position name when headers clash.

    Spark resolves names without regard to case, so ``seller_price`` and
    ``Seller_Price`` in one header are ambiguous; renaming by position first
    keeps both reachable.
    """
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) == len(lowered):
        return df
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def _pick(df_columns: list[str], aliases, position: int | None) -> int | None:
    """Index of the first alias present, else ``position`` if the header is wide enough."""
    for alias in aliases:
        if alias in df_columns:
            return df_columns.index(alias)
    if position is not None and position < len(df_columns) and df_columns[position] not in ADDED_COLUMNS:
        return position
    return None


def require_places(report: str, header: Sequence[str], file: str) -> None:
    """Raise ``MissingColumnError`` if a file of a report has no place for a column that it needs."""
    bound = S.column_places(report)
    for name in S.REQUIRED_COLUMNS[report]:
        if S.place_of(header, *bound[name]) is None:
            raise MissingColumnError(f"{file} lacks the column {name} of a {report} file")


def text_literal(text: str) -> str:
    """Text quoted for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _as(expr: str, name: str) -> str:
    return f"{expr} AS {quoted(name)}"


_NULL_TEXT = "CAST(NULL AS STRING)"
_ZERO_MONEY = "CAST(0 AS DECIMAL(18,4))"


def _require_line_no(columns) -> None:
    if "line_no" not in columns:
        raise MissingColumnError("report lacks line_no; read files with the readers in paytrail.sources.files")


def _month_sql(columns, report_month: str | None, name_of=lambda n: n) -> str:
    if report_month is not None:
        return text_literal(report_month)
    if "report_month" in columns:
        return f"CAST({quoted(name_of('report_month'))} AS STRING)"
    return _NULL_TEXT


def _timestamp_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, TimestampType):
        return quoted(name)
    return f"try_cast(CAST({quoted(name)} AS STRING) AS TIMESTAMP)"


def _payment_report(raw: DataFrame, ids, texts, moneys, report_month: str | None) -> DataFrame:
    cols = set(raw.columns)
    _require_line_no(cols)
    exprs = [_as("CAST(`line_no` AS BIGINT)", "line_no"), _as(_month_sql(cols, report_month), "report_month")]
    exprs += [_as(clean_id_sql(quoted(n)) if n in cols else _NULL_TEXT, n) for n in ids]
    exprs += [_as(f"CAST({quoted(n)} AS STRING)" if n in cols else _NULL_TEXT, n) for n in texts]
    exprs += [_as(money_sql(quoted(n)) if n in cols else _ZERO_MONEY, n) for n in moneys]
    exprs += [_as(money_sql(quoted(n)), n) for n in S.settlement_date_columns(raw.columns)]
    return raw.selectExpr(*exprs)


def load_forward_report(raw: DataFrame, report_month: str | None = None) -> DataFrame:
    """Canonical forward (payment-gateway) report, one row per input line."""
    _require(raw, S.FORWARD_REQUIRED, "forward payment")
    return _payment_report(raw, S.FORWARD_IDS, S.FORWARD_TEXT + S.FORWARD_LEG_TEXT, S.FORWARD_MONEY, report_month)


def load_reverse_report(raw: DataFrame, report_month: str | None = None) -> DataFrame:
    """Canonical reverse (returns) payment report, one row per input line."""
    _require(raw, S.REVERSE_REQUIRED, "reverse payment")
    return _payment_report(raw, S.REVERSE_IDS, S.REVERSE_TEXT, S.REVERSE_MONEY, report_month)


def load_sales_sheet(
    raw: DataFrame,
    report_month: str | None = None,
    price_aliases=S.SALES_PRICE_ALIASES,
) -> DataFrame:
    """Canonical sales sheet with the order id and seller price bound.

    The order id is the first of ``order_release_id``, ``Order_Release_Id``,
    ``orderreleaseid``, ``order_id`` present, else the sixth column.  The
    price is the first of ``price_aliases`` present, else the 47th column;
    without one the load fails.
    """
    original = list(raw.columns)
    df = _positional(raw)
    names = list(df.columns)
    oid_at = _pick(original, S.SALES_ORDER_ID_ALIASES, S.SALES_ORDER_ID_POSITION)
    if oid_at is None:
        raise MissingColumnError("sales sheet lacks an order id column")
    price_at = _pick(original, price_aliases, S.SALES_PRICE_POSITION)
    if price_at is None:
        raise MissingColumnError("sales sheet lacks a seller price column")
    status_at = _pick(original, S.SALES_STATUS_ALIASES, None)
    _require_line_no(original)

    def ref(name: str) -> str | None:
        return quoted(names[original.index(name)]) if name in original else None

    def text(name: str) -> str:
        r = ref(name)
        return f"CAST({r} AS STRING)" if r else _NULL_TEXT

    def ident(name: str) -> str:
        r = ref(name)
        return clean_id_sql(r) if r else _NULL_TEXT

    def amount(name: str) -> str:
        r = ref(name)
        return money_sql(r) if r else _ZERO_MONEY

    status = f"CAST({quoted(names[status_at])} AS STRING)" if status_at is not None else _NULL_TEXT
    exprs = [
        _as(f"CAST({ref('line_no')} AS BIGINT)", "line_no"),
        _as(_month_sql(original, report_month, lambda n: names[original.index(n)]), "report_month"),
        _as(clean_id_sql(quoted(names[oid_at])), "order_release_id"),
        _as(ident("order_id"), "order_id"),
        _as(ident("packet_id"), "packet_id"),
        _as(text("SKU"), "SKU"),
        _as(text("article_type"), "article_type"),
        _as(text("payment_method"), "payment_method"),
        _as(status, "order_status"),
        _as(text("order_packed_date"), "order_packed_date"),
        _as(packed_day_sql(text("order_packed_date")), "packed_day"),
        _as(text("state"), "state"),
        _as(money_sql(quoted(names[price_at])), "seller_price"),
        *[_as(amount(n), n) for n in S.SALES_MONEY[1:]],
    ]
    out = df.selectExpr(*exprs)
    if status_at is None:
        out = out.withMetadata("order_status", {ABSENT: True})
    return out


def _load_return_report(
    raw: DataFrame,
    report_month: str | None,
    id_aliases,
    id_position: int,
    value_name: str,
    value_position: int,
    text_names,
    stamp_name: str,
    out_columns,
) -> DataFrame:
    original = list(raw.columns)
    df = _positional(raw)
    names = list(df.columns)
    oid_at = _pick(original, id_aliases, id_position)
    if oid_at is None:
        raise MissingColumnError(f"return report lacks an order id column (position {id_position + 1})")
    value_at = _pick(original, (value_name,), value_position)
    _require_line_no(original)

    def ref(name: str) -> str:
        return quoted(names[original.index(name)])

    exprs = {
        "line_no": f"CAST({ref('line_no')} AS BIGINT)",
        "report_month": _month_sql(original, report_month, lambda n: names[original.index(n)]),
        "order_release_id": clean_id_sql(quoted(names[oid_at])),
        stamp_name: _timestamp_sql(df, names[original.index(stamp_name)]) if stamp_name in original else "CAST(NULL AS TIMESTAMP)",
        value_name: money_sql(quoted(names[value_at])) if value_at is not None else _ZERO_MONEY,
    }
    for n in text_names:
        exprs[n] = f"CAST({ref(n)} AS STRING)" if n in original else _NULL_TEXT
    return df.selectExpr(*[_as(exprs[c], c) for c in out_columns])


def load_rto_report(raw: DataFrame | None, report_month: str | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Canonical courier return-to-origin report; no report gives an empty table."""
    if raw is None:
        return empty_report(spark, RTO_SCHEMA)
    return _load_return_report(
        raw,
        report_month,
        id_aliases=(),
        id_position=S.RTO_ORDER_ID_POSITION,
        value_name="rto_value",
        value_position=S.RTO_VALUE_POSITION,
        text_names=("courier_code", "awb_number", "sku_code", "rto_reason"),
        stamp_name="rto_created_at",
        out_columns=S.RTO_COLUMNS,
    )


def load_rt_report(raw: DataFrame | None, report_month: str | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Canonical customer return report; no report gives an empty table."""
    if raw is None:
        return empty_report(spark, RT_SCHEMA)
    return _load_return_report(
        raw,
        report_month,
        id_aliases=("order_release_id",),
        id_position=S.RT_ORDER_ID_POSITION,
        value_name="rt_value",
        value_position=S.RT_VALUE_POSITION,
        text_names=("return_request_id", "return_reason", "sku_code", "customer_comment"),
        stamp_name="return_created_at",
        out_columns=S.RT_COLUMNS,
    )


def load_bank_statement(raw: DataFrame) -> DataFrame:
    """Typed bank statement, one row per booking; a missing reference (empty or ``nan`` too) is null."""
    return raw.selectExpr(
        "CAST(line_no AS BIGINT) AS line_no",
        "report_month",
        _as(f"try_cast({strip_edges_sql('credit_date')} AS DATE)", "credit_date"),
        _as(f"nullif({clean_id_sql('utr')}, 'nan')", "utr"),
        _as(f"CAST({money_sql('amount')} AS DECIMAL(20,2))", "amount"),
    )


def amount_columns(name: str, columns: list[str]) -> tuple[int | None, list[int]]:
    """Where a raw report has its order id and its amounts, found as its loader finds them."""
    if name in ("pg_forward", "pg_reverse"):
        wanted = S.FORWARD_MONEY if name == "pg_forward" else S.REVERSE_MONEY
        wanted = {*wanted, *S.settlement_date_columns(columns)}
        return _pick(columns, ("order_release_id",), None), [i for i, c in enumerate(columns) if c in wanted]
    if name == "sales_sheet":
        price = _pick(columns, S.SALES_PRICE_ALIASES, S.SALES_PRICE_POSITION)
        others = [i for i, c in enumerate(columns) if c in S.SALES_MONEY[1:] and i != price]
        return _pick(columns, S.SALES_ORDER_ID_ALIASES, S.SALES_ORDER_ID_POSITION), [*([] if price is None else [price]), *others]
    if name == "rto_report":
        order, value = _pick(columns, (), S.RTO_ORDER_ID_POSITION), _pick(columns, ("rto_value",), S.RTO_VALUE_POSITION)
    else:
        order, value = _pick(columns, ("order_release_id",), S.RT_ORDER_ID_POSITION), _pick(columns, ("rt_value",), S.RT_VALUE_POSITION)
    return order, [] if value is None else [value]


def _schema(names, types) -> StructType:
    return StructType([StructField(n, types.get(n, StringType()), True) for n in names])


RTO_SCHEMA = _schema(S.RTO_COLUMNS, {"line_no": LongType(), "rto_created_at": TimestampType(), "rto_value": MONEY})
RT_SCHEMA = _schema(S.RT_COLUMNS, {"line_no": LongType(), "return_created_at": TimestampType(), "rt_value": MONEY})
SALES_SCHEMA = _schema(
    S.SALES_COLUMNS,
    {"line_no": LongType(), "packed_day": DateType(), **{m: MONEY for m in S.SALES_MONEY}},
)


def empty_report(spark: SparkSession | None, schema: StructType) -> DataFrame:
    if spark is None:
        spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], schema)


# File names of the five reports in an upload folder.
REPORT_FILES = {
    "sales": "sales_sheet",
    "fwd": "pg_forward",
    "rev": "pg_reverse",
    "rto": "rto_report",
    "rt": "rt_report",
}


@dataclass(frozen=True)
class ReportSet:
    """The five canonical reports of one upload (any number of months)."""

    sales: DataFrame
    fwd: DataFrame
    rev: DataFrame
    rto: DataFrame
    rt: DataFrame

    def for_month(self, month: str) -> "ReportSet":
        """Only the lines that came in the upload of ``month``."""
        pick = F.col("report_month") == F.lit(month)
        return ReportSet(*(t.where(pick) for t in self.tables()))

    def tables(self) -> tuple[DataFrame, ...]:
        return (self.sales, self.fwd, self.rev, self.rto, self.rt)

    def named(self) -> dict[str, DataFrame]:
        return {REPORT_FILES[k]: getattr(self, k) for k in ("sales", "fwd", "rev", "rto", "rt")}


def report_path(folder: str, name: str) -> str:
    """Where a report lies.  Joined as text, as ``s3://`` and ``hdfs://`` addresses aren't local paths."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_raw_report(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame | None:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    path = report_path(folder, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if optional and "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def load_report_set(spark: SparkSession, folder: str) -> ReportSet:
    """Load the five reports of an upload folder into canonical form.

    ``sales_sheet``, ``pg_forward`` and ``pg_reverse`` are required;
    ``rto_report`` and ``rt_report`` may be absent and then read as empty.
    The five file footers are resolved concurrently; nothing is read yet.
    """
    names = ("sales", "fwd", "rev", "rto", "rt")
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        found = dict(
            zip(names, pool.map(lambda k: read_raw_report(spark, folder, REPORT_FILES[k], optional=k in ("rto", "rt")), names))
        )
    return ReportSet(
        sales=load_sales_sheet(found["sales"]),
        fwd=load_forward_report(found["fwd"]),
        rev=load_reverse_report(found["rev"]),
        rto=load_rto_report(found["rto"], spark=spark),
        rt=load_rt_report(found["rt"], spark=spark),
    )


class UploadFolder:
    """The reports of an upload folder, each opened when it is first asked for.

    A job that needs one report runs although the others are missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _open(self, key: str) -> DataFrame | None:
        return read_raw_report(self._spark, self._folder, REPORT_FILES[key], optional=key in ("rto", "rt"))

    @cached_property
    def sales(self) -> DataFrame:
        return load_sales_sheet(self._open("sales"))

    @cached_property
    def fwd(self) -> DataFrame:
        return load_forward_report(self._open("fwd"))

    @cached_property
    def rev(self) -> DataFrame:
        return load_reverse_report(self._open("rev"))

    @cached_property
    def rto(self) -> DataFrame:
        return load_rto_report(self._open("rto"), spark=self._spark)

    @cached_property
    def rt(self) -> DataFrame:
        return load_rt_report(self._open("rt"), spark=self._spark)
