"""What an upload contains: filter choices and rows per report and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.cleaning import clean_id_sql, strip_edges_sql
from paytrail.plans.sql_common import WS
from paytrail.sources import schemas as S
from paytrail.sources.csv_files import record_places
from paytrail.sources.reports import ReportSet, amount_columns, text_literal


def filter_option_values(reports: ReportSet) -> DataFrame:
    """Distinct values offered as filter choices, one row per (field, value).

    Order statuses and payment methods come from the sales sheet, return
    types from the reverse report and report months from all five reports.
    Values are exact text; nothing is trimmed.  Each report is scanned once:
    its fields become (field, value) rows in a narrow ``inline``, and one
    distinct (combined map-side) removes repeats.
    """
    fields_of = [
        (reports.sales, ("order_status", "payment_method", "report_month")),
        (reports.fwd, ("report_month",)),
        (reports.rev, ("return_type", "report_month")),
        (reports.rto, ("report_month",)),
        (reports.rt, ("report_month",)),
    ]
    parts = []
    for df, fields in fields_of:
        pairs = ", ".join(f"named_struct('field', '{f}', 'value', CAST({f} AS STRING))" for f in fields)
        parts.append(df.selectExpr(f"inline(array({pairs}))").where("value IS NOT NULL"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("field", "value")


def unreadable_amounts(raw: dict[str, DataFrame]) -> DataFrame:
    """Every amount cell whose text is no number, so that the reports count it as 0.

    ``raw`` holds the reports as uploaded, by name.  Null and blank cells are
    not listed.  Each report is scanned once and its amount columns become
    rows in a narrow ``inline``; there is no shuffle.
    """
    parts = []
    for name, df in raw.items():
        order, amounts = amount_columns(name, df.columns)
        places = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
        line, month = (f"_c{df.columns.index(c)}" for c in ("line_no", "report_month"))
        cells = [f"named_struct('column_name', {text_literal(df.columns[i])}, 'cell_text', CAST(_c{i} AS STRING))" for i in amounts]
        if not cells:
            continue
        rows = places.selectExpr(
            f"'{name}' AS table_name",
            f"CAST({line} AS BIGINT) AS line_no",
            f"{month} AS report_month",
            ("CAST(NULL AS STRING)" if order is None else clean_id_sql(f"_c{order}")) + " AS order_release_id",
            f"inline(array({', '.join(cells)}))",
        )
        text = strip_edges_sql("cell_text")
        parts.append(rows.where(f"{text} <> '' AND try_cast({text} AS DECIMAL(18,4)) IS NULL"))
    found = reduce(DataFrame.unionByName, parts)
    return found.select("table_name", "line_no", "column_name", "report_month", "order_release_id", "cell_text")


def stored_records(reports: ReportSet, ranks: DataFrame) -> DataFrame:
    """Every record of the CSV files behind ``reports``, in one layout for all five."""
    amounts = {"sales_sheet": "seller_price", "pg_forward": "total_actual_settlement", "pg_reverse": "total_actual_settlement", "rto_report": "rto_value", "rt_report": "rt_value"}
    parts = []
    for name, lines in reports.named().items():
        dates = S.settlement_date_columns(lines.columns)
        settled = " + ".join(["CAST(0 AS DECIMAL(18,4))", *dates])
        rows = record_places(lines, ranks).selectExpr(
            "file_no",
            "record_no",
            f"'{name}' AS report",
            "report_month",
            "order_release_id",
            "packet_id" if "packet_id" in lines.columns else "CAST(NULL AS STRING) AS packet_id",
            "SKU AS sku_code" if name == "sales_sheet" else "sku_code",
            f"{amounts[name]} AS amount",
            f"CAST({settled} AS DECIMAL(18,4)) AS settled_sum",
            "customer_comment" if name == "rt_report" else "CAST(NULL AS STRING) AS customer_comment",
        )
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame], month_column: str = "report_month") -> DataFrame:
    """Rows per (table name, month) with at least one line."""
    parts = [
        df.groupBy(F.col(month_column).alias("month_label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "month_label", "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "month_label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables.
# ---------------------------------------------------------------------------

FILTER_OPTION_VALUES_SQL = """
SELECT DISTINCT 'order_status' AS field, order_status AS value FROM sales_sheet WHERE order_status IS NOT NULL
UNION SELECT DISTINCT 'payment_method', payment_method FROM sales_sheet WHERE payment_method IS NOT NULL
UNION SELECT DISTINCT 'return_type', return_type FROM pg_reverse WHERE return_type IS NOT NULL
UNION SELECT DISTINCT 'report_month', report_month FROM sales_sheet
UNION SELECT DISTINCT 'report_month', report_month FROM pg_forward
UNION SELECT DISTINCT 'report_month', report_month FROM pg_reverse
UNION SELECT DISTINCT 'report_month', report_month FROM rto_report
UNION SELECT DISTINCT 'report_month', report_month FROM rt_report
ORDER BY 1, 2"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'sales_sheet' AS table_name, report_month AS month_label, count(*) AS rows FROM sales_sheet GROUP BY 2
UNION ALL SELECT 'pg_forward', report_month, count(*) FROM pg_forward GROUP BY 2
UNION ALL SELECT 'pg_reverse', report_month, count(*) FROM pg_reverse GROUP BY 2
UNION ALL SELECT 'rto_report', report_month, count(*) FROM rto_report GROUP BY 2
UNION ALL SELECT 'rt_report', report_month, count(*) FROM rt_report GROUP BY 2
ORDER BY 1, 2"""


def _cells_sql(table: str, order: str, moneys: tuple[str, ...]) -> str:
    return f"""SELECT '{table}' AS table_name, line_no, column_name, report_month, nullif(trim({order}, {WS}), '') AS order_release_id, cell_text
FROM (UNPIVOT {table} ON COLUMNS('^({"|".join(moneys)})$') INTO NAME column_name VALUE cell_text)
WHERE trim(cell_text, {WS}) <> '' AND TRY_CAST(trim(cell_text, {WS}) AS DECIMAL(18,4)) IS NULL"""


UNREADABLE_AMOUNTS_SQL = " UNION ALL ".join(
    [
        _cells_sql("sales_sheet", "order_release_id", S.SALES_MONEY),
        _cells_sql("pg_forward", "order_release_id", (*S.FORWARD_MONEY, "Settlement_on_.*")),
        _cells_sql("pg_reverse", "order_release_id", (*S.REVERSE_MONEY, "Settlement_on_.*")),
        _cells_sql("rto_report", "order_release_id", ("rto_value",)),
        _cells_sql("rt_report", "order_release_id", ("rt_value",)),
    ]
)
