"""Shared pieces of the DuckDB reference SQL that the reports are tested against.

Each report module keeps its own reference query as a top-level ``*_SQL``
constant next to the Spark code.  The queries read the raw report tables
registered as views under their file names and apply the same reading
rules as the loaders: ids trimmed with empty as null, money as the number the
trimmed text spells, else 0.
"""

from __future__ import annotations

from paytrail.sources import schemas as S

# Space, tab, line feed, carriage return, form feed and vertical tab.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def sql_id(name: str) -> str:
    return f"nullif(trim(CAST({name} AS VARCHAR), {WS}), '')"


def sql_money(name: str) -> str:
    return f"coalesce(TRY_CAST(trim(CAST({name} AS VARCHAR), {WS}) AS DECIMAL(18,4)), 0::DECIMAL(18,4))"


def _select(table: str, ids, texts, moneys, extra=()) -> str:
    cols = ["line_no", "report_month"]
    cols += [f"{sql_id(c)} AS {c}" for c in ids]
    cols += list(texts)
    cols += [f"{sql_money(c)} AS {c}" for c in moneys]
    cols += list(extra)
    return f"SELECT {', '.join(cols)} FROM {table}"


# Cleaned forward report, without the per-date columns.
FWD = _select(
    "pg_forward",
    S.FORWARD_IDS,
    S.FORWARD_TEXT + S.FORWARD_LEG_TEXT,
    S.FORWARD_MONEY,
)

# Cleaned reverse report, without the per-date columns.
REV = _select("pg_reverse", S.REVERSE_IDS, S.REVERSE_TEXT, S.REVERSE_MONEY)

# Cleaned sales sheet; the order id is order_release_id.
SALES = _select(
    "sales_sheet",
    ("order_release_id", "order_id", "packet_id"),
    ("SKU", "article_type", "payment_method", "order_status", "order_packed_date", "state"),
    S.SALES_MONEY,
    extra=(
        "CASE WHEN regexp_full_match(trim(order_packed_date, "
        + WS
        + "), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
        "THEN CAST(coalesce(try_strptime(trim(order_packed_date, "
        + WS
        + "), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_packed_date, "
        + WS
        + "), '%Y-%m-%d')) AS DATE) END AS packed_day",
    ),
)

RTO = f"SELECT line_no, report_month, {sql_id('order_release_id')} AS order_release_id, {sql_money('rto_value')} AS rto_value FROM rto_report"
RT = f"SELECT line_no, report_month, {sql_id('order_release_id')} AS order_release_id, {sql_money('rt_value')} AS rt_value FROM rt_report"
