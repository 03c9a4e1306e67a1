"""Column expressions that turn raw report text into typed values.

Every report cell arrives as text exactly as the marketplace portal exported
it.  These expressions are plain Spark SQL functions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters stripped from the edges of identifiers and money cells.
EDGE_WHITESPACE = " \t\r\n\f\u000b"

# Canonical money type of the loaded reports.
MONEY = DecimalType(18, 4)

# Type of every money figure a report returns.
OUT_MONEY = DecimalType(20, 2)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(col, F.lit(EDGE_WHITESPACE))


def clean_id(col: Column) -> Column:
    """Identifier as text, trimmed of edge white space; empty becomes null.

    A leading zero is kept, so ``0123`` and ``123`` stay different ids.
    """
    trimmed = strip_edges(col.cast("string"))
    return F.when(trimmed != "", trimmed)


def money(col: Column) -> Column:
    """The number a money cell spells, else 0.

    The trimmed text may carry a sign, digits, a fraction and an exponent
    (``-87``, `` 12.50 ``, ``1e3``).  Null, blank and junk such as ``NA``,
    ``NaN``, ``abc`` or ``1,200.00`` read as 0.  The cast goes straight from
    text to decimal, so ``NaN`` cannot slip through a double.  That cast trims
    the text itself, much faster than ``strip_edges`` does.
    """
    return F.coalesce(col.cast("string").try_cast(MONEY), F.lit(0).cast(MONEY))


def money_or_zero(df: DataFrame, name: str) -> Column:
    """``money`` of a column, or a constant 0 when the report lacks it."""
    if name in df.columns:
        return money(F.col(_quote(name)))
    return F.lit(0).cast(MONEY)


def text_or_null(df: DataFrame, name: str) -> Column:
    """A text column as given, or null when the report lacks it."""
    if name in df.columns:
        return F.col(_quote(name)).cast("string")
    return F.lit(None).cast("string")


def id_or_null(df: DataFrame, name: str) -> Column:
    """``clean_id`` of a column, or null when the report lacks it."""
    if name in df.columns:
        return clean_id(F.col(_quote(name)))
    return F.lit(None).cast("string")


def packed_day(col: Column) -> Column:
    """Day of a packed-date cell.

    The trimmed text must be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; any
    other text (``05-02-2026 10:00``, ``unknown``) and null give null.
    """
    text = strip_edges(col.cast("string"))
    stamp = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    return F.when(shaped, F.to_date(stamp))


def out_money(col: Column) -> Column:
    """A money figure in report precision (two places)."""
    return col.cast(OUT_MONEY)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# The same rules as SQL text, for building wide projections in one call.
_EDGE_SQL = "' \\u0009\\u000D\\u000A\\u000C\\u000B'"


def quoted(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return _quote(name)


def strip_edges_sql(expr: str) -> str:
    return f"btrim(CAST({expr} AS STRING), {_EDGE_SQL})"


def clean_id_sql(expr: str) -> str:
    """SQL text of ``clean_id``."""
    return f"nullif({strip_edges_sql(expr)}, '')"


def money_sql(expr: str) -> str:
    """SQL text of ``money``."""
    return f"coalesce(try_cast(CAST({expr} AS STRING) AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4)))"


def packed_day_sql(expr: str) -> str:
    """SQL text of ``packed_day``."""
    text = strip_edges_sql(expr)
    return (
        f"CASE WHEN {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$' "
        f"THEN to_date(coalesce(try_to_timestamp({text}, 'yyyy-MM-dd HH:mm:ss'), try_to_timestamp({text}, 'yyyy-MM-dd'))) END"
    )


def column(name: str) -> Column:
    """Column reference that tolerates dots and spaces in report headers."""
    return F.col(_quote(name))
