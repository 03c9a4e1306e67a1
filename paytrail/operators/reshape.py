"""Reshaping: repeating column groups to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_to_rows(df: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """One output row per input row and entry of ``rows``.

    Each entry maps output names to expressions over the input row; all
    entries must give the same names and types.  This is a narrow
    ``inline(array(struct, ...))`` -- no shuffle.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return df.select(F.inline(F.array(*structs)))
