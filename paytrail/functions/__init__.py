"""Column-level functions: cleaning, money, labels, ratios and search."""

from paytrail.functions.cleaning import (
    EDGE_WHITESPACE,
    MONEY,
    OUT_MONEY,
    clean_id,
    column,
    id_or_null,
    money,
    money_or_zero,
    out_money,
    packed_day,
    strip_edges,
    text_or_null,
)

__all__ = [
    "EDGE_WHITESPACE",
    "MONEY",
    "OUT_MONEY",
    "clean_id",
    "column",
    "id_or_null",
    "money",
    "money_or_zero",
    "out_money",
    "packed_day",
    "strip_edges",
    "text_or_null",
]
