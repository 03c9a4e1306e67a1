"""Canonical column lists of the five seller reports.

Each loaded report has one fixed layout, so no analysis deals with header
aliases or column positions.  Money is ``decimal(18,4)``; ids and labels are
text; ``line_no`` orders the lines of an upload.
"""

from __future__ import annotations

import re

# Per-date settlement columns of the payment reports: Settlement_on_YYYY_MM_DD.
SETTLEMENT_DATE_COLUMN = re.compile(r"^Settlement_on_(\d{4})_(\d{2})_(\d{2})$")

# The two payment modes of a forward payment line.
PAYMENT_MODES = ("prepaid", "postpaid")

# Bank-transfer legs of a forward line: (leg name, UTR/date column part, amount column part).
UTR_LEG_PARTS = (
    ("Commission", "comm_deduction", "commission_deduction"),
    ("Logistics", "logistics_deduction", "logistics_deduction"),
    ("Payment", "payment", "payment"),
)

FORWARD_IDS = ("order_release_id", "packet_id")
FORWARD_TEXT = (
    "invoice_number",
    "sku_code",
    "article_type",
    "shipping_state",
    "shipment_zone_classification",
)
FORWARD_LEG_TEXT = tuple(
    name
    for mode in PAYMENT_MODES
    for _, part, _ in UTR_LEG_PARTS
    for name in (f"bank_utr_no_{mode}_{part}", f"settlement_date_{mode}_{part}")
)
FORWARD_MONEY = (
    "seller_product_amount",
    "mrp",
    "total_discount_amount",
    "prepaid_amount",
    "postpaid_amount",
    "total_commission",
    "commission_percentage",
    "total_logistics_deduction",
    "shipping_fee",
    "tcs_amount",
    "tds_amount",
    "total_commission_plus_tcs_tds_deduction",
    "forwardAdditionalCharges_prepaid",
    "forwardAdditionalCharges_postpaid",
    "total_expected_settlement",
    "total_actual_settlement",
    "amount_pending_settlement",
) + tuple(f"{mode}_{amount}" for mode in PAYMENT_MODES for _, _, amount in UTR_LEG_PARTS)
FORWARD_REQUIRED = ("order_release_id", "packet_id", "seller_product_amount", "total_actual_settlement")

REVERSE_IDS = ("order_release_id", "packet_id")
REVERSE_TEXT = (
    "sku_code",
    "article_type",
    "return_type",
    "return_date",
    "shipping_state",
    "shipment_zone_classification",
)
REVERSE_MONEY = (
    "seller_product_amount",
    "prepaid_amount",
    "postpaid_amount",
    "tcs_amount",
    "tds_amount",
    "total_commission_plus_tcs_tds_deduction",
    "total_logistics_deduction",
    "reverseAdditionalCharges_prepaid",
    "reverseAdditionalCharges_postpaid",
    "total_actual_settlement",
    "amount_pending_settlement",
)
REVERSE_REQUIRED = ("order_release_id", "total_actual_settlement")

# Header names the order id and the seller price are found under, in order of preference.
SALES_ORDER_ID_ALIASES = ("order_release_id", "Order_Release_Id", "orderreleaseid", "order_id")
SALES_ORDER_ID_POSITION = 5
SALES_PRICE_ALIASES = ("seller_price", "Seller_Price")
SALES_PRICE_POSITION = 46
SALES_STATUS_ALIASES = ("order_status", "Order_Status")

SALES_MONEY = (
    "seller_price",
    "invoiceamount",
    "shipment_value",
    "mrp",
    "discount",
    "tax_amount",
    "tcs_amount",
    "tds_amount",
)
SALES_COLUMNS = (
    "line_no",
    "report_month",
    "order_release_id",
    "order_id",
    "packet_id",
    "SKU",
    "article_type",
    "payment_method",
    "order_status",
    "order_packed_date",
    "packed_day",
    "state",
) + SALES_MONEY

# Courier return (RTO) report: order id in the fifth column, value by name or in column BM.
RTO_ORDER_ID_POSITION = 4
RTO_VALUE_POSITION = 64
RTO_COLUMNS = (
    "line_no",
    "report_month",
    "courier_code",
    "awb_number",
    "order_release_id",
    "rto_created_at",
    "sku_code",
    "rto_reason",
    "rto_value",
)

# Customer return (RT) report: order id by name or in the sixth column, value by name or in column BC.
RT_ORDER_ID_POSITION = 5
RT_VALUE_POSITION = 54
RT_COLUMNS = (
    "line_no",
    "report_month",
    "return_request_id",
    "return_created_at",
    "return_reason",
    "order_release_id",
    "sku_code",
    "customer_comment",
    "rt_value",
)


# What a file must have, whether by name or by position, to be loaded.
REQUIRED_COLUMNS = {
    "sales_sheet": ("order_release_id", "seller_price"),
    "pg_forward": FORWARD_REQUIRED,
    "pg_reverse": REVERSE_REQUIRED,
    "rto_report": ("order_release_id",),
    "rt_report": ("order_release_id",),
}


def column_places(report: str) -> dict[str, tuple[tuple[str, ...], int | None]]:
    """How a file's columns are found: for each canonical one the names it goes by, then its position (from 0).

    The order is that of the canonical report, as some of its loaders go by position too.
    """
    names = {
        "sales_sheet": tuple(c for c in SALES_COLUMNS if c != "packed_day"),
        "pg_forward": FORWARD_IDS + FORWARD_TEXT + FORWARD_LEG_TEXT + FORWARD_MONEY,
        "pg_reverse": REVERSE_IDS + REVERSE_TEXT + REVERSE_MONEY,
        "rto_report": RTO_COLUMNS,
        "rt_report": RT_COLUMNS,
    }[report]
    special = {
        "sales_sheet": {
            "order_release_id": (SALES_ORDER_ID_ALIASES, SALES_ORDER_ID_POSITION),
            "seller_price": (SALES_PRICE_ALIASES, SALES_PRICE_POSITION),
            "order_status": (SALES_STATUS_ALIASES, None),
        },
        "rto_report": {"order_release_id": ((), RTO_ORDER_ID_POSITION), "rto_value": (("rto_value",), RTO_VALUE_POSITION)},
        "rt_report": {"order_release_id": (("order_release_id",), RT_ORDER_ID_POSITION), "rt_value": (("rt_value",), RT_VALUE_POSITION)},
    }.get(report, {})
    return {n: special.get(n, ((n,), None)) for n in names if n not in ("line_no", "report_month")}


def place_of(header, names, position: int | None) -> int | None:
    """Where a file has a column, from 0: under the first of ``names`` it has, else at ``position`` if it is wide enough."""
    found = next((list(header).index(n) for n in names if n in header), None)
    return position if found is None and position is not None and position < len(header) else found


def settlement_date_columns(columns) -> list[str]:
    """Names of the per-date settlement columns, in date order."""
    found = [c for c in columns if SETTLEMENT_DATE_COLUMN.match(c)]
    return sorted(found, key=lambda c: SETTLEMENT_DATE_COLUMN.match(c).groups())
