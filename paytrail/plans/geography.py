"""Regional reports: shipping states and shipment zones of payments and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.cleaning import out_money
from paytrail.plans.sql_common import FWD, REV


def state_forward(fwd: DataFrame) -> DataFrame:
    """Forward orders, sales amount and settlement per shipping state; most orders first."""
    return (
        fwd.where(F.col("shipping_state").isNotNull())
        .groupBy("shipping_state")
        .agg(
            F.count("order_release_id").alias("orders"),
            out_money(F.sum("seller_product_amount")).alias("amount_sum"),
            out_money(F.sum("total_actual_settlement")).alias("actual_sum"),
        )
        .orderBy(F.desc("orders"), "shipping_state")
    )


def state_returns(rev: DataFrame) -> DataFrame:
    """Returns and reversed settlement per shipping state; most returns first."""
    return (
        rev.where(F.col("shipping_state").isNotNull())
        .groupBy("shipping_state")
        .agg(F.count("order_release_id").alias("returns"), out_money(F.sum("total_actual_settlement")).alias("actual_sum"))
        .orderBy(F.desc("returns"), "shipping_state")
    )


def zone_forward(fwd: DataFrame) -> DataFrame:
    """Forward lines and settlement per shipment zone; most lines first."""
    return (
        fwd.where(F.col("shipment_zone_classification").isNotNull())
        .groupBy("shipment_zone_classification")
        .agg(F.count(F.lit(1)).alias("lines"), out_money(F.sum("total_actual_settlement")).alias("actual_sum"))
        .orderBy(F.desc("lines"), "shipment_zone_classification")
    )


def zone_returns(rev: DataFrame) -> DataFrame:
    """Return lines per shipment zone; most lines first."""
    return (
        rev.where(F.col("shipment_zone_classification").isNotNull())
        .groupBy("shipment_zone_classification")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), "shipment_zone_classification")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables.
# ---------------------------------------------------------------------------

STATE_FORWARD_SQL = f"""WITH f AS ({FWD})
SELECT shipping_state, count(order_release_id) AS orders, CAST(sum(seller_product_amount) AS DECIMAL(20,2)) AS amount_sum,
  CAST(sum(total_actual_settlement) AS DECIMAL(20,2)) AS actual_sum
FROM f WHERE shipping_state IS NOT NULL GROUP BY 1 ORDER BY orders DESC, shipping_state"""

STATE_RETURNS_SQL = f"""WITH r AS ({REV})
SELECT shipping_state, count(order_release_id) AS returns, CAST(sum(total_actual_settlement) AS DECIMAL(20,2)) AS actual_sum
FROM r WHERE shipping_state IS NOT NULL GROUP BY 1 ORDER BY returns DESC, shipping_state"""

ZONE_FORWARD_SQL = f"""WITH f AS ({FWD})
SELECT shipment_zone_classification, count(*) AS lines, CAST(sum(total_actual_settlement) AS DECIMAL(20,2)) AS actual_sum
FROM f WHERE shipment_zone_classification IS NOT NULL GROUP BY 1 ORDER BY lines DESC, shipment_zone_classification"""

ZONE_RETURNS_SQL = f"""WITH r AS ({REV})
SELECT shipment_zone_classification, count(*) AS lines
FROM r WHERE shipment_zone_classification IS NOT NULL GROUP BY 1 ORDER BY lines DESC, shipment_zone_classification"""
