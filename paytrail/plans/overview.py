"""Period overview: headline figures, article mix, payment modes and the settlement calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paytrail.functions.cleaning import OUT_MONEY, out_money, quoted
from paytrail.functions.numeric import percent
from paytrail.operators.reshape import columns_to_rows
from paytrail.plans.sql_common import FWD, REV, WS
from paytrail.sources.schemas import settlement_date_columns


def _zero():
    return F.lit(0).cast(OUT_MONEY)


def overview_kpis(fwd: DataFrame, rev: DataFrame) -> DataFrame:
    """One row of headline figures over forward and reverse lines.

    Both reports are read in one aggregation over their union, so there is
    a single pass and no join.
    """
    f = fwd.select(
        F.lit(True).alias("is_fwd"),
        "mrp",
        "seller_product_amount",
        "total_actual_settlement",
        "total_commission",
        "total_logistics_deduction",
        "commission_percentage",
    )
    blank = F.lit(None).cast(f.schema["mrp"].dataType)
    r = rev.select(
        F.lit(False).alias("is_fwd"),
        blank.alias("mrp"),
        blank.alias("seller_product_amount"),
        "total_actual_settlement",
        blank.alias("total_commission"),
        blank.alias("total_logistics_deduction"),
        blank.alias("commission_percentage"),
    )
    side = F.col("is_fwd")

    def fsum(expr):
        return F.coalesce(F.sum(F.when(side, expr)), _zero())

    agg = f.unionByName(r).agg(
        F.count_if(side).alias("forward_rows"),
        F.count_if(~side).alias("return_rows"),
        fsum(F.col("mrp")).alias("total_mrp"),
        fsum(F.col("seller_product_amount")).alias("total_amount"),
        F.avg(F.when(side, F.col("seller_product_amount"))).cast("double").alias("mean_amount"),
        fsum(F.col("total_actual_settlement")).alias("forward_settled"),
        F.coalesce(F.sum(F.when(~side, F.col("total_actual_settlement"))), _zero()).alias("reverse_settled"),
        fsum(F.abs(F.col("total_commission"))).alias("commission_abs_total"),
        fsum(F.abs(F.col("total_logistics_deduction"))).alias("logistics_abs_total"),
        F.avg(F.when(side, F.col("commission_percentage"))).cast("double").alias("mean_commission_pct"),
    )
    return agg.select(
        "forward_rows",
        "return_rows",
        percent(F.col("return_rows"), F.col("forward_rows")).alias("return_rate_pct"),
        out_money(F.col("total_mrp")).alias("total_mrp"),
        out_money(F.col("total_amount")).alias("total_amount"),
        "mean_amount",
        out_money(F.col("forward_settled")).alias("forward_settled"),
        out_money(F.abs(F.col("reverse_settled"))).alias("reverse_settled_abs"),
        out_money(F.col("forward_settled") + F.col("reverse_settled")).alias("net_settled"),
        out_money(F.col("commission_abs_total")).alias("commission_abs_total"),
        out_money(F.col("logistics_abs_total")).alias("logistics_abs_total"),
        "mean_commission_pct",
    )


def article_mix(fwd: DataFrame) -> DataFrame:
    """Forward lines and sales value per article type, most lines first."""
    return (
        fwd.where(F.col("article_type").isNotNull())
        .groupBy("article_type")
        .agg(F.count(F.lit(1)).alias("lines"), out_money(F.sum("seller_product_amount")).alias("amount_sum"))
        .orderBy(F.desc("lines"), "article_type")
    )


def payment_mode_split(fwd: DataFrame) -> DataFrame:
    """Prepaid and cash-on-delivery rows: paid lines, amounts, share of all forward lines."""
    totals = fwd.agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(F.col("prepaid_amount") > 0).alias("pre_lines"),
        F.coalesce(F.sum("prepaid_amount"), _zero()).alias("pre_sum"),
        F.count_if(F.col("postpaid_amount") > 0).alias("post_lines"),
        F.coalesce(F.sum("postpaid_amount"), _zero()).alias("post_sum"),
    )
    rows = columns_to_rows(
        totals,
        [
            {
                "mode": F.lit("Prepaid (Online)"),
                "lines": F.col("pre_lines"),
                "amount_sum": out_money(F.col("pre_sum")),
                "share_pct": percent(F.col("pre_lines"), F.col("all_lines")),
            },
            {
                "mode": F.lit("Postpaid (COD)"),
                "lines": F.col("post_lines"),
                "amount_sum": out_money(F.col("post_sum")),
                "share_pct": percent(F.col("post_lines"), F.col("all_lines")),
            },
        ],
    )
    return rows.orderBy(F.desc("mode"))


def column_date(col: F.Column) -> F.Column:
    """Date named by a ``Settlement_on_YYYY_MM_DD`` column."""
    return F.to_date(F.substring(col, len("Settlement_on_") + 1, 10), "yyyy_MM_dd")


def settlement_calendar(fwd: DataFrame, rev: DataFrame) -> DataFrame:
    """Money settled per settlement date, from the ``Settlement_on_YYYY_MM_DD`` columns.

    Both reports' date columns are summed in one aggregation over their
    union (one output row), then unpivoted to one row per date, so no
    shuffle carries more than the per-task partial sums.  A date is left out
    only when both its sums are 0.
    """
    f_dates, r_dates = settlement_date_columns(fwd.columns), settlement_date_columns(rev.columns)
    dates = sorted(set(f_dates) | set(r_dates))
    if not dates:
        schema = StructType(
            [StructField("settlement_date", DateType())]
            + [StructField(n, OUT_MONEY) for n in ("forward_sum", "reverse_sum", "net_sum")]
        )
        return fwd.sparkSession.createDataFrame([], schema)
    null_money = "CAST(NULL AS DECIMAL(18,4))"

    def side(df: DataFrame, tag: str, present: list[str]) -> DataFrame:
        have = set(present)
        return df.selectExpr(
            *[f"{quoted(d) if (t == tag and d in have) else null_money} AS `{t}|{d}`" for t in ("f", "r") for d in dates]
        )

    totals = side(fwd, "f", f_dates).unionByName(side(rev, "r", r_dates)).agg(
        *[F.expr(f"coalesce(sum(`{t}|{d}`), CAST(0 AS DECIMAL(18,4)))").alias(f"{t}|{d}") for t in ("f", "r") for d in dates]
    )
    rows = ", ".join(
        f"named_struct('column', '{d}', 'forward_sum', `f|{d}`, 'reverse_sum', `r|{d}`)" for d in dates
    )
    return (
        totals.selectExpr(f"inline(array({rows}))")
        .where("forward_sum != 0 OR reverse_sum != 0")
        .select(
            column_date(F.col("column")).alias("settlement_date"),
            out_money(F.col("forward_sum")).alias("forward_sum"),
            out_money(F.col("reverse_sum")).alias("reverse_sum"),
            out_money(F.col("forward_sum") + F.col("reverse_sum")).alias("net_sum"),
        )
        .orderBy("settlement_date")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw report tables.
# ---------------------------------------------------------------------------

OVERVIEW_KPIS_SQL = f"""WITH f AS ({FWD}), r AS ({REV}),
fa AS (SELECT count(*) AS n, coalesce(sum(mrp), 0) AS mrp, coalesce(sum(seller_product_amount), 0) AS amt,
         avg(seller_product_amount) AS mean_amt, coalesce(sum(total_actual_settlement), 0) AS act,
         coalesce(sum(abs(total_commission)), 0) AS comm, coalesce(sum(abs(total_logistics_deduction)), 0) AS logi,
         avg(commission_percentage) AS pct FROM f),
ra AS (SELECT count(*) AS n, coalesce(sum(total_actual_settlement), 0) AS act FROM r)
SELECT fa.n AS forward_rows, ra.n AS return_rows,
  CASE WHEN fa.n = 0 THEN NULL ELSE ra.n * 100.0 / fa.n END AS return_rate_pct,
  CAST(fa.mrp AS DECIMAL(20,2)) AS total_mrp, CAST(fa.amt AS DECIMAL(20,2)) AS total_amount,
  CAST(fa.mean_amt AS DOUBLE) AS mean_amount,
  CAST(fa.act AS DECIMAL(20,2)) AS forward_settled, CAST(abs(ra.act) AS DECIMAL(20,2)) AS reverse_settled_abs,
  CAST(fa.act + ra.act AS DECIMAL(20,2)) AS net_settled,
  CAST(fa.comm AS DECIMAL(20,2)) AS commission_abs_total, CAST(fa.logi AS DECIMAL(20,2)) AS logistics_abs_total,
  CAST(fa.pct AS DOUBLE) AS mean_commission_pct
FROM fa, ra"""

ARTICLE_MIX_SQL = f"""WITH f AS ({FWD})
SELECT article_type, count(*) AS lines, CAST(sum(seller_product_amount) AS DECIMAL(20,2)) AS amount_sum
FROM f WHERE article_type IS NOT NULL GROUP BY 1 ORDER BY lines DESC, article_type"""

PAYMENT_MODE_SPLIT_SQL = f"""WITH f AS ({FWD}),
t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE prepaid_amount > 0) AS pre_n, coalesce(sum(prepaid_amount), 0) AS pre_s,
  count(*) FILTER (WHERE postpaid_amount > 0) AS post_n, coalesce(sum(postpaid_amount), 0) AS post_s FROM f)
SELECT 'Prepaid (Online)' AS mode, pre_n AS lines, CAST(pre_s AS DECIMAL(20,2)) AS amount_sum,
  CASE WHEN n = 0 THEN NULL ELSE pre_n * 100.0 / n END AS share_pct FROM t
UNION ALL
SELECT 'Postpaid (COD)', post_n, CAST(post_s AS DECIMAL(20,2)), CASE WHEN n = 0 THEN NULL ELSE post_n * 100.0 / n END FROM t"""

SETTLEMENT_CALENDAR_SQL = f"""WITH
fl AS (UNPIVOT (SELECT COLUMNS('^Settlement_on_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$') FROM pg_forward)
       ON COLUMNS(*) INTO NAME col VALUE amount),
rl AS (UNPIVOT (SELECT COLUMNS('^Settlement_on_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$') FROM pg_reverse)
       ON COLUMNS(*) INTO NAME col VALUE amount),
fs AS (SELECT col, sum(coalesce(TRY_CAST(trim(CAST(amount AS VARCHAR), {WS}) AS DECIMAL(18,4)), 0)) AS s FROM fl GROUP BY 1),
rs AS (SELECT col, sum(coalesce(TRY_CAST(trim(CAST(amount AS VARCHAR), {WS}) AS DECIMAL(18,4)), 0)) AS s FROM rl GROUP BY 1),
j AS (SELECT coalesce(fs.col, rs.col) AS col, coalesce(fs.s, 0) AS f, coalesce(rs.s, 0) AS r
      FROM fs FULL OUTER JOIN rs ON fs.col = rs.col)
SELECT CAST(strptime(substr(col, 15), '%Y_%m_%d') AS DATE) AS settlement_date,
  CAST(f AS DECIMAL(20,2)) AS forward_sum, CAST(r AS DECIMAL(20,2)) AS reverse_sum,
  CAST(f + r AS DECIMAL(20,2)) AS net_sum
FROM j WHERE f <> 0 OR r <> 0 ORDER BY 1"""
