"""History of saved reports by month, and the save catalog.

Every save of a table's month goes to a folder of its own, which no reader
looks at until the catalog (``saved_reports``) names it.  The catalog is an
append-only log; the last entry of a table and month says which folder holds
it now.  All tables of a month close are entered in one file, so readers see
either the old month or the new one, and a rerun replaces a month and never
doubles it.  Folders of replaced saves stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from paytrail.sources.files import fill_absent_dates
from paytrail.functions.cleaning import MONEY, OUT_MONEY
from paytrail.sources import schemas as S
from paytrail.sources.reports import RT_SCHEMA, RTO_SCHEMA, SALES_SCHEMA, sanitize_columns

# Stored copies of the five inputs, and the stored order ledger.
FORWARD_TABLE = "pg_forward_data"
REVERSE_TABLE = "pg_reverse_data"
SALES_TABLE = "sales_data"
RTO_TABLE = "rto_data"
RT_TABLE = "rt_data"
LEDGER_TABLE = "output_reconciliation"
CATALOG_TABLE = "saved_reports"

# What later months need of an earlier one, for each order; kept beside the reports and not listed as one.
SUMS_TABLE = "order_sums"
# The ledger of all orders sold so far, as of each month's close.
CLOSED_TABLE = "closed_ledgers"

STORED_TABLES = (FORWARD_TABLE, REVERSE_TABLE, SALES_TABLE, RTO_TABLE, RT_TABLE, LEDGER_TABLE)

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("month_label", StringType()),
        StructField("rows", LongType()),
        StructField("saved_at", TimestampType()),
    ]
)

# The catalog as stored: also the folder of each save, and a number that grows with each publication.
_ENTRY_SCHEMA = StructType([*CATALOG_SCHEMA.fields, StructField("save", StringType()), StructField("number", LongType())])

_STAMP = [StructField("month_label", StringType()), StructField("saved_at", TimestampType())]


def _fields(names, types) -> list[StructField]:
    return [StructField(n, types.get(n, StringType())) for n in names]


_FORWARD_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("report_month", StringType())]
    + _fields(S.FORWARD_IDS + S.FORWARD_TEXT + S.FORWARD_LEG_TEXT, {})
    + [StructField(n, MONEY) for n in S.FORWARD_MONEY]
)
_REVERSE_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("report_month", StringType())]
    + _fields(S.REVERSE_IDS + S.REVERSE_TEXT, {})
    + [StructField(n, MONEY) for n in S.REVERSE_MONEY]
)
_LEDGER_MONEY = {
    "seller_price",
    "rto_value",
    "rt_value",
    "fwd_calculated",
    "fwd_received",
    "fwd_difference",
    "fwd_pending",
    "rev_deducted",
    "rev_pending",
    "net_amount",
}


def _ledger_schema() -> StructType:
    from paytrail.plans.ledger import LEDGER_COLUMNS

    return StructType([StructField(n, OUT_MONEY if n in _LEDGER_MONEY else StringType()) for n in LEDGER_COLUMNS])


def _empty_schema(table: str) -> StructType:
    if table == SUMS_TABLE:
        from paytrail.plans.order_sums import ORDER_SUMS

        return StructType([*StructType.fromDDL(ORDER_SUMS).fields, *_STAMP])
    base = {
        FORWARD_TABLE: _FORWARD_SCHEMA,
        REVERSE_TABLE: _REVERSE_SCHEMA,
        SALES_TABLE: SALES_SCHEMA,
        RTO_TABLE: RTO_SCHEMA,
        RT_TABLE: RT_SCHEMA,
    }.get(table)
    if base is None:
        base = _ledger_schema()
    return StructType(list(base.fields) + _STAMP)


def default_close_time(month_label: F.Column) -> F.Column:
    """Default save time of a month: 00:00 UTC on the 5th of the following month."""
    first = F.to_date(F.concat(F.lit("1 "), month_label), "d MMMM yyyy")
    nxt = F.add_months(first, 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(5), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def month_start(label: str) -> dt.datetime:
    """The first day of a month such as ``March 2026``."""
    return dt.datetime.strptime(f"1 {label}", "%d %B %Y").replace(tzinfo=dt.timezone.utc)


def close_time(label: str) -> dt.datetime:
    """When a month is closed unless told otherwise: 00:00 UTC on the 5th of the next month."""
    return (month_start(label) + dt.timedelta(days=31)).replace(day=5)


def stamp_snapshot(df: DataFrame, month: str, saved_at: dt.datetime) -> DataFrame:
    """Add the ``month_label`` and ``saved_at`` snapshot columns."""
    return df.withColumns({"month_label": F.lit(month), "saved_at": F.lit(_aware(saved_at)).cast(TimestampType())})


def _aware(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)


class Save(NamedTuple):
    """One month of one table as written, whether or not readers see it yet."""

    table_name: str
    month_label: str
    rows: int
    saved_at: dt.datetime
    save: str


class HistoryStore:
    """Saved monthly snapshots under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._publishing = threading.Lock()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stage(self, df: DataFrame, table: str, month: str, saved_at: dt.datetime) -> Save:
        """Write ``month`` of ``table`` without showing it to readers; see :meth:`publish`.

        Rows are stamped with the month and save time.
        """
        save, seen = uuid.uuid4().hex, Observation(f"save_{table}")
        # counted before they are stamped: Spark then sees that all rows have one month, and doesn't sort them by it
        counted = sanitize_columns(df.drop("month_label", "saved_at")).observe(seen, F.count(F.lit(1)).alias("rows"))
        stamp_snapshot(counted, month, saved_at).write.partitionBy("month_label").parquet(f"{self.path(table)}/save={save}")
        return Save(table, month, int(seen.get["rows"]), saved_at, save)

    def publish(self, saves: Sequence[Save]) -> None:
        """Show all ``saves`` to readers at once, each in place of what its table held for its month.

        The catalog gets one new file, so a job that stops before or while it is
        written leaves every table as it was.  A save without rows clears its month.
        Threads that share a store publish one after the other.
        """
        if not saves:
            return
        with self._publishing:
            last = self._entries().agg(F.max("number")).first()[0] or 0
            rows = [(s.table_name, s.month_label, s.rows, _aware(s.saved_at), s.save, last + 1) for s in saves]
            self.spark.createDataFrame(rows, _ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(CATALOG_TABLE))

    def save(self, df: DataFrame, table: str, month: str, saved_at: dt.datetime) -> int:
        """Replace ``month`` of ``table`` with ``df``'s rows, log it and return how many were written."""
        self.publish([done := self.stage(df, table, month, saved_at)])
        return done.rows

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path(CATALOG_TABLE))
        except AnalysisException as exc:  # nothing was ever saved
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _ENTRY_SCHEMA)

    def open(self, table: str, saves: Sequence[str]) -> DataFrame:
        """The rows of some saves of a table; none gives an empty table."""
        if not saves:
            return self.spark.createDataFrame([], _empty_schema(table))
        # months differ in their settlement-date columns
        reader = self.spark.read.option("basePath", self.path(table)).option("mergeSchema", "true")
        return fill_absent_dates(reader.parquet(*[f"{self.path(table)}/save={s}" for s in saves])).drop("save")

    def scan(self, table: str, months: Sequence[str] | None = None) -> DataFrame:
        """A stored table, for the chosen months (none means all); a missing table is empty.

        Only the chosen months' folders are read.
        """
        latest = F.max_by(F.struct("save", "rows"), F.struct("number", "save")).alias("latest")
        entries = self._entries().where(F.col("table_name") == table)
        if months:
            entries = entries.where(F.col("month_label").isin(list(months)))
        # one row for each saved month of the table
        found = [r["latest"] for r in entries.groupBy("month_label").agg(latest).orderBy("month_label").collect()]
        df = self.open(table, [x["save"] for x in found if x["rows"]])
        return df.where(F.col("month_label").isin(list(months))) if months else df

    def catalog(self) -> DataFrame:
        """The save catalog: one row for each save of a table that had rows."""
        return self._entries().where((F.col("rows") > 0) & (F.col("table_name") != SUMS_TABLE)).select(*CATALOG_SCHEMA.names)

    def months(self, table: str) -> list[str]:
        """The months ever saved of a table, in calendar order."""
        found = self._entries().where(F.col("table_name") == table).select("month_label").distinct().collect()
        return sorted((r["month_label"] for r in found), key=month_start)

    def replace_orders(self, rows: DataFrame, month: str, saved_at: dt.datetime) -> int:
        """Upsert ledger rows into ``month``: stored rows of those orders are replaced, others stay.

        Stored rows keep their own save time.  Returns the number of ``rows``,
        which is also what the catalog shows for this save.
        """
        new = stamp_snapshot(rows.drop("month_label", "saved_at"), month, saved_at)
        stored = self.scan(LEDGER_TABLE, [month])
        kept = stored.join(new.select("order_id"), "order_id", "left_anti")
        fresh = F.lit(True).alias("_new")
        merged = kept.select("*", F.lit(False).alias("_new")).unionByName(new.select(*stored.columns, fresh))
        save, seen = uuid.uuid4().hex, Observation("upsert_rows")
        counted = merged.observe(seen, F.count_if("_new").alias("rows")).drop("_new")
        counted.write.partitionBy("month_label").parquet(f"{self.path(LEDGER_TABLE)}/save={save}")
        done = Save(LEDGER_TABLE, month, int(seen.get["rows"]), saved_at, save)
        self.publish([done] if done.rows else [])  # without new rows the month stays as it is
        return done.rows
