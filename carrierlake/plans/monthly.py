"""The recurring ledger job: one run per month over what arrived in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.functions.text import clean_field
from carrierlake.plans import ledger_store
from carrierlake.plans.pointers import read_pointer, write_pointer
from carrierlake.plans.stored_tables_sql import stored_tables_sql
from carrierlake.session import work_dir
from carrierlake.sources.tables import raw_ledger_lines, raw_registry


def ledger_holdings(totals: DataFrame) -> DataFrame:
    """Files, lines and exact balance totals per quarter, from the ledger's totals per file and operator."""
    return totals.groupBy("yr", "qtr").agg(
        F.count_distinct("file_name").alias("n_files"), F.sum("n_lines").alias("n_lines"),
        *[F.sum(c).cast("decimal(25,2)").alias(f"{c}_total") for c in ("opening", "closing")])


def run_month(lines: DataFrame, registry: DataFrame, warehouse: str, month: dt.date, n_lines: int) -> None:
    """Take in the deliveries and the newest registry snapshot of one month, then report what is stored.

    ``n_lines`` of the ``lines`` landed in that month. Running it again for the last month changes nothing."""
    spark, root = lines.sparkSession, warehouse.rstrip("/")
    after = (month + dt.timedelta(days=32)).replace(day=1)
    snapshots = registry.where(F.col("snapshot_date").between(F.lit(month), F.lit(after - dt.timedelta(days=1))))
    newest = snapshots.agg(F.max("snapshot_date")).first()[0]
    if newest is not None:
        ids = snapshots.where(F.col("snapshot_date") == F.lit(newest)).select(clean_field("entity_id").alias("entity_id"))
        ledger_store.register_operators(ids, root)
    if n_lines:
        arrived = lines.where((F.col("landed_at") >= F.lit(month).cast("timestamp_ntz"))
                              & (F.col("landed_at") < F.lit(after).cast("timestamp_ntz")))
        ledger_store.load_deliveries(arrived, root, n_lines=n_lines)
    (ledger_holdings(ledger_store.read_totals(spark, root)).coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/holdings/run_month={month}"))


def run_months(lines: DataFrame, registry: DataFrame, warehouse: str) -> DataFrame:
    """Run every month in which something arrived and that has not run yet, in order; return all reports."""
    root = warehouse.rstrip("/")
    # Lines are counted for all months at once, so that each run reads them only to load its own.
    days = (lines.select(F.trunc("landed_at", "month").alias("month"), F.lit(1).alias("n"))
            .union(registry.select(F.trunc("snapshot_date", "month"), F.lit(0))).groupBy("month").agg(F.sum("n").alias("n_lines")))
    done = read_pointer(f"{root}/holdings_state") or ""
    for month, n_lines in sorted(days.collect()):  # one row per month
        if month.isoformat() > done:
            run_month(lines, registry, root, month, n_lines)
            write_pointer(f"{root}/holdings_state", month.isoformat())
    schema = ledger_holdings(lines.sparkSession.createDataFrame([], ledger_store.TOTALS_SCHEMA)).schema.add("run_month", "date")
    return (lines.sparkSession.read.schema(schema).parquet(f"{root}/holdings")
            .select("run_month", "yr", "qtr", "n_files", "n_lines", "opening_total", "closing_total"))


def monthly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the ledger held after each monthly run, in a fresh warehouse."""
    return run_months(raw_ledger_lines(spark, base_dir), raw_registry(spark, base_dir), work_dir(spark, "warehouse"))


def ledger_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every ledger line, from all landed deliveries in a fresh warehouse."""
    warehouse = work_dir(spark, "warehouse")
    ledger_store.load_deliveries(raw_ledger_lines(spark, base_dir), warehouse)
    return ledger_store.read_history(spark, warehouse)


# Reference SQL (DuckDB) over the raw tables as views.
LEDGER_HISTORY_SQL = stored_tables_sql("SELECT file_name, landed_at FROM deliveries WHERE n_extra = 0") + """
, d AS (
  SELECT file_name, landed_at, row_number() OVER w AS place, lead(landed_at) OVER w AS next_at
  FROM loaded WINDOW w AS (PARTITION BY file_name ORDER BY landed_at)
), m AS (
  SELECT a.*, place, next_at, ROW(entry_date, entity_id, account_code, description, opening, closing) AS body
  FROM accepted a JOIN d USING (file_name, landed_at)
), s AS (
  SELECT *, CASE WHEN lag(place) OVER w = place - 1 AND lag(body) OVER w IS NOT DISTINCT FROM body
                 THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY file_name, line_no ORDER BY place)
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY file_name, line_no ORDER BY place) AS version FROM s
)
SELECT file_name, line_no, min(landed_at) AS valid_from,
       CASE WHEN NOT bool_or(next_at IS NULL) THEN max(next_at) END AS valid_to,
       entry_date, entity_id, account_code, description, opening, closing, yr, qtr
FROM v
GROUP BY file_name, line_no, version, entry_date, entity_id, account_code, description, opening, closing, yr, qtr
"""
