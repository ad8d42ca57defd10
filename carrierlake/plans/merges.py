"""Incremental merges into stored tables: registry history and restated ledger.

Both keep their state as versioned Parquet folders plus a pointer file that is
replaced by an atomic rename after each successful step, and know what was applied. A
restarted run continues after the last applied step; a step that failed half way left
only an unreferenced folder behind, so nothing is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators import registry as R
from carrierlake.plans import ledger_store
from carrierlake.plans.pointers import read_pointer, write_pointer
from carrierlake.plans.stored_tables_sql import (MERGED_LOADED, REGISTRY_COLUMNS, clean_sql,
                                                stored_tables_sql)
from carrierlake.session import checkpoint_root, work_dir
from carrierlake.sources.tables import raw_ledger_lines, raw_registry

HISTORY_COLUMNS = ["entity_id", "valid_from", "valid_to", "is_current", *R.ATTRIBUTE_COLUMNS]


def _current(spark: SparkSession, folder: str) -> DataFrame | None:
    version = read_pointer(folder)
    return None if version is None else spark.read.parquet(f"{folder}/{version}")


def _publish(df: DataFrame, folder: str) -> DataFrame:
    version = f"v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{folder}/{version}")
    write_pointer(folder, version)
    return df.sparkSession.read.parquet(f"{folder}/{version}")


def merge_registry_snapshot(history: DataFrame | None, snapshot: DataFrame,
                            snapshot_date) -> DataFrame:
    """Upsert one snapshot (consistent cleaned rows: entity_id + attributes)
    into the history: unchanged operators keep their open version, changed or
    vanished ones have it closed at ``snapshot_date``, and changed or new ones
    open a version from ``snapshot_date``."""
    day = F.lit(snapshot_date).cast("date")
    incoming = snapshot.select("entity_id", F.struct(*R.ATTRIBUTE_COLUMNS).alias("new"))
    if history is None:
        return incoming.select("entity_id", day.alias("valid_from"),
                               F.lit(None).cast("date").alias("valid_to"),
                               F.lit(True).alias("is_current"), "new.*")
    closed = history.filter(~F.col("is_current"))
    open_rows = history.filter(F.col("is_current")).select(
        "entity_id", "valid_from", F.struct(*R.ATTRIBUTE_COLUMNS).alias("old"))
    both = open_rows.join(incoming, "entity_id", "full_outer")
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    kept = both.filter(same).select("entity_id", "valid_from",
                                    F.lit(None).cast("date").alias("valid_to"),
                                    F.lit(True).alias("is_current"), "old.*")
    ended = both.filter(F.col("old").isNotNull() & ~same).select(
        "entity_id", "valid_from", day.alias("valid_to"), F.lit(False).alias("is_current"),
        "old.*")
    opened = both.filter(F.col("new").isNotNull() & ~same).select(
        "entity_id", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), "new.*")
    return closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(ended) \
        .unionByName(opened)


def registry_history_job(raw: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Apply every snapshot not yet applied, oldest first, to the stored
    history. Returns (history, skipped keys with their snapshot)."""
    spark = raw.sparkSession
    folder = f"{warehouse.rstrip('/')}/registry_history"
    rows, conflicts = R.consistent_snapshots(raw)
    # Cleaned once for all snapshots; each step reads its snapshot from here.
    checkpoint_root(spark)
    rows = rows.checkpoint()
    conflicts.write.mode("overwrite").parquet(f"{folder}/_skipped_keys")
    applied = read_pointer(f"{folder}/_progress")
    # Snapshot dates: one value per published snapshot, a short list.
    dates = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date")
             .collect()]
    history = _current(spark, folder)
    for day in dates:
        if applied is not None and day.isoformat() <= applied:
            continue
        snap = rows.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        history = _publish(merge_registry_snapshot(history, snap, day), folder)
        write_pointer(f"{folder}/_progress", day.isoformat())
    return history, spark.read.parquet(f"{folder}/_skipped_keys")


def registry_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry history merged snapshot by snapshot into a fresh warehouse."""
    history, _ = registry_history_job(raw_registry(spark, base_dir),
                                      work_dir(spark, "warehouse"))
    return history.select("entity_id", "valid_from", "valid_to", "is_current",
                          "legal_name", "tax_id", "city", "phone")


def restatement_job(lines: DataFrame, registered: DataFrame, warehouse: str,
                    until=None) -> DataFrame:
    """Apply landed deliveries to the stored ledger as if one by one in landing order.

    A delivery of a valid file name without malformed lines makes the stored lines of that
    file equal to its own; others change nothing. Deliveries applied before are
    skipped, and one that turns up late takes its place in landing order.
    ``until`` (a landed_at bound) leaves later ones for another run. Unchanged
    lines keep their ids.
    """
    if until is not None:
        lines = lines.filter(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
    ledger_store.register_operators(registered, warehouse)
    ledger_store.load_deliveries(lines, warehouse)
    return ledger_store.read_ledger(lines.sparkSession, warehouse, keep_when_rejected=True)


def ledger_restatement_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed delivery merged in landing order into a fresh ledger."""
    raw_reg = raw_registry(spark, base_dir)
    return restatement_job(raw_ledger_lines(spark, base_dir), R.registry_ids(raw_reg),
                           work_dir(spark, "warehouse"))


# Reference SQL (DuckDB) for the merged history, over the raw tables as views:
# versions found as runs of unchanged consecutive snapshots.
_ATTRS = [c for c in REGISTRY_COLUMNS if c != "entity_id"]
REGISTRY_HISTORY_MERGE_SQL = f"""
WITH c AS (
  SELECT DISTINCT {", ".join(f"{clean_sql(col)} AS {col}" for col in REGISTRY_COLUMNS)},
         snapshot_date
  FROM carrier_registry
), ok AS (
  SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY snapshot_date, entity_id) = 1
), snaps AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS sn
  FROM (SELECT DISTINCT snapshot_date FROM carrier_registry)
), x AS (
  SELECT ok.*, s.sn, ROW({", ".join(_ATTRS)}) AS attrs FROM ok JOIN snaps s USING (snapshot_date)
), m AS (
  SELECT *, CASE WHEN lag(sn) OVER w IS NULL OR lag(sn) OVER w <> sn - 1
                   OR lag(attrs) OVER w IS DISTINCT FROM attrs THEN 1 ELSE 0 END AS starts
  FROM x WINDOW w AS (PARTITION BY entity_id ORDER BY sn)
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY entity_id ORDER BY sn) AS version FROM m
), g AS (
  SELECT entity_id, min(snapshot_date) AS valid_from, max(sn) AS last_sn,
         arg_min(legal_name, sn) AS legal_name, arg_min(tax_id, sn) AS tax_id,
         arg_min(city, sn) AS city, arg_min(phone, sn) AS phone
  FROM v GROUP BY entity_id, version
)
SELECT g.entity_id, g.valid_from, s.snapshot_date AS valid_to, s.snapshot_date IS NULL AS is_current,
       g.legal_name, g.tax_id, g.city, g.phone
FROM g LEFT JOIN snaps s ON s.sn = g.last_sn + 1
"""
LEDGER_RESTATEMENT_MERGE_SQL = stored_tables_sql(MERGED_LOADED) + """
, file_numbers AS (
  SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no
  FROM (SELECT DISTINCT file_name FROM valid_lines)
)
SELECT l.file_name, l.line_no,
       CAST((f.file_no::BIGINT << 32) + l.line_no AS BIGINT) AS id,
       l.entry_date, l.entity_id, l.account_code, l.description, l.opening, l.closing, l.yr, l.qtr
FROM ledger l JOIN file_numbers f USING (file_name)
"""
