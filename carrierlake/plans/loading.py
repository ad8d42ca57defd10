"""Loading jobs: the stored registry and ledger, and the whole ledger ETL.

Stored tables live below a warehouse folder given by the caller:

* ``<warehouse>/registry/v-<id>/`` holds registry versions; the file
  ``<warehouse>/registry/_CURRENT`` names the current one. A load validates
  first and writes a new version, then replaces the pointer with an atomic
  rename, so readers see the old or the new registry, never a mix, and a
  failed validation leaves the stored registry unchanged.
* ``<warehouse>/ledger/`` and ``<warehouse>/ledger_state/`` are the stored ledger
  (see :mod:`carrierlake.plans.ledger_store`); loading a file again replaces its lines.
* ``<warehouse>/load_report/`` reports on all stored deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators import reports as P
from carrierlake.plans import ledger_store
from carrierlake.plans.pointers import read_pointer, write_pointer
from carrierlake.session import work_dir
from carrierlake.sources.archives import archive_ledger_lines, zip_expand as expand_archives
from carrierlake.sources.tables import raw_archives, raw_ledger_lines, raw_registry

# Violations shown in the error message of a failed registry load.
SHOWN_VIOLATIONS = 20


def registry_load(raw: DataFrame, warehouse: str, snapshot_date=None) -> DataFrame:
    """Validate one registry snapshot and store it as the registry, all rows or
    none. Raises :class:`RegistryViolation` (and writes nothing) on an empty or
    repeated key, an over-long value or an invalid registration date."""
    spark = raw.sparkSession
    clean = R.cleaned_registry(R.snapshot_rows(raw, snapshot_date))
    violations = R.registry_violations(clean)
    shown = violations.limit(SHOWN_VIOLATIONS).collect()
    if shown:
        detail = "; ".join(f"{r['rule']} {r['entity_id']!r} x{r['n']}" for r in shown)
        raise R.RegistryViolation(f"registry snapshot rejected: {detail}")
    store_registry(R.typed_registry(clean), warehouse)
    return read_registry(spark, warehouse)


def store_registry(registry: DataFrame, warehouse: str) -> None:
    """Replace the stored registry; readers see the old or the new one."""
    folder = f"{warehouse.rstrip('/')}/registry"
    version = f"v-{uuid.uuid4().hex[:12]}"
    registry.write.mode("errorifexists").parquet(f"{folder}/{version}")
    write_pointer(folder, version)


def read_registry(spark: SparkSession, warehouse: str) -> DataFrame:
    folder = f"{warehouse.rstrip('/')}/registry"
    version = read_pointer(folder)
    if version is None:
        raise FileNotFoundError(f"no stored registry under {folder}")
    return spark.read.parquet(f"{folder}/{version}")


def ledger_load(lines: DataFrame, registered: DataFrame, warehouse: str) -> DataFrame:
    """Clean, type and store the landed ledger lines, and write the load report.

    ``registered`` holds the registered ids (column ``entity_id``). Files that were
    loaded before are replaced, all others stay."""
    spark = lines.sparkSession
    ledger_store.register_operators(registered, warehouse)
    ledger_store.load_deliveries(lines, warehouse, again=True)
    (ledger_store.load_report(spark, warehouse).coalesce(1)
     .write.mode("overwrite").parquet(f"{warehouse.rstrip('/')}/load_report"))
    return ledger_store.read_ledger(spark, warehouse)


def read_load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse.rstrip('/')}/load_report")


def ledger_etl_job(spark: SparkSession, base_dir: str, warehouse: str,
                   pattern: str = P.HOSPITAL_EXPENSE_PATTERN, yr: int = 2024, qtr: int = 4,
                   k: int = 10) -> DataFrame:
    """Land, clean, validate and store registry and ledger, write the load
    report and the archives that could not be read (``path, error``), then rank the top operators for one quarter and the newest year
    over the stored tables."""
    raw_reg = raw_registry(spark, base_dir)
    registry = registry_load(raw_reg, warehouse)
    # Archive members are unpacked and parsed once and landed as a table; the
    # load, its report and any rerun read the landed lines from there.
    landed_path = f"{warehouse.rstrip('/')}/landed_archive_lines"
    landed = archive_ledger_lines(raw_archives(spark, base_dir), with_errors=True)
    landed.write.mode("overwrite").parquet(landed_path)
    landed = spark.read.schema(landed.schema).parquet(landed_path)
    (landed.where("error IS NOT NULL").select("path", "error").coalesce(1)
     .write.mode("overwrite").parquet(f"{warehouse.rstrip('/')}/unreadable_archives"))
    lines = raw_ledger_lines(spark, base_dir).unionByName(landed.where("line_no IS NOT NULL").drop("path", "error"))
    ledger = ledger_load(lines, R.registry_ids(raw_reg), warehouse)
    quarter = P.top_quarter(ledger, registry, pattern, yr, qtr, k) \
        .withColumn("ranking", F.lit("quarter"))
    year = P.top_latest_year(ledger, registry, pattern, k) \
        .withColumn("ranking", F.lit("latest_year"))
    return quarter.unionByName(year).select("ranking", F.col("rank").cast("int").alias("rank"),
                                            "legal_name", "total_expense")


def ledger_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ledger job into a fresh warehouse folder of this run."""
    return ledger_etl_job(spark, base_dir, work_dir(spark, "warehouse"))


def registry_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and store the newest registry snapshot; return the stored rows."""
    return registry_load(raw_registry(spark, base_dir), work_dir(spark, "warehouse"))


def ledger_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger from the landed lines; return the stored rows."""
    raw_reg = raw_registry(spark, base_dir)
    return ledger_load(raw_ledger_lines(spark, base_dir), R.registry_ids(raw_reg),
                       work_dir(spark, "warehouse"))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    from carrierlake.sources.archives import csv_scan as scan
    return scan(raw_archives(spark, base_dir))


def zip_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_archives(raw_archives(spark, base_dir))
