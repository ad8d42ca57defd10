"""Jobs that keep registry and ledger up to date from the files of the open-data server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators import registry as R
from carrierlake.operators import reports as P
from carrierlake.plans import ledger_store
from carrierlake.plans.loading import read_registry, store_registry
from carrierlake.session import stored, work_dir
from carrierlake.sources import publications as S
from carrierlake.sources.tables import read_table

STORED_REGISTRY = "entity_id string, " + ", ".join(
    f"{c} {'date' if c == 'registered_on' else 'string'}" for c in R.ATTRIBUTE_COLUMNS) + ", snapshot_date date"


def load_registry_files(publications: DataFrame, warehouse: str) -> DataFrame:
    """Load the published registry snapshots in the order of their dates and return the stored registry.

    A snapshot is stored whole or, with any violation, not at all; then the one before stays.
    As every stored snapshot replaces the last one, only the newest valid one is written.
    ``<warehouse>/refused_snapshots`` lists what was wrong with the others
    (``snapshot_date, rule, entity_id, n``).
    """
    spark, root = publications.sparkSession, warehouse.rstrip("/")
    files = S.registry_files(publications)
    rows = stored(S.registry_rows(files), "registry-rows")
    clean = R.cleaned_registry(rows.where("fault IS NULL"))
    faults = (rows.where("fault IS NOT NULL").groupBy("snapshot_date", F.col("fault").alias("rule"), F.col("url").alias("entity_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    refused = R.registry_violations(clean, ["snapshot_date"]).unionByName(faults)
    refused.coalesce(1).write.mode("overwrite").parquet(f"{root}/refused_snapshots")
    refused = spark.read.schema(refused.schema).parquet(f"{root}/refused_snapshots")
    newest = (files.select("snapshot_date").join(refused, "snapshot_date", "left_anti")
              .agg(F.max("snapshot_date")).first()[0])
    if newest is not None:
        chosen = clean.where(F.col("snapshot_date") == F.lit(newest))
        store_registry(R.typed_registry(chosen).withColumn("snapshot_date", F.lit(newest)), warehouse)
    try:
        return read_registry(spark, warehouse)
    except FileNotFoundError:
        return spark.createDataFrame([], STORED_REGISTRY)


def refresh(publications: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Load registry and ledger from all publications; return the stored ledger and registry.

    Of two publications of a file at the same time, the one with the larger ``file_id``
    counts. ``<warehouse>/failed_files`` lists failed downloads and unreadable archives
    (``file_id, url, published_at, error``); they change nothing. A second run adds only what is new.
    """
    spark, root = publications.sparkSession, warehouse.rstrip("/")
    registry = load_registry_files(publications, warehouse)
    ledger_store.register_operators(registry, warehouse)
    files = S.ledger_files(publications)
    lines = stored(S.published_lines(files), "published-lines")
    last = (lines.groupBy("file_name", "landed_at").agg(F.max("file_id").alias("file_id")))
    last = stored(last, "latest-publications")
    ledger_store.load_deliveries(lines.join(last, last.columns, "left_semi").drop("file_id"), warehouse)
    (files.where("error IS NOT NULL").select("file_id", "url", "published_at", "error").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/failed_files"))
    return ledger_store.read_ledger(spark, warehouse), registry


def registry_files_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry after all published snapshots, in a fresh warehouse."""
    return load_registry_files(read_table(spark, base_dir, "published_files"), work_dir(spark, "warehouse"))


def publication_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after all publications, in a fresh warehouse."""
    return refresh(read_table(spark, base_dir, "published_files"), work_dir(spark, "warehouse"))[0]


def filing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters for which a registered operator has filed nothing."""
    ledger, registry = refresh(read_table(spark, base_dir, "published_files"), work_dir(spark, "warehouse"))
    return P.filing_gaps(ledger, registry)
