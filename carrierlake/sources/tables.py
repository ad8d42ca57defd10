"""Raw Parquet tables of the landing zone.

Each raw table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers
return lazy DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("carrier_registry", "ledger_lines", "ledger_archives", "portal_pages",
              "attachment_tables", "search_log", "published_files", "attachment_landings")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def raw_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "carrier_registry")


def raw_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_lines")


def raw_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_archives")


def raw_portal_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portal_pages")


def raw_attachment_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attachment_tables")


def raw_search_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_log")
