"""Intermediate tables in the shared folder.

Operators that need a result more than once, or that loop, write it as Parquet
below the session's checkpoint folder and read it back. That cuts the lineage
and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carrierlake.session import ship_package, work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the stored table."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_tasks_importing(df: DataFrame) -> DataFrame:
    """Let Python code in tasks over ``df`` import this package."""
    ship_package(df.sparkSession)
    return df
