"""Landing remote files: download every URL of a manifest on executors.

Each distinct URL is fetched once, in tasks spread over the cluster
(``mapInArrow``), with a timeout per request. Only the allowed URL schemes are
fetched (HTTP(S) by default), so a harvested link cannot read an executor's
local files. A failure is recorded in ``error`` or, with ``on_error='raise'``,
fails the job. The result is written once to Parquet so later steps never
fetch again.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.session import ship_package

FETCH_SCHEMA = "url string, file_name string, content binary, error string"
#: Downloads wait for the network, so there are more tasks than cores.
TASKS_PER_CORE = 4
DEFAULT_TIMEOUT = 30


def _fetcher(timeout: float, schemes: tuple[str, ...], on_error: str):
    out_schema = pa.schema([("url", pa.string()), ("file_name", pa.string()), ("content", pa.binary()),
                            ("error", pa.string())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, file_name in zip(batch.column("url").to_pylist(), batch.column("file_name").to_pylist()):
                content, error = None, None
                try:
                    scheme = urllib.parse.urlsplit(url or "").scheme.lower()
                    if scheme not in schemes:
                        raise ValueError(f"scheme {scheme!r} not allowed")
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        content = resp.read()
                except Exception as exc:
                    if on_error == "raise":
                        raise
                    error = f"{type(exc).__name__}: {exc}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([url], pa.string()), pa.array([file_name], pa.string()), pa.array([content], pa.binary()),
                     pa.array([error], pa.string())], schema=out_schema)
    return fetch


def fetch_manifest(manifest: DataFrame, on_error: str = "record",
                   timeout: float = DEFAULT_TIMEOUT,
                   allowed_schemes: tuple[str, ...] = ("http", "https"),
                   partitions: int | None = None) -> DataFrame:
    """(url, file_name, content, error) for every distinct URL of ``manifest``
    (columns ``url`` and ``file_name``). Rows are keyed by URL, so equal file
    names never overwrite each other."""
    if on_error not in ("record", "raise"):
        raise ValueError("on_error must be 'record' or 'raise'")
    ship_package(manifest.sparkSession)
    # A given number of partitions keeps adaptive execution from merging the small rows
    # of many URLs into one task; the downloaded bytes are not shuffled again.
    tasks = partitions or TASKS_PER_CORE * manifest.sparkSession.sparkContext.defaultParallelism
    urls = (manifest.filter(F.col("url").isNotNull()).groupBy("url")
            .agg(F.min("file_name").alias("file_name")).repartition(tasks))
    return urls.mapInArrow(_fetcher(timeout, tuple(s.lower() for s in allowed_schemes),
                                    on_error), FETCH_SCHEMA)


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched files once and return the stored table."""
    fetched.write.mode("errorifexists").parquet(path)
    return fetched.sparkSession.read.parquet(path)
