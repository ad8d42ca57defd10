"""Files of the open-data server, as downloaded: registry snapshots and ledger files.

A publication is a row ``file_id, url, published_at, content``; null content means that the
download failed. :func:`carrierlake.sources.fetch.fetch_manifest` downloads them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.fields import is_ledger_file
from carrierlake.operators.ledger import RAW_FIELDS
from carrierlake.operators.registry import REGISTRY_COLUMNS
from carrierlake.session import ship_package
from carrierlake.sources.archives import BATCH_ROWS, ledger_records, parse_delimited, text_of, zip_expand

SNAPSHOT_URL = r"/operadoras/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.csv$"


def registry_files(publications: DataFrame) -> DataFrame:
    """(snapshot_date, url, content): the latest readable publication of every registry file."""
    files = (publications.where("content IS NOT NULL")
             .withColumn("snapshot_date", F.try_to_date(F.regexp_extract("url", SNAPSHOT_URL, 1), "yyyy-MM-dd"))
             .where("snapshot_date IS NOT NULL"))
    # Only times and numbers are grouped; the contents stay where they are.
    latest = files.groupBy("url").agg(F.max(F.struct("published_at", "file_id")).alias("latest")).select("url", "latest.*")
    return files.join(latest, ["url", "published_at", "file_id"]).select("snapshot_date", "url", "content")


def _registry_records(text: io.TextIOBase) -> Iterator[tuple[list[str | None], str | None]]:
    """(values in the order of the stored registry, fault) for each record of a file."""
    nothing: list[str | None] = [None] * len(REGISTRY_COLUMNS)
    records = filter(None, parse_delimited(text))
    header = next(records, [])
    if sorted(name or "" for name in header) != sorted(REGISTRY_COLUMNS):
        yield nothing, "header"
        return
    places = [header.index(name) for name in REGISTRY_COLUMNS]
    for record in records:
        yield (nothing, "fields") if len(record) != len(header) else ([record[k] for k in places], None)


def registry_rows(files: DataFrame) -> DataFrame:
    """The registry's columns as text for every record of :func:`registry_files`, by the names in each file's header.

    ``fault`` is ``header`` for a file with other columns (one row without values), ``fields``
    for a record with more or fewer fields than its header, else null."""
    ship_package(files.sparkSession)
    names = ["snapshot_date", "url", *REGISTRY_COLUMNS, "fault"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for day, url, content in zip(*(batch.column(c) for c in ("snapshot_date", "url", "content"))):
                # A byte order mark is no part of the text.
                rows = ((*values, fault) for values, fault in _registry_records(text_of(content, "utf-8-sig")))
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(day, len(part)), pa.repeat(url, len(part)), *(pa.array(v, pa.string()) for v in zip(*part))],
                        names=names)

    columns = ", ".join(f"{c} string" for c in [*REGISTRY_COLUMNS, "fault"])
    return files.select("snapshot_date", "url", "content").mapInArrow(read, f"snapshot_date date, url string, {columns}")


def ledger_files(publications: DataFrame) -> DataFrame:
    """(file_id, url, published_at, file_name, content, error): published files and the members of published archives.

    Failed downloads and unreadable archives have no content but an error."""
    files = publications.select("file_id", "published_at", F.col("url").alias("path"), "content")
    got = zip_expand(files.where("content IS NOT NULL"), ["file_id", "published_at"])
    failed = files.where("content IS NULL").select(
        "file_id", "published_at", "path", F.lit(None).cast("string").alias("member"), "content",
        F.lit("download failed").alias("error"))
    return got.unionByName(failed).select(
        "file_id", F.col("path").alias("url"), "published_at",
        F.substring_index(F.coalesce("member", "path"), "/", -1).alias("file_name"), "content", "error")


def published_lines(files: DataFrame) -> DataFrame:
    """Landed ledger lines of :func:`ledger_files`, with the ``file_id`` of their publication."""
    usable = files.where(F.col("error").isNull() & is_ledger_file("file_name"))
    return (ledger_records(usable, ["file_id", "file_name", "published_at"])
            .select("file_id", "file_name", F.col("published_at").alias("landed_at"), "line_no", *RAW_FIELDS, "extra_field"))
