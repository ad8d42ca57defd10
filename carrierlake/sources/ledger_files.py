"""Ledger files in a folder of shared storage: plain CSV files and ZIP archives of any size.

Both readers give landed ledger lines (``file_name, landed_at, line_no``, the six fields and
``extra_field``), the time of landing being the file's modification time.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators.ledger import RAW_FIELDS
from carrierlake.session import local_form, ship_package
from carrierlake.sources.archives import RECORD_FIELDS, RECORD_TYPES, record_parts

_MALFORMED = "extra_field"
# What reading a damaged, encrypted or vanished archive raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError)


def plain_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``.csv`` file in ``folder``, read by Spark's own CSV reader.

    ``extra_field`` holds the whole record where it has not six fields. Records are numbered
    from 1 in each file. A file is read by one task, as quoted fields may hold line breaks.
    """
    schema = ", ".join(f"{c} string" for c in [*RAW_FIELDS, _MALFORMED])
    rows = (spark.read.schema(schema).option("pathGlobFilter", "*.csv")
            .options(sep=";", header=True, quote='"', escape='"', multiLine=True, mode="PERMISSIVE",
                     columnNameOfCorruptRecord=_MALFORMED, columnPruning=False,
                     nullValue="\u0000")  # what an empty field reads as; a quoted one stays ''
            .csv(folder)
            .select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                    F.monotonically_increasing_id().alias("row")))
    # A file's rows follow each other in one partition, so a row's place is its distance from the first.
    first = rows.groupBy("path").agg(F.min("row").alias("first"))
    return rows.join(first, "path").select(
        F.url_decode("file_name").alias("file_name"), "landed_at", (F.col("row") - F.col("first") + 1).alias("line_no"),
        *RAW_FIELDS, _MALFORMED)


def _streamed(path: str) -> Iterator[tuple[str, int, list[pa.Array]]]:
    """(member, records, columns) for parts of each CSV member; nothing is held but the part."""
    uri = local_form(path)
    fs, place = pafs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")
    with fs.open_input_file(place) as source, zipfile.ZipFile(source) as archive:
        for info in archive.infolist():
            with archive.open(info) as member:
                if info.filename.endswith(".csv"):
                    text = io.TextIOWrapper(member, "utf-8", errors="replace", newline="")
                    yield from ((info.filename, n, columns) for n, columns in record_parts(text))
                while member.read(1 << 20):  # the checksum is compared at the end
                    pass


def archive_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every CSV member of the ZIP archives in ``folder``, with ``path`` and ``error``.

    Archives are streamed, so members may be larger than a task's memory. As damage can show
    after the first lines were handed on, store the result and pass it to :func:`readable_lines`.
    A damaged archive has a row with its ``error`` and no ``line_no``.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(folder)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")))
    names = ["path", "landed_at", "error", "file_name", *RECORD_FIELDS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, landed_at in zip(batch.column("path"), batch.column("landed_at")):
                def part(n: int, member: str | None, error: str | None, columns: list[pa.Array]) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays(
                        [pa.repeat(path, n), pa.repeat(landed_at, n), pa.array([error] * n, pa.string()),
                         pa.array([member] * n, pa.string()), *columns], names=names)
                try:
                    for member, n, columns in _streamed(path.as_py()):
                        yield part(n, member, None, columns)
                except DAMAGE as exc:
                    yield part(1, None, f"{type(exc).__name__}: {exc}", [pa.nulls(1, t) for t in RECORD_TYPES])

    fields = ", ".join(f"{c} string" for c in [*RAW_FIELDS, "extra_field"])
    # One task per archive, whatever their number in the listing.
    return files.repartition(F.col("path")).mapInArrow(
        read, f"path string, landed_at timestamp_ntz, error string, file_name string, line_no bigint, n_fields int, {fields}")


def readable_lines(landed: DataFrame) -> DataFrame:
    """The lines of undamaged archives among the stored result of :func:`archive_file_lines`."""
    damaged = landed.where("error IS NOT NULL").select("path")
    return (landed.where("line_no IS NOT NULL").join(damaged, "path", "left_anti")
            .select("file_name", "landed_at", "line_no", *RAW_FIELDS, "extra_field"))
