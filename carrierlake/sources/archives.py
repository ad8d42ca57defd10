"""Landed files: ZIP members and the ledger CSV records inside them.

A ZIP archive is not splittable, so one archive is one unit of work; Spark
spreads archives over executors with ``mapInArrow`` and Python's standard
``zipfile`` and ``csv`` modules do the byte-level work inside each task. Rows
leave the task as Arrow batches. Everything after parsing is native Spark.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.operators.ledger import RAW_FIELDS
from carrierlake.session import ship_package

RECORD_FIELDS = ["line_no", "n_fields", *RAW_FIELDS, "extra_field"]
# Rows per Arrow batch handed back to Spark by the parsers.
BATCH_ROWS = 8192
# Characters of one field: as many as a column value can hold.
MAX_FIELD = (1 << 31) - 1


def _schema(df: DataFrame, columns: list[str], added: str) -> str:
    """The schema of some columns of ``df`` with others added."""
    return ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns), added])


def _repeated(batch: pa.RecordBatch, row: int, columns: list[str], n: int) -> list[pa.Array]:
    return [batch.column(c).slice(row, 1).take(pa.nulls(n, pa.int8()).fill_null(0)) for c in columns]


def _members(path: str | None, content: bytes | None) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    """(member, content, error) of one landed file. All members are checked before the first is
    handed on, as a file with a damaged member gives no members at all; one is held at a time."""
    if path is None or not path.lower().endswith(".zip"):
        yield None, content, None
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for info in archive.infolist():
            with archive.open(info) as member:
                while member.read(1 << 20):  # the checksum is compared at the end
                    pass
    except Exception as exc:
        yield None, None, f"{type(exc).__name__}: {exc}"
        return
    for info in archive.infolist():
        yield info.filename, archive.read(info), None


def zip_expand(files: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """(path, member, content, error): one row per member of every readable
    ``.zip`` (any case); one error row per unreadable archive; other files pass
    through with member null. The columns named in ``carried`` go with each row."""
    ship_package(files.sparkSession)
    kept = ["path", *(carried or [])]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, path in enumerate(batch.column("path").to_pylist()):
                for member, content, error in _members(path, batch.column("content")[row].as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [*_repeated(batch, row, kept, 1), pa.array([member], pa.string()), pa.array([content], pa.binary()),
                         pa.array([error], pa.string())], names=[*kept, "member", "content", "error"])

    return files.select(*kept, "content").mapInArrow(
        expand, _schema(files, kept, "member string, content binary, error string"))


def parse_delimited(text: str | io.TextIOBase, delimiter: str = ";") -> Iterator[list[str | None]]:
    """Records of a delimited text (or of a text stream that keeps line ends): '"' quotes, '""' is
    one quote, quoted line breaks are data, an empty unquoted field is None. A quote
    that is never closed makes the rest of the text one field."""
    csv.field_size_limit(MAX_FIELD)
    return csv.reader(io.StringIO(text, newline="") if isinstance(text, str) else text, delimiter=delimiter, quotechar='"',
                      doublequote=True, quoting=csv.QUOTE_NOTNULL, strict=False)


def text_of(content: pa.BinaryScalar, encoding: str = "utf-8") -> io.TextIOWrapper:
    """A file's text as a stream over the bytes of the batch, so that no copy of the file is made."""
    return io.TextIOWrapper(pa.BufferReader(content.as_buffer()), encoding, errors="replace", newline="")


RECORD_TYPES = [pa.int64(), pa.int32(), *[pa.string()] * 7]


def record_parts(text: str | io.TextIOBase) -> Iterator[tuple[int, list[pa.Array]]]:
    """The records of a ledger file, some thousand at a time: how many, and their :data:`RECORD_FIELDS`."""
    records = enumerate(islice(filter(None, parse_delimited(text)), 1, None), 1)
    while part := list(islice(records, BATCH_ROWS)):
        rows = [(n, len(r), *(r + [None] * 6)[:6], None if len(r) == 6 else ";".join(v or "" for v in r[6:]))
                for n, r in part]
        yield len(rows), [pa.array(v, t) for v, t in zip(zip(*rows), RECORD_TYPES)]


def ledger_records(files: DataFrame, carried: list[str]) -> DataFrame:
    """Records of delimited ledger files (column ``content``), with the ``carried`` columns.

    ``line_no`` counts from 1 after the header; blank lines are no records. Fields 1 to 6
    are text (missing ones null). ``extra_field`` is non-null exactly when the
    record has not six fields: those after the sixth joined by ';', '' for a short record.
    A null content gives one row without a record (``line_no`` null)."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                content = batch.column("content")[row]
                if not content.is_valid:
                    yield pa.RecordBatch.from_arrays(
                        [*_repeated(batch, row, carried, 1), *(pa.nulls(1, t) for t in RECORD_TYPES)], names=[*carried, *RECORD_FIELDS])
                    continue
                for n, columns in record_parts(text_of(content)):
                    yield pa.RecordBatch.from_arrays([*_repeated(batch, row, carried, n), *columns],
                                                     names=[*carried, *RECORD_FIELDS])

    fields = ", ".join(f"{c} string" for c in [*RAW_FIELDS, "extra_field"])
    return files.select(*carried, "content").mapInArrow(
        read, _schema(files, carried, f"line_no bigint, n_fields int, {fields}"))


def csv_records(members: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """:func:`ledger_records` of every '.csv' member of readable archives. With ``error`` among
    the carried columns, each unreadable archive gives one row, which has no ``line_no``."""
    carried = carried or []
    wanted = F.col("member").endswith(".csv") & F.col("error").isNull()
    if "error" in carried:
        wanted = F.coalesce(wanted, F.lit(False)) | F.col("error").isNotNull()
    return ledger_records(members.filter(wanted), ["path", "member", *carried])


def csv_scan(files: DataFrame) -> DataFrame:
    """The ledger's six text fields of every CSV member of the landed archives."""
    return (csv_records(zip_expand(files))
            .select("path", "member", "line_no", "n_fields", *RAW_FIELDS))


def archive_ledger_lines(files: DataFrame, with_errors: bool = False) -> DataFrame:
    """Archive members as landed ledger lines: file_name is the member name,
    landed_at the archive's modification time.

    ``with_errors`` adds ``path`` and ``error``, and a row without ``line_no`` for each unreadable archive."""
    added = ["error"] if with_errors else []
    return (csv_records(zip_expand(files, ["modified_at"]), ["modified_at", *added])
            .select(F.col("member").alias("file_name"), "line_no", F.col("modified_at").alias("landed_at"), *RAW_FIELDS,
                    "extra_field", *(["path", *added] if added else [])))


def _delimited_batches(columns: list[str], delimiter: str):
    names = ["path", "member", "line_no", *columns]
    types = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * len(columns)]
    schema = pa.schema(list(zip(names, types)))
    width = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(MAX_FIELD)
        for batch in batches:
            for path, member, content in zip(batch.column("path").to_pylist(),
                                             batch.column("member").to_pylist(),
                                             batch.column("content").to_pylist()):
                text = (content or b"").decode("utf-8")
                if text.startswith("\ufeff"):
                    text = text[1:]
                reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter,
                                    quotechar='"', doublequote=True, strict=False)
                buf = []
                for line_no, record in enumerate(reader):
                    if line_no == 0:
                        continue
                    cells = (list(record) + [None] * width)[:width]
                    buf.append((path, member, line_no, *cells))
                if buf:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in buf], t) for i, t in enumerate(types)],
                        schema=schema)
    return run


def delimited_records(files: DataFrame, columns: list[str], delimiter: str = ",") -> DataFrame:
    """(path, member, line_no, *columns): the records after the header of every
    '.csv' member of the ZIP files, as text (a leading byte order mark is
    dropped; empty fields are '')."""
    ship_package(files.sparkSession)
    members = zip_expand(files).filter(F.col("member").endswith(".csv")
                                       & F.col("error").isNull())
    schema = ", ".join(["path string", "member string", "line_no bigint",
                        *[f"`{c}` string" for c in columns]])
    return members.select("path", "member", "content").mapInArrow(
        _delimited_batches(list(columns), delimiter), schema)
