"""Documents to tables: decode every landed attachment into pages of tables.

The decoding itself is a per-file function ``bytes -> pages``, where a page is
a list of tables, a table a list of rows and a row a list of cells (text or
None). Spark runs it on executors over a table of files (``mapInArrow``), one
output row per page, and records a failed file in ``error`` instead of
stopping. Two decoders are provided: PDF (needs the optional ``pdfplumber``
package, imported on first use) and JSON documents holding that same nested
list.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carrierlake.session import ship_package

Pages = list[list[list[list[str | None]]]]
DOCUMENT_SCHEMA = "path string, page int, tables array<array<array<string>>>, error string"
_TABLES = pa.list_(pa.list_(pa.list_(pa.string())))


def json_tables(content: bytes) -> Pages:
    """A JSON document: a list of pages, each a list of tables of rows of cells."""
    pages = json.loads(content.decode("utf-8"))
    return [[[[None if c is None else str(c) for c in row] for row in table]
             for table in page] for page in pages]


def pdf_tables(content: bytes) -> Pages:
    """Tables of every page of a PDF, as found by ``pdfplumber``."""
    try:
        import pdfplumber
    except ImportError as exc:
        raise RuntimeError("PDF decoding needs the pdfplumber package on executors") from exc
    import io
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        return [[[list(row) for row in table] for table in page.extract_tables()]
                for page in pdf.pages]


def _decoder_batches(decoder: Callable[[bytes], Pages]):
    schema = pa.schema([("path", pa.string()), ("page", pa.int32()), ("tables", _TABLES),
                        ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                try:
                    pages = decoder(content or b"")
                    rows = [(path, i + 1, tables, None) for i, tables in enumerate(pages)]
                except Exception as exc:
                    rows = [(path, None, None, f"{type(exc).__name__}: {exc}")]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.string()),
                         pa.array([r[1] for r in rows], pa.int32()),
                         pa.array([r[2] for r in rows], _TABLES),
                         pa.array([r[3] for r in rows], pa.string())], schema=schema)
    return run


def document_tables(files: DataFrame, decoder: Callable[[bytes], Pages] = pdf_tables) -> DataFrame:
    """(path, page, tables, error): one row per page of every document in
    ``files`` (columns ``path`` and ``content``); one error row per file that
    could not be decoded."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decoder_batches(decoder), DOCUMENT_SCHEMA)
