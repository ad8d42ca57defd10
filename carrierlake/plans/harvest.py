"""Attachment harvest and document table jobs.

The harvest selects the first PDF links of every fetched page, resolves them
and lands each distinct URL once as a table of bytes. The document job
decodes landed attachments into tables, flattens and recodes them, and
exports CSV and zipped CSV.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.operators import links as K
from carrierlake.plans.exports import table_export_job
from carrierlake.sources import documents as D
from carrierlake.sources.fetch import DEFAULT_TIMEOUT, fetch_manifest, land_fetches


def run_attachment_harvest(pages: DataFrame, landing: str, needle: str = K.DEFAULT_NEEDLE,
                           n: int = 2, on_error: str = "record",
                           timeout: float = DEFAULT_TIMEOUT,
                           allowed_schemes: tuple[str, ...] = ("http", "https")
                           ) -> tuple[DataFrame, DataFrame]:
    """(selected links, landed files). Downloads are keyed by URL, failures
    recorded with their error, and the landed table is written once."""
    selected = K.attachment_links(pages, needle, n)
    manifest = selected.select(F.col("abs_url").alias("url"), "file_name")
    fetched = fetch_manifest(manifest, on_error, timeout, allowed_schemes)
    return selected, land_fetches(fetched, landing)


def run_document_export(files: DataFrame, out: str,
                        decoder: Callable[[bytes], D.Pages] = D.pdf_tables) -> DataFrame:
    """Landed documents -> tables per page -> flattened, recoded rows written
    as CSV and ZIP under ``out``. Returns the recoded rows."""
    pages = D.document_tables(files, decoder).filter(F.col("error").isNull()) \
        .select("path", "page", "tables")
    return table_export_job(pages, out)
