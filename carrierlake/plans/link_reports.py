"""Portal link jobs, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierlake.operators import attachments as A
from carrierlake.operators import links as K
from carrierlake.session import work_dir
from carrierlake.sources.tables import raw_portal_pages, read_table

# Home page of the portal: where the crawl starts by default.
DEFAULT_SEED = "https://portal.saude-reguladora.example/inicio"


def html_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.html_links(raw_portal_pages(spark, base_dir))


def link_filter(spark: SparkSession, base_dir: str, needle: str = K.DEFAULT_NEEDLE) -> DataFrame:
    return (K.link_filter(K.html_links(raw_portal_pages(spark, base_dir)), needle)
            .select("page_id", "pos", "href"))


def first_links(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    links = K.link_filter(K.html_links(raw_portal_pages(spark, base_dir)))
    return K.first_links(links, n).select("page_id", "pos", "href")


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    links = K.link_filter(K.html_links(raw_portal_pages(spark, base_dir)))
    return K.resolve_links(links).select("page_id", "pos", "abs_url", "file_name")


def attachment_harvest(spark: SparkSession, base_dir: str, needle: str = K.DEFAULT_NEEDLE,
                       n: int = 2, timeout: float = 10) -> DataFrame:
    """The first two PDF links of every fetched page, resolved, after landing
    each distinct URL once in this run's folder (failed downloads are recorded
    there with their error). The rows do not depend on the downloads."""
    from carrierlake.plans.harvest import run_attachment_harvest
    landing = f"{work_dir(spark, 'attachment_harvest')}/attachments"
    selected, _ = run_attachment_harvest(raw_portal_pages(spark, base_dir), landing, needle, n,
                                         timeout=timeout)
    return selected


def link_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.link_inventory(raw_portal_pages(spark, base_dir))


def new_attachment_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.new_attachment_links(raw_portal_pages(spark, base_dir))


def crawl_reachability(spark: SparkSession, base_dir: str, seed: str = DEFAULT_SEED) -> DataFrame:
    return K.crawl_reachability(raw_portal_pages(spark, base_dir), seed)


def attachment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attachments whose bytes changed from one download to the next."""
    return A.attachment_changes(read_table(spark, base_dir, "attachment_landings"))


def attachment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked and downloaded attachments with those never landed, failing or no longer linked."""
    return A.attachment_audit(raw_portal_pages(spark, base_dir), read_table(spark, base_dir, "attachment_landings"))


ATTACHMENT_CHANGES_SQL = """
WITH l AS (
  SELECT *, lag(fetched_at) OVER w AS old_fetched_at, lag(content) OVER w AS old_content
  FROM attachment_landings WHERE content IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, landing_id)
)
SELECT landing_id, url, fetched_at, old_fetched_at, octet_length(content) AS size, octet_length(old_content) AS old_size
FROM l WHERE content <> old_content
"""
