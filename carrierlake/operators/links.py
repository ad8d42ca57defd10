"""Portal pages: link tables, attachment selection, change detection, crawl.

A page's anchors are extracted inside its own row (array expressions), so the
link table needs no shuffle. Per-page limits use a window limit that Spark
applies partially before the shuffle; the attachment job applies the limit on
the page's link array instead and never shuffles at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.urls import anchor_hrefs, page_key, resolve_url, url_file_name
from carrierlake.session import checkpoint_root

DEFAULT_NEEDLE = ".pdf"


def html_links(pages: DataFrame) -> DataFrame:
    """(page_id, url, pos, href): every anchor with an href, in document order."""
    return (pages.select("page_id", "url", F.posexplode(anchor_hrefs("html")).alias("p", "href"))
            .select("page_id", "url", (F.col("p") + 1).cast("int").alias("pos"), "href"))


def _matches(href, needle: str):
    return F.lower(href).contains(needle.lower())


def link_filter(links: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Links whose lower-cased href contains the lower-cased needle."""
    return links.filter(_matches(F.col("href"), needle))


def first_links(links: DataFrame, n: int = 2) -> DataFrame:
    """Per page, the links with the n smallest positions."""
    w = Window.partitionBy("page_id").orderBy("pos")
    return links.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n).drop("_k")


def resolve_links(links: DataFrame) -> DataFrame:
    """Links with ``abs_url`` (href resolved against the page url) and the
    ``file_name`` after its last '/'."""
    abs_url = resolve_url("url", "href")
    return (links.withColumn("abs_url", abs_url)
            .withColumn("file_name", url_file_name("abs_url")))


def attachment_links(pages: DataFrame, needle: str = DEFAULT_NEEDLE, n: int = 2) -> DataFrame:
    """(page_id, pos, href, abs_url, file_name): the first n matching links of
    every page, computed on each page's link array without a shuffle."""
    indexed = F.transform(anchor_hrefs("html"), lambda h, i: F.struct(
        (i + 1).cast("int").alias("pos"), h.alias("href")))
    chosen = F.slice(F.filter(indexed, lambda x: _matches(x["href"], needle)), 1, n)
    return (pages.select("page_id", "url", F.explode(chosen).alias("l"))
            .select("page_id", "url", "l.pos", "l.href")
            .transform(resolve_links)
            .select("page_id", "pos", "href", "abs_url", "file_name"))


def link_inventory(pages: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Every distinct attachment URL with the pages linking it and first sight."""
    links = resolve_links(link_filter(html_links(pages), needle))
    dated = links.join(pages.select("page_id", "fetched_at"), "page_id")
    return (dated.groupBy("abs_url")
            .agg(F.count_distinct("url").alias("n_pages"),
                 F.count(F.lit(1)).alias("n_links"),
                 F.min("fetched_at").alias("first_seen")))


def new_attachment_links(pages: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Attachment URLs on a fetch that its page's previous fetch did not have."""
    fetches = pages.select("page_id", "fetched_at", page_key("url").alias("page"))
    w = Window.partitionBy("page").orderBy("fetched_at", "page_id")
    seq = fetches.withColumn("prev_id", F.lag("page_id").over(w)).filter(F.col("prev_id").isNotNull())
    links = (resolve_links(link_filter(html_links(pages), needle))
             .select("page_id", "url", "abs_url").distinct())
    current = links.join(seq.select("page_id", "prev_id"), "page_id")
    previous = links.select(F.col("page_id").alias("prev_id"), "abs_url")
    return (current.join(previous, ["prev_id", "abs_url"], "left_anti")
            .select("page_id", "url", "abs_url"))


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the crawl: node ``url`` per fetched page URL in
    compared form; edges ``src -> dst`` from each URL's latest fetch to every
    fetched URL it links."""
    keyed = pages.withColumn("node", page_key("url", drop_fragment=True))
    w = Window.partitionBy("node").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = keyed.withColumn("_k", F.row_number().over(w)).filter("_k = 1").drop("_k")
    nodes = keyed.select(F.col("node").alias("url")).distinct()
    edges = (html_links(latest)
             .join(latest.select("page_id", "node"), "page_id")
             .select(F.col("node").alias("src"),
                     page_key(resolve_url("url", "href"), drop_fragment=True).alias("dst"))
             .join(nodes.withColumnRenamed("url", "dst"), "dst", "left_semi")
             .distinct())
    return nodes, edges


def crawl_reachability(pages: DataFrame, seed: str, max_depth: int | None = None) -> DataFrame:
    """(url, depth): fetched pages reachable from ``seed``, with the fewest
    links needed. Breadth-first: one join per level, lineage cut by a
    checkpoint per level; the loop ends when a level adds no page."""
    spark = pages.sparkSession
    checkpoint_root(spark)
    nodes, edges = link_graph(pages)
    edges = edges.checkpoint()
    seed_row = spark.createDataFrame([(seed,)], "u string").select(
        page_key("u", drop_fragment=True).alias("url"))
    visited = seed_row.join(nodes, "url", "left_semi").withColumn("depth", F.lit(0))
    frontier = visited
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (frontier.join(edges, frontier["url"] == edges["src"])
                .select(F.col("dst").alias("url")).distinct()
                .join(visited, "url", "left_anti")
                .withColumn("depth", F.lit(depth))).checkpoint()
        if step.isEmpty():
            break
        visited = visited.unionByName(step).checkpoint()
        frontier = step
    return visited.select("url", F.col("depth").cast("int").alias("depth"))
