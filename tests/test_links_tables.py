"""Link extraction and resolution, and extracted-table flattening."""

from __future__ import annotations

import html.parser
import os
import urllib.parse

import duckdb

from carrierlake.operators import links as K

# A made-up page: hidden anchors in a comment and a script, anchors without
# href, and PDF links in every quoting and reference form.
PAGE = """<!-- <a href="hidden.pdf"> --><script>s = '<a href="js.pdf">'</script>
<a name="top"></a><a href="/about">about</a>
<A HREF='../One.PDF'>1</A>
<a href="/d/two.pdf?x=1&amp;y=2">2</a>
<a href=//cdn.example.com/three.pdf/view>3</a>
"""


def _pages(spark):
    import datetime as dt
    return spark.createDataFrame([(1, "https://example.com/a/b/page", dt.datetime(2025, 1, 1),
                                   PAGE)],
                                 "page_id bigint, url string, fetched_at timestamp_ntz, html string")


def test_links_case(spark):
    links = K.html_links(_pages(spark))
    assert [r.href for r in links.orderBy("pos").collect()] == \
        ["/about", "../One.PDF", "/d/two.pdf?x=1&y=2", "//cdn.example.com/three.pdf/view"]
    resolved = K.resolve_links(K.link_filter(links)).orderBy("pos").collect()
    assert [(r.abs_url, r.file_name) for r in resolved] == [
        ("https://example.com/a/One.PDF", "One.PDF"),
        ("https://example.com/d/two.pdf?x=1&y=2", "two.pdf?x=1&y=2"),
        ("https://cdn.example.com/three.pdf/view", "view")]
    first = K.first_links(K.link_filter(links), 2).orderBy("pos").collect()
    assert [r.pos for r in first] == [2, 3]
    harvest = K.attachment_links(_pages(spark)).orderBy("pos").collect()
    assert [(r.pos, r.abs_url) for r in harvest] == [(2, resolved[0].abs_url),
                                                     (3, resolved[1].abs_url)]


class _Anchors(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v or "")
                    break


def test_links_agree_with_standard_library(spark, sf001):
    path = os.path.join(sf001, "portal_pages.parquet")
    want_links, want_resolved = set(), set()
    for pid, url, page in duckdb.sql(f"SELECT page_id, url, html FROM '{path}'").fetchall():
        parser = _Anchors()
        parser.feed(page)
        parser.close()
        for pos, href in enumerate(parser.hrefs, 1):
            want_links.add((pid, url, pos, href))
            if ".pdf" in href.lower():
                absolute = urllib.parse.urljoin(url, href)
                want_resolved.add((pid, pos, absolute, absolute.rsplit("/", 1)[-1]))
    pages = _read(spark, path)
    assert {tuple(r) for r in K.html_links(pages).collect()} == want_links
    got = {tuple(r) for r in K.resolve_links(K.link_filter(K.html_links(pages)))
           .select("page_id", "pos", "abs_url", "file_name").collect()}
    assert got == want_resolved


def _read(spark, path):
    return spark.read.parquet(path)


def test_crawl_depths(spark, sf001):
    pages = _read(spark, os.path.join(sf001, "portal_pages.parquet"))
    nodes, edges = K.link_graph(pages)
    graph = {}
    for r in edges.collect():
        graph.setdefault(r.src, set()).add(r.dst)
    seed = "https://portal.saude-reguladora.example/inicio"
    depth, frontier = {seed: 0}, [seed]
    while frontier:
        nxt = []
        for u in frontier:
            for v in graph.get(u, ()):
                if v not in depth:
                    depth[v] = depth[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.url: r.depth for r in K.crawl_reachability(pages, seed).collect()}
    assert got == depth


def test_attachment_harvest_lands_files(spark, tmp_path):
    import datetime as dt

    from carrierlake.plans.harvest import run_attachment_harvest
    # Made-up attachments on local disk, linked from a made-up page; one link
    # points to a file that does not exist.
    folder = tmp_path / "site"
    folder.mkdir()
    (folder / "a.pdf").write_bytes(b"%PDF-1.4 first")
    (folder / "b.PDF").write_bytes(b"%PDF-1.4 second")
    page = (f'<a href="file://{folder}/a.pdf">a</a><a href="b.PDF">b</a>'
            f'<a href="missing.pdf">c</a>')
    pages = spark.createDataFrame(
        [(1, f"file://{folder}/index.html", dt.datetime(2025, 1, 1), page),
         (2, f"file://{folder}/other.html", dt.datetime(2025, 1, 2),
          '<a href="missing.pdf">x</a><a href="a.pdf">y</a>')],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string")
    selected, landed = run_attachment_harvest(pages, str(tmp_path / "landed"),
                                              allowed_schemes=("file",), timeout=5)
    assert sorted((r.page_id, r.pos) for r in selected.collect()) == [(1, 1), (1, 2), (2, 1),
                                                                      (2, 2)]
    got = {r.url: r for r in landed.collect()}
    assert len(got) == 3
    assert got[f"file://{folder}/a.pdf"].content == b"%PDF-1.4 first"
    assert got[f"file://{folder}/b.PDF"].content == b"%PDF-1.4 second"
    assert got[f"file://{folder}/missing.pdf"].error and got[f"file://{folder}/missing.pdf"].content is None


def test_fetch_refuses_schemes_not_allowed(spark, tmp_path):
    from carrierlake.sources.fetch import fetch_manifest
    target = tmp_path / "secret.txt"
    target.write_bytes(b"local file")
    manifest = spark.createDataFrame([(f"file://{target}", "secret.txt")],
                                     "url string, file_name string")
    row = fetch_manifest(manifest).collect()[0]
    assert row.content is None and "not allowed" in row.error


def test_fetch_can_raise_on_failure(spark, tmp_path):
    import pytest

    from carrierlake.sources.fetch import fetch_manifest
    manifest = spark.createDataFrame([(f"file://{tmp_path}/absent.pdf", "absent.pdf")],
                                     "url string, file_name string")
    with pytest.raises(Exception):
        fetch_manifest(manifest, on_error="raise", allowed_schemes=("file",)).collect()
