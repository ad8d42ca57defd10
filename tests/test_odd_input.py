"""Input that arrives late, never ends or matches nothing. All rows are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from rows import LOG_SCHEMA

from carrierlake.operators import links as K
from carrierlake.operators import reports as P
from carrierlake.sources.archives import csv_records, zip_expand
from carrierlake.streaming import jobs as J


def test_stray_anchor_before_long_text(spark):
    html = ["<a " + "word " * 20_000 + "<a href=d'x.pdf>x</a><a href='y.pdf' class=\"a>b\">y</a>",
            "<a href=d'x.pdf>x</a> <a title='>' href=y.pdf>y</a> <a " + "z" * 100_000,
            "<a " + " ".join(f'k{i}="v"' for i in range(20_000)) + " href=z.pdf>z</a>"]
    pages = spark.createDataFrame([(i, "http://h.example/", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string")
    got = {(r.page_id, r.href) for r in K.html_links(pages).collect()}
    assert {(0, "y.pdf"), (1, "d'x.pdf"), (1, "y.pdf"), (2, "z.pdf")} <= got


def test_late_requests_and_copies_count_once(spark, tmp_path):
    day = dt.datetime(2025, 2, 1, 12)
    parts = [[(1, day, 7, "123", "web"), (2, day, 7, "1234", "web"), (1, day, 7, "123", "web")],
             [(3, day - dt.timedelta(hours=5), 8, "123", "api"), (2, day, 7, "1234", "web")],
             [(3, day - dt.timedelta(hours=5), 8, "123", "api"), (4, day - dt.timedelta(days=40), 8, "99", "api")]]
    inbox = str(tmp_path / "inbox")
    for k, rows in enumerate(parts):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        counts = J.search_counts_stream(J.table_stream(spark, inbox), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = {(r.window_start, r.client): r.n_requests for r in counts.collect()}
    assert got == {(day, "web"): 2, (day - dt.timedelta(hours=5), "api"): 1, (day - dt.timedelta(days=40), "api"): 1}


def test_unclosed_quote_is_one_malformed_line(spark):
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as archive:
        archive.writestr("bad.csv", 'a;b;c;d;e;f\n1;2;3;"4' + "\nx;y;z" * 50_000)
        archive.writestr("good.csv", "a;b;c;d;e;f\n1;2;3;4;5;6\n")
    files = spark.createDataFrame([("landing/a.zip", raw.getvalue())], "path string, content binary")
    got = {r.member: (r.line_no, r.extra_field is None) for r in csv_records(zip_expand(files)).collect()}
    assert got == {"bad.csv": (1, False), "good.csv": (1, True)}


def test_backslash_is_literal(spark):
    ledger = spark.createDataFrame([("a\\b",), ("A%B",), ("a_b",), ("ab",)], "description string")
    assert [r[0] for r in P.description_filter(ledger, "%\\%").collect()] == ["a\\b"]


def test_jump_after_equal_quarters_is_an_anomaly(spark):
    rows = [("1", 2023 + q // 4, q % 4 + 1, Decimal(100 if q < 7 else 1_000_000)) for q in range(8)]
    series = spark.createDataFrame(rows, "entity_id string, yr int, qtr int, total_expense decimal(26,2)")
    got = P.expense_anomalies(series).filter("is_anomaly").collect()
    assert [(r.yr, r.qtr) for r in got] == [(2024, 4)]
