"""Archives in, CSV and ZIP out: byte-level checks and round trips."""

from __future__ import annotations

import glob
import io
import os
import zipfile

import duckdb
from carrierlake.sources.fetch import fetch_manifest
from carrierlake.sources import archives as A


def _csv_member(name, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def test_zip_expand_and_csv_records(spark):
    # Made-up landed files: a good archive, a truncated one and a decoy.
    text = ('DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n'
            '2024-01-01;1;411;"NOTA ""A"" ; COM\nQUEBRA";0,00;10,00\n'
            ';2;412;;NA;\n'
            '2024-01-01;3;413;X;1;2;extra\n')
    good = _csv_member("1T2024_x.csv", text)
    files_df = spark.createDataFrame(
        [("land/1T2024_x.zip", good), ("land/bad.zip", good[:40]), ("land/x.txt", b"plain")],
        "path string, content binary")
    members = {(r.path, r.member): r for r in A.zip_expand(files_df).collect()}
    assert members[("land/1T2024_x.zip", "1T2024_x.csv")].content == text.encode()
    assert members[("land/bad.zip", None)].error
    assert members[("land/x.txt", None)].content == b"plain"
    recs = A.csv_records(A.zip_expand(files_df)).orderBy("line_no").collect()
    assert [(r.line_no, r.n_fields, r.description, r.opening, r.closing, r.extra_field)
            for r in recs] == [(1, 6, 'NOTA "A" ; COM\nQUEBRA', "0,00", "10,00", None),
                               (2, 6, None, "NA", None, None),
                               (3, 7, "X", "1", "2", "extra")]


def test_csv_scan_matches_python_csv(spark, sf001):
    import csv
    path = os.path.join(sf001, "ledger_archives.parquet")
    want = set()
    for p, content in duckdb.sql(f"SELECT path, content FROM '{path}'").fetchall():
        if not p.lower().endswith(".zip"):
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            members = [(i.filename, z.read(i)) for i in z.infolist()]
        except zipfile.BadZipFile:
            continue
        for name, data in members:
            if not name.endswith(".csv"):
                continue
            reader = csv.reader(io.StringIO(data.decode(), newline=""), delimiter=";")
            for n, rec in enumerate(reader):
                if n:
                    fields = [(v if v != "" else None) for v in rec] + [None] * 6
                    want.add((p, name, n, len(rec), *fields[:6]))
    got = {tuple(r) for r in A.csv_scan(spark.read.parquet(path)).collect()}
    assert got == want


def test_downloads_spread_over_tasks_and_keep_names(spark, tmp_path):
    # Made-up URLs that no scheme allows: every row comes back with its error.
    manifest = spark.createDataFrame([(f"none://h/{i % 50}", f"f{i}") for i in range(100)], "url string, file_name string")
    fetched = fetch_manifest(manifest)
    assert fetched.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    rows = fetched.collect()
    assert len(rows) == 50 and all(r.error and r.content is None for r in rows)
    assert {r.url: r.file_name for r in rows}["none://h/7"] == "f57"
