"""Registry and ledger loaded from published files. All files are made up but for the tables' own."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest

from carrierlake.operators.registry import REGISTRY_COLUMNS
from carrierlake.operators.reports import filing_gaps
from carrierlake.plans import publications as J

SCHEMA = "file_id long, url string, published_at timestamp_ntz, content binary"
BASE = "https://data.example"
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def registry_csv(*ids: str, columns: list[str] | None = None, **changed: str) -> bytes:
    columns = columns or REGISTRY_COLUMNS[::-1]
    values = {c: c[:2] for c in REGISTRY_COLUMNS} | {"registered_on": "2024-02-01", "legal_name": '"Saúde; ""A"""'} | changed
    return "\n".join([";".join(columns), *(";".join((values | {"entity_id": k}).get(c, "") for c in columns) for k in ids)]).encode()


def ledger_csv(*closings: str, entity: str = "1") -> bytes:
    return "\r\n".join([HEADER, *(f'2024-01-01;{entity};411;"a; b";0,00;{c}' for c in closings)]).encode()


def zipped(name: str, content: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, content)
    return out.getvalue()


def published(spark, *files: tuple[str, int, bytes | None]):
    """files: (path, day of January 2025, content), numbered in this order."""
    return spark.createDataFrame([(k, f"{BASE}/{path}", dt.datetime(2025, 1, day), content)
                                  for k, (path, day, content) in enumerate(files, 1)], SCHEMA)


def test_the_last_valid_snapshot_is_stored(spark, tmp_path):
    good = [("operadoras/2024-07-01/a.csv", 1, registry_csv("1", "2")), ("operadoras/2024-07-01/b.csv", 1, registry_csv("3")),
            ("operadoras/2025-01-02/a.csv", 2, registry_csv("1", "1")), ("operadoras/2025-01-02/a.csv", 3, registry_csv("1", "4")),
            ("operadoras/2025-01-02/a.csv", 4, None)]
    bad = [("operadoras/2025-02-01/a.csv", 5, registry_csv("1", "1")), ("operadoras/2025-03-01/a.csv", 5, registry_csv("1") + b";x"),
           ("operadoras/2025-04-01/a.csv", 5, registry_csv("1", columns=REGISTRY_COLUMNS[1:])),
           ("operadoras/2025-05-01/a.csv", 5, registry_csv("1", registered_on="1/2/2024")),
           ("operadoras/2025-06-01/a.csv", 5, b""), ("operadoras/2025-13-01/a.csv", 5, registry_csv("9")), ("operadoras/a.csv", 5, b"x")]
    stored = J.load_registry_files(published(spark, *good, *bad), str(tmp_path)).collect()
    assert {(r.entity_id, r.legal_name, r.snapshot_date) for r in stored} == {
        (k, "Saude A", dt.date(2025, 1, 2)) for k in ("1", "4")}
    assert stored[0].registered_on == dt.date(2024, 2, 1)
    refused = {(r.snapshot_date.month, r.rule) for r in spark.read.parquet(f"{tmp_path}/refused_snapshots").collect()}
    assert refused == {(2, "key"), (3, "fields"), (4, "header"), (5, "date:registered_on"), (6, "header")}
    assert J.load_registry_files(published(spark, *bad), str(tmp_path)).count() == 2


def test_no_valid_snapshot_gives_no_rows(spark, tmp_path):
    none = J.load_registry_files(published(spark, ("operadoras/2025-01-02/a.csv", 1, b"x")), str(tmp_path))
    assert none.collect() == [] and none.columns == [*REGISTRY_COLUMNS, "snapshot_date"]


def test_ledger_files_zipped_or_plain(spark, tmp_path):
    registry = ("operadoras/2024-07-01/a.csv", 1, registry_csv("1"))
    files = [registry,
             ("2024/1T2024_a.zip", 2, zipped("x/1T2024_a.csv", ledger_csv("1,00", "2,00"))),
             ("2024/1T2024_a.csv", 3, ledger_csv("3,00")),                    # restated as a plain file
             ("2024/1T2024_a.ZIP", 4, b"PK cut off"), ("2024/1T2024_a.csv", 5, None),  # these change nothing
             ("2024/2T2024.csv", 2, ledger_csv("4,00")), ("2024/2T2024.csv", 2, ledger_csv("5,00")),  # the later number counts
             ("2024/3T2024.csv", 2, ledger_csv("6,00") + b";7"), ("2024/3T2024_b.csv", 2, ledger_csv("7,00", entity="9")),
             ("2024/LEIAME.txt", 2, b"hello"), ("2024/4T2024.csv", 2, ledger_csv("8,00") + b"\n\n")]
    ledger, _ = J.refresh(published(spark, *files), str(tmp_path))
    rows = {(r.file_name, r.line_no, str(r.closing), r.description) for r in ledger.collect()}
    assert rows == {("1T2024_a.csv", 1, "3.00", "a b"), ("2T2024.csv", 1, "5.00", "a b"), ("4T2024.csv", 1, "8.00", "a b")}
    failed = {(r.file_id, r.error.split(":")[0]) for r in spark.read.parquet(f"{tmp_path}/failed_files").collect()}
    assert failed == {(4, "BadZipFile"), (5, "download failed")}
    again, _ = J.refresh(published(spark, *files), str(tmp_path))
    assert sorted(again.collect()) == sorted(ledger.collect())


@pytest.mark.parametrize("filed, registered, gaps", [
    ([("1", 2024, 1), ("1", 2024, 3), ("2", 2024, 2)], [("1", "2020-01-01"), ("2", "2024-06-30"), ("3", "2024-09-01")],
     {("1", 2024, 2, 2024, 1), ("2", 2024, 3, 2024, 2), ("3", 2024, 3, None, None)}),
    ([], [("1", "2020-01-01")], set()),
    ([("1", 2023, 4), ("2", 2024, 1)], [("1", "2024-03-31"), ("2", "2024-04-01")], {("1", 2024, 1, 2023, 4)}),
])
def test_filing_gaps(spark, filed, registered, gaps):
    ledger = spark.createDataFrame(filed, "entity_id string, yr int, qtr int")
    registry = spark.createDataFrame([(k, dt.date.fromisoformat(day)) for k, day in registered], "entity_id string, registered_on date")
    assert {tuple(r) for r in filing_gaps(ledger, registry).collect()} == gaps


def test_archive_members_are_held_one_at_a_time():
    from carrierlake.sources.archives import _members
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for k in range(4):
            archive.writestr(f"{k}.csv", bytes(8 << 20))
    tracemalloc.start()
    try:
        names = [name for name, _, _ in _members("a.zip", target.getvalue())]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert names == ["0.csv", "1.csv", "2.csv", "3.csv"]
    assert peak < 28 << 20
