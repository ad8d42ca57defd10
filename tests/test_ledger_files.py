"""Ledger files read from folders equal the same files read from a table. All rows are made up."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from carrierlake.operators.ledger import RAW_FIELDS
from carrierlake.sources import ledger_files
from carrierlake.sources.archives import archive_ledger_lines

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
FILES = {
    "1T2024 a.csv": HEADER + '2024-01-01;1;411;"a; ""b""\nc";0,00; 1,00 \n\n2024-01-02;;NA;"";é;2,00\n',
    "2T2024.csv": HEADER + "2024-01-01;1;411;x;0,00;1,00;extra\n2024-01-01;1;411\n2024-01-01;1;411;x;0,00;1,00",
    "3T2024.csv": HEADER,
    "4T2024.csv": HEADER + "".join(f"2024-10-01;{k};411;line {k};0,00;{k},00\n" for k in range(30_000)),
}
COLUMNS = ["file_name", "line_no", *RAW_FIELDS, "extra_field IS NOT NULL"]


def zipped(*names: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in names:
            archive.writestr(name, FILES[name])
    return out.getvalue()


def rows(lines):
    return sorted(map(tuple, lines.selectExpr(*COLUMNS).collect()), key=repr)


def test_plain_files_and_archives_give_the_same_lines(spark, tmp_path):
    plain, archives = tmp_path / "plain", tmp_path / "archives"
    plain.mkdir(), archives.mkdir()
    for name, text in FILES.items():
        (plain / name).write_text(text, encoding="utf-8", newline="")
    (plain / "LEIAME.txt").write_text("no ledger file")
    good = zipped(*FILES)
    (archives / "good.ZIP").write_bytes(good)
    large = zipped("4T2024.csv")
    (archives / "cut off.zip").write_bytes(large[:len(large) // 2])
    damaged = bytearray(large)
    damaged[len(large) // 2] ^= 255
    (archives / "damaged.zip").write_bytes(damaged)

    table = spark.createDataFrame([("good.zip", good)], "path string, content binary").withColumn("modified_at", F.localtimestamp())
    want = rows(archive_ledger_lines(table))
    assert len(want) == 30_005 and rows(ledger_files.plain_file_lines(spark, str(plain))) == want

    stored = f"{tmp_path}/stored"
    ledger_files.archive_file_lines(spark, str(archives)).write.parquet(stored)
    landed = spark.read.parquet(stored)
    assert rows(ledger_files.readable_lines(landed)) == want
    assert {r.path.rsplit("/", 1)[1] for r in landed.where("error IS NOT NULL").collect()} in (
        {"cut off.zip", "damaged.zip"}, {"cut%20off.zip", "damaged.zip"})
