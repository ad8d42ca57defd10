"""Loading rules: deliveries, rejection, copies, orphans, ids and failures."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators.reports import claims_ratio
from carrierlake.plans import loading
from rows import lines, registry

OLD = dt.datetime(2024, 5, 1)
NEW = dt.datetime(2024, 6, 1)


def _raw(spark):
    # Made-up deliveries: a restated file, a rejected file, decoys and copies.
    return lines(spark, [
        ("1T2024_000.csv", "1", "X", "1,00", "2,00", {"landed_at": OLD}),
        ("1T2024_000.csv", "2", "X", "1,00", "2,00", {"landed_at": OLD}),
        ("1T2024_000.csv", "1", "X", "1,00", "5,00", {"landed_at": NEW}),
        ("1T2024_000.csv", "1", "X", "1,00", "5,00", {"landed_at": NEW, "line_no": 1}),
        ("2T2024_000.csv", "1", "X", "1,00", "2,00", {"landed_at": OLD}),
        ("2T2024_000.csv", "1", "X", "1,00", "2,00", {"landed_at": OLD, "extra_field": "9"}),
        ("3T2024_000.csv", "9", "X", "R$ 1,00", "2,00", {"landed_at": OLD}),
        ("temp_1T2024_000.csv", "1", "X", "1,00", "2,00", {"landed_at": OLD}),
        ("5T2024_000.csv", "1", "X", "1,00", "2,00", {"landed_at": OLD}),
    ])


def test_ledger_rows_keep_newest_valid_deliveries(spark):
    ids = R.registry_ids(registry(spark, [("1", "", "A")]))
    got = L.ledger_rows(_raw(spark), ids).select("file_name", "line_no", "closing").collect()
    assert [tuple(r) for r in got] == [("1T2024_000.csv", 1, Decimal("5.00"))]


def test_load_report_statuses(spark):
    ids = R.registry_ids(registry(spark, [("1", "", "A")]))
    rep = {(r.file_name, r.landed_at): r for r in L.load_report(_raw(spark), ids).collect()}
    assert rep[("1T2024_000.csv", OLD)].status == "superseded"
    assert rep[("1T2024_000.csv", NEW)].status == "loaded"
    assert rep[("1T2024_000.csv", NEW)].n_rows == 1
    assert rep[("2T2024_000.csv", OLD)].status == "rejected"
    assert rep[("2T2024_000.csv", OLD)].n_corrupt == 1
    assert rep[("3T2024_000.csv", OLD)].n_coerced == 1
    assert rep[("3T2024_000.csv", OLD)].n_orphans == 1
    assert rep[("temp_1T2024_000.csv", OLD)].status == "ignored"
    assert rep[("5T2024_000.csv", OLD)].status == "ignored"


def test_orphan_split_partitions_accepted_lines(spark):
    ids = R.registry_ids(registry(spark, [("1", "", "A")]))
    split = L.orphan_split(_raw(spark), ids)
    kept = split.filter(~F.col("is_orphan")).select("file_name", "line_no")
    assert kept.collect() == L.ledger_rows(_raw(spark), ids).select("file_name", "line_no").collect()
    assert split.filter("is_orphan").count() == 1


def test_ids_are_unique_and_repeatable(spark, sf001):
    from carrierlake.plans.ledger_reports import stored_ledger
    a = stored_ledger(spark, sf001).select("file_name", "line_no", "id")
    assert a.select("id").distinct().count() == a.count()
    b = stored_ledger(spark, sf001).select("file_name", "line_no", "id")
    assert a.exceptAll(b).count() == 0


def test_registry_load_rejects_and_writes_nothing(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    good = registry(spark, [("1", "11222333000181", "A"), ("2", "", "B")])
    loading.registry_load(good, warehouse)
    assert loading.read_registry(spark, warehouse).count() == 2
    for bad in ([("1", "", "A"), ("1", "", "A")],
                [("1", "112223330001819", "A")],
                [("1", "", "A", {"registered_on": ""})],
                [("1", "", "A", {"registered_on": "03/02/2001"})]):
        with pytest.raises(R.RegistryViolation):
            loading.registry_load(registry(spark, bad), warehouse)
        assert loading.read_registry(spark, warehouse).count() == 2


def test_ledger_load_twice_replaces_quarters(spark, sf0001, tmp_path):
    from carrierlake.sources.tables import raw_ledger_lines, raw_registry
    warehouse = str(tmp_path / "wh")
    ids = R.registry_ids(raw_registry(spark, sf0001))
    raw = raw_ledger_lines(spark, sf0001)
    first = loading.ledger_load(raw, ids, warehouse).collect()
    second = loading.ledger_load(raw, ids, warehouse).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert os.path.isdir(os.path.join(warehouse, "ledger", "yr=2024", "qtr=4"))
    report = loading.read_load_report(spark, warehouse)
    assert report.filter("status = 'ignored'").count() >= 1


def test_conform_schema_lists_coerced_and_cut_fields(spark):
    # Made-up landed lines with missing tokens, unreadable values and long text.
    raw = lines(spark, [
        ("1T2024_000.csv", "1" * 25, "D", "NA", "1,00", {"entry_date": "01/02/2024"}),
        ("1T2024_000.csv", "2", "x" * 300, "R$ 5,00", None, {"entry_date": "NA"}),
        ("1T2024_000.csv", "3", "ok", "", "12345678901234567890", {"entry_date": "20240102"}),
    ])
    got = {r.line_no: r for r in L.conform_schema(raw).collect()}
    assert got[1].issues == ["entry_date", "entity_id"]
    assert got[1].entity_id == "1" * 20 and got[1].opening == Decimal("0.00")
    assert got[2].issues == ["description", "opening"] and got[2].entry_date is None
    assert len(got[2].description) == 255 and got[2].closing == Decimal("0.00")
    assert got[3].issues == ["closing"] and got[3].entry_date.isoformat() == "2024-01-02"


def test_registry_changes_keys_and_history(spark):
    # Made-up snapshots: 2 changes city, 3 disappears, 4 appears, 5 has two
    # different rows in the second snapshot, and an empty key.
    d1, d2 = dt.date(2024, 7, 1), dt.date(2025, 1, 2)
    raw = registry(spark, [
        ("1", "", "A", {"snapshot_date": d1}), ("2", "", "B", {"snapshot_date": d1}),
        ("3", "", "C", {"snapshot_date": d1}), ("5", "", "E", {"snapshot_date": d1}),
        ("1", "", "A", {"snapshot_date": d2}), ("1", "", "A", {"snapshot_date": d2}),
        ("2", "", "B", {"snapshot_date": d2, "city": "Natal"}),
        ("4", "", "D", {"snapshot_date": d2}), ("5", "", "E", {"snapshot_date": d2}),
        ("5", "", "E2", {"snapshot_date": d2}), ("NA", "", "F", {"snapshot_date": d2}),
    ])
    keys = {(r.snapshot_date, r.entity_id, r.n) for r in R.key_violations(raw).collect()}
    assert keys == {(d2, "1", 2), (d2, "5", 2), (d2, "", 1)}
    changes = {(r.entity_id, r.change, tuple(r.changed_columns))
               for r in R.registry_changes(raw).collect()}
    assert changes == {("2", "changed", ("city",)), ("3", "removed", ()), ("4", "added", ()),
                       ("5", "removed", ()), ("", "added", ())}
    history = {(r.entity_id, r.valid_from, r.valid_to, r.is_current)
               for r in R.registry_history(raw).collect()}
    assert ("2", d1, d2, False) in history and ("2", d2, None, True) in history
    assert ("5", d1, d2, False) in history and ("1", d1, None, True) in history


def test_any_four_digit_year_has_ids_and_empty_ids_are_orphans(spark):
    raw = lines(spark, [("1T2424_000.csv", "1", "A", "0", "1"), ("4T9999.csv", "1", "A", "0", "1"),
                             ("1T0001.csv", "1", "A", "0", "1"), ("1T0001.csv", "", "A", "0", "1")])
    ids = spark.createDataFrame([("1",), ("",)], "entity_id string")
    stored = L.ledger_rows(raw, ids).collect()
    assert len({r.id for r in stored}) == len(stored) == 4
    assert {r.entity_id: r.is_orphan for r in L.orphan_split(raw, ids).collect()} == {"1": False, "": True}


def test_claims_ratio_of_hand_made_lines(spark):
    other = {"account": "311111"}
    raw = lines(spark, [("1T2024.csv", "1", "A", "0,00", "30,00"), ("1T2024.csv", "1", "A", "0,00", "60,00", other),
                             ("1T2024.csv", "2", "A", "0,00", "5,00"), ("2T2024.csv", "2", "A", "9,00", "5,00", other),
                             ("2T2024.csv", "1", "A", "0,00", "7,00", {"account": "4111111"})])
    ledger = L.ledger_rows(raw, spark.createDataFrame([("1",), ("2",)], "entity_id string"))
    got = {(r.entity_id, r.qtr): (float(r.expense), float(r.revenue), r.ratio) for r in claims_ratio(ledger).collect()}
    assert got == {("1", 1): (30.0, 60.0, 0.5), ("2", 1): (5.0, 0.0, None), ("2", 2): (0.0, -4.0, 0.0)}
