"""The stored ledger over several loads. All deliveries are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from carrierlake.operators.reports import top_by_category
from carrierlake.plans import ledger_store as store
from carrierlake.plans import loading, merges
from carrierlake.sources.tables import raw_ledger_lines
from rows import lines

FEB, MAR, APR = (dt.datetime(2025, month, 1) for month in (2, 3, 4))
BAD = {"extra_field": "9"}


@pytest.fixture
def registered(spark):
    return spark.createDataFrame([("1",), ("2",)], "entity_id string")


def delivery(spark, name, when, *closings, **extra):
    return lines(spark, [(name, "1", "X", "0,00", f"{c},00", dict(extra)) for c in closings], when)


def held(ledger):
    return {(r.file_name, r.line_no): int(r.closing) for r in ledger.collect()}


def ids(ledger):
    return {(r.file_name, r.line_no): r.id for r in ledger.collect()}


def test_reloading_one_file_keeps_the_others_of_its_quarter(spark, registered, tmp_path):
    both = delivery(spark, "1T2024_a.csv", FEB, 1, 2).union(delivery(spark, "1T2024_b.csv", FEB, 3))
    first = ids(loading.ledger_load(both, registered, str(tmp_path)))
    ledger = loading.ledger_load(delivery(spark, "1T2024_b.csv", FEB, 4, 5), registered, str(tmp_path))
    assert held(ledger) == {("1T2024_a.csv", 1): 1, ("1T2024_a.csv", 2): 2, ("1T2024_b.csv", 1): 4, ("1T2024_b.csv", 2): 5}
    assert first.items() <= ids(ledger).items() and len(set(ids(ledger).values())) == 4


def test_a_rejected_restatement_removes_the_lines_of_its_file(spark, registered, tmp_path):
    loading.ledger_load(delivery(spark, "1T2024_a.csv", FEB, 1), registered, str(tmp_path))
    ledger = loading.ledger_load(delivery(spark, "1T2024_a.csv", MAR, 2, **BAD), registered, str(tmp_path))
    assert held(ledger) == {}
    status = {r.landed_at: r.status for r in loading.read_load_report(spark, str(tmp_path)).collect()}
    assert status == {FEB: "superseded", MAR: "rejected"}


def test_merge_takes_late_and_simultaneous_deliveries_in(spark, registered, tmp_path):
    path = str(tmp_path)
    merges.restatement_job(delivery(spark, "1T2024_b.csv", MAR, 1), registered, path)
    seen = delivery(spark, "1T2024_b.csv", MAR, 1)
    for late in (delivery(spark, "1T2024_a.csv", MAR, 2), delivery(spark, "1T2024_b.csv", FEB, 3),
                 delivery(spark, "1T2024_a.csv", APR, 4, **BAD), delivery(spark, "0T2024.csv", APR, 5)):
        before = ids(store.read_ledger(spark, path, keep_when_rejected=True))
        seen = seen.union(late)
        ledger = merges.restatement_job(seen, registered, path)
        assert before.items() <= ids(ledger).items() and len(set(ids(ledger).values())) == ledger.count()
    assert held(ledger) == {("1T2024_a.csv", 1): 2, ("1T2024_b.csv", 1): 1}


def test_a_new_registry_decides_on_earlier_lines(spark, registered, tmp_path):
    path = str(tmp_path)
    raw = lines(spark, [("1T2024.csv", k, "X", "0", "1") for k in ("1", "3")], FEB)
    assert set(held(loading.ledger_load(raw, registered, path))) == {("1T2024.csv", 1)}
    store.register_operators(spark.createDataFrame([("3",)], "entity_id string"), path)
    assert set(held(store.read_ledger(spark, path))) == {("1T2024.csv", 2)}


def test_a_load_that_stopped_leaves_the_ledger_as_it_was(spark, registered, tmp_path, monkeypatch):
    path, old = str(tmp_path), delivery(spark, "1T2024.csv", FEB, 1)
    loading.ledger_load(old, registered, path)
    with monkeypatch.context() as broken:
        broken.setattr(store, "write_pointer", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load_deliveries(delivery(spark, "1T2024.csv", MAR, 2), path)
    assert held(store.read_ledger(spark, path)) == {("1T2024.csv", 1): 1}
    store.load_deliveries(delivery(spark, "1T2024.csv", MAR, 2), path)
    assert held(store.read_ledger(spark, path)) == {("1T2024.csv", 1): 2}
    assert held(store.read_ledger(spark, path, until=FEB)) == {("1T2024.csv", 1): 1}


def test_a_first_load_does_not_shuffle_lines_to_find_known_deliveries(spark, sf0001, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(store.L, "dealt", lambda lines, key, n: plans.append(
        lines._jdf.queryExecution().executedPlan().toString()) or lines.repartition(1))
    store.load_deliveries(raw_ledger_lines(spark, sf0001), str(tmp_path))
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_empty_loads(spark, registered, tmp_path):
    none = delivery(spark, "1T2024.csv", FEB)
    assert loading.ledger_load(none, registered, str(tmp_path)).collect() == []
    assert loading.read_load_report(spark, str(tmp_path)).collect() == []


def test_an_operator_with_two_registry_rows_is_ranked_once(spark):
    series = spark.createDataFrame([("1", 2024, 1, 9.0), ("2", 2024, 1, 5.0)], "entity_id string, yr int, qtr int, total_expense double")
    registry = spark.createDataFrame([("1", "A", "Y"), ("1", "A", "X"), ("1", "B", "Z"), ("2", "A", "W")],
                                     "entity_id string, category string, legal_name string")
    got = {(r.category, r["rank"], r.entity_id, r.legal_name) for r in top_by_category(series, registry).collect()}
    assert got == {("A", 1, "1", "X"), ("A", 2, "2", "W"), ("B", 1, "1", "Z")}
