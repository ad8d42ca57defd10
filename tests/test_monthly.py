"""Monthly runs, line history, attachment changes and procedures."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrierlake.operators import ledger as L
from carrierlake.plans import ledger_store, monthly
from carrierlake.plans.pointers import read_pointer
from carrierlake.sources.tables import raw_ledger_lines
from compare import assert_same_rows
from rows import lines, registry


def test_each_month_reports_what_is_stored_after_it(spark, tmp_path):
    # Made-up arrivals: a restatement, a rejected one, and two snapshots with other operators.
    jan, feb, mar = (dt.datetime(2025, m, 10) for m in (1, 2, 3))
    landed = lines(spark, [("1T2024.csv", "1", "X", "0", "1,00"), ("1T2024.csv", "2", "X", "0", "2,00"), ("2T2024.csv", "1", "X", "0", "4,00")], jan)
    landed = landed.union(lines(spark, [("1T2024.csv", "2", "X", "0", "8,00")], feb))
    landed = landed.union(lines(spark, [("2T2024.csv", "2", "X", "0", "16,00", {"extra_field": "9", "landed_at": mar})]))
    snapshots = registry(spark, [("1", "", "A")], dt.date(2025, 1, 31)).union(registry(spark, [("1", "", "A"), ("2", "", "B")], dt.date(2025, 3, 1)))
    result = monthly.run_months(landed, snapshots, str(tmp_path))
    want = {(1, 1, 1, 1, 1), (1, 2, 1, 1, 4), (2, 2, 1, 1, 4), (3, 1, 1, 1, 8)}
    assert {(r.run_month.month, r.qtr, r.n_files, r.n_lines, int(r.closing_total)) for r in result.collect()} == want
    assert result.schema["closing_total"].dataType.simpleString() == "decimal(25,2)"
    assert {tuple(r) for r in monthly.run_months(landed, snapshots, str(tmp_path)).collect()} == {tuple(r) for r in result.collect()}


def test_a_month_reads_the_landed_lines_once(spark, tmp_path):
    # Made-up arrivals in two of three months, one line twice.
    rows = [("1T2024.csv", "1", "X", "0", "1,00"), ("1T2024.csv", "1", "X", "0", "2,00")]
    landed = lines(spark, rows, dt.datetime(2025, 1, 10)).union(lines(spark, rows[:1], dt.datetime(2025, 3, 31, 23, 59)))
    landed = landed.union(landed.limit(1)).coalesce(1)
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    snapshots = registry(spark, [("1", "", "A")], dt.date(2025, 1, 31)).union(registry(spark, [("1", "", "A")], dt.date(2025, 2, 1)))
    result = monthly.run_months(landed.mapInArrow(counted, landed.schema), snapshots, str(tmp_path)).collect()
    assert {(r.run_month.month, r.n_lines, int(r.closing_total)) for r in result} == {(1, 2, 3), (2, 2, 3), (3, 1, 1)}
    assert n_read.value == 4 * (1 + 2)  # to count all months, and to load each of the two


def test_totals_equal_the_ledger_and_sum_up_each_run_once(spark, tmp_path):
    # Made-up deliveries: a restated file, and an operator that is registered later.
    path, days = str(tmp_path), [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    for day, rows in zip(days, ([("1T2024.csv", "1", "X", "0", "1,00"), ("1T2024.csv", "2", "X", "0", "2,00")],
                                [("2T2024.csv", "1", "X", "1,00", "4,00")], [("1T2024.csv", "2", "X", "0", "8,00")] * 2)):
        ids = ["1"] if day < days[2] else ["1", "2"]
        ledger_store.register_operators(spark.createDataFrame([(i,) for i in ids], "entity_id string"), path)
        ledger_store.load_deliveries(lines(spark, rows, day), path)
        got = ledger_store.read_totals(spark, path).drop("file_name").collect()
        want = ledger_store.read_ledger(spark, path).groupBy("file_name", "yr", "qtr", "entity_id").agg(
            F.count("*"), F.sum("opening"), F.sum("closing")).drop("file_name").collect()
        assert got and sorted(map(tuple, got)) == sorted(map(tuple, want))
    parts = json.loads(read_pointer(f"{path}/ledger_totals"))
    assert [len(runs) for runs in parts.values()] == [1, 1, 1]


def test_stored_lines_are_cleaned_by_compiled_code(spark, sf0001):
    """The JVM only interprets generated methods of more than 8,000 bytes."""
    raw = raw_ledger_lines(spark, sf0001)
    typed = L.with_all_clean_fields(raw).select(*L.LINE_KEY, *L.typed_fields(), L.coerced_flag().alias("coerced"))
    assert typed.collect() == L.with_clean_fields(raw).select(*L.LINE_KEY, *L.typed_fields(), L.coerced_flag().alias("coerced")).collect()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shown = typed._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown)]
    assert sizes and max(sizes) <= 8000


def test_history_matches_sql_and_earlier_states(spark, sf0001, tmp_path):
    history = monthly.ledger_history(spark, sf0001)
    assert_same_rows(history, sf0001, monthly.LEDGER_HISTORY_SQL)


def test_history_at_a_time_is_the_ledger_of_that_time(spark, tmp_path):
    # Made-up deliveries: a line changes and returns to its old state, one vanishes and comes back.
    path, days = str(tmp_path), [dt.datetime(2025, 1, d) for d in range(1, 6)]
    for day, values in zip([days[2], *days[:2], *days[3:]], (["1", "5"], ["1", "2"], ["3"], ["1", "5"], ["1"])):
        ledger_store.load_deliveries(lines(spark, [("1T2024.csv", "1", "X", "0", v) for v in values], day), path)
    ledger_store.register_operators(spark.createDataFrame([("1",)], "entity_id string"), path)
    history = ledger_store.read_history(spark, path).collect()
    assert len(history) == 5
    for day in days:
        valid = {(r.line_no, r.closing) for r in history if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)}
        assert valid == {(r.line_no, r.closing) for r in ledger_store.read_ledger(spark, path, until=day).collect()}
    assert (2, Decimal("0.05")) not in valid
