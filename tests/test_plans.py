"""Plan properties: pruning reaches the scan, top-k stays bounded, and Python
runs only in the byte-level jobs."""

from __future__ import annotations

import os
import re

from carrierlake.operators import reports as P
from carrierlake.operators import ledger
from carrierlake.plans import ledger_reports as LR
from carrierlake.plans import link_reports as KR
from carrierlake.plans import loading
from carrierlake.plans import search_reports as SR
from carrierlake.plans import statements
from carrierlake.sources.tables import raw_ledger_lines, raw_registry
from carrierlake.operators import registry as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, sf001):
    for df in (LR.top_quarter(spark, sf001), LR.conform_schema(spark, sf001),
               SR.batch_search(spark, sf001), KR.html_links(spark, sf001),
               LR.load_report(spark, sf001), SR.typing_burst_final_terms(spark, sf001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:400]


def test_stored_ledger_prunes_partitions_and_limits(spark, sf001, tmp_path):
    warehouse = str(tmp_path / "wh")
    ledger = loading.ledger_load(raw_ledger_lines(spark, sf001),
                                 R.registry_ids(raw_registry(spark, sf001)), warehouse)
    folders = [name for name in os.listdir(os.path.join(warehouse, "ledger")) if os.path.isdir(f"{warehouse}/ledger/{name}")]
    assert folders and all(name.startswith("yr=") for name in folders)
    registry = R.stored_registry(raw_registry(spark, sf001))
    top = P.top_quarter(ledger, registry, yr=2024, qtr=4)
    plan = top._jdf.queryExecution().executedPlan().toString()
    _plan(top)
    final = top._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(yr#\d+ = 2024\)[^]]*\(qtr#\d+ = 4\)", plan)
    assert "SortMergeJoin [file_name" not in final
    assert "TakeOrderedAndProject" in final


def test_period_filter_reaches_the_raw_scan(spark, sf001):
    """The period comes from the file name, so the quarter filter is applied to
    the raw lines right after the scan, before any shuffle."""
    plan = _plan(LR.period_filter(spark, sf001))
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line
               and "ledger_lines" in line and "description" in line)
    above = "\n".join(lines[max(0, scan - 3):scan])
    assert "2024" in above and "substring(file_name" in above


def test_lines_are_dealt_out_before_copies_collapse(spark, sf001, monkeypatch):
    """Collapsing copies in the scan's tasks would hold nearly every line of a scan split."""
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 5000)
    lines = LR.orphan_split(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line and "ledger_lines" in line)
    dealt = max(i for i, line in enumerate(lines[:scan]) if "Exchange hashpartitioning(file_name" in line)
    assert "REPARTITION_BY_NUM" in lines[dealt]
    assert not any("Aggregate" in line for line in lines[dealt:scan])


def test_statements_keep_the_memory_of_a_task(spark, sf001, monkeypatch):
    """Accounts are dealt out by their number, as are the lines before."""
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 5000)
    plan = statements.account_rollup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(entity_id#\d+, yr#\d+, qtr#\d+, \d+\), REPARTITION_BY_NUM", plan)


def test_dealing_bounds_the_rows_of_a_task(spark):
    rows = spark.range(10).toDF("k")
    tasks = {n: ledger.dealt(rows, ["k"], n).rdd.getNumPartitions() for n in (0, 250_001, 43_000_000, 260_000_000, 4_000_000_000)}
    assert tasks == {0: 1, 250_001: 2, 43_000_000: 172, 260_000_000: 200, 4_000_000_000: 2000}


def test_anomalies_read_the_ledger_once(spark, sf001):
    """The series is used several times; what is left to run starts from its stored rows."""
    assert "ledger_lines" not in _plan(LR.expense_anomalies(spark, sf001))
