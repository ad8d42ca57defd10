"""Statements, lookups and the audit of attachments. All rows are made up but for the tables' own."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from carrierlake.operators.lookups import search_corrections
from carrierlake.plans import link_reports, search_reports, statements
from compare import assert_same_rows
from rows import LOG_SCHEMA, registry

JOBS = {"account_rollup": statements, "sector_bulletin": statements, "search_demand": search_reports,
        "search_corrections": search_reports}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(getattr(JOBS[name], name)(spark, base), base, getattr(JOBS[name], name.upper() + "_SQL"))


def test_account_classes_add_up_to_the_details(spark):
    from carrierlake.operators.statements import account_rollup
    ledger = spark.createDataFrame(
        [("1", 2024, 1, code, closing) for code, closing in
         [("4", 100), ("41", 60), ("411", 10), ("411", 20), ("4121", 30), ("42", 40), ("", 7), ("5", 1)]],
        "entity_id string, yr int, qtr int, account_code string, c int").selectExpr(
        "*", "CAST(0 AS DECIMAL(15,2)) AS opening", "CAST(c AS DECIMAL(15,2)) AS closing")
    rows = {r.account: (r.level, r.n_accounts, int(r.closing_total)) for r in account_rollup(ledger).collect()}
    assert rows == {"4": (1, 3, 100), "41": (2, 2, 60), "411": (3, 1, 30), "412": (3, 1, 30), "4121": (4, 1, 30),
                    "42": (2, 1, 40), "5": (1, 1, 1)}


def test_mistyped_tax_ids_are_corrected(spark):
    operators = registry(spark, [("2", "12.345.678/0001-95", "A"), ("1", "99999999999999", "B"), ("", "12345", "C"), ("3", "", "D")])
    terms = ["12.354", "123467", "12345", "1x345", "12", "124", "9" * 13 + "8", "7" * 5000, ""]
    log = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), k, t, "api") for k, t in enumerate(terms)], LOG_SCHEMA)
    found = {(r.term, r["rank"], r.entity_id, r.correction) for r in search_corrections(log, operators).collect()}
    assert found == {("12.354", 1, "2", "12345"), ("124", 1, "2", "123"), ("9" * 13 + "8", 1, "1", "9" * 14)}


def test_audit_covers_the_portal(spark, sf0001):
    rows = link_reports.attachment_audit(spark, sf0001).collect()
    assert rows and len({r.url for r in rows}) == len(rows)
