"""Each report against its reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import os

import pytest
from carrierlake.plans import ledger_reports as LR
from carrierlake.plans import search_reports as SR
from compare import assert_same_rows

LEDGER = ["top_quarter", "top_latest_year", "net_movement", "registry_join",
          "description_filter", "period_filter", "latest_year_filter",
          "quarterly_expense_series", "expense_growth", "top_by_category",
          "expense_share_by_state", "account_totals", "balance_continuity", "orphan_split",
          "orphan_report", "load_report", "period_files_union", "period_from_filename",
          "ledger_dedup", "conform_schema", "parse_money", "restatement_diff", "sanitize_table",
          "key_violations", "duplicate_names", "tax_id_validation", "registry_changes",
          "surrogate_id", "company_groups", "load_report_by_quarter", "claims_ratio",
          "operator_profile"]
SEARCH = ["registry_search", "batch_search", "result_cards", "search_hit_rate",
          "popular_terms", "search_sessions", "typing_burst_final_terms", "search_service"]


@pytest.mark.parametrize("name", LEDGER)
def test_ledger_report_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(LR, name)(spark, sf001), sf001, getattr(LR, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", SEARCH)
def test_search_report_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(SR, name)(spark, sf001), sf001, getattr(SR, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["top_quarter", "top_latest_year", "load_report",
                                  "conform_schema", "registry_changes", "key_violations",
                                  "load_report_by_quarter", "claims_ratio", "operator_profile"])
def test_odd_tables_match_sql(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(getattr(LR, name)(spark, odd), odd, getattr(LR, name.upper() + "_SQL"))


def test_stored_ledger_matches_sql(spark, sf001):
    assert_same_rows(LR.stored_ledger(spark, sf001), sf001, LR.LEDGER_LOAD_SQL)


def test_stored_registry_matches_sql(spark, sf001):
    assert_same_rows(LR.stored_registry(spark, sf001), sf001, LR.REGISTRY_LOAD_SQL)


def test_registry_history_matches_sql(spark, sf001):
    from carrierlake.plans import merges
    assert_same_rows(merges.registry_history_merge(spark, sf001), sf001,
                     merges.REGISTRY_HISTORY_MERGE_SQL)


def test_restatement_merge_matches_sql(spark, sf001):
    from carrierlake.plans import merges
    assert_same_rows(merges.ledger_restatement_merge(spark, sf001), sf001,
                     merges.LEDGER_RESTATEMENT_MERGE_SQL)
