"""Hand-made ranking cases: name merging, cents parsing, missing amounts,
whitespace in the account pattern and the newest year."""

from __future__ import annotations

from decimal import Decimal

from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators import reports as P
from rows import lines, registry

PATTERN = "%SAUDE  HOSPITALAR%"


def _tables(spark):
    # Made-up operators and ledger lines.
    raw_reg = registry(spark, [("000001", "11222333000181", "Saúde Alfa S/A"),
                               ("000002", "00444555000102", "SAUDE ALFA SA"),
                               ("000003", "77888999000103", "Beta & Cia"),
                               ("000004", "", "Gama")])
    raw_lines = lines(spark, [
        ("4T2023.csv", "000003", "SAÚDE / HOSPITALAR", "0,00", "9.000,00"),
        ("3T2024.csv", "000003", "SAÚDE / HOSPITALAR", "0,00", "2.000,00"),
        ("4T2024.csv", "000001", "SAÚDE / HOSPITALAR", "100,00", "1.100,50"),
        ("4T2024.csv", "000002", "saúde / hospitalar", None, "200,00"),
        ("4T2024.csv", "000003", "SAÚDE / HOSPITALAR", "50,00", "1234,5"),
        ("4T2024.csv", "000003", "SAÚDE HOSPITALAR", "0,00", "500,00"),
        ("1T2025.csv", "999999", "SAÚDE / HOSPITALAR", "0,00", "7.000,00"),
    ])
    ledger = L.ledger_rows(raw_lines, R.registry_ids(raw_reg))
    return ledger, R.stored_registry(raw_reg)


def test_top_quarter(spark):
    ledger, reg = _tables(spark)
    rows = [tuple(r) for r in P.top_quarter(ledger, reg, PATTERN, 2024, 4).collect()]
    assert rows == [(1, "SAUDE ALFA SA", Decimal("1200.50")), (2, "Beta  Cia", Decimal("73.45"))]


def test_top_latest_year_ignores_orphan_year(spark):
    ledger, reg = _tables(spark)
    rows = [tuple(r) for r in P.top_latest_year(ledger, reg, PATTERN).collect()]
    assert rows == [(1, "Beta  Cia", Decimal("2073.45")), (2, "SAUDE ALFA SA", Decimal("1200.50"))]


def test_ties_break_on_name_and_k_limits(spark):
    raw_reg = registry(spark, [("1", "", "b"), ("2", "", "a"), ("3", "", "c")])
    raw_lines = lines(spark, [("4T2024.csv", e, "SAUDE  HOSPITALAR", "0,00", "1,00")
                              for e in ("1", "2", "3")])
    ledger = L.ledger_rows(raw_lines, R.registry_ids(raw_reg))
    rows = [tuple(r) for r in P.top_quarter(ledger, R.stored_registry(raw_reg), PATTERN, 2024, 4,
                                            k=2).collect()]
    assert rows == [(1, "a", Decimal("1.00")), (2, "b", Decimal("1.00"))]


def test_top_k_plan_is_bounded(spark):
    ledger, reg = _tables(spark)
    plan = P.top_quarter(ledger, reg, PATTERN)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "limit=10" in plan.replace(" ", "")
