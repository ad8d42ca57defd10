"""Cell-level rules: text cleaning, amounts, dates, tax-id masks and checks."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrierlake.functions.fields import parse_date, period_quarter, period_year
from carrierlake.functions.money import amount_or_zero, cents_amount, decimal_comma_amount
from carrierlake.functions.taxid import mask_tax_id, tax_id_status
from carrierlake.functions.text import clean_field, clean_text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _reference_clean(text):
    if text is None:
        return ""
    folded = unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode()
    return "".join(c for c in folded if c.isalnum() or c in "@._ -")


def test_clean_text_cases(spark):
    values = ["Saúde Alfa S/A", "Beta & Cia", "Nº 5, Straße", " a_b-c@example.com\n", None,
              "ＡＢ１２", "\tTAB\tED ", "Ångström ǅ"]
    want = ["Saude Alfa SA", "Beta  Cia", "N 5 Strae", " a_b-c@example.com", "", "", "TABED ",
            "Angstrom "]
    assert _one(spark, clean_text, values) == want


def test_clean_field_turns_missing_tokens_into_empty(spark):
    assert _one(spark, clean_field, ["NA", "N/A", " NA", "null", "#N/A", "nan", "x"]) == \
        ["", "", " NA", "", "", "", "x"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_clean_text_matches_unicode_rule_and_is_idempotent(spark, texts):
    got = _one(spark, clean_text, texts)
    assert got == [_reference_clean(t) for t in texts]
    assert _one(spark, clean_text, got) == got
    assert all(len(g) <= len(t) for g, t in zip(got, texts))


def test_cents_reading(spark):
    values = ["1.234,56", "-0,07", "1234,5", "1234", "(12,00)", "R$ 1,00", " 12,34 ", None,
              "NA", "1234567890123456789", "-", "12.34"]
    want = ["1234.56", "-0.07", "123.45", "12.34", "12.00", None, "12.34", None, None, None,
            None, "12.34"]
    got = _one(spark, cents_amount, values)
    assert [None if g is None else str(g) for g in got] == want


def test_loading_rule_uses_zero_for_unreadable_amounts(spark):
    got = _one(spark, amount_or_zero, ["R$ 1,00", None, "1,00"])
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("1.00")]


def test_decimal_comma_reading(spark):
    values = ["1234,5", "1234", "1.234,56", "(12,00)", "R$ 1,00", "-12,34", " 7,1 ",
              "99999999999999,00"]
    want = ["1234.50", "1234.00", "1234.56", None, None, "-12.34", "7.10", None]
    got = _one(spark, decimal_comma_amount, values)
    assert [None if g is None else str(g) for g in got] == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-10**13 + 1, max_value=10**13 - 1), min_size=1,
                max_size=20))
def test_money_survives_format_then_parse(spark, cents):
    def fmt(c):
        sign = "-" if c < 0 else ""
        units, frac = divmod(abs(c), 100)
        return f"{sign}{units:,}".replace(",", ".") + f",{frac:02d}"
    got = _one(spark, cents_amount, [fmt(c) for c in cents])
    assert got == [Decimal(c).scaleb(-2) for c in cents]


def test_dates(spark):
    values = ["2024-10-01", "20241001", "2024/10/01", "01/10/2023", "2023-02-30", "", None]
    got = _one(spark, lambda c: parse_date(clean_text(c)), values)
    assert [None if g is None else g.isoformat() for g in got] == \
        ["2024-10-01", "2024-10-01", "2024-10-01", None, None, None, None]


def test_period_from_file_name(spark):
    names = ["1T2024_000.csv", "4T2023.csv", "5T2024_000.csv", "temp_1T2024.csv", "1T2024.txt",
             "1t2024.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(period_year("n"), period_quarter("n")).collect()
    assert [tuple(r) for r in rows] == [(2024, 1), (2023, 4), (None, None), (None, None),
                                        (None, None), (None, None)]


@pytest.mark.parametrize("raw,masked", [
    ("11222333000181", "11.222.333/0001-81"),
    ("112223330001819", "11.222.333/0001-819"),
    ("123", "123"),
    ("", ""),
    ("ab11222333000181cd", "ab11.222.333/0001-81cd"),
])
def test_mask(spark, raw, masked):
    assert _one(spark, mask_tax_id, [raw]) == [masked]


def test_tax_id_status(spark):
    values = ["", "11.222.333/0001-81", "1122233300018", "11222333000181", "11222333000182"]
    assert _one(spark, tax_id_status, values) == \
        ["missing", "bad_format", "bad_length", "valid", "bad_check"]
