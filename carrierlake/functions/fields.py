"""Dates, reporting periods, LIKE terms and text limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import per_name

# A ledger file name carries its period: quarter, 'T', four-digit year, then
# anything, ending in '.csv' (e.g. 1T2024_000.csv). Other names are not read.
LEDGER_FILE_PATTERN = r"^[1-4]T[0-9]{4}.*\.csv$"
# The same rule for landed ZIP archives of ledger files.
LEDGER_ARCHIVE_PATTERN = r"^[1-4]T[0-9]{4}.*\.zip$"

# Declared maximum lengths of the stored ledger's text columns.
LEDGER_TEXT_LIMITS = {"entity_id": 20, "account_code": 20, "description": 255}


def _digits_only(text: Column) -> Column:
    return F.translate(text, "0123456789", "") == F.lit("")


def parse_date(col: Column | str) -> Column:
    """A date written ``yyyy-MM-dd`` or ``yyyyMMdd``; anything else is null.
    The shape is checked with plain string functions before parsing."""
    c = F.col(col) if isinstance(col, str) else col
    dashed_shape = ((F.length(c) == 10) & (F.substring(c, 5, 1) == "-")
                    & (F.substring(c, 8, 1) == "-") & (F.translate(c, "0123456789", "") == "--"))
    compact_shape = (F.length(c) == 8) & _digits_only(c)
    dashed = F.when(dashed_shape, F.try_to_date(c, "yyyy-MM-dd"))
    compact = F.when(compact_shape, F.try_to_date(c, "yyyyMMdd"))
    return F.coalesce(dashed, compact)


def is_ledger_file(col: Column | str) -> Column:
    """``[1-4]T`` + four digits + anything + ``.csv`` (the rule of
    LEDGER_FILE_PATTERN, written with plain string functions)."""
    return per_name("is_ledger_file", col, _is_ledger_file)


def _is_ledger_file(c: Column) -> Column:
    year = F.substring(c, 3, 4)
    ok = ((F.length(c) >= 10) & F.substring(c, 1, 1).isin("1", "2", "3", "4")
          & (F.substring(c, 2, 1) == "T") & (F.length(year) == 4) & _digits_only(year)
          & c.endswith(".csv"))
    return F.coalesce(ok, F.lit(False))


def period_year(col: Column | str) -> Column:
    """Year of a ledger file name (characters 3 to 6); null for other names."""
    return per_name("period_year", col, lambda c: F.when(
        is_ledger_file(col if isinstance(col, str) else c), F.substring(c, 3, 4).cast("int")))


def period_quarter(col: Column | str) -> Column:
    """Quarter of a ledger file name (character 1); null for other names."""
    return per_name("period_quarter", col, lambda c: F.when(
        is_ledger_file(col if isinstance(col, str) else c), F.substring(c, 1, 1).cast("int")))


def quarter_index(yr: Column | str, qtr: Column | str) -> Column:
    """Consecutive number of a calendar quarter, so that Q1 follows Q4."""
    y = F.col(yr) if isinstance(yr, str) else yr
    q = F.col(qtr) if isinstance(qtr, str) else qtr
    return y * 4 + (q - 1)


def contains_term(term: str) -> str:
    """LIKE pattern matching text that contains ``term``.

    ``%`` and ``_`` inside the term keep their wildcard meaning; a backslash is
    taken literally, so it is doubled for Spark's default escape character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_term_col(term: Column | str) -> Column:
    """:func:`contains_term` for a column of terms."""
    t = F.col(term) if isinstance(term, str) else term
    return F.concat(F.lit("%"), F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
