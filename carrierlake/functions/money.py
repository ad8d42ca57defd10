"""Locale-formatted amounts as exact decimals.

Ledgers publish balances as ``1234,56``, ``1.234,56``, ``-12,34`` and worse.
Two readings are offered, both on native expressions:

* **cents** (the loading rule): clean the text, drop ``.`` and ``,`` and edge
  spaces, and read an optional ``-`` followed by at most 15 digits as a number
  of cents. Right for two decimals (``1.234,56`` -> 1234.56) and, by design of
  the published rule, ``1234,5`` -> 123.45 and ``1234`` -> 12.34. Brackets are
  cleaned away, so ``(12,00)`` -> 12.00.
* **decimal comma**: on the raw text, drop ``.`` and read ``,`` as the decimal
  point, so ``1234,5`` -> 1234.50 and ``1234`` -> 1234.00.

Anything else is null; the loader turns null into 0.00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import clean_text

AMOUNT_TYPE = "decimal(15,2)"
MAX_CENTS_DIGITS = 15


def only_digits(text: Column) -> Column:
    """True when ``text`` consists of ASCII digits only ('' included); plain
    string functions, cheaper than a regular expression per row."""
    return F.translate(text, "0123456789", "") == F.lit("")


def signed_digits(text: Column, max_digits: int) -> Column:
    """True for an optional '-' followed by 1 to ``max_digits`` digits."""
    body = F.when(text.startswith("-"), F.substring(text, 2, 1 << 30)).otherwise(text)
    return (F.length(body) >= 1) & (F.length(body) <= max_digits) & only_digits(body)


def cents_amount(col: Column | str) -> Column:
    """Cents reading of a raw amount; null when it is not ``-?digits`` (at most
    15 digits) once cleaned and stripped of separators and edge spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return cents_from_clean(clean_text(c))


def cents_from_clean(cleaned: Column) -> Column:
    """Cents reading of an already cleaned amount text."""
    digits = F.translate(F.trim(cleaned), ".,", "")
    value = (digits.try_cast("decimal(16,0)") / F.lit(100)).cast(AMOUNT_TYPE)
    return F.when(signed_digits(digits, MAX_CENTS_DIGITS), value)


def decimal_comma_amount(col: Column | str) -> Column:
    """Decimal-comma reading of a raw amount; null for non-numbers and for
    values beyond ``decimal(15,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.translate(F.trim(c), ".", "")
    ok = text.rlike(r"^-?([0-9]+(,[0-9]*)?|,[0-9]+)$")
    return F.when(ok, F.regexp_replace(text, ",", ".").try_cast(AMOUNT_TYPE))


def amount_or_zero(col: Column | str) -> Column:
    """The loading rule: the cents reading, 0.00 where it fails."""
    return F.coalesce(cents_amount(col), F.lit(0).cast(AMOUNT_TYPE))


def clean_amount_or_zero(cleaned: Column) -> Column:
    """The loading rule on an already cleaned amount text."""
    return F.coalesce(cents_from_clean(cleaned), F.lit(0).cast(AMOUNT_TYPE))
