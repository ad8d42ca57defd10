"""Text cleaning as native column expressions.

The published files are UTF-8 Portuguese with accents, tabs, stray symbols and
spreadsheet missing-value tokens. Before storage every text cell is cleaned:

* null becomes ``''``;
* the text is decomposed (Unicode NFD) and everything non-ASCII is dropped, so
  ``'ú'`` keeps its ``'u'`` and ``'º'`` or ``'ß'`` vanish;
* only ASCII letters, digits, ``@ . _ -`` and space are kept; other characters
  are deleted, never replaced by a space; case is kept; nothing is trimmed.

Spark has no NFD function, but none is needed: each non-ASCII code point that
leaves a kept ASCII character after decomposition leaves exactly one, so one
``translate`` derived from :mod:`unicodedata` does the folding; it also deletes
the other characters of the blocks met in Portuguese text (Latin supplements and
extensions, combining marks, general punctuation, currency and letterlike symbols,
full-width forms). Only a text with characters of other blocks goes through a
whitelist ``regexp_replace``, which costs several times a ``translate``. A text that
is clean already stays as it is, and other ASCII texts, such as amounts, only lose
their disallowed characters.
"""

from __future__ import annotations

import functools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning besides ASCII letters and digits.
KEPT_PUNCTUATION = "@._ -"

# Values that spreadsheet exports and pandas' CSV reader treat as missing.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

DISALLOWED_PATTERN = r"[^A-Za-z0-9@._ \-]"
CLEAN_PATTERN = r"\A[A-Za-z0-9@._ \-]*+\z"
# Code point blocks deleted by the translate step (when not folded).
DELETED_BLOCKS = ((0x0000, 0x007F), (0x0080, 0x024F), (0x0300, 0x036F), (0x2000, 0x206F),
                  (0x20A0, 0x20CF), (0x2100, 0x214F), (0xFF00, 0xFFEF))
# Texts of these blocks alone are clean after the translate step.
COVERED_PATTERN = r"\A[" + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in DELETED_BLOCKS) + r"]*+\z"


@functools.lru_cache(maxsize=1)
def accent_fold_map() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each non-ASCII code point whose
    NFD form contains a kept ASCII character, mapped to that character."""
    kept = set(string.ascii_letters + string.digits + KEPT_PUNCTUATION)
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        ascii_part = "".join(c for c in unicodedata.normalize("NFD", ch) if ord(c) < 128)
        if not ascii_part:
            continue
        if len(ascii_part) != 1:
            raise ValueError(f"U+{cp:04X} decomposes to several ASCII characters")
        if ascii_part in kept:
            src.append(ch)
            dst.append(ascii_part)
    return "".join(src), "".join(dst)


@functools.lru_cache(maxsize=1)
def clean_translate_map() -> tuple[str, str]:
    """(from, to) for the single cleaning ``translate``: folded characters
    first, then the deleted ones (no replacement, so translate drops them)."""
    src, dst = accent_fold_map()
    kept = set(string.ascii_letters + string.digits + KEPT_PUNCTUATION)
    folded = set(src)
    deleted = [chr(cp) for lo, hi in DELETED_BLOCKS for cp in range(lo, hi + 1)
               if chr(cp) not in kept and chr(cp) not in folded]
    return src + "".join(deleted), dst


def disallowed_ascii() -> str:
    """The ASCII characters that cleaning deletes."""
    kept = set(string.ascii_letters + string.digits + KEPT_PUNCTUATION)
    return "".join(c for c in map(chr, range(128)) if c not in kept)


_BUILT: dict[tuple, Column] = {}


def per_name(kind: str, col: Column | str, build) -> Column:
    """Build an expression of a named column once per Spark context.

    Building these expressions from Python costs one gateway call per node,
    and the same cleaned columns appear in many plans; an expression of a
    column name is unresolved and can be shared by every plan."""
    if not isinstance(col, str):
        return build(col)
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    key = (id(sc), sc.applicationId if sc is not None else None, kind, col)
    expr = _BUILT.get(key)
    if expr is None:
        expr = _BUILT[key] = build(F.col(col))
    return expr


def clean_text(col: Column | str) -> Column:
    """Fold accents and delete disallowed characters; null becomes ''."""
    return per_name("clean_text", col, _clean_text)


def _clean_text(c: Column) -> Column:
    src, dst = clean_translate_map()
    text = F.coalesce(c, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    # The conditions are cheap and no branch translates a text twice.
    return (F.when(text.rlike(CLEAN_PATTERN), text)
            .when(ascii_only, F.translate(text, disallowed_ascii(), ""))
            .when(text.rlike(COVERED_PATTERN), F.translate(text, src, dst))
            .otherwise(F.regexp_replace(F.translate(text, src, dst), DISALLOWED_PATTERN, "")))


def is_missing(col: Column | str) -> Column:
    """True when the raw value is null or exactly one of the missing tokens."""
    return per_name("is_missing", col, lambda c: c.isNull() | c.isin(*MISSING_TOKENS))


def is_present(col: Column | str) -> Column:
    """True when the raw value is not null, not empty and not a missing token."""
    return per_name("is_present", col, lambda c: ~is_missing(c) & (c != F.lit("")))


def clean_field(col: Column | str) -> Column:
    """Cleaning of a loaded field: a missing token counts as null, then
    :func:`clean_text`."""
    return per_name("clean_field", col, clean_field_value)


def clean_field_value(c: Column) -> Column:
    """:func:`clean_field` for any expression, such as an element of an array."""
    return F.when(is_missing(c), F.lit("")).otherwise(_clean_text(c))
