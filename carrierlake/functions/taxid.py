"""Company tax ids (CNPJ): display mask and check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the two CNPJ check digits, over the first 12 and 13 digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def mask_tax_id(col: Column | str) -> Column:
    """Write the first run of 14 consecutive digits as ``NN.NNN.NNN/NNNN-NN``;
    the text around it stays, and values without such a run pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(
        c, r"(?s)^(.*?)(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})", "$1$2.$3.$4/$5-$6")


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(digits, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    rem = total % F.lit(11)
    return F.when(rem < 2, F.lit(0)).otherwise(F.lit(11) - rem)


def tax_id_status(col: Column | str) -> Column:
    """'missing', 'bad_format', 'bad_length', 'bad_check' or 'valid'."""
    c = F.col(col) if isinstance(col, str) else col
    d13 = F.substring(c, 13, 1).cast("int")
    d14 = F.substring(c, 14, 1).cast("int")
    return (F.when(c == "", "missing")
            .when(~c.rlike(r"^[0-9]+$"), "bad_format")
            .when(F.length(c) != 14, "bad_length")
            .when((_check_digit(c, FIRST_CHECK_WEIGHTS) != d13)
                  | (_check_digit(c, SECOND_CHECK_WEIGHTS) != d14), "bad_check")
            .otherwise("valid"))
