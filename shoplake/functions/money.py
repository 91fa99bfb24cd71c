"""Exact money arithmetic and half-up rounding.

Prices arrive as doubles.  Sums and means of money are taken over decimals so
that they do not depend on the order in which partitions are combined, and
rounding a tie such as 15.005 always goes up.  Non-finite prices (NaN and
infinities) cannot be decimals; a group holding one is summed as doubles, which
gives the IEEE result (NaN stays NaN).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact sums of prices: 28 integer and 10 fraction digits.
MONEY = "decimal(38,10)"


def nonfinite(col: Column) -> Column:
    """True for NaN and +-infinity, false for numbers, null for null."""
    return F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def money_round(col: Column, scale: int = 2) -> Column:
    """Round half up (away from zero on a tie) and return a double."""
    return F.round(col, scale).cast("double")


def has_inexact(col: Column) -> Column:
    """Whether any value is no decimal: NaN, infinite or too large for one."""
    return F.coalesce(F.max(col.isNotNull() & col.try_cast(MONEY).isNull()), F.lit(False))


def exact_sum(col: Column, scale: int | None = 2) -> Column:
    """Sum of the non-null values; null when there are none.

    Values are summed as decimals and rounded half up to ``scale`` places
    (``None`` keeps every digit).  A NaN, an infinity, or a value or sum too
    large for a decimal makes it the double sum, and so does a value with more
    digits than a decimal holds if every digit is kept.
    """
    dec = F.try_sum(col.try_cast(MONEY))
    dec = F.round(dec, scale) if scale is not None else dec
    inexact = has_inexact(col)
    if scale is None:
        inexact |= F.coalesce(F.max(col.try_cast(MONEY).cast("double") != col), F.lit(False))
    return F.when(inexact, F.sum(col)).otherwise(F.coalesce(dec.cast("double"), F.sum(col)))


def exact_mean(col: Column, count: Column | None = None, scale: int | None = 2) -> Column:
    """Sum of the non-null values divided by ``count`` (default: their number).

    The quotient is taken on decimals and rounded half up to ``scale`` places;
    a NaN, an infinity, or a value or sum too large for a decimal makes it the
    double quotient.  Null when the sum is null; a zero count gives null.
    """
    n = F.count(col) if count is None else count
    dec = F.try_divide(F.try_sum(col.try_cast(MONEY)), n)
    dec = F.round(dec, scale) if scale is not None else dec
    dbl = F.try_divide(F.sum(col), n)
    return F.when(has_inexact(col), dbl).otherwise(F.coalesce(dec.cast("double"), dbl))


def ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` for counts, rounded half up; 0.0 for a zero divisor.

    A quotient of two integers is one correctly rounded double division, and
    Spark rounds the shortest decimal form of a double, so exact ties go up.
    """
    q = F.try_divide(num * F.lit(factor), den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.round(q, scale)).cast("double")
