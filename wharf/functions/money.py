"""Exact money arithmetic.

Money columns are ``decimal(18,2)``. Sums stay decimal, so they are exact, and
are widened to ``decimal(38,2)``. Averages are taken from the exact sum and
count in whole cents with integer arithmetic, so rounding half up to two places
happens once, on the exact quotient, never after an intermediate rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(col: str | Column) -> Column:
    """Exact sum rounded half up to 2 places; NULL when every value is NULL."""
    return F.round(F.sum(_col(col)), 2).cast(MONEY)


def money_mean(col: str | Column) -> Column:
    """Mean of the non-NULL values, rounded half up to 2 places from the exact quotient."""
    c = _col(col)
    return rounded_quotient(F.sum(c), F.count(c))


def rounded_quotient(total: Column, n: Column) -> Column:
    """``total / n`` rounded half up (away from zero) to 2 places; NULL when ``n`` is 0.

    ``total`` has at most 2 decimal places. In cents the result is
    ``floor((2|c| + n) / 2n)`` with the sign of ``c``; every step is an exact
    decimal integer.
    """
    cents = (total * 100).cast("decimal(38,0)")
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed / 100).cast(MONEY))
