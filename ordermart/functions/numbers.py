"""Exact money arithmetic and rounding.

Money arrives as DECIMAL(18,2).  Sums stay decimal, so they do not depend on the order in
which partitions are combined, and become DOUBLE only at the edge of a report.  Rounding
to two places is done on decimals, half away from zero, so 1.005 rounds to 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any sum of DECIMAL(18,2) values over a very large table.
MONEY_SUM = "decimal(38,2)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column (NULL when no input is non-NULL)."""
    return F.sum(col_(c).cast(MONEY_SUM))


def exact_money(c: Column | str) -> Column:
    """A DOUBLE that holds whole cents back to an exact decimal."""
    return F.round(col_(c).cast("decimal(38,6)"), 2).cast(MONEY_SUM)


def to_double(c: Column | str) -> Column:
    return col_(c).cast("double")


def round2(c: Column | str) -> Column:
    """Round to 2 places, half away from zero, computed on a decimal."""
    return F.round(col_(c).cast("decimal(38,10)"), 2).cast("double")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    n = col_(numerator).cast("double")
    d = col_(denominator).cast("double")
    return F.when(d != 0, n * 100.0 / d)


def pct_round2(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator rounded to 2 places half away from zero, exactly.

    Computed in decimal arithmetic so that a true value of x.xx5 rounds up even where
    its nearest double lies just below.  NULL when the denominator is 0 or NULL.
    """
    # decimal(24,2) / decimal(20,2) keeps 14 fractional digits before the final rounding.
    n = col_(numerator).cast("decimal(20,2)")
    d = col_(denominator).cast("decimal(20,2)")
    q = F.try_divide(n * 100, d)
    return F.when(d != 0, F.round(q, 2).cast("double"))
