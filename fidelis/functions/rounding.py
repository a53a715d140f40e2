"""Rounding that matches half-to-even semantics exactly.

Binary doubles cannot hold most decimal ties, so rounding a double at two
places depends on representation error. For ratios of integers (cents over a
row count) we round exactly in integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round_half_even(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half to even, both integral, as a long.

    The denominator must be positive (a row count). Works on the exact
    remainder, so negative numerators round correctly and no division ever
    rounds early. NULL when the denominator is 0 or NULL.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    r = F.pmod(num, den)
    # num - r is an exact multiple of den, so this decimal quotient is exact.
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = r * 2
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(den > 0, q + F.when(up, 1).otherwise(0))


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Half-to-even rounding of a double at ``digits`` places."""
    return F.bround(_col(value).cast("double"), digits)
