"""Exact ratios rounded half-up.

Dividing two doubles and rounding can land on the wrong side of a .005 tie.
Here the ratio of two integers is rounded with integer arithmetic in
``decimal(38,0)``, so ``201 / 200`` gives exactly 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both sides must be integral.  The result is a double; it is NULL when
    either side is NULL or the denominator is 0.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    n_abs, d_abs = F.abs(num), F.abs(den)
    # floor((2 * |n| * scale + |d|) / (2 * |d|)) is |n/d| rounded half-up;
    # the floor is taken exactly, by subtracting the remainder first.
    x = n_abs * F.lit(2 * scale) + d_abs
    y = F.nullif(d_abs * F.lit(2), F.lit(0))
    q = ((x - F.pmod(x, y)) / y).cast("long")
    magnitude = q.cast("double") / F.lit(float(scale))
    result = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, result)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Plain double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
