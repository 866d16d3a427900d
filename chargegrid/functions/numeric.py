"""Rounding and safe division.

Two rounding rules are in use. Ratios published by the dashboard round the
scaled value half to even (``rint(x * 10^d) / 10^d``, the NumPy rule). The
energy-per-inhabitant join rounds half away from zero, as SQL ``ROUND`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even on the scaled value, like NumPy's round."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(_col(c).cast("double"), digits)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
