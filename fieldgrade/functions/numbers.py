"""Decimal rounding of doubles as Python's ``round`` does it.

Spark's ``bround`` rounds the shortest decimal text of a double, so 0.02175
(stored as 0.021749999…) becomes 0.0218, while ``round(0.02175, 4)`` in Python
gives 0.0217. Scaling first and rounding half-even on the scaled double follows
the binary value instead, matching Python except where the scaled product
itself rounds onto an exact tie.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is computed once; inside a lambda over an array it would be for every item."""
    return F.transform(F.array(value), then)[0]


def round_half_even(col: Column, places: int) -> Column:
    """``col`` rounded to ``places``; ``rint`` stays in binary, where ``bround`` makes a decimal of every value."""
    scale = float(10 ** places)
    # Adding zero turns a negative zero into a plain one.
    return (F.rint(col.cast("double") * F.lit(scale)) + F.lit(0.0)) / F.lit(scale)


def exact_sum(col: Column, over: WindowSpec | None = None) -> Column:
    """Sum of doubles that does not depend on the order rows arrive in; of all rows of a group, or of the window ``over``.

    Summing as DECIMAL(38, 18) is exact, so the same rows give the same bits on
    every run and for every partitioning; the result is returned as a double.
    """
    total = F.sum(col.cast("decimal(38,18)"))
    return (total.over(over) if over is not None else total).cast("double")


FIXED_POINT_SCALE = 10 ** 12


def fixed_sum(col: Column) -> Column:
    """Order-independent sum for many short groups, on 64-bit integers instead of decimals.

    Each value is split into its integer part and its fraction in units of 1e-12;
    both parts are summed as longs (exact, fast), so the result does not depend on
    row order. A group may hold up to about nine million rows.
    """
    x = col.cast("double")
    whole = F.floor(x)
    frac = F.floor((x - whole) * F.lit(float(FIXED_POINT_SCALE)) + F.lit(0.5)).cast("long")
    return (F.sum(whole.cast("long")).cast("double")
            + F.sum(frac).cast("double") / F.lit(float(FIXED_POINT_SCALE)))


def fixed_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """:func:`fixed_sum` of neighbouring ``values`` in groups that begin at ``starts``."""
    if not len(starts):
        return np.zeros(0)
    whole = np.floor(values)
    frac = np.floor((values - whole) * FIXED_POINT_SCALE + 0.5)
    whole, frac = (np.add.reduceat(x.astype(np.int64), starts) for x in (whole, frac))
    return whole + frac / FIXED_POINT_SCALE
