"""Exact money arithmetic.

Money is ``decimal(18,2)`` on input; sums and products widen to
``decimal(38,2)``.  Ratios of money are rounded half away from zero; they are
computed in integer cents so the result never depends on an intermediate
quotient scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: Column | str) -> Column:
    """Turn the NULL of an unmatched outer-join row into 0."""
    return F.coalesce(_col(c), F.lit(0))


def ratio_half_away(num: Column | str, den: Column | str) -> Column:
    """Exact ``num / den`` rounded half away from zero to cents, as ``decimal(38,2)``.

    ``num`` is a money amount and ``den`` a positive count.  NULL when ``den``
    is 0 or NULL.  With cents ``c`` and count ``n`` the result is
    ``sign(c) * ((2|c| + n) div 2n) / 100``.
    """
    n = _col(den).cast("decimal(20,0)")
    cents = (_col(num) * F.lit(100)).cast("decimal(38,0)")
    twice = F.when(n > 0, n * F.lit(2))
    mag = F.abs(cents) * F.lit(2) + n
    # Without its remainder the division leaves no fraction to round.
    q = ((mag - mag % twice) / twice).cast("decimal(38,0)")
    return (F.when(cents < 0, -q).otherwise(q) / F.lit(100)).cast(MONEY_SUM)
