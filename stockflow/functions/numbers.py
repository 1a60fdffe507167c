"""Exact decimal helpers.

Casting a decimal to a smaller scale rounds half away from zero, which is the
rounding every report uses. Percentages are computed from scaled integers so
that a quotient is rounded once, never twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` written into the plan once. Spark otherwise repeats
    it wherever ``use`` names it, and nested repeats grow until they no longer compile."""
    return F.transform(F.array(value), use)[0]


def dec(col, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.DecimalType(precision, scale))


def qty(col) -> Column:
    return dec(col, 14, 3)


def money(col) -> Column:
    return dec(col, 14, 2)


def zero(precision: int = 14, scale: int = 3) -> Column:
    return F.lit(0).cast(T.DecimalType(precision, scale))


def percent_1dp(numerator, denominator) -> Column:
    """``round(100 * n / d, 1)`` exactly, half away from zero; NULL unless d > 0.

    The result has six digits. A percentage beyond them, as of an order sold for next
    to nothing, becomes the nearest one they hold, so that it still compares with a limit.

    Both sums are scaled to integers at 7 places, so the tenths are
    ``(2000 * |n| + d) div (2 * d)`` with the sign of ``n`` restored.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    n7 = (n.cast(T.DecimalType(38, 7)) * F.lit(10_000_000)).cast(T.DecimalType(38, 0))
    d7 = (d.cast(T.DecimalType(38, 7)) * F.lit(10_000_000)).cast(T.DecimalType(38, 0))
    a = (F.abs(n7) * F.lit(2000) + d7).cast(T.DecimalType(38, 0))
    b = (d7 * F.lit(2)).cast(T.DecimalType(38, 0))
    # (a - a mod b) is a multiple of b, so this quotient is an exact integer.
    tenths = ((a - F.pmod(a, b)) / b).cast(T.DecimalType(38, 0))
    signed = F.when(n7 < 0, -tenths).otherwise(tenths)
    limit = F.lit(999_999).cast(T.DecimalType(38, 0))
    held = F.greatest(-limit, F.least(limit, signed.cast(T.DecimalType(38, 0))))
    return F.when(d > 0, (held / F.lit(10)).cast(T.DecimalType(6, 1)))


def ratio_4dp(numerator, denominator) -> Column:
    """numerator / denominator to 4 places, half up; NULL unless the denominator
    is positive. Both have at most 6 places and are divided as whole numbers,
    because a decimal quotient would be rounded twice."""
    def divide(pair: Column) -> Column:
        n, d = ((pair[c].cast(T.DecimalType(30, 6)) * F.lit(1_000_000)).cast(T.DecimalType(30, 0)) for c in ("n", "d"))
        a = (n * F.lit(20_000) + d).cast(T.DecimalType(38, 0))
        b = (d * F.lit(2)).cast(T.DecimalType(38, 0))
        quotient = ((a - F.pmod(a, b)) / b).cast(T.DecimalType(30, 0))
        return F.when(pair["d"] > 0, (quotient / F.lit(10_000)).cast(T.DecimalType(14, 4)))

    return once(F.struct(numerator.alias("n"), denominator.alias("d")), divide)


def in_multiples(gap: Column, multiple: Column) -> Column:
    """The smallest multiple that covers ``gap`` (above 0). Both are divided as
    whole thousandths, so that the number of multiples is exact."""
    top = ((gap + multiple) * 1000 - 1).cast(T.DecimalType(38, 0))
    step = (multiple * 1000).cast(T.DecimalType(38, 0))
    return (((top - F.pmod(top, step)) / step).cast(T.DecimalType(38, 0)) * multiple).cast(T.DecimalType(24, 3))


def thousandths(col) -> Column:
    """An exact decimal with 3 places as a whole number of thousandths."""
    return ((F.col(col) if isinstance(col, str) else col) * 1000).cast("long")


def from_thousandths(col: str) -> Column:
    return (F.col(col).cast(T.DecimalType(24, 0)) / F.lit(1000)).cast(T.DecimalType(14, 3))
