"""Money expressions: row revenue, exact totals and rounding to cents.

Totals are summed as decimals, not doubles: a floating-point sum depends on
the order partitions are merged in, a decimal sum does not, so the grand total
is the same on one core or on a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the exact accumulator: ten decimal places, leaving 28 integer digits.
EXACT = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units_or_zero(units) -> Column:
    """Units sold, a missing (null or NaN) count meaning none sold."""
    u = _col(units)
    return F.coalesce(F.nanvl(u, F.lit(None).cast("double")), F.lit(0.0))


def row_revenue(price, units) -> Column:
    """Price times units sold; a missing price gives a missing revenue, negatives pass through."""
    return _col(price) * units_or_zero(units)


def exact_sum(c) -> Column:
    """Order-independent sum of a double column as a decimal; null when no value is present."""
    return F.sum(_col(c).cast(EXACT))


def total_or_zero(c) -> Column:
    """Exact sum as a double, 0.0 when there is no value to add."""
    return F.coalesce(exact_sum(c), F.lit(0).cast(EXACT)).cast("double")


def rounded_total(c, digits: int = 2) -> Column:
    """Exact sum rounded once to ``digits`` decimals (cents by default), 0.0 when empty."""
    return F.round(F.coalesce(exact_sum(c), F.lit(0).cast(EXACT)), digits).cast("double")


def round_money(c, digits: int = 2) -> Column:
    """Round a money value to cents, halves away from zero; null stays null."""
    return F.round(_col(c), digits)


def within_tolerance(value, control, tolerance) -> Column:
    """True only when |value - control| is strictly below the tolerance.

    The comparison is done in decimals so that a difference of exactly the
    tolerance is never accepted through floating-point noise, and a missing
    value yields false rather than null.
    """
    v = _col(value).cast(EXACT)
    diff = F.abs(v - F.lit(control).cast(EXACT))
    return F.coalesce(diff < F.lit(tolerance).cast(EXACT), F.lit(False))
