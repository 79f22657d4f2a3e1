"""Column expressions for exact arithmetic: rounded division, percent text, mean durations.

Spark's ``avg`` of a decimal first rounds the quotient to a fixed scale and ``round`` then rounds
again, so a true mean of 0.0049999 can come out as 0.01.  These helpers divide in integer units
(floor division as ``(a - pmod(a, b)) / b``, which is exact), giving the correctly rounded result,
halves away from zero, independently of row order and partitioning.  Everything stays a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate exact type for numerators: 20 integer digits, 12 decimals.
NUMERATOR_TYPE = "decimal(32,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value) -> Column:
    """A decimal literal with the smallest precision that holds ``value``."""
    return F.lit(Decimal(value))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for decimals ``a >= 0`` and ``b > 0``; NULL if ``b`` is 0 or NULL.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division that follows has no
    rounding error.
    """
    b = F.nullif(b, F.lit(0))
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_div(numerator, denominator, places: int = 2, precision: int = 18) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    ``numerator`` is an exact number (integer or decimal; a double is taken at 12 decimals),
    ``denominator`` a non-negative integer count.  Returns ``decimal(precision, places)``, NULL
    when either side is NULL or the denominator is 0.  For n >= 0 and d > 0 the rounded value in
    units of 10^-places is (2 n 10^places + d) div (2 d).
    """
    num = _col(numerator).cast(NUMERATOR_TYPE)
    den = _col(denominator).cast("decimal(20,0)")
    twice_scaled = F.abs(num) * _dec(2 * 10 ** places)
    units = floor_div(twice_scaled + den, den * _dec(2))
    signed = F.when(num < 0, -units).otherwise(units)
    return (signed * _dec(Decimal(1).scaleb(-places))).cast(f"decimal({precision},{places})")


def percent_text(value) -> Column:
    """A scale-2 decimal followed by '%', such as '47.73%' or '0.00%'; NULL stays NULL."""
    return F.concat(_col(value).cast("decimal(18,2)").cast("string"), F.lit("%"))


def interval_seconds(interval) -> Column:
    """A day-to-second interval as exact decimal seconds (microsecond precision)."""
    return _col(interval).cast("interval second").cast("decimal(30,6)")


def minutes_interval(total_seconds, count) -> Column:
    """Mean duration ``total_seconds / count`` truncated toward zero to whole minutes.

    Summing exact decimal seconds avoids the overflow of averaging intervals directly.
    """
    total = _col(total_seconds).cast("decimal(38,6)")
    per_minute = _col(count).cast("decimal(22,0)") * _dec(60)
    minutes = floor_div(F.abs(total), per_minute)
    signed = F.when(total < 0, -minutes).otherwise(minutes)
    return F.make_dt_interval(F.lit(0), F.lit(0), signed.cast("int"), F.lit(0))
