"""Exact rounded ratios and the two cover measures.

Spark's decimal division keeps only a few places when the operands are wide,
so dividing and then rounding can round twice (49.9996 / 10000 would come
out as 0.01 instead of 0.00). Here both operands are scaled to whole numbers
and the quotient is rounded half away from zero with integer arithmetic:

    q = (2 * |n| * 10^k + d) div (2 * d),   result = sign(n) * q / 10^k

``div`` is taken as ``(x - x % y) / y``: the remainder of decimals is exact and
the division of a multiple is exact, so no step ever rounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places the inputs may carry: quantities are DECIMAL(18,4).
INPUT_SCALE = 4
ADU_PLACES = 3
DII_PLACES = 2
ADU_TYPE = "decimal(20,3)"
DII_TYPE = "decimal(20,2)"


def _whole(value: Column, scale: int) -> Column:
    """``value * 10^scale`` as an integral decimal; exact for ``scale`` places."""
    return (value.cast("decimal(38,4)") * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column, places: int, scale: int = INPUT_SCALE) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs may have up to ``scale`` decimal places. A zero or NULL
    denominator gives NULL rather than an error, so callers can guard the
    division with ``when`` without relying on evaluation order.
    """
    n = _whole(numerator, scale)
    d = _whole(denominator, scale)
    d = F.when(d != 0, d)
    sign_d = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    n = n * sign_d
    d = F.abs(d)
    x = (F.abs(n) * F.lit(2 * 10**places) + d).cast("decimal(38,0)")
    y = (d * F.lit(2)).cast("decimal(38,0)")
    q = ((x - x % y) / y).cast("decimal(38,0)")
    q = F.when(n < 0, -q).otherwise(q)
    return (q * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")


def average_daily_usage(total_sold: Column, active_days: Column) -> Column:
    """Sales per active day, 3 places.

    0 when there are no active days, even with sales; NULL when there are
    active days but no sale sum (``total_sold`` NULL).
    """
    return (
        F.when(active_days == 0, F.lit(Decimal("0.000")))
        .when(total_sold.isNull(), F.lit(None))
        .otherwise(round_ratio(total_sold, active_days, ADU_PLACES))
        .cast(ADU_TYPE)
    )


def days_in_inventory(available: Column, total_sold: Column, active_days: Column) -> Column:
    """How many days available stock lasts at the unrounded daily usage, 2 places.

    ``available * active_days / total_sold``, NULL unless both sales and
    active days are positive; negative with negative stock.
    """
    ok = (total_sold > 0) & (active_days > 0)
    return F.when(ok, round_ratio(available * active_days, total_sold, DII_PLACES)).cast(DII_TYPE)
