"""Per-row market measures: float narrowing, day counts and supply turnover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlane.functions._col import as_col
from marketlane.functions.timeparse import utc_day_number


def narrow_float(c: Column | str) -> Column:
    """Round a double to a 32-bit float; values beyond its range become infinity."""
    return as_col(c).cast("float")


def null_if_zero(c: Column | str) -> Column:
    """NULL where the value is zero, else the value."""
    c = as_col(c)
    return F.when(c != 0, c)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed count of UTC calendar days from `earlier` to `later` (int)."""
    return (utc_day_number(later) - utc_day_number(earlier)).cast("int")


def circulating_movement(
    total_volume: Column | str, current_price: Column | str, circulating_supply: Column | str
) -> Column:
    """Units traded as a percentage of circulating supply.

    ((volume / price) / supply) * 100 in double, from whatever precision the
    inputs carry (the market load narrows volume and supply to float first).
    NULL when an input is NULL or the price or supply is zero; never raises.
    """
    volume = as_col(total_volume).cast("double")
    price = null_if_zero(as_col(current_price).cast("double"))
    supply = null_if_zero(as_col(circulating_supply).cast("double"))
    return F.try_divide(F.try_divide(volume, price), supply) * F.lit(100.0)


def is_valid_price(c: Column | str) -> Column:
    """A usable price: non-NULL, not NaN and above zero."""
    c = as_col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))
