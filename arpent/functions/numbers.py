"""Arithmetic on measures that may be null, NaN, infinite or zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column

# Doubles are first rounded to this many decimals, so that 1.005 is still treated as a tie
# when floating-point error has turned it into 1.00499999999.
GUARD_DECIMALS = 8


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. The sources use NaN for missing values, but Spark sorts it above every number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) < math.inf, as_column(value))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def price_per_m2(
    price: ColumnOrName = "valeur_fonciere", area: ColumnOrName = "surface_reelle_bati"
) -> Column:
    return safe_ratio(price, area)


def round_half_up(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round ties away from zero to match the warehouse's decimal columns, preserving the data type."""
    return F.round(F.round(value, GUARD_DECIMALS), decimals)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the percent change between two decimal prices, to two decimals; null if ``previous`` is zero."""
    return F.round(
        F.try_divide((as_column(current) - as_column(previous)) * 100, previous), 2
    )
