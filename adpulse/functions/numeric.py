"""Exact decimal arithmetic for rates and money."""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def to_dec(c: Column, precision: int = 20, scale: int = 0) -> Column:
    return c.cast(T.DecimalType(precision, scale))


def round_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """num / den in decimal, rounded half away from zero, as a double; null when den is 0."""
    return F.round(F.try_divide(to_dec(num, 24, 2), to_dec(den, 20, 0)), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
