"""Floating-point helpers for finiteness checks, rounding and clipping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, when

from stationflow.settings import DECIMALS


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point summation error and normalize negative zero for comparison.

    Spark's ``round`` converts through a decimal string and is too slow to run on every panel row.
    """
    scale = 10.0**DECIMALS
    rounded = rint(value * scale) / scale + 0.0
    return when(F.abs(value) < 2**53 / scale, rounded).otherwise(value)


def non_negative(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, lit(0)).otherwise(value)
