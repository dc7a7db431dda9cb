"""Rounding helpers for reported metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, try_divide

REPORT_DECIMAL_PLACES = 4


def round_metric(value: Column | str) -> Column:
    """Round to ``REPORT_DECIMAL_PLACES`` using half-even (banker's) rounding."""
    return bround(value, REPORT_DECIMAL_PLACES)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio of counts, using decimal arithmetic so ties are exact. Return null if ``denominator`` is 0."""
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return round_metric(ratio).cast("double")
