"""Safe division helpers for report rates and model metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unclamped report rate rounded half up to four decimals, or null if the denominator is 0 or null."""
    return F.round(try_divide(numerator, denominator), 4)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded ratio for model metrics, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
