"""Exact arithmetic on measures and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from starcube.model import MEAN_TYPE, MEASURE_TYPE, SUM_TYPE

_BIGINT_LIMIT = float(2**63)


def exact_sum(measure: Column | str) -> Column:
    """Return the exact sum of a measure, ignoring nulls, or null if all values are null.

    Spark stores a decimal sum of more than 18 digits in a BigDecimal that it rebuilds for each row.
    Summing the integer part and cents separately keeps both within 64 bits, about halving runtime.
    """
    value = col(measure) if isinstance(measure, str) else measure
    integer_part = value.cast("bigint")
    cents = (value - integer_part.cast(MEASURE_TYPE)).cast("decimal(8,2)")
    return (F.sum(integer_part) + F.sum(cents)).cast(SUM_TYPE)


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide an exact total by a count, rounding half away from zero to six decimal places."""
    return try_divide(total.cast(SUM_TYPE), count).cast(MEAN_TYPE)


def exact_mean(measure: Column | str) -> Column:
    """Return the unweighted mean of a measure. `avg` uses a double and can round ties wrongly."""
    return mean_from_total(exact_sum(measure), F.count(measure))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def truncate(number: Column) -> Column:
    """Truncate a double toward zero, returning null if it is not finite or overflows a bigint."""
    in_range = (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    return when(in_range, number.try_cast("bigint"))
