"""Arithmetic with deterministic rounding, independent of floating-point error and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    var_samp,
    when,
)

_OPERAND = "decimal(21,6)"


def percentage(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole`` to four decimal places, rounding half away from zero. Return null if undefined.

    Uses decimal division, falling back to doubles if an operand needs more than 15 integer digits or 6 decimal places.
    """
    decimal_part = part.try_cast(_OPERAND)
    decimal_whole = whole.try_cast(_OPERAND)
    is_lossless = (decimal_part == part) & (decimal_whole == whole)
    exact_pct = when(
        is_lossless, F.round(try_divide(decimal_part, decimal_whole), 6) * 100
    )
    return coalesce(
        exact_pct.cast("double"), F.round(try_divide(part * 100.0, whole), 4)
    )


def mean_and_variance(value: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the unrounded mean and sample variance.

    Both use exact sums of the values scaled by 100, so that halfway cases round correctly downstream. Groups with more
    than two decimal places, or whose sums overflow 38 digits, fall back to Spark's floating-point aggregates.
    """
    decimal_value = value.try_cast("decimal(18,2)")
    scaled = when(decimal_value == value, (decimal_value * 100).cast("decimal(18,0)"))
    n = when(count(scaled) == count(value), count(value))
    total = try_sum(scaled)
    variance_numerator = try_subtract(
        try_multiply(try_sum(scaled * scaled), n), try_multiply(total, total)
    )
    mean = try_divide(total.cast("double"), n * 100.0)
    variance = try_divide(variance_numerator.cast("double"), n * 10000.0 * (n - 1))
    return coalesce(mean, avg(value)), coalesce(variance, var_samp(value))


def squared_difference(rating: Column, other_rating: Column) -> Column:
    """Compute the squared difference of two integers as a decimal, to avoid overflow when summed."""
    difference = (rating.cast("bigint") - other_rating).cast("decimal(10,0)")
    return difference * difference


def similarity(squared_distance: Column) -> Column:
    """Compute Euclidean similarity: 1 for identical ratings, approaching 0 as the distance grows."""
    return 1 / (1 + sqrt(squared_distance))
