"""Statistics of numeric measures. All statistics of all measures come from one scan and one aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tallymill.functions.numbers import mean_and_variance
from tallymill.operators.ranking import first_per_group


def stack_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Unpivot measure columns into ``(*id_cols, measure, value)`` rows. Pass a mapping to relabel the measures."""
    labels = (
        measures if isinstance(measures, Mapping) else dict(zip(measures, measures))
    )
    return df.unpivot(
        list(id_cols),
        [col(name).alias(label) for name, label in labels.items()],
        "measure",
        "value",
    )


def measure_statistics(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the count, min and max of non-null values, plus ``extra_aggs``, per group and ``measure``.

    Also includes the mean, sample standard deviation and sample variance, rounded to two decimals.
    """
    mean, variance = mean_and_variance(col("value"))
    statistics = df.groupBy(*group_cols, "measure").agg(
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.round(mean, 2).alias("mean_value"),
        variance.alias("variance"),
        *extra_aggs,
    )
    dispersion_cols = {
        "stddev_value": F.round(sqrt("variance"), 2),
        "variance_value": F.round("variance", 2),
    }
    return statistics.withColumns(dispersion_cols).drop("variance")


def unrounded_statistics(
    df: DataFrame, group_cols: Sequence[str], entity_col: str
) -> DataFrame:
    """Compute count, min and max with their entities, mean, sample stddev and variance per group, skipping nulls."""
    value = col("value")
    mean, variance = mean_and_variance(value)
    # Floating-point error can produce a non-zero variance for identical values.
    variance = when(F.min(value) < F.max(value), variance).when(count(value) > 1, 0.0)
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            entity_with_min_value(value, entity_col).alias("min_holder"),
            F.max(value).alias("max_value"),
            entity_with_min_value(-value, entity_col).alias("max_holder"),
            mean.alias("mean_value"),
            sqrt(variance).alias("stddev_value"),
            variance.alias("variance_value"),
        )
    )


def entity_with_min_value(value: Column, entity_col: str) -> Column:
    """Build an argmin aggregate returning the entity with the lowest non-null value; ties go to the smallest entity."""
    return F.min(when(value.isNotNull(), struct(value.alias("value"), entity_col)))[
        entity_col
    ]


def find_extreme_entities(
    df: DataFrame, group_cols: Sequence[str], entity_col: str
) -> DataFrame:
    """Return the min and max per group and ``measure``, each with its smallest entity and tie count (``n_holders``)."""
    value_counts = df.filter("value IS NOT NULL").groupBy(
        *group_cols, "measure", col("value").alias("extreme_value")
    )
    value_counts = value_counts.agg(
        F.min(entity_col).alias(entity_col), count("*").alias("n_holders")
    )
    candidates = value_counts.withColumn("extreme", explode(lit(["min", "max"])))
    order_by = [expr("if(extreme = 'min', extreme_value, NULL)"), desc("extreme_value")]
    extremes = first_per_group(
        candidates, [*group_cols, "measure", "extreme"], order_by
    )
    return extremes.select(
        *group_cols, "measure", "extreme", "extreme_value", entity_col, "n_holders"
    )


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each percentile per group and ``measure``, with a relative rank error of about ``1 / accuracy``."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = df.filter("value IS NOT NULL").groupBy(*group_cols, "measure")
    summaries = groups.agg(count("*").alias("n_values"), estimates.alias("estimates"))
    pairs = inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
        "percentile", "approx_value"
    )
    return summaries.select("*", pairs).select(
        *group_cols, "measure", "percentile", "n_values", "approx_value"
    )
