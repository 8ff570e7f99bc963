"""Forecast cumulative totals from their recent growth rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    first,
    greatest,
    isnotnull,
    last,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallymill.operators.reports import lag_measure
from tallymill.sources.workspace import measure


def forecast_totals(
    history: DataFrame, metric: str, horizon: int, max_ratio: float = 3.0
) -> DataFrame:
    """Add a ``forecast`` for ``horizon`` days ahead to each ``daily_reports`` row with a non-null ``metric``.

    ``pace`` is a state's daily growth rate over the last period, and ``momentum`` is its ratio to the previous period's
    rate. A single regression over all states and days predicts the next period's ratio from momentum. States without a
    valid rate fall back to the median relative growth rate. A rate that changes by more than a factor of ``max_ratio``
    between periods is treated as a reporting error and is not used for fitting.
    """
    # Each window partition has one row per calendar day.
    by_day = Window.partitionBy("state_code").orderBy(unix_date("report_date"))
    lag_window = by_day.rangeBetween(Window.unboundedPreceding, -horizon)
    report = struct("report_date", col(metric).cast("double").alias("value"))
    non_null = history.filter(isnotnull(metric))
    anchored = non_null.withColumn(
        "anchor", coalesce(last(report).over(lag_window), first(report).over(by_day))
    )
    with_rate = anchored.withColumn(
        "pace",
        try_divide(
            col(metric) - col("anchor.value"),
            datediff("report_date", "anchor.report_date"),
        ),
    )
    momentum = try_divide("pace", last("pace").over(lag_window))
    next_ratio = try_divide(
        lag_measure(metric, -horizon).cast("double") - col(metric),
        col("pace") * horizon,
    )
    examples = with_rate.withColumns(
        {
            "momentum": when(
                momentum.between(1 / max_ratio, max_ratio), momentum
            ).otherwise(1.0),
            "carried": when(
                (col("pace") > 0) & next_ratio.between(1 / max_ratio, max_ratio),
                next_ratio,
            ),
        }
    )
    examples = measure(
        examples.drop("anchor"),
        # A small ridge penalty keeps the slope at 0 when momentum has near-zero variance.
        slope=expr(
            "coalesce(covar_pop(carried, momentum) / (var_pop(nvl2(carried, momentum, NULL)) + 1e-6), 0)"
        ),
        usual_momentum=expr("coalesce(avg(nvl2(carried, momentum, NULL)), 1)"),
        usual_carry=expr("coalesce(avg(carried), 1)"),
    )
    params = examples.totals
    median_rate = (
        examples.rows.select(
            percentile_approx(try_divide("pace", metric), 0.5)
        ).first()[0]
        or 0.0
    )
    predicted_ratio = params["usual_carry"] + params["slope"] * (
        col("momentum") - params["usual_momentum"]
    )
    rate = when(col("pace") >= 0, col("pace")).otherwise(col(metric) * median_rate)
    forecast = F.round(
        greatest(col(metric) + horizon * rate * predicted_ratio, lit(0.0)), 2
    )
    return examples.rows.select(*history.columns, forecast.alias("forecast"))
