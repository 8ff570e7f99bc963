"""Statistics and rankings over the stored history of daily state reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, size

from tallymill.operators.joins import lookup_join
from tallymill.operators.measures import (
    approximate_percentiles,
    find_extreme_entities,
    measure_statistics,
    stack_measures,
)
from tallymill.operators.ranking import rank_rows
from tallymill.operators.reports import (
    MEASURES,
    get_latest_reports,
    daily_reports,
    lag_measure,
    validate_reports,
    is_well_graded,
    find_lowest_risk_state,
    get_point_in_time_reports,
    add_risk_scores,
)
from tallymill.sources.tables import read_table, write_with_quarantine
from tallymill.sources.workspace import materialize, resolve_output_folder


def state_report_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List the data quality problems that would distort the statistics or the risk score.

    Writes ``reports``, with valid and quarantined rows in separate partitions.
    """
    validated_df = validate_reports(read_table(spark, data_dir, "state_reports"))
    _, invalid_df = write_with_quarantine(
        validated_df,
        f"{resolve_output_folder(spark, out_dir)}/reports",
        size("problems") > 0,
    )
    return invalid_df.select(
        "report_id", explode("problems").alias("problem"), "state_code", "report_date"
    )


def daily_measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's daily minimum, maximum, mean, standard deviation and variance across states."""
    return measure_statistics(_read_daily_measures(spark, data_dir), ["report_date"])


def daily_extreme_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states with the daily minimum and maximum of each measure."""
    return find_extreme_entities(
        _read_daily_measures(spark, data_dir), ["report_date"], "state_code"
    )


def approx_measure_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate daily percentiles of each measure."""
    return approximate_percentiles(
        _read_daily_measures(spark, data_dir), ["report_date"], percentiles
    )


def statistics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over the latest state reports: per data quality grade, for ungraded reports, and overall."""
    latest_df = get_latest_reports(read_table(spark, data_dir, "state_reports"))
    scopes = expr("array(if(data_quality_grade IS NULL, 'ungraded', 'grade'), 'all')")
    scoped_df = latest_df.withColumn("scope", explode(scopes))
    scoped_df = scoped_df.withColumn(
        "data_quality_grade", expr("if(scope = 'grade', data_quality_grade, '')")
    )
    group_cols = ["scope", "data_quality_grade"]
    return measure_statistics(
        stack_measures(scoped_df, group_cols, MEASURES), group_cols
    )


def state_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states whose latest report is graded A or A+ by ascending risk score."""
    scored_df = add_risk_scores(
        get_latest_reports(read_table(spark, data_dir, "state_reports")).filter(
            is_well_graded()
        )
    )
    scored_df = scored_df.select(
        "state_code", "report_date", "death_per_test", "death_per_positive", "score"
    )
    return rank_rows(scored_df.filter("score IS NOT NULL"), ["score", "state_code"])


def daily_lowest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state with the lowest risk score each day, among reports graded A or A+."""
    return find_lowest_risk_state(
        daily_reports(read_table(spark, data_dir, "state_reports")), ["report_date"]
    )


def state_snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild end-of-day snapshots of each state's latest report, and flag each day's lowest-risk state."""
    snapshots_df = get_point_in_time_reports(
        read_table(spark, data_dir, "state_reports")
    )
    lowest_risk_df = find_lowest_risk_state(snapshots_df, ["known_on"]).selectExpr(
        "known_on", "state_code AS lowest"
    )
    return lookup_join(
        add_risk_scores(snapshots_df), lowest_risk_df, ["known_on"], "left"
    ).selectExpr(
        "known_on",
        "state_code",
        "report_id",
        "report_date",
        "score",
        "state_code <=> lowest AS is_lowest",
    )


def state_outliers(
    spark: SparkSession, data_dir: str, *, limit: float = 2.0
) -> DataFrame:
    """Return the states whose positivity rate is more than ``limit`` standard deviations from the daily mean."""
    daily_df = daily_reports(read_table(spark, data_dir, "state_reports"))
    tested_df = daily_df.filter("positive IS NOT NULL AND total_test_results > 0")
    rates_df = tested_df.selectExpr(
        "report_date",
        "state_code",
        "100D * positive / total_test_results AS positivity",
    )
    rates_df = materialize(rates_df)
    # Floating-point error can give identical values a nonzero standard deviation, so check min < max first.
    daily_stats_df = rates_df.groupBy("report_date").agg(
        expr("avg(positivity) AS mean"),
        expr(
            "if(min(positivity) < max(positivity), stddev_samp(positivity), NULL) AS deviation"
        ),
    )
    scored_df = lookup_join(rates_df, daily_stats_df, ["report_date"])
    scored_df = scored_df.selectExpr(
        *rates_df.columns, "try_divide(positivity - mean, deviation) AS z_score"
    )
    return scored_df.filter(F.abs("z_score") > limit)


def state_weekly_trend(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute each state's new cases, deaths and tests over the last ``days`` days from its cumulative totals."""
    deltas_df = daily_reports(read_table(spark, data_dir, "state_reports")).select(
        "state_code",
        "report_date",
        (col("positive") - lag_measure("positive", days)).alias("new_positive"),
        (col("death") - lag_measure("death", days)).alias("new_death"),
        (col("total_test_results") - lag_measure("total_test_results", days)).alias(
            "new_tests"
        ),
        lag_measure("report_id", days).alias("earlier_report"),
    )
    trend_df = deltas_df.filter("earlier_report IS NOT NULL").drop("earlier_report")
    return trend_df.withColumn(
        "positivity", expr("if(new_tests > 0, 100D * new_positive / new_tests, NULL)")
    )


def _read_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = daily_reports(read_table(spark, data_dir, "state_reports"))
    return stack_measures(daily_df, ["report_date", "state_code"], MEASURES)
