"""Deduplication, validation and risk scoring of daily state reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    unix_date,
    when,
)

from tallymill.functions.numbers import percentage
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group

# The cumulative measures in each report.
MEASURES = ("positive", "negative", "death", "total_test_results")

# The data quality grades that make a state eligible for risk ranking.
GOOD_GRADES = ("A", "A+")


def daily_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to the latest revision per state and report date."""
    return first_per_group(
        _drop_null_states(reports), ["state_code", "report_date"], [desc("report_id")]
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest revision of each state's most recent report."""
    return first_per_group(
        _drop_null_states(reports),
        ["state_code"],
        [desc("report_date"), desc("report_id")],
    )


def get_point_in_time_reports(reports: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of ``get_latest_reports`` for each date a report was received (``known_on``)."""
    received = _drop_null_states(reports).withColumn(
        "known_on", col("received_at").cast("date")
    )
    latest_per_day = first_per_group(
        received, ["state_code", "known_on"], [desc("report_date"), desc("report_id")]
    )
    # Each window partition and the date array hold at most one entry per calendar day.
    state_window = Window.partitionBy("state_code").orderBy("known_on")
    report = struct(
        "report_date", "report_id", *reports.drop("report_date", "report_id").columns
    )
    received_dates = received.select(collect_set("known_on")).scalar()
    validity_intervals = latest_per_day.select(
        "known_on",
        lead("known_on").over(state_window).alias("until"),
        F.max(report).over(state_window).alias("report"),
    )
    valid_dates_expr = (
        "filter(days, day -> day >= known_on AND (day < until OR until IS NULL))"
    )
    return validity_intervals.withColumn("days", received_dates).selectExpr(
        f"explode({valid_dates_expr}) AS known_on", "report.*"
    )


def lag_measure(measure: str, days: int) -> Column:
    """Return the state's measure from exactly ``days`` days earlier, or null.

    Apply to the output of ``daily_reports``, so each window partition holds at most one row per calendar day.
    """
    state_window = Window.partitionBy("state_code").orderBy(unix_date("report_date"))
    return F.max(measure).over(state_window.rangeBetween(-days, -days))


def is_well_graded(accepted_grades: Sequence[str] = GOOD_GRADES) -> Column:
    """Return whether ``data_quality_grade`` exactly matches an accepted grade; false for null."""
    return isnotnull("data_quality_grade") & col("data_quality_grade").isin(
        *accepted_grades
    )


def add_risk_scores(reports: DataFrame) -> DataFrame:
    """Add the percentages ``death_per_test`` and ``death_per_positive``, and their ratio as a percentage ``score``.

    Deaths cancel out, so the score is the test positivity rate, apart from rounding in the two percentages. It is null
    where a measure is missing or a divisor is zero.
    """
    rates = reports.withColumns(
        {
            "death_per_test": percentage(col("death"), col("total_test_results")),
            "death_per_positive": percentage(col("death"), col("positive")),
        }
    )
    return rates.withColumn(
        "score", percentage(col("death_per_test"), col("death_per_positive"))
    )


def find_lowest_risk_state(
    reports: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``state_code`` with the lowest ``score``, and the ``n_candidates`` that have a score.

    Only reports with a data quality grade in ``GOOD_GRADES`` are considered.
    """
    scored = add_risk_scores(reports.filter(is_well_graded()))
    candidate = when(isnotnull("score"), struct("score", "state_code"))
    lowest_scores = scored.groupBy(*group_cols).agg(
        F.min(candidate).alias("best"), count("score").alias("n_candidates")
    )
    return lowest_scores.filter("n_candidates > 0").select(
        *group_cols, "best.state_code", "best.score", "n_candidates"
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Return each distinct report, including superseded revisions, with a ``problems`` array of failed checks.

    ``total_fell`` compares ``positive`` with the latest revision for the state's previous report date.
    """
    join_keys = ["state_code", "report_date"]
    daily_totals = (
        _drop_null_states(reports)
        .groupBy(*join_keys)
        .agg(max_by("positive", "report_id").alias("positive"))
    )
    previous = lag("positive").over(
        Window.partitionBy("state_code").orderBy("report_date")
    )
    with_previous = lookup_join(
        reports.distinct(),
        daily_totals.select(*join_keys, previous.alias("previous")),
        join_keys,
        "left",
        costly=True,
    )
    checks = {
        "no_state": "state_code IS NULL",
        "null_measure": " OR ".join(f"{name} IS NULL" for name in MEASURES),
        "negative_measure": " OR ".join(f"{name} < 0" for name in MEASURES),
        "zero_divisor": "0 IN (positive, death, total_test_results)",
        "total_fell": "positive < previous",
    }
    problems = array_compact(
        array(*(when(expr(check), name) for name, check in checks.items()))
    )
    return with_previous.select(*reports.columns, problems.alias("problems"))


def _drop_null_states(reports: DataFrame) -> DataFrame:
    return reports.filter("state_code IS NOT NULL")
