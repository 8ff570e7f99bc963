"""Streaming jobs that update the epidemic tables from incoming reports and their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide

from tallymill.operators.measures import stack_measures
from tallymill.operators.reports import MEASURES, is_well_graded, add_risk_scores
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import read_table_stream
from tallymill.sources.workspace import materialize, resolve_output_folder
from tallymill.streaming.runner import for_each_batch, upsert_stream

_TOTALS_SCHEMA = "report_date date, measure string, n_values bigint, total_value bigint, mean_value double"


def stream_state_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``state_risks`` with each state's latest report and risk score, ignoring late-arriving older reports."""
    reports = read_table_stream(
        spark, data_dir, "state_reports", files_per_batch
    ).filter("state_code IS NOT NULL")
    report = struct("report_date", "report_id", *MEASURES, "data_quality_grade")
    latest_reports = (
        reports.groupBy("state_code")
        .agg(F.max(report).alias("report"))
        .select("state_code", "report.*")
    )
    risks = add_risk_scores(latest_reports).select(
        "state_code",
        "report_id",
        "report_date",
        "score",
        is_well_graded().alias("well_graded"),
    )
    return upsert_stream(
        risks, f"{resolve_output_folder(spark, out_dir)}/state_risks", ["state_code"]
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``daily_totals`` with the daily total and mean of each measure across states.

    The latest revision per state and date is stored in ``daily_reports``. Totals for the dates affected by a
    micro-batch are recomputed from that table, so a revision replaces the earlier values.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    keys = ["report_date", "state_code"]
    reports = read_table_stream(
        spark, data_dir, "state_reports", files_per_batch
    ).filter("state_code IS NOT NULL")
    latest_revisions = reports.groupBy(*keys).agg(
        *(max_by(name, "report_id").alias(name) for name in MEASURES)
    )
    reports_table = KeyedTable(
        spark, f"{out_dir}/daily_reports", keys, latest_revisions.schema
    )
    totals_table = KeyedTable(
        spark, f"{out_dir}/daily_totals", ["report_date", "measure"], _TOTALS_SCHEMA
    )

    def update_daily_totals(updates: DataFrame, batch_id: str) -> None:
        updates = materialize(updates)
        if not reports_table.has_batch(batch_id):
            reports_table.upsert(updates, batch_id)
        # Collect the few affected dates as literals so that predicate pushdown skips Parquet files for other dates.
        dates = [
            row.report_date
            for row in updates.select("report_date").distinct().collect()
        ]
        affected_reports = reports_table.read().filter(col("report_date").isin(dates))
        grouped = stack_measures(affected_reports, ["report_date"], MEASURES).groupBy(
            "report_date", "measure"
        )
        totals = grouped.agg(
            count("value").alias("n_values"), F.sum("value").alias("total_value")
        )
        totals_table.upsert(
            totals.withColumn("mean_value", try_divide("total_value", "n_values")),
            batch_id,
        )

    for_each_batch(latest_revisions, f"{out_dir}/daily_reports", update_daily_totals)
    return totals_table.read()
