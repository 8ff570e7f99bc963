"""Jobs that load, profile and merge downloaded epidemic snapshots.

Every job reads ``state_feeds``, or the CSV files in ``folder`` if given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, struct, when

from tallymill.functions.csv_text import parse_number
from tallymill.operators.feeds import (
    CELLS_SCHEMA,
    FEED_HEADERS,
    SNAPSHOT_SCHEMA,
    feed_cells,
    feed_layouts,
    infer_column_types,
    parse_feeds,
)
from tallymill.operators.measures import (
    entity_with_min_value,
    measure_statistics,
    stack_measures,
    unrounded_statistics,
)
from tallymill.operators.ranking import first_per_group
from tallymill.operators.reports import MEASURES, daily_reports, find_lowest_risk_state
from tallymill.sources.csv_files import read_csv_strict, write_csv
from tallymill.sources.folders import read_feed_folder
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import read_repartitioned, read_table, write_table
from tallymill.sources.workspace import resolve_output_folder

_HISTORY_SCHEMA = (
    "state_code string, report_date date, positive double, negative double, death double, "
    "total_test_results double, data_quality_grade string, outcome string, feed_id bigint, line_no int"
)


def feed_schema_inference(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Infer the column types of every snapshot to detect schema drift before loading."""
    return infer_column_types(_read_feeds(spark, data_dir, folder))


def feed_layout_drift(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List each header layout, when it was first and last seen, and which required columns it is missing."""
    return feed_layouts(_read_feeds(spark, data_dir, folder))


def feed_rejected_lines(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the snapshot lines that cannot be merged into the history, each with its rejection reason."""
    return parse_feeds(_read_feeds(spark, data_dir, folder), require_date=True)[1]


def state_feed_store(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the parsed snapshots to the ``snapshots`` directory as typed CSV and return the stored rows.

    The directory must not exist yet. Lines with the wrong number of fields or no state go to ``quarantine``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records, rejected = parse_feeds(_read_feeds(spark, data_dir, folder))
    write_csv(records, f"{out_dir}/snapshots")
    write_table(rejected, f"{out_dir}/quarantine")
    return _read_stored_snapshots(spark, out_dir)


def state_metric_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
    write: bool = False,
) -> DataFrame:
    """Report summary statistics and the min and max states per snapshot and measure, plus the lowest-risk state.

    Reads the snapshots that ``state_feed_store`` wrote to ``out_dir``. If ``write`` is set or ``out_dir`` is omitted,
    the snapshots are written first.
    """
    if write or out_dir is None:
        records = state_feed_store(spark, data_dir, folder=folder, out_dir=out_dir)
    else:
        records = _read_stored_snapshots(spark, out_dir)
    statistics = measure_statistics(
        stack_measures(
            records,
            ["feed_id", "state_code"],
            {name: FEED_HEADERS[name] for name in MEASURES},
        ),
        ["feed_id"],
        entity_with_min_value(col("value"), "state_code").alias("min_state"),
        entity_with_min_value(-col("value"), "state_code").alias("max_state"),
    )
    return statistics.join(
        find_lowest_risk_state(records, ["feed_id"]), "feed_id", "left"
    ).selectExpr(
        "feed_id",
        "measure",
        "min_value",
        "min_state",
        "round(max_value, 2) AS max_value",
        "max_state",
        "mean_value",
        "stddev_value",
        "variance_value",
        "state_code AS best_state",
        "score AS best_score",
    )


def feed_column_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] | None = None,
    folder: str | None = None,
    out_dir: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Report summary statistics and the min and max states for ``measures``, or for every column with numeric values.

    All snapshot columns are first written to ``cells``. If ``stored`` is set, a previous run's table is reused instead.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/cells"
    if not stored:
        write_table(feed_cells(_read_feeds(spark, data_dir, folder)), path)
    cells = spark.read.schema(CELLS_SCHEMA).parquet(path)
    if measures is not None:
        cells = cells.filter(col("column_name").isin(*measures))
    values = cells.withColumn("value", parse_number(col("value")))
    statistics = unrounded_statistics(
        values, ["feed_id", "column_no", "column_name"], "state_code"
    )
    return statistics.withColumnsRenamed(
        {"min_holder": "min_state", "max_holder": "max_state"}
    )


def state_report_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the snapshots into the ``history`` table, keeping one row per state and day.

    The first run initializes the table from ``state_reports``. For each key, the last line of the latest snapshot
    overwrites the entire row, and ``outcome`` records how it compares with the initial load. Lines without a state or
    date go to ``quarantine``. Reruns are idempotent, and a late-arriving snapshot never overwrites a newer one.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    merge_key = ["state_code", "report_date"]
    table = KeyedTable(spark, f"{out_dir}/history", merge_key, _HISTORY_SCHEMA)
    if not table.has_batch("first"):
        initial_reports = daily_reports(read_table(spark, data_dir, "state_reports"))
        table.upsert(
            initial_reports.selectExpr(
                "*", "'kept' AS outcome", "NULL AS feed_id", "NULL AS line_no"
            ),
            "first",
        )
    records, rejected = parse_feeds(
        _read_feeds(spark, data_dir, folder, lasting_ids=True), require_date=True
    )
    write_table(rejected, f"{out_dir}/quarantine")
    incoming = first_per_group(records, merge_key, [desc("feed_id"), desc("line_no")])
    current_versions = (
        table.read()
        .filter("feed_id IS NOT NULL")
        .selectExpr(*merge_key, "(feed_id, line_no) AS merged")
    )
    incoming = incoming.join(current_versions, merge_key, "left").filter(
        "merged IS NULL OR (feed_id, line_no) > merged"
    )
    values = struct(*MEASURES, "data_quality_grade")
    with_baseline = incoming.join(
        table.read_batch("first").select(*merge_key, values.alias("stored")),
        merge_key,
        "left",
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == values, "kept")
        .otherwise("updated")
    )
    table.upsert(with_baseline.withColumn("outcome", outcome))
    return table.read().drop("feed_id", "line_no")


def _read_feeds(
    spark: SparkSession, data_dir: str, folder: str | None, lasting_ids: bool = False
) -> DataFrame:
    if folder:
        return read_feed_folder(spark, folder, lasting_ids=lasting_ids)
    return read_repartitioned(spark, data_dir, "state_feeds")


def _read_stored_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_csv_strict(spark, f"{out_dir}/snapshots", SNAPSHOT_SCHEMA)
