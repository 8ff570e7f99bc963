"""Streaming jobs that aggregate incoming sheets and ratings and generate recommendations for viewer requests."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tallymill.functions.times import period_start
from tallymill.operators.joins import lookup_join
from tallymill.operators.ratings import get_highest_grades
from tallymill.operators.recommend import recommend
from tallymill.operators.sheets import bad_pairs, filter_valid_ratings, unpivot_ratings
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import read_table_stream, read_table
from tallymill.sources.workspace import materialize, resolve_output_folder
from tallymill.streaming.runner import append_stream, for_each_batch, upsert_stream

_ANSWERS_SCHEMA = (
    "request_id bigint, rank int, best_match string, title string, grade int"
)


def stream_sheet_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``sheet_grades`` with each person's highest grade per title. Append invalid pairs to ``bad_pairs``."""
    out_dir = resolve_output_folder(spark, out_dir)
    pairs = unpivot_ratings(
        read_table_stream(spark, data_dir, "rating_sheets", files_per_batch)
    )
    append_stream(bad_pairs(pairs), f"{out_dir}/bad_pairs")
    grades = get_highest_grades(
        filter_valid_ratings(pairs), count("*").alias("n_pairs")
    )
    return upsert_stream(grades, f"{out_dir}/sheet_grades", ["person", "title"])


def stream_title_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``title_activity`` with each title's rating count and mean grade per week, starting on Monday.

    Late ratings update their original week. Redelivered ratings are deduplicated by ID, however late they arrive.
    """
    ratings = read_table_stream(spark, data_dir, "ratings", files_per_batch)
    valid = ratings.filter(
        "title IS NOT NULL AND grade IS NOT NULL AND rated_at IS NOT NULL"
    )
    with_week = valid.select(
        "rating_id",
        period_start(col("rated_at"), "week").alias("week_start"),
        "title",
        "grade",
    )
    grouped = with_week.dropDuplicates(["rating_id"]).groupBy("week_start", "title")
    activity = grouped.agg(
        count("*").alias("n_ratings"), avg("grade").alias("mean_grade")
    )
    return upsert_stream(
        activity,
        f"{resolve_output_folder(spark, out_dir)}/title_activity",
        ["week_start", "title"],
    )


def stream_request_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write the top unseen titles from each requester's best match to ``answers``, once per request.

    The stored ratings are read once per run, and each micro-batch computes matches only for its own requesters.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/answers"
    answers_table = KeyedTable(spark, folder, ["request_id", "rank"], _ANSWERS_SCHEMA)
    load_grades = cache(
        lambda: materialize(get_highest_grades(read_table(spark, data_dir, "ratings")))
    )

    def upsert_recommendations(requests: DataFrame, batch_id: str) -> None:
        if not answers_table.has_batch(batch_id):
            answers_table.upsert(
                lookup_join(
                    requests, recommend(load_grades(), k, requests), ["person"]
                ),
                batch_id,
            )

    request_stream = read_table_stream(
        spark, data_dir, "viewer_requests", files_per_batch
    )
    for_each_batch(
        request_stream.filter("person IS NOT NULL").select("request_id", "person"),
        folder,
        upsert_recommendations,
    )
    return answers_table.read()
