"""Jobs for wide-format rating sheets. Each reads ``rating_sheets``, or the CSV files in ``folder`` if given."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from tallymill.operators.catalogue import enrich_titles
from tallymill.operators.ratings import get_highest_grades
from tallymill.operators.recommend import recommend
from tallymill.operators.sheets import filter_valid_ratings, unpivot_ratings
from tallymill.sources.csv_files import read_csv_strict
from tallymill.sources.folders import read_sheet_folder
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.long_ratings import (
    GRADES_SCHEMA,
    read_ratings,
    write_long_ratings,
)
from tallymill.sources.tables import (
    read_repartitioned,
    read_table,
    write_with_quarantine,
)
from tallymill.sources.workspace import materialize, resolve_output_folder


def rating_sheet_unpivot(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Unpivot wide-format sheets into one row per person, title and grade.

    Writes valid ratings to the ``long_ratings`` CSV folder. Invalid pairs go to the ``status=quarantined`` partition
    of the ``pairs`` table, with their file, line and pair number. Both outputs are overwritten on each run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ratings = _validate_and_quarantine_ratings(
        _read_sheets(spark, data_dir, folder), out_dir
    )
    write_long_ratings(ratings, f"{out_dir}/long_ratings")
    return ratings


def rating_sheet_quality(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count each file's valid pairs, invalid pairs by reason, and valid pairs with a grade outside 1 to 10."""
    pairs = unpivot_ratings(_read_sheets(spark, data_dir, folder))
    return pairs.groupBy("file_name").agg(
        expr("count_if(problem IS NULL) AS n_good"),
        expr("count_if(problem IS NULL AND grade NOT BETWEEN 1 AND 10) AS n_off_scale"),
        *(
            expr(f"count_if(problem = '{reason}') AS n_{reason}")
            for reason in ("no_person", "no_title", "bad_grade")
        ),
    )


def recommendation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    persons: Sequence[str] | None = None,
    k: int = 5,
    folder: str | None = None,
    ratings_csv: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend the top ``k`` unseen titles from each person's best match, enriched with catalogue details.

    Results are limited to ``persons`` if given. Reads ratings from the long-format ``ratings_csv`` if given;
    otherwise runs ``rating_sheet_unpivot`` and reads its output.
    """
    if ratings_csv:
        ratings = read_ratings(spark, data_dir, ratings_csv)
    else:
        out_dir = resolve_output_folder(spark, out_dir)
        rating_sheet_unpivot(spark, data_dir, folder=folder, out_dir=out_dir)
        ratings = read_csv_strict(spark, f"{out_dir}/long_ratings", GRADES_SCHEMA)
    grades = materialize(get_highest_grades(ratings))
    return enrich_titles(
        recommend(grades, k, persons), read_table(spark, data_dir, "movies")
    )


def rating_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert sheet ratings into the ``grades`` table, keeping each person's highest grade per title.

    The first run initializes the table from ``ratings``, and ``outcome`` records each row's change relative to that
    initial load. Invalid pairs are quarantined in ``pairs``. Reruns are idempotent.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    key_columns = ["person", "title"]
    table = KeyedTable(
        spark, f"{out_dir}/grades", key_columns, f"{GRADES_SCHEMA}, outcome string"
    )
    if not table.has_batch("first"):
        initial_grades = get_highest_grades(read_table(spark, data_dir, "ratings"))
        table.upsert(initial_grades.withColumn("outcome", lit("kept")), "first")
    incoming = get_highest_grades(
        _validate_and_quarantine_ratings(_read_sheets(spark, data_dir, folder), out_dir)
    )
    joined = incoming.join(
        table.read().withColumnRenamed("grade", "stored"), key_columns, "left"
    )
    outcome = expr("if(stored IS NULL OR outcome = 'inserted', 'inserted', 'raised')")
    table.upsert(
        joined.filter("stored IS NULL OR grade > stored").withColumn("outcome", outcome)
    )
    return table.read()


def _read_sheets(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return (
        read_sheet_folder(spark, folder)
        if folder
        else read_repartitioned(spark, data_dir, "rating_sheets")
    )


def _validate_and_quarantine_ratings(sheets: DataFrame, out_dir: str) -> DataFrame:
    accepted, _ = write_with_quarantine(
        unpivot_ratings(sheets), f"{out_dir}/pairs", isnotnull("problem")
    )
    return filter_valid_ratings(accepted)
