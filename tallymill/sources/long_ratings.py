"""Read and write long-format ratings: one CSV row per person, title and grade."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.csv_files import read_csv_permissive, write_csv
from tallymill.sources.tables import read_table

# The CSV header: person, title and grade in Polish.
LONG_HEADER = ("Osoba", "Tytuł", "Ocena")

GRADES_SCHEMA = "person string, title string, grade int"


def write_long_ratings(ratings: DataFrame, folder: str) -> None:
    """Write ``(person, title, grade)`` as CSV, overwriting any previous output."""
    write_csv(
        ratings.select("person", "title", "grade").toDF(*LONG_HEADER),
        folder,
        replace=True,
    )


def read_ratings(
    spark: SparkSession, data_dir: str, ratings_csv: str | None = None
) -> DataFrame:
    """Read ``(person, title, grade)`` from the ``ratings_csv`` file or folder, defaulting to the ``ratings`` table."""
    if ratings_csv:
        return read_csv_permissive(spark, ratings_csv, GRADES_SCHEMA)
    return read_table(spark, data_dir, "ratings").select("person", "title", "grade")
