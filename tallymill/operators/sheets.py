"""Parse rating sheets: headerless CSV lines with a person followed by alternating title and grade fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from tallymill.functions.csv_text import csv_fields, strip_byte_order_mark

_GRADE_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def unpivot_ratings(sheets: DataFrame) -> DataFrame:
    """Unpivot each line into one row per title-grade pair.

    The output columns are ``(line_id, file_name, pair_no, person, title, grade_text, grade, problem)``. Titles are
    lower-cased; nothing is trimmed. ``problem`` is null for a valid pair, which has a person, a title and an integer
    grade of at most nine digits. Lines read from files also keep their ``line_no``.
    """
    lineage_cols = [
        name for name in ("line_id", "file_name", "line_no") if name in sheets.columns
    ]
    lines = sheets.withColumn("line", strip_byte_order_mark(col("csv_line")))
    records = lines.withColumn("fields", csv_fields(col("line")))
    titles = F.filter("fields", lambda _, i: i % 2 == 1).alias("title")
    grades = F.filter("fields", lambda _, i: (i > 0) & (i % 2 == 0)).alias("grade")
    rating_arrays = records.select(
        *lineage_cols, expr("fields[0] AS person"), titles, grades
    )
    pairs = rating_arrays.selectExpr(
        "*", "posexplode(arrays_zip(title, grade)) AS (place, pair)"
    ).selectExpr(
        *lineage_cols,
        "place + 1 AS pair_no",
        "person",
        "lower(pair.title) AS title",
        "pair.grade AS grade_text",
    )
    parsed = pairs.withColumn(
        "grade",
        when(
            col("grade_text").rlike(_GRADE_PATTERN), col("grade_text").try_cast("int")
        ),
    )
    problem = (
        when(col("person") == "", "no_person")
        .when(col("title") == "", "no_title")
        .when(isnull("grade"), "bad_grade")
    )
    return parsed.withColumn("problem", problem)


def filter_valid_ratings(pairs: DataFrame) -> DataFrame:
    """Return the valid ratings from the output of ``unpivot_ratings``."""
    return pairs.filter("problem IS NULL").select(
        "line_id", "pair_no", "person", "title", "grade"
    )


def bad_pairs(pairs: DataFrame) -> DataFrame:
    """Return the invalid rows from ``unpivot_ratings``, with the columns needed to locate and fix them."""
    return pairs.filter("problem IS NOT NULL").drop("grade")
