"""Jobs that handle viewer requests for rating histories and pairwise comparisons.

If ``pair`` is given, the job processes one request for those two names (``request_id`` 1) instead of reading
``viewer_requests``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit

from tallymill.functions.numbers import similarity
from tallymill.operators.joins import skew_join, lookup_join
from tallymill.operators.ratings import (
    PAIR,
    join_co_ratings,
    find_common_titles,
    get_highest_grades,
    get_other_persons,
    compute_pair_distances,
    filter_ratings_by_persons,
    find_unshared_titles,
)
from tallymill.sources.tables import read_table
from tallymill.sources.workspace import materialize


def requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rating history of every person named in a request."""
    ratings = _read_requested_ratings(
        spark, data_dir, read_table(spark, data_dir, "viewer_requests")
    )
    return ratings.select("rating_id", "person", "title", "grade").distinct()


def pair_common_titles(
    spark: SparkSession, data_dir: str, *, pair: Sequence[str] | None = None
) -> DataFrame:
    """Return the co-rated titles of each requested pair, with both grades."""
    requests, grades = _read_pair_requests_and_grades(spark, data_dir, pair)
    common_titles = skew_join(
        requests, materialize(find_common_titles(requests, grades)), PAIR
    )
    return common_titles.select("request_id", "title", "grade", "other_grade")


def pair_differing_titles(
    spark: SparkSession, data_dir: str, *, pair: Sequence[str] | None = None
) -> DataFrame:
    """Return the titles rated by exactly one person in each requested pair."""
    requests, grades = _read_pair_requests_and_grades(spark, data_dir, pair)
    directed_pairs = requests.filter("person != other_person").selectExpr(
        "request_id",
        "stack(2, 'person', person, other_person, 'other', other_person, person) AS (rated_by, person, other_person)",
    )
    return find_unshared_titles(directed_pairs, grades).select(
        "request_id", "title", "rated_by", "grade"
    )


def pair_similarity(
    spark: SparkSession, data_dir: str, *, pair: Sequence[str] | None = None
) -> DataFrame:
    """Compute each requested pair's similarity: 1 for equal grades on all co-rated titles, 0 if there are none."""
    requests, grades = _read_pair_requests_and_grades(spark, data_dir, pair)
    scored = lookup_join(
        requests,
        compute_pair_distances(find_common_titles(requests, grades)),
        PAIR,
        "left",
    )
    return scored.select(
        "request_id", "n_common", similarity(col("distance")).alias("score")
    ).fillna(0)


def person_similarities(
    spark: SparkSession, data_dir: str, *, person: str | None = None
) -> DataFrame:
    """Compute the similarity between ``person`` and every other person.

    Defaults to the person who rated the most titles. Pairs with no co-rated titles score 0.
    """
    grades = materialize(get_highest_grades(read_table(spark, data_dir, "ratings")))
    if person is None:
        most_active = (
            grades.groupBy("person").count().orderBy(desc("count"), "person").first()
        )
        person = most_active and most_active.person
    target_person = lit(person).cast("string")
    distances = compute_pair_distances(
        join_co_ratings(grades.filter(col("person") == target_person), grades)
    )
    scored = get_other_persons(grades, person).join(distances, "other_person", "left")
    score = similarity(col("distance")).alias("score")
    return scored.select(
        target_person.alias("person"), "other_person", "n_common", score
    ).fillna(0)


def _read_pair_requests_and_grades(
    spark: SparkSession, data_dir: str, pair: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the requests where both persons are non-null, and those persons' highest grades per title."""
    if pair is None:
        requests = read_table(spark, data_dir, "viewer_requests").select(
            "request_id", *PAIR
        )
    else:
        requests = (
            spark.range(1, 2)
            .toDF("request_id")
            .withColumns(dict(zip(PAIR, map(lit, pair), strict=True)))
        )
    requests = requests.filter("person IS NOT NULL AND other_person IS NOT NULL")
    return requests, materialize(
        get_highest_grades(_read_requested_ratings(spark, data_dir, requests))
    )


def _read_requested_ratings(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    requested_persons = requests.select(explode(array(*PAIR)).alias("person"))
    return filter_ratings_by_persons(
        read_table(spark, data_dir, "ratings"), requested_persons
    )
