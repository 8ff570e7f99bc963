"""Person similarity, title similarity and recommendation jobs over the stored ratings.

Only a person's highest grade per title is used. ``score`` is ``1 / (1 + d)``, where ``d`` is the Euclidean distance
over co-rated titles. It is not normalized by the number of titles, so a single co-rated title with equal grades
scores 1. If ``ratings_csv`` is given, the job reads that long-format CSV instead of the ``ratings`` table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from tallymill.functions.numbers import similarity
from tallymill.functions.times import is_before
from tallymill.operators.graphs import find_match_components
from tallymill.operators.neighbours import approximate_best_matches, assured_share
from tallymill.operators.neighbours import nearest_neighbours as find_neighbours
from tallymill.operators.ratings import (
    filter_complete_ratings,
    get_highest_grades,
    to_persons_df,
    partition_by_person,
    materialize_grades,
)
from tallymill.operators.recommend import (
    popular_titles_for_unmatched,
    recommend,
    refresh_matches,
    unseen_titles,
)
from tallymill.operators.voting import compute_weighted_recommendations
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.long_ratings import read_ratings
from tallymill.sources.tables import read_table, write_table
from tallymill.sources.workspace import (
    materialize,
    materialize_partitioned,
    resolve_output_folder,
)

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = (
    "person string, other_person string, n_common bigint, distance decimal(31,0)"
)


def best_match_all(
    spark: SparkSession,
    data_dir: str,
    *,
    persons: Sequence[str] | None = None,
    ratings_csv: str | None = None,
) -> DataFrame:
    """Find the nearest neighbour of each person, or only of ``persons`` if given."""
    grades = _grades(spark, data_dir, ratings_csv)
    matches = find_neighbours(grades, seekers=to_persons_df(grades, persons))
    return matches.select(
        "person", col("other_person").alias("best_match"), "n_common", _score()
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Find each person's ``k`` nearest neighbours among those with at least ``min_common`` co-rated titles."""
    neighbours = find_neighbours(_grades(spark, data_dir), k, min_common)
    return neighbours.select(
        "person", "rank", col("other_person").alias("neighbour"), "n_common", _score()
    )


def approx_best_match(
    spark: SparkSession,
    data_dir: str,
    *,
    min_common: int = 3,
    min_share: float = 0.9,
    n_audited: int = 300,
) -> DataFrame:
    """Find a top-three match for most persons by hashing sets of titles and grades.

    Avoids all-pairs comparison of a popular title's raters. Falls back to exact search unless an audit of
    ``n_audited`` persons confirms that at least ``min_share`` get a top-three match.
    """
    grades = _grades(spark, data_dir)
    matches = materialize(approximate_best_matches(grades, min_common))
    if (share := assured_share(matches, grades, min_common, 3, n_audited)) < min_share:
        logger.warning(
            "Only %.0f%% of the hashed matches are sure to be near-best; searching exactly.",
            100 * share,
        )
        matches = find_neighbours(grades, 1, min_common)
    return matches.select(
        "person", col("other_person").alias("neighbour"), "n_common", _score()
    )


def similar_titles(
    spark: SparkSession, data_dir: str, *, k: int = 5, min_common: int = 3
) -> DataFrame:
    """Find each title's ``k`` most similar titles by running the neighbour search with person and title swapped."""
    transposed = _grades(spark, data_dir).selectExpr(
        "title AS person", "person AS title", "grade"
    )
    similar = find_neighbours(transposed, k, min_common).select(
        "person", "rank", "other_person", "n_common", _score()
    )
    return similar.withColumnsRenamed(
        {"person": "title", "other_person": "other_title"}
    )


def recommend_all(
    spark: SparkSession,
    data_dir: str,
    *,
    persons: Sequence[str] | None = None,
    k: int = 5,
    ratings_csv: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend the top ``k`` unseen titles from each person's best match and write them to ``recommendations``.

    Results are limited to ``persons`` if given.
    """
    recommendations = recommend(_grades(spark, data_dir, ratings_csv), k, persons)
    return write_table(
        recommendations, f"{resolve_output_folder(spark, out_dir)}/recommendations"
    )


def neighbour_weighted_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    n_neighbours: int = 10,
    min_common: int = 3,
) -> DataFrame:
    """Recommend unseen titles using the similarity-weighted grades of each person's nearest neighbours."""
    grades = _grades(spark, data_dir)
    return compute_weighted_recommendations(
        find_neighbours(grades, n_neighbours, min_common), grades, k
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Recommend the most frequently rated titles to requesters who have no neighbours."""
    return popular_titles_for_unmatched(
        read_table(spark, data_dir, "viewer_requests"), _grades(spark, data_dir), k
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, *, past_before: str = "2024-11-01", k: int = 5
) -> DataFrame:
    """Recommend from ratings before ``past_before``, and count how many of those titles each person rated later."""
    ratings = read_table(spark, data_dir, "ratings").filter("rated_at IS NOT NULL")
    ratings = ratings.withColumn(
        "past_grade", when(is_before(col("rated_at"), past_before), col("grade"))
    )
    grades = materialize_grades(ratings, F.max("past_grade").alias("past_grade"))
    train_grades = grades.selectExpr("person", "title", "past_grade AS grade").filter(
        "grade IS NOT NULL"
    )
    title_counts = grades.groupBy("person").agg(
        expr("count_if(past_grade IS NULL) AS n_new"), expr("count(*) AS n")
    )
    test_persons = materialize(title_counts.filter("n_new > 0 AND n_new < n").drop("n"))
    recommendations = recommend(train_grades, k, test_persons).select("person", "title")
    outcomes = recommendations.join(
        grades.filter("past_grade IS NULL"), ["person", "title"], "left"
    )
    hit_counts = outcomes.groupBy("person").agg(
        expr("count(*) AS n_recommended"), expr("count(grade) AS n_hits")
    )
    return test_persons.join(hit_counts, "person", "left").fillna(0)


def best_match_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_before: str = "2024-12-25",
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the ``matches`` table with new ratings and return the persons whose match changed.

    The first run initializes the table from ratings before ``first_load_before``, and ``old_match`` is the match from
    that initial load. Reruns are idempotent.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/matches",
        ["person"],
        _MATCHES_SCHEMA,
    )
    ratings = filter_complete_ratings(read_table(spark, data_dir, "ratings"))
    is_initial = is_before(col("rated_at"), first_load_before)
    grades = get_highest_grades(
        partition_by_person(ratings),
        F.max(when(is_initial, col("grade"))).alias("early_grade"),
    )
    grades = materialize_partitioned(grades)
    if not table.has_batch(first_load_before):
        initial_grades = grades.selectExpr(
            "person", "_part", "title", "early_grade AS grade"
        ).filter("grade IS NOT NULL")
        table.upsert(find_neighbours(initial_grades), first_load_before)
    initial_matches = table.read_batch(first_load_before)
    new_ratings = ratings.filter(~is_initial | isnull("rated_at"))
    refreshed = materialize(
        refresh_matches(initial_matches, grades.drop("early_grade"), new_ratings)
    )
    table.upsert(refreshed.join(table.read(), refreshed.columns, "left_anti"))
    joined = refreshed.join(
        initial_matches.selectExpr("person", "other_person AS old_match"),
        "person",
        "left",
    )
    changed = joined.filter("NOT old_match <=> other_person")
    return changed.select(
        "person", "old_match", col("other_person").alias("new_match"), _score()
    )


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the best-match graph, each labelled with its minimum person name."""
    grades = _grades(spark, data_dir)
    person_matches = (
        grades.select("person")
        .distinct()
        .join(find_neighbours(grades), "person", "left")
    )
    return find_match_components(
        person_matches.selectExpr("person", "coalesce(other_person, person) AS target")
    )


def _grades(
    spark: SparkSession, data_dir: str, ratings_csv: str | None = None
) -> DataFrame:
    return materialize_grades(read_ratings(spark, data_dir, ratings_csv))


def _score() -> Column:
    return similarity(col("distance")).alias("score")
