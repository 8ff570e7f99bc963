"""Grades by person and title, and pairwise comparisons between persons.

``grades`` always means a DataFrame with one ``grade`` per ``person`` and ``title``, as returned by
``get_highest_grades``. The comparisons read it several times, so materialize it first. After ``partition_by_person`` it
also has the salt column ``_part``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from tallymill.functions.numbers import squared_difference
from tallymill.functions.times import is_before
from tallymill.operators.joins import skew_join, lookup_join, salt_hot_keys
from tallymill.session import (
    estimate_coalesced_partitions,
    get_shuffle_partitions,
    estimate_partitions,
)
from tallymill.sources.workspace import materialize_partitioned, measure

PAIR = ["person", "other_person"]

# Approximate size of one rating in task memory.
_RATING_BYTES = 80


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a non-null person, title and grade."""
    return ratings.filter(
        "person IS NOT NULL AND title IS NOT NULL AND grade IS NOT NULL"
    )


def get_highest_grades(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the highest ``grade`` per person and title, plus any extra aggregates. Grades are not range-checked."""
    return (
        filter_complete_ratings(ratings)
        .groupBy(*get_person_partition_keys(ratings), "title")
        .agg(F.max("grade").alias("grade"), *extra_aggs)
    )


def materialize_grades(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize ``get_highest_grades`` with each person's rows co-located; only very large histories are split.

    A downstream per-person aggregation then shuffles one row per person, regardless of the number of partitions.
    Grouping or joining on the keys from ``get_person_partition_keys`` does not shuffle the grades at all.
    """
    grades = get_highest_grades(partition_by_person(ratings), *extra_aggs)
    return materialize_partitioned(
        grades.sortWithinPartitions(*get_person_partition_keys(grades))
    )


def partition_by_person(ratings: DataFrame) -> DataFrame:
    """Partition the complete ratings by ``person`` and the salt ``_part``, which is nonzero only for hot keys."""
    salted, partition_keys = salt_hot_keys(
        filter_complete_ratings(ratings), "person", "title"
    )
    return repartition_ratings(salted, ratings.count(), *partition_keys, adaptive=False)


def get_person_partition_keys(ratings: DataFrame) -> list[str]:
    """Return the partition keys: ``person``, plus ``_part`` if the ratings went through ``partition_by_person``."""
    return ["person", "_part"] if "_part" in ratings.columns else ["person"]


def repartition_ratings(
    ratings: DataFrame, n_ratings: int, *keys: str, adaptive: bool = True
) -> DataFrame:
    """Shuffle the ratings into enough partitions that each can be aggregated without spilling.

    The partitions of a small table are coalesced: by adaptive query execution, or up front if ``adaptive`` is false.
    """
    spark = ratings.sparkSession
    n_bytes = n_ratings * _RATING_BYTES
    if (n_partitions := estimate_partitions(spark, n_bytes)) > get_shuffle_partitions(
        spark
    ):
        return ratings.repartition(n_partitions, *keys)
    return (
        ratings.repartition(*keys)
        if adaptive
        else ratings.repartition(estimate_coalesced_partitions(spark, n_bytes), *keys)
    )


def split_by_time(ratings: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split the ratings into those before the ``yyyy-MM-dd`` cutoff and the rest, dropping null timestamps."""
    is_before_cutoff = is_before(col("rated_at"), cutoff_date)
    return ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)


def to_persons_df(
    ratings: DataFrame, persons: DataFrame | Sequence[str] | None
) -> DataFrame | None:
    """Convert one or more names to a DataFrame with a ``person`` column. A DataFrame or None is returned unchanged."""
    if isinstance(persons, Sequence):
        return ratings.filter(
            col("person").isin(persons if isinstance(persons, str) else list(persons))
        )
    return persons


def filter_ratings_by_persons(ratings: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the ratings whose ``person`` occurs in ``persons``."""
    return lookup_join(
        ratings, persons.select("person").distinct(), ["person"], "left_semi"
    )


def filter_ratings_by_titles(
    ratings: DataFrame, titles: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Return the ratings whose ``title`` occurs in ``titles``. ``costly`` is passed to ``lookup_join``."""
    return lookup_join(
        ratings,
        titles.select("title").distinct(),
        ["title"],
        "left_semi",
        costly=costly,
    )


def get_other_persons(grades: DataFrame, person: str | None) -> DataFrame:
    """Return all distinct persons except the given one, as ``other_person``."""
    return (
        grades.filter(col("person") != lit(person))
        .selectExpr("person AS other_person")
        .distinct()
    )


def join_co_ratings(grades: DataFrame, other_grades: DataFrame) -> DataFrame:
    """Join a few persons' grades to the ``other_grade`` of every ``other_person`` who rated the same title."""
    others = other_grades.selectExpr(
        "person AS other_person", "title", "grade AS other_grade"
    )
    return skew_join(others, measure(grades), ["title"]).filter(
        "person != other_person"
    )


def find_common_titles(pairs: DataFrame, grades: DataFrame) -> DataFrame:
    """Return the titles co-rated by each distinct ``(person, other_person)``, with ``grade`` and ``other_grade``.

    Only the shorter of the two histories is expanded, and its titles are looked up in the longer one. The cost of a
    pair therefore does not grow when one of its members has rated much of the catalogue.
    """
    sizes = measure(grades.groupBy("person").agg(count("*").alias("size")))
    other_sizes = sizes.select("person AS other_person", "size AS other_size")
    pairs_with_size = lookup_join(
        pairs.select(*PAIR).distinct(), sizes, ["person"], costly=True
    )
    ordered_pairs = lookup_join(
        pairs_with_size, other_sizes, ["other_person"], costly=True
    ).selectExpr(
        "size > other_size AS swapped",
        "if(size > other_size, other_person, person) AS shorter",
        "if(size > other_size, person, other_person) AS longer",
    )
    shorter = grades.selectExpr("person AS shorter", "title", "grade AS shorter_grade")
    longer = grades.selectExpr("person AS longer", "title", "grade AS longer_grade")
    co_ratings = skew_join(shorter, measure(ordered_pairs), ["shorter"]).join(
        longer, ["longer", "title"]
    )
    return co_ratings.selectExpr(
        "if(swapped, longer, shorter) AS person",
        "if(swapped, shorter, longer) AS other_person",
        "title",
        "if(swapped, longer_grade, shorter_grade) AS grade",
        "if(swapped, shorter_grade, longer_grade) AS other_grade",
    )


def find_unshared_titles(pairs: DataFrame, grades: DataFrame) -> DataFrame:
    """Join each pair to every ``title`` rated by ``person`` but not by ``other_person``, with its ``grade``."""
    pair_grades = skew_join(
        grades.select("person", "title", "grade"), measure(pairs), ["person"]
    )
    return pair_grades.join(
        grades.selectExpr("person AS other_person", "title"),
        ["other_person", "title"],
        "left_anti",
    )


def compute_pair_distances(co_ratings: DataFrame) -> DataFrame:
    """Compute each pair's ``n_common`` titles and ``distance``, the sum of squared grade differences."""
    squared_diff = squared_difference(col("grade"), col("other_grade"))
    return co_ratings.groupBy(*PAIR).agg(
        count("*").alias("n_common"), F.sum(squared_diff).alias("distance")
    )


def compute_title_statistics(grades: DataFrame) -> DataFrame:
    """Compute each title's ``n_raters``, ``mean_grade`` and sample ``stddev_grade``."""
    return grades.groupBy("title").agg(
        count("*").alias("n_raters"),
        avg("grade").alias("mean_grade"),
        stddev_samp("grade").alias("stddev_grade"),
    )
