"""Summaries of the stored ratings by person, title and genre, using each person's highest grade per title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    stddev_samp,
    when,
)

from tallymill.functions.csv_text import parse_number
from tallymill.models.biases import fit_biases
from tallymill.operators.catalogue import (
    deduplicate_movies_by_title,
    fuzzy_match_titles,
    title_genres,
)
from tallymill.operators.graphs import title_page_rank
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.operators.ratings import get_highest_grades, compute_title_statistics
from tallymill.sources.long_ratings import read_ratings, write_long_ratings
from tallymill.sources.tables import read_table
from tallymill.sources.workspace import materialize, resolve_output_folder


def person_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's title count, grade statistics and number of titles graded more than once."""
    is_regraded = expr("min(rating_id) < max(rating_id) AS regraded")
    grades_df = get_highest_grades(read_table(spark, data_dir, "ratings"), is_regraded)
    return grades_df.groupBy("person").agg(
        count("*").alias("n_titles"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
        avg("grade").alias("mean_grade"),
        stddev_samp("grade").alias("stddev_grade"),
        count_if("regraded").alias("n_regraded"),
    )


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade statistics for each rated title and join its catalogue metadata."""
    site_rating = when(
        ~col("site_rating").startswith("-"), parse_number(col("site_rating"))
    )
    movies_df = deduplicate_movies_by_title(read_table(spark, data_dir, "movies"))
    metadata_df = movies_df.select(
        "title", "movie_id", "genre", site_rating.alias("site_rating")
    )
    return compute_title_statistics(_grades(spark, data_dir)).join(
        metadata_df, "title", "left"
    )


def title_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each rated title missing from the catalogue to a movie within edit distance 2, if any."""
    catalogue_df = materialize(
        deduplicate_movies_by_title(
            read_table(spark, data_dir, "movies").select("movie_id", "title")
        )
    )
    ratings_df = (
        read_table(spark, data_dir, "ratings")
        .filter("title IS NOT NULL")
        .select("rating_id", "title")
    )
    unmatched_df = lookup_join(
        ratings_df, catalogue_df.select("title"), ["title"], "left_anti"
    )
    unmatched_df = materialize(
        unmatched_df.groupBy("title").agg(
            count_distinct("rating_id").alias("n_ratings")
        )
    )
    return unmatched_df.join(
        fuzzy_match_titles(unmatched_df, catalogue_df), "title", "left"
    )


def ratings_title_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Correct misspelt titles against the catalogue, and keep each person's highest grade per corrected title.

    Reads ``ratings`` or the long-format file ``ratings_csv``. Writes the CSV folder ``long_ratings``, which the
    recommendation jobs accept as ``ratings_csv``.
    """
    catalogue_df = materialize(
        deduplicate_movies_by_title(
            read_table(spark, data_dir, "movies").select("movie_id", "title")
        )
    )
    grades_df = materialize(
        get_highest_grades(read_ratings(spark, data_dir, ratings_csv))
    )
    # Force a sort-merge join: based on compressed file size, Spark would broadcast even a large catalogue via the driver.
    unmatched_df = (
        grades_df.select("title")
        .distinct()
        .join(catalogue_df.hint("merge"), "title", "left_anti")
    )
    title_lookup_df = catalogue_df.unionByName(
        fuzzy_match_titles(unmatched_df, catalogue_df).drop("distance")
    )
    joined_df = lookup_join(grades_df, title_lookup_df, ["title"], "left")
    grouped = joined_df.groupBy(
        "person", expr("coalesce(lower(movie_title), title) AS title"), "movie_id"
    )
    repaired_df = materialize(
        grouped.agg(F.max("grade").alias("grade"), count("*").alias("n_spellings"))
    )
    write_long_ratings(
        repaired_df, f"{resolve_output_folder(spark, out_dir)}/long_ratings"
    )
    return repaired_df


def genre_top_titles(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_raters: int = 5
) -> DataFrame:
    """Return the top ``k`` titles per genre by mean grade, among those with at least ``min_raters`` raters."""
    title_stats_df = compute_title_statistics(_grades(spark, data_dir)).filter(
        col("n_raters") >= min_raters
    )
    joined_df = title_stats_df.join(
        title_genres(read_table(spark, data_dir, "movies")), "title"
    )
    exploded_df = joined_df.select(
        explode("genres").alias("genre"), "title", "n_raters", "mean_grade"
    )
    top_titles_df = top_per_group(
        exploded_df, ["genre"], [desc("mean_grade"), desc("n_raters"), "title"], k
    )
    return top_titles_df.select("genre", "rank", "title", "n_raters", "mean_grade")


def person_favourite_genres(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return each person's top ``k`` genres by number of titles rated."""
    genres_df = title_genres(read_table(spark, data_dir, "movies"))
    joined_df = lookup_join(_grades(spark, data_dir), genres_df, ["title"], costly=True)
    exploded_df = joined_df.select("person", explode("genres").alias("genre"), "grade")
    genre_stats_df = exploded_df.groupBy("person", "genre").agg(
        count("*").alias("n_titles"), avg("grade").alias("mean_grade")
    )
    top_genres_df = top_per_group(
        genre_stats_df, ["person"], [desc("n_titles"), desc("mean_grade"), "genre"], k
    )
    return top_genres_df.select("person", "rank", "genre", "n_titles", "mean_grade")


def title_influence(
    spark: SparkSession, data_dir: str, *, min_grade: int = 8, steps: int = 10
) -> DataFrame:
    """Score titles with PageRank on the bipartite person-title graph of grades of at least ``min_grade``."""
    likes_df = get_highest_grades(
        read_table(spark, data_dir, "ratings").filter(col("grade") >= min_grade)
    )
    return title_page_rank(likes_df, steps).selectExpr(
        "title", "degree AS n_fans", "value AS influence"
    )


def bias_adjusted_grades(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Fit title and person biases, and add the global mean to express both on the grade scale."""
    biases = fit_biases(_grades(spark, data_dir), sweeps, shrinkage)
    title_biases_df = biases.titles.selectExpr(
        "'title' AS kind", "title AS name", "n_ratings", "bias"
    )
    all_biases_df = title_biases_df.union(
        biases.persons.selectExpr("'person'", "person", "n_ratings", "bias")
    )
    return all_biases_df.withColumn(
        "adjusted_grade", col("bias") + lit(biases.mean)
    ).drop("bias")


def _grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_highest_grades(read_table(spark, data_dir, "ratings"))
