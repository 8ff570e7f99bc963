"""Movie catalogue lookups keyed by lower-cased title, the join key used by ratings."""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    levenshtein,
    lit,
    lower,
    split,
    transform,
    trim,
)

from tallymill.operators.joins import skew_join, lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.session import get_shuffle_partitions
from tallymill.sources.workspace import materialize

MAX_EDITS = 2
_SEGMENTS = 8


def deduplicate_movies_by_title(movies: DataFrame) -> DataFrame:
    """Keep the movie with the smallest id per lower-cased ``title``; ``movie_title`` retains the original casing."""
    titled = movies.filter("title IS NOT NULL").withColumns(
        {"movie_title": col("title"), "title": lower("title")}
    )
    return first_per_group(titled, ["title"], ["movie_id"])


def title_genres(movies: DataFrame) -> DataFrame:
    """Return each lower-cased ``title`` with an array of its distinct ``genres``, trimmed and without placeholders."""
    genres = transform(split("genre", ","), lambda genre: trim(genre))
    return deduplicate_movies_by_title(movies).select(
        "title", array_except(genres, lit(["", "N/A"])).alias("genres")
    )


def enrich_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the upper-cased ``display_title``, ``site_rating``, ``genre``, ``plot`` and ``actors`` of each title."""
    columns = ["site_rating", "genre", "plot", "actors"]
    details = deduplicate_movies_by_title(movies).selectExpr(
        "title", "upper(movie_title) AS display_title", *columns
    )
    return lookup_join(df, details, ["title"], "left", costly=True).select(
        *df.columns, "display_title", *columns
    )


def fuzzy_match_titles(titles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each trimmed ``title`` to the closest ``deduplicate_movies_by_title`` row within edit distance 2, if any.

    Each catalogue title is split into eight segments. Two edits affect at most two segments, so the substrings before,
    between and after them appear unchanged in the misspelled title. An equi-join on these blocking keys therefore has
    no false negatives, and it only pairs titles that already share three quarters of their characters.
    """
    n_partitions = get_shuffle_partitions(titles.sparkSession)
    queries = titles.selectExpr("title", "trim(title) AS text").repartition(
        n_partitions, "title"
    )
    references = catalogue.selectExpr("movie_id", "title AS text").repartition(
        n_partitions, "movie_id"
    )
    probes = materialize(_build_blocking_keys(queries, "title", shifts=(-1, 0, 1)))
    index = materialize(_build_blocking_keys(references, "movie_id", shifts=(0,)))
    candidates = (
        skew_join(probes, index, ["key"]).select("title", "movie_id").distinct()
    )
    catalogue_titles = catalogue.selectExpr(
        "movie_id", "movie_title", "title AS spelling"
    )
    distance = levenshtein(trim("title"), "spelling", MAX_EDITS).alias("distance")
    scored = lookup_join(candidates, catalogue_titles, ["movie_id"], costly=True)
    scored = scored.select("title", "movie_id", "movie_title", distance)
    return first_per_group(
        scored.filter("distance >= 0"), ["title"], ["distance", "movie_id"]
    )


def _build_blocking_keys(
    texts: DataFrame, id_col: str, shifts: tuple[int, ...]
) -> DataFrame:
    """Build a blocking ``key`` for each text, pair of edited segments and possible length change in each segment."""
    variants = product(combinations(range(_SEGMENTS), 2), shifts, shifts)
    variants_sql = ", ".join(
        f"({i}, {j}, {shift_i}, {shift_j})" for (i, j), shift_i, shift_j in variants
    )
    exploded = texts.selectExpr("*", "length(text) AS length").selectExpr(
        "*", f"inline(array({variants_sql})) AS (first, second, early, late)"
    )
    with_length = exploded.withColumn("original", expr("length - early - late")).filter(
        "original >= 0"
    )

    def offset_sql(segment: str) -> str:
        return f"int(original * ({segment}) div {_SEGMENTS})"

    prefix = f"left(text, {offset_sql('first')})"
    middle = f"substr(text, {offset_sql('first + 1')} + early + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"substr(text, {offset_sql('second + 1')} + early + late + 1)"
    return with_length.selectExpr(
        id_col,
        f"xxhash64(original, first, second, {prefix}, {middle}, {suffix}) AS key",
    )
