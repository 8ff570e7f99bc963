"""Check join, ranking, sketch and search operators against naive reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tallymill.operators.joins import skew_join, lookup_join, repeated_join
from tallymill.operators.ranking import rank_rows, top_per_group
from tallymill.operators.sketches import find_frequent_words
from tallymill.operators.vectors import find_nearest_points
from tallymill.plans import library, states, titles
from tallymill.plans.library_sql import WORDS_CTE
from tallymill.plans.states_sql import UNPIVOT_MEASURES_EXPRS, REPORTS_CTE
from tallymill.sources.workspace import measure
from tests.support import add_rows, assert_rows, get_query_plan, run_sql, settings


def make_skewed_df(spark, n_rows, value_col):
    """Build a DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    return spark.range(n_rows).selectExpr(key_expr, f"id AS {value_col}")


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how):
    df = make_skewed_df(spark, 12_000, "a")
    lookup_df = spark.range(0, 12_000, 2).selectExpr("id AS key", "-id AS b")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_left_part" in get_query_plan(joined_df)
    assert_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_left_join_spreads_hot_null_key_across_partitions(spark, without_broadcasts):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id AS a")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            df, spark.range(60_000).selectExpr("id AS key", "-id AS b"), ["key"], "left"
        )
        assert joined_df.count() == 60_000 and largest_partition_share(joined_df) < 0.15


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(2000).selectExpr("id", "repeat('x', 400) AS text")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(df, lookup_df, ["id"], "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" not in get_query_plan(
            lookup_join(df, lookup_df, ["id"], "left")
        )


def test_skew_join_balances_partitions_when_both_sides_are_skewed(
    spark, without_broadcasts
):
    left_df = make_skewed_df(spark, 900, "a")
    right_df = make_skewed_df(spark, 600, "b")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_join(left_df, right_df, ["key"])
        assert largest_partition_share(joined_df) < 0.15
        assert_rows(joined_df, left_df.join(right_df, "key").collect())


def test_repeated_join_spreads_a_hot_key_and_releases_its_cache(
    spark, without_broadcasts
):
    df = make_skewed_df(spark, 60_000, "a")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS b")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}), repeated_join(
        measure(df), ["key"]
    ) as join:
        assert largest_partition_share(join(lookup_df)) < 0.15
        assert_rows(join(lookup_df), df.join(lookup_df, "key").collect())
    assert "InMemory" not in get_query_plan(join(lookup_df))


def test_measure_counts_filtered_rows_and_aggregates_all_rows(spark):
    measured = measure(spark.range(10), keep=col("id") > 6, total=F.sum("id"))
    assert (
        measured.rows.count(),
        measured.n_rows,
        measured.n_bytes,
        measured.totals,
    ) == (3, 3, 24, {"total": 45})


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_query_plan(
        top_per_group(make_skewed_df(spark, 100, "a"), ["key"], ["a"], 3)
    )


def test_ranks_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id * 37 % 11 AS n")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.n, row.id))
    totals = accumulate(row.n for row in sorted_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_rows(df, [desc("n"), "id"], running_total_of="n")
        assert "SinglePartition" not in get_query_plan(ranked_df)
        assert_rows(
            ranked_df,
            [
                (*row, rank, total)
                for rank, (row, total) in enumerate(zip(sorted_rows, totals), 1)
            ],
        )


@pytest.mark.parametrize(
    ("n_points", "dimensions", "tile_size"),
    [(1, 2, 10), (2, 1, 10), (600, 3, 25), (300, 20, 1000)],
)
def test_nearest_points_match_brute_force(spark, n_points, dimensions, tile_size):
    vectors = np.random.default_rng(0).integers(0, 12, (n_points, dimensions)) / 12
    vectors[::3] = 0
    names = [f"p{i:03d}" for i in range(n_points)]
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * n_points
    )
    nearest = distances.round(10).argmin(axis=1)
    expected = [
        (names[i], names[j], float(distances[i, j])) for i, j in enumerate(nearest)
    ]
    points_df = spark.createDataFrame(
        list(zip(names, vectors.tolist())), "name string, vector array<double>"
    )
    assert_rows(
        find_nearest_points(points_df, tile_size), expected if n_points > 1 else []
    )


def test_nearest_points_resolve_distances_beyond_single_precision(spark):
    rng = np.random.default_rng(0)
    vectors = rng.random((5, 50)).repeat(40, axis=0) + rng.normal(0, 1e-8, (200, 50))
    vectors[::20] = rng.random((10, 50))
    names = [f"p{i:03d}" for i in range(200)]
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * 200
    )
    expected = [
        (name, names[j]) for name, j in zip(names, distances.round(10).argmin(axis=1))
    ]
    points_df = spark.createDataFrame(
        list(zip(names, vectors.tolist())), "name string, vector array<double>"
    )
    assert_rows(find_nearest_points(points_df).select("name", "nearest"), expected)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_fuzzy_matching_finds_all_titles_within_two_edits(spark, tmp_path):
    # The titles and their misspellings are synthetic.
    rng = random.Random(0)
    catalogue = [
        "".join(rng.choices("AbŻ😀 ", k=length)) for length in list(range(30)) * 3
    ]
    rated_titles = []
    for title in catalogue * 8:
        chars = list(title.lower())
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "😀"])
        rated_titles.append("".join(chars))
    expected = []
    for title in set(rated_titles) - {known.lower() for known in catalogue}:
        text = title.strip(" ")
        candidates = [
            (i, known)
            for i, known in enumerate(catalogue)
            if abs(len(known) - len(text)) <= 2
        ]
        distance, *movie = min(
            [(edit_distance(text, movie[1].lower()), *movie) for movie in candidates],
            default=[3],
        )
        expected.append(
            (
                title,
                rated_titles.count(title),
                *((*movie, distance) if distance <= 2 else [None] * 3),
            )
        )
    add_rows(
        tmp_path,
        "movies",
        [(i, title, *[None] * 4) for i, title in enumerate([*catalogue, None])],
    )
    ratings = [
        (i, None, title, None, None) for i, title in enumerate([*rated_titles, None])
    ]
    assert_rows(
        titles.title_spelling_matches(
            spark, add_rows(tmp_path, "ratings", ratings * 2)
        ),
        expected,
    )


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {WORDS_CTE} SELECT if(grouping(b.author) = 1, 'all', 'author'), coalesce(b.author, ''), count(word),
        count(DISTINCT word) FROM book_texts b LEFT JOIN words USING (book_id) GROUP BY ROLLUP (b.author)
        HAVING grouping(b.author) = 1 OR b.author IS NOT NULL"""
    estimates = sorted(library.approx_vocabulary_size(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(run_sql(sql, data_dir)[1]), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.03)


def test_frequent_words_job_is_within_error_bounds(spark, data_dir):
    counts = Counter(
        dict(
            run_sql(
                f"WITH {WORDS_CTE} SELECT word, count(*) FROM words GROUP BY word",
                data_dir,
            )[1]
        )
    )
    assert_within_bounds(
        library.approx_frequent_words(spark, data_dir),
        counts,
        support=0.001,
        error=0.0001,
    )


def test_frequent_words_stay_within_error_bounds_when_sketch_is_full(spark):
    words = [f"w{rank}" for rank in np.random.default_rng(0).zipf(1.2, 50_000)]
    texts_df = spark.createDataFrame(
        [(" ".join(words[start::100]),) for start in range(100)], "text string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_within_bounds(
            find_frequent_words(texts_df, col("text"), 0.02, 0.01),
            Counter(words),
            support=0.02,
            error=0.01,
        )


def assert_within_bounds(result_df, exact_counts, support, error):
    rows = result_df.collect()
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= support * total} <= {
        row.word for row in rows
    }
    for word, approx_n, n_total in rows:
        assert n_total == total
        assert (
            (support - error) * total
            <= approx_n
            <= exact_counts[word]
            <= approx_n + error * total
        )


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    sql = f"""WITH {REPORTS_CTE} SELECT (report_date, measure), list(value ORDER BY value)
        FROM (SELECT *, {UNPIVOT_MEASURES_EXPRS} FROM daily) WHERE value IS NOT NULL GROUP BY ALL"""
    sorted_values = dict(run_sql(sql, data_dir)[1])
    rows = states.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(sorted_values)
    for day, measure, percentile, n, estimate in rows:
        assert n == len(sorted_values[day, measure])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values[day, measure], 1)
            if value == estimate
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.01 * n + 1
