"""Check neighbour search and its downstream jobs against brute force. Small limits force every search strategy."""

import math
import random
from collections import defaultdict

import pytest

from tallymill.operators.graphs import find_match_components
from tallymill.operators.neighbours import (
    SearchLimits,
    assured_share,
    nearest_neighbours,
)
from tallymill.operators.voting import compute_weighted_recommendations
from tallymill.plans import matches, matches_sql, sheets
from tallymill.sources.workspace import materialize
from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import add_rows, assert_matches_sql, assert_rows

LOW_SKEW_LIMITS = SearchLimits(crowd=6, spare_heads=1)


def make_random_grades(seed, n_persons=150, grades=(1, 2, 3, 4)):
    """Generate random ratings for long-tail titles, popular titles and one title rated by nearly everyone.

    Includes a user who rated half of all titles and a group of users with identical ratings.
    """
    rng = random.Random(seed)
    ratings = defaultdict(dict)
    for i in range(n_persons):
        titles = {f"tail{rng.randrange(n_persons)}" for _ in range(rng.randrange(4))}
        titles |= {
            f"hit{rank}"
            for rank in range(12)
            if rng.random() < (0.9 if i % 25 == 0 else 0.6 / (rank + 1))
        }
        titles |= {"blockbuster"} if rng.random() < 0.9 else set()
        ratings[f"{rng.choice('aZż')}{i}"] = {
            title: rng.choice(grades) for title in sorted(titles)
        }
    all_titles = sorted({title for titles in ratings.values() for title in titles})
    ratings["shared"] = {
        title: rng.choice(grades) for title in all_titles[:13] + all_titles[13::2]
    }
    for i in range(20):
        ratings[f"twin{i}"] = {
            "hit0": grades[0],
            "hit5": grades[1],
            "hit7": grades[1],
            "tail1": grades[0],
        }
    return ratings


def make_disjoint_grades(seed):
    """Generate ratings with users and titles namespaced by seed, so one search can cover many independent datasets."""
    ratings = make_random_grades(
        seed, n_persons=(20, 150, 250)[seed % 3], grades=range(2 + seed % 7)
    )
    return {
        f"{name}/{seed}": {
            f"{title}/{seed}": ratings[name][title] for title in ratings[name]
        }
        for name in ratings
    }


def as_table(spark, ratings):
    rows = [
        (person, title, grade)
        for person, titles in ratings.items()
        for title, grade in titles.items()
    ]
    return materialize(
        spark.createDataFrame(rows, "person string, title string, grade int")
    )


def names(spark, persons):
    return spark.createDataFrame([(person,) for person in persons], "person string")


def brute_force_neighbours(ratings, k=1, min_common=1, seekers=None, among=None):
    rows = []
    for person in seekers or ratings:
        candidates = []
        for other in set(among or ratings) - {person}:
            common_titles = ratings[person].keys() & ratings[other].keys()
            if len(common_titles) >= min_common:
                distance = sum(
                    (ratings[person][title] - ratings[other][title]) ** 2
                    for title in common_titles
                )
                candidates.append((distance, -len(common_titles), other))
        rows += [
            (person, rank, other, -n, dist)
            for rank, (dist, n, other) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("k", "min_common"), [(1, 1), (3, 2), (10, 3)])
@pytest.mark.parametrize(
    "limits",
    [
        SearchLimits(),
        LOW_SKEW_LIMITS,
        SearchLimits(40, history=12, spare_heads=0),
        SearchLimits(6, tile_entries=300),
    ],
    ids=["lists", "cells", "few crowds", "small tiles"],
)
def test_every_search_strategy_matches_brute_force(spark, limits, k, min_common):
    datasets = [
        make_disjoint_grades(seed)
        for seed in range(k * limits.crowd, k * limits.crowd + 20)
    ]
    all_ratings = {
        person: titles for ratings in datasets for person, titles in ratings.items()
    }
    result_df = nearest_neighbours(
        as_table(spark, all_ratings), k, min_common, limits=limits
    )
    assert_rows(
        result_df,
        [
            row
            for ratings in datasets
            for row in brute_force_neighbours(ratings, k, min_common)
        ],
    )


def test_search_is_exact_without_broadcasts(spark, without_broadcasts):
    ratings = make_random_grades(seed=0)
    assert_rows(
        nearest_neighbours(as_table(spark, ratings), 2, limits=LOW_SKEW_LIMITS),
        brute_force_neighbours(ratings, 2),
    )


@pytest.mark.parametrize(
    "limits", [SearchLimits(), LOW_SKEW_LIMITS], ids=["lists", "cells"]
)
def test_search_filters_query_and_candidate_users(spark, limits):
    ratings = make_random_grades(seed=1)
    queries = sorted(ratings)[::2]
    candidates = sorted(ratings)[::3]
    result_df = nearest_neighbours(
        as_table(spark, ratings),
        2,
        seekers=names(spark, queries),
        among=names(spark, candidates),
        limits=limits,
    )
    assert_rows(
        result_df, brute_force_neighbours(ratings, 2, seekers=queries, among=candidates)
    )


@pytest.mark.parametrize("role", ["seekers", "among"])
def test_search_with_single_query_or_candidate_user(spark, role):
    ratings = make_random_grades(seed=6, n_persons=400)
    result_df = nearest_neighbours(
        as_table(spark, ratings), 2, **{role: names(spark, ["twin7"])}
    )
    assert_rows(result_df, brute_force_neighbours(ratings, 2, **{role: ["twin7"]}))


def test_extreme_grades_do_not_overflow(spark):
    ratings = make_random_grades(
        seed=2, n_persons=40, grades=(-(2**31), 2**31 - 1, 2**31 - 2)
    )
    assert_rows(
        nearest_neighbours(as_table(spark, ratings), 30, 2, limits=LOW_SKEW_LIMITS),
        brute_force_neighbours(ratings, 30, 2),
    )


def make_skewed_grades():
    """Generate ratings from 1 to 10 where most users overlap only on a few of 25 titles with hundreds of raters."""
    rng, ratings = random.Random(0), {}
    for i in range(900):
        titles = {
            f"hit{j}" for j in range(25) if rng.random() < (0.7 if i % 30 == 0 else 0.2)
        }
        titles |= {f"tail{rng.randrange(900)}" for _ in range(4)}
        ratings[f"p{i}"] = {title: rng.randint(1, 10) for title in sorted(titles)}
    return ratings


def test_approximate_matches_have_exact_scores_and_90_percent_are_in_top_3(
    spark, tmp_path, caplog
):
    ratings = make_skewed_grades()
    rows = [(i, *row, None) for i, row in enumerate(as_table(spark, ratings).collect())]
    results = matches.approx_best_match(
        spark, add_rows(tmp_path, "ratings", rows)
    ).collect()
    assert "searching exactly" not in caplog.text
    candidates = defaultdict(dict)
    for person, _, other, n_common, distance in brute_force_neighbours(
        ratings, len(ratings), 3
    ):
        candidates[person][other] = (n_common, 1 / (1 + math.sqrt(distance)))
    assert len({row.person for row in results}) == len(results)
    assert all(
        candidates[row.person][row.neighbour] == (row.n_common, row.score)
        for row in results
    )
    near_best = [
        row
        for row in results
        if sum(score > row.score for _, score in candidates[row.person].values()) <= 2
    ]
    assert len(near_best) >= 0.9 * len(candidates)


def test_audit_distinguishes_exact_from_degraded_matches(spark):
    grades_df = as_table(spark, make_skewed_grades())
    exact_df = materialize(nearest_neighbours(grades_df, 1, 3))
    assert assured_share(exact_df, grades_df, 3, 3, 50) == 1
    assert (
        assured_share(
            exact_df.selectExpr("person", "distance + 500 AS distance"),
            grades_df,
            3,
            3,
            50,
        )
        < 0.1
    )


@pytest.mark.parametrize("shortlist", [1, 32])
def test_long_history_lookup_does_not_change_recommendations(
    spark, tmp_path, shortlist
):
    grades_df = as_table(spark, make_random_grades(seed=5))
    data_dir = add_rows(
        tmp_path,
        "ratings",
        [(i, *row, None) for i, row in enumerate(grades_df.collect())],
    )
    neighbours_df = nearest_neighbours(grades_df, 10, 3)
    recommendations_df = compute_weighted_recommendations(
        neighbours_df, grades_df, long_history=5, shortlist=shortlist
    )
    assert_matches_sql(
        recommendations_df, matches_sql.NEIGHBOUR_WEIGHTED_RECOMMENDATIONS, data_dir
    )


def test_recommendations_for_single_user_or_user_list(spark, tmp_path, odd_dir):
    add_rows(tmp_path, "movies", EDGE_CASE_ROWS["movies"])
    data_dir = add_rows(tmp_path, "rating_sheets", EDGE_CASE_ROWS["rating_sheets"][:4])
    report_df = sheets.recommendation_report(
        spark, data_dir, persons=["u1", "u4", "unknown"]
    )
    expected = [("u1", 1, "u2", "żółw", "ŻÓŁW"), ("u1", 2, "u2", "delta", None)]
    assert_rows(
        report_df.select("person", "rank", "best_match", "title", "display_title"),
        expected,
    )
    expected_p1 = (
        matches.recommend_all(spark, odd_dir).filter("person = 'p1'").collect()
    )
    assert_rows(matches.recommend_all(spark, odd_dir, persons="p1"), expected_p1)


def test_connected_components_handle_long_chains(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)] + [("c040", "c039")]
    edges_df = spark.createDataFrame(
        [*chain, ("alone", "alone")], "person string, target string"
    )
    assert_rows(
        find_match_components(edges_df),
        [("alone", "alone", 1), *((person, "c000", 41) for person, _ in chain)],
    )


def test_connected_components_reject_cycles_longer_than_two(spark):
    edges_df = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a")], "person string, target string"
    )
    with pytest.raises(ValueError, match="cycle"):
        find_match_components(edges_df)
