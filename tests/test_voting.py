"""Tests for weighted-vote recommendations from many neighbours, including one with a long rating history."""

import random

import pytest

from tallymill.operators.neighbours import nearest_neighbours
from tallymill.operators.voting import compute_weighted_recommendations
from tallymill.plans import matches, matches_sql
from tests.costs import traffic
from tests.support import add_rows, assert_matches_sql, assert_rows, settings
from tests.test_neighbours import as_table, make_random_grades


def make_dirty_ratings(ratings):
    """Flatten per-user ratings into table rows, adding synthetic duplicate and incomplete records."""
    records = [
        (person, *record)
        for person, titles in ratings.items()
        for record in titles.items()
    ]
    records += [
        (None, "hit0", 1),
        ("shared", None, 1),
        ("ungraded", "hit0", None),
        ("", "", 1),
        ("", "hit0", 1),
    ]
    rows = [(i, *record, None) for i, record in enumerate(records)]
    return rows + rows[::3]


def test_votes_that_cannot_reach_top_k_are_pruned_before_shuffle(spark):
    rng, expected, edges = random.Random(0), [], []
    ratings = {
        f"p{n}": {f"t{n}/{i}": rng.randint(1, 10) for i in range(20)}
        for n in range(200)
    }
    ratings["shared"] = {
        f"t{n}/{i}": rng.randint(1, 10) for n in range(200) for i in range(10)
    }
    for n in range(200):
        neighbours, votes = [
            "shared",
            *(f"p{(n + offset) % 200}" for offset in range(1, 61)),
        ], {}
        edges += [(f"p{n}", neighbour, 0) for neighbour in neighbours]
        for title, grade in (
            vote for neighbour in neighbours for vote in ratings[neighbour].items()
        ):
            votes.setdefault(title, []).append(grade)
        ranked = sorted(
            (-sum(v) / len(v), -len(v), title)
            for title, v in votes.items()
            if title not in ratings[f"p{n}"]
        )
        expected += [
            (f"p{n}", rank, title, -mean, -count)
            for rank, (mean, count, title) in enumerate(ranked[:5], 1)
        ]
    neighbours_df = spark.createDataFrame(edges, ["person", "other_person", "distance"])
    grades_df = as_table(spark, ratings)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}), traffic(
        spark
    ) as metrics:
        assert_rows(
            compute_weighted_recommendations(neighbours_df, grades_df), expected
        )
    assert 0 < metrics["shuffled_rows"] < 200 * 60 * 20 / 2


def test_shuffle_bytes_per_vote_are_bounded(spark, without_broadcasts):
    rng = random.Random(0)
    n_persons = 200
    n_neighbours = 40
    n_titles = 100
    ratings = {
        f"p{n}": {
            f"t{title}": rng.randint(1, 10)
            for title in rng.sample(range(5000), n_titles)
        }
        for n in range(n_persons)
    }
    ratings["shared"] = {f"t{title}": rng.randint(1, 10) for title in range(0, 5000, 2)}
    edges = [
        (f"p{n}", f"p{(n + offset + 1) % n_persons}", 0)
        for n in range(n_persons)
        for offset in range(n_neighbours)
    ]
    neighbours_df = spark.createDataFrame(edges, ["person", "other_person", "distance"])
    grades_df = as_table(spark, ratings)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}), traffic(
        spark
    ) as metrics:
        assert (
            len(compute_weighted_recommendations(neighbours_df, grades_df).collect())
            == 5 * n_persons
        )
    assert 0 < metrics["shuffled_bytes"] < 9 * n_persons * n_neighbours * n_titles


@pytest.mark.parametrize(
    "given", [(-128, 0, 127), (-129, 5, 128), (-(2**31), 32768, 2**31 - 1)]
)
def test_vote_aggregation_handles_extreme_grades_and_dirty_rows(spark, tmp_path, given):
    data_dir = add_rows(
        tmp_path,
        "ratings",
        make_dirty_ratings(make_random_grades(seed=3, n_persons=200, grades=given)),
    )
    grades_df = matches._grades(spark, data_dir)
    # Means of very large grades are not accurate to six decimals, so compare all candidates and ignore their ranks.
    candidates_df = compute_weighted_recommendations(
        nearest_neighbours(grades_df, 10, 3), grades_df, k=500, long_history=12
    )
    sql = matches_sql.NEIGHBOUR_WEIGHTED_RECOMMENDATIONS.replace(
        "QUALIFY rank <= 5", ""
    )
    assert_matches_sql(
        candidates_df.drop("rank"),
        f"SELECT * EXCLUDE (rank) FROM ({sql})",
        data_dir,
        4 * max(given),
    )
