"""Tests for neighbour search on inputs large enough to trigger pairwise comparison of stored user blocks."""

import random

import pytest

from tallymill.operators.neighbours import (
    SearchLimits,
    approximate_best_matches,
    nearest_neighbours,
)
from tests.costs import traffic
from tests.support import assert_rows
from tests.test_neighbours import as_table, brute_force_neighbours

SMALL_TILES = SearchLimits(crowd=250, tile_entries=4000)


def make_popular_title_grades(grades=range(1, 6)):
    """Generate 30 titles with about 150 raters each, three very popular titles, and a user who rated them all."""
    rng = random.Random(0)
    title_probs = {f"t{i}": 0.6 if i < 3 else 0.25 for i in range(33)}
    ratings = {
        f"p{i}": {
            title: rng.choice(grades)
            for title, prob in title_probs.items()
            if rng.random() < prob
        }
        for i in range(600)
    }
    return ratings | {"shared": dict.fromkeys(title_probs, grades[0])}


@pytest.mark.parametrize(
    ("k", "min_common", "grades"),
    [(1, 1, range(1, 6)), (10, 3, (-(2**31), 2**31 - 1, 5))],
)
def test_block_search_matches_brute_force(spark, k, min_common, grades):
    ratings = make_popular_title_grades(grades)
    result_df = nearest_neighbours(
        as_table(spark, ratings), k, min_common, limits=SMALL_TILES
    )
    assert_rows(result_df, brute_force_neighbours(ratings, k, min_common))


def test_approximate_match_shuffle_stays_bounded_with_more_tiles(spark):
    grades_df = as_table(spark, make_popular_title_grades())
    results = []
    shuffle_bytes = []
    for limits in (SearchLimits(crowd=250), SMALL_TILES):
        with traffic(spark) as metrics:
            results.append(
                sorted(approximate_best_matches(grades_df, limits=limits).collect())
            )
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert results[0] == results[1]
    assert 0 < shuffle_bytes[1] < 3 * shuffle_bytes[0]
