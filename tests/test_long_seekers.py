"""Tests for query histories that exceed the tile limit, as popular titles do in item-item search."""

from tallymill.operators.neighbours import SearchLimits, nearest_neighbours
from tests.costs import traffic
from tests.support import assert_rows
from tests.test_neighbour_blocks import make_popular_title_grades
from tests.test_neighbours import as_table, brute_force_neighbours


def test_long_and_short_queries_share_stored_posting_lists(spark):
    ratings = make_popular_title_grades()
    grades_df = as_table(spark, ratings)
    limits = SearchLimits(history=20, tile_entries=4000)
    with traffic(spark) as metrics:
        assert_rows(
            nearest_neighbours(grades_df, 5, 3, limits=limits),
            brute_force_neighbours(ratings, 5, 3),
        )
    assert 0 < metrics["shuffled_bytes"] < 1_000_000
