"""Tests for the best-match refresh, which chooses between two incremental searches and one full search."""

from datetime import datetime

from tallymill.operators.neighbours import nearest_neighbours
from tallymill.plans import matches, matches_sql
from tests.support import add_rows, assert_matches_sql
from tests.test_neighbours import names, make_random_grades
from tests.test_voting import make_dirty_ratings


def test_refresh_handles_dirty_rows_and_null_timestamps(
    spark, tmp_path, without_broadcasts
):
    timestamps = {0: None, 1: datetime(2024, 12, 30)}
    rows = [
        (*row[:-1], timestamps.get(row[0] % 150, datetime(2024, 1, 1)))
        for row in make_dirty_ratings(make_random_grades(seed=8))
    ]
    data_dir = add_rows(tmp_path, "ratings", rows)
    assert_matches_sql(
        matches.best_match_refresh(spark, data_dir),
        matches_sql.BEST_MATCH_REFRESH,
        data_dir,
    )
