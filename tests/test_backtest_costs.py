"""Tests for the shuffle cost of backtesting recommendations against later ratings."""

from tallymill.plans import matches, matches_sql
from tests.costs import traffic
from tests.support import add_rows, assert_matches_sql
from tests.test_grade_layout import make_sparse_ratings


def test_finds_new_titles_without_joining_train_and_test_ratings(
    spark, tmp_path, without_broadcasts
):
    rows = make_sparse_ratings(n_each=100)
    data_dir = add_rows(tmp_path, "ratings", rows)
    with traffic(spark) as metrics:
        result_df = matches.recommendation_backtest(spark, data_dir)
        assert_matches_sql(result_df, matches_sql.RECOMMENDATION_BACKTEST, data_dir)
    assert 0 < metrics["shuffled_rows"] < 2.6 * len(rows)
