"""Tests that compare jobs with their reference SQL on sample and edge-case data, and run every job on empty tables."""

import pytest

from tallymill.cli import discover_jobs
from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import add_rows, assert_matches_sql, collect_job_sql


@pytest.mark.parametrize("name", collect_job_sql())
def test_job_matches_reference_sql(spark, data_dir, odd_dir, name):
    # Widen the tolerance: edge-case ratings of +/-2**31 cancel in a floating-point sum whose order depends on the engine.
    magnitude = 2**31 if (name, data_dir) == ("bias_adjusted_grades", odd_dir) else 1
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir),
        collect_job_sql()[name],
        data_dir,
        magnitude,
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    expected_totals = {
        "archive_word_sum": [(0, 0, 0, 0)],
        "approx_vocabulary_size": [("all", "", 0, 0)],
    }
    assert discover_jobs()[name](spark, empty_dir).collect() == expected_totals.get(
        name, []
    )


def test_noun_jobs_can_use_stored_lexicon(spark, odd_dir, tmp_path):
    discover_jobs()["noun_lexicon"](spark, odd_dir, out_dir=str(tmp_path))
    books_only_dir = add_rows(tmp_path, "book_texts", EDGE_CASE_ROWS["book_texts"])
    result_df = discover_jobs()["author_top_nouns"](
        spark, books_only_dir, nouns_dir=f"{tmp_path}/nouns"
    )
    assert_matches_sql(result_df, collect_job_sql()["author_top_nouns"], odd_dir)
