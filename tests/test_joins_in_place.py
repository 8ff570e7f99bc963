"""Ratings partitioned by user are not reshuffled when joined or grouped by user."""

from datetime import datetime

import pytest

from tallymill.cli import discover_jobs
from tallymill.operators.neighbours import nearest_neighbours
from tallymill.plans import matches
from tallymill.sources.workspace import materialize_partitioned
from tests.costs import traffic
from tests.support import add_rows, assert_matches_sql, collect_job_sql, settings
from tests.test_grade_layout import make_sparse_ratings
from tests.test_neighbours import make_random_grades
from tests.test_voting import make_dirty_ratings


@pytest.fixture
def many_persons(spark):
    """Prevent broadcasting a few hundred users, and use more shuffle partitions than the ratings have."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": "6",
        },
    ):
        yield


def test_refresh_shuffles_ratings_once_per_search(spark, tmp_path, many_persons):
    rows = make_sparse_ratings(n_each=200)
    rows += [
        (len(rows) + i, f"p{i}", "new", i % 10, datetime(2024, 12, 30))
        for i in range(500)
    ]
    data_dir = add_rows(tmp_path, "ratings", rows)
    with traffic(spark) as metrics:
        assert_matches_sql(
            matches.best_match_refresh(spark, data_dir),
            collect_job_sql()["best_match_refresh"],
            data_dir,
        )
    assert 0 < metrics["shuffled_rows"] < 3.6 * len(rows)


@pytest.mark.parametrize(
    "name",
    ["recommend_all", "best_match_refresh", "neighbour_weighted_recommendations"],
)
def test_salting_user_histories_does_not_change_results(
    spark, tmp_path, without_broadcasts, name
):
    ratings = make_random_grades(seed=9)
    # Synthetic duplicates turn two users with short histories into hot keys. Each is another user's best match.
    for role, size in (("hot", 20), ("fan", 4)):
        ratings |= {f"{role}{n}": {f"x{n}/{i}": i for i in range(size)} for n in (0, 1)}
    ratings["fan0"] |= {"unseen": 1}
    rows = [
        (*row[:-1], datetime(2024, 12, 1 + row[0] % 28))
        for row in make_dirty_ratings(ratings)
    ]
    data_dir = add_rows(
        tmp_path,
        "ratings",
        rows + 200 * [row for row in rows if row[1] in ("hot0", "hot1")],
    )
    assert (
        matches._grades(spark, data_dir)
        .filter("_part > 0")
        .select("person")
        .distinct()
        .count()
        == 2
    )
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), collect_job_sql()[name], data_dir
    )


def test_adaptive_execution_is_restored_after_failed_checkpoint(spark):
    with pytest.raises(Exception, match="broken"):
        materialize_partitioned(spark.range(1).selectExpr("int(raise_error('broken'))"))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
