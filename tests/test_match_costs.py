"""Jobs that use every user's best match must not replicate the per-title posting lists to each task."""

import random
from datetime import datetime

import pytest

from tallymill.cli import discover_jobs
from tests.costs import traffic
from tests.support import add_rows, assert_matches_sql, collect_job_sql, settings

JOBS = [
    "best_match_refresh",
    "recommend_all",
    "taste_groups",
    "best_match_all",
    "recommendation_backtest",
]


@pytest.mark.parametrize("name", JOBS)
def test_posting_lists_are_not_replicated_to_every_task(spark, tmp_path, name):
    rng = random.Random(0)
    early = datetime(2024, 1, 1)
    late = datetime(2024, 12, 30)
    views = [
        (f"p{n}", title, early)
        for n in range(950)
        for title in rng.sample("abcdefghijklm", 12)
    ]
    views += [(f"p{n}", "new", late) for n in range(950)]
    rows = [
        (n, person, title, rng.randint(1, 10), rated_at)
        for n, (person, title, rated_at) in enumerate(views)
    ]
    data_dir = add_rows(tmp_path, "ratings", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "48"}), traffic(
        spark
    ) as metrics:
        assert_matches_sql(
            discover_jobs()[name](spark, data_dir), collect_job_sql()[name], data_dir
        )
    assert 0 < metrics["shuffled_bytes"] < 160 * len(rows)
