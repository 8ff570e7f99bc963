"""Tests that stored ratings are partitioned by person, so per-person aggregations do not shuffle more with more tasks."""

import random
from datetime import datetime

from tallymill.plans import matches, matches_sql
from tests.costs import traffic
from tests.support import add_rows, assert_matches_sql, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_sparse_ratings(n_each=20):
    """Generate ratings for 500 people, each rating ``n_each`` of 2,000 titles: two in January, the rest in December."""
    rng = random.Random(0)
    views = [
        (person, *view)
        for person in range(500)
        for view in enumerate(rng.sample(range(2000), n_each))
    ]
    return [
        (
            rating_id,
            f"p{person}",
            f"t{title}",
            rng.randint(1, 10),
            datetime(2024, 1 if position < 2 else 12, 1),
        )
        for rating_id, (person, position, title) in enumerate(views)
    ]


def test_counting_titles_per_person_does_not_shuffle_ratings(spark, tmp_path):
    rows = make_sparse_ratings()
    data_dir = add_rows(tmp_path, "ratings", rows)
    assert_matches_sql(
        matches.best_match_all(spark, data_dir), matches_sql.BEST_MATCH_ALL, data_dir
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        ratings_df = matches._grades(spark, data_dir)
        with traffic(spark) as metrics:
            person_counts = ratings_df.groupBy("person").count().collect()
    assert metrics["shuffled_rows"] == len(person_counts) == 500


def test_skewed_person_key_is_spread_across_partitions(spark, tmp_path):
    rows = [(i, "shared", f"t{i // 2}", i % 2, None) for i in range(20_000)]
    with settings(spark, MANY_PARTITIONS_CONF):
        ratings_df = matches._grades(spark, add_rows(tmp_path, "ratings", rows))
    assert ratings_df.groupBy("grade").count().collect() == [(1, 10_000)]
    assert (
        max(
            n
            for _, n in ratings_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        < 2500
    )
