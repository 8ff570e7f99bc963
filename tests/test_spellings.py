"""Tests for fuzzy title matching against a catalogue that is small on disk but has a large index."""

import hashlib

from tallymill.plans import titles
from tests.costs import traffic
from tests.support import add_rows, assert_rows, settings

# The titles and their misspellings are synthetic.
NAMES = [hashlib.sha256(str(i).encode()).hexdigest()[:12] for i in range(8000)]


def assert_bounded_driver_bytes(spark, base_dir, job, expected):
    add_rows(
        base_dir,
        "movies",
        [
            (movie_id, name, None, None, None, None)
            for movie_id, name in enumerate(NAMES)
        ],
    )
    data_dir = add_rows(
        base_dir,
        "ratings",
        [(n, "Ann", f"{name}!", 5, None) for n, name in enumerate(NAMES[:1000])],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}), traffic(
        spark
    ) as metrics:
        assert_rows(job(spark, data_dir), expected)
    assert 0 < metrics["driver_bytes"] < 1_500_000


def test_spelling_matches_do_not_collect_index_to_driver(spark, tmp_path):
    expected = [
        (f"{name}!", 1, movie_id, name, 1) for movie_id, name in enumerate(NAMES[:1000])
    ]
    assert_bounded_driver_bytes(
        spark, tmp_path, titles.title_spelling_matches, expected
    )


def test_title_repair_does_not_collect_index_to_driver(spark, tmp_path):
    expected = [
        ("Ann", name, movie_id, 5, 1) for movie_id, name in enumerate(NAMES[:1000])
    ]
    assert_bounded_driver_bytes(spark, tmp_path, titles.ratings_title_repair, expected)
