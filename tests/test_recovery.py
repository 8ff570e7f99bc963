"""Tests for the consistency of persisted tables and streams across batches, reruns and crashes."""

import os
import random
from datetime import datetime

import pytest

from tallymill.cli import discover_jobs
from tallymill.sources.keyed_table import KeyedTable
from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    crash_at_commit,
    collect_job_sql,
)

STREAM_INPUTS = {
    "stream_word_counts": "book_texts",
    "stream_author_language": "book_texts",
    "stream_book_page_counts": "book_pages",
    "stream_state_risk": "state_reports",
    "stream_daily_totals": "state_reports",
    "stream_sheet_ratings": "rating_sheets",
    "stream_title_activity": "ratings",
    "stream_request_recommendations": "viewer_requests",
}


@pytest.mark.parametrize(("n_first", "compaction"), [(1, "base"), (5000, "folded")])
def test_keyed_table_keeps_latest_rows_across_compactions(
    spark, tmp_path, n_first, compaction
):
    schema = "key bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, compact_after=3)
    batches = [dict.fromkeys(range(n_first), -1)] + [
        {step % 3: step, 10 + step: step, None: step} for step in range(7)
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        expected |= changes
        table.upsert(
            spark.createDataFrame(list(changes.items()), schema), str(batch_id)
        )
        assert_rows(table.read(), expected.items())
    assert table.batches() == list("01234567")
    assert any(tmp_path.glob(f"*-{compaction}-*"))
    assert_rows(table.read_batch("3"), batches[3].items())


def test_word_count_merge_rejects_changed_initial_load_cutoff(spark, odd_dir, tmp_path):
    discover_jobs()["word_count_merge"](
        spark, odd_dir, first_load_before="2025-01-01", out_dir=str(tmp_path)
    )
    with pytest.raises(ValueError, match="before-2025-01-01"):
        discover_jobs()["word_count_merge"](spark, odd_dir, out_dir=str(tmp_path))


def test_word_count_merge_includes_late_arriving_books(spark, tmp_path):
    def add_books(*books):
        rows = [
            (book_id, None, "a.txt", None, datetime(2024, month, day), text)
            for book_id, month, day, text in books
        ]
        return add_rows(tmp_path, "book_texts", rows)

    merge = discover_jobs()["word_count_merge"]
    out_dir = f"{tmp_path}/out"
    merge(spark, add_books((1, 3, 1, "cat"), (2, 10, 2, "cat dog")), out_dir=out_dir)
    data_dir = add_books((3, 10, 20, "cat emu emu"), (4, 3, 2, "dog"))
    for after_marker in (False, True):
        with crash_at_commit(1, after_marker=after_marker):
            merge(spark, data_dir, out_dir=out_dir)
    assert_rows(
        merge(spark, data_dir, out_dir=out_dir),
        [("cat", 1, 3, 3), ("dog", 0, 2, 2), ("emu", 0, 2, 1)],
    )


@pytest.mark.parametrize("as_files", [False, True])
def test_out_of_order_feed_does_not_overwrite_newer_records(spark, tmp_path, as_files):
    def ingest_feed(feed_id, *states):
        text = "state,date,positive\n" + "".join(
            f"{state},20240501,{feed_id}\n" for state in states
        )
        add_rows(tmp_path / str(feed_id), "state_reports", [])
        data_dir = add_rows(
            tmp_path / str(feed_id),
            "state_feeds",
            [(feed_id, datetime(2024, 5, 1), text)],
        )
        (tmp_path / str(feed_id) / "feed.csv").write_text(text)
        os.utime(f"{data_dir}/feed.csv", (feed_id, feed_id))
        folder = data_dir if as_files else None
        return discover_jobs()["state_report_upsert"](
            spark, data_dir, folder=folder, out_dir=f"{tmp_path}/out"
        )

    ingest_feed(9, "AA")
    ingest_feed(3, "AA", "BB", "CC")
    assert_rows(
        ingest_feed(5, "CC").select("state_code", "positive"),
        [("AA", 9.0), ("BB", 3.0), ("CC", 5.0)],
    )


@pytest.mark.parametrize(
    "name",
    ["word_count_merge", "state_report_upsert", "rating_upsert", "best_match_refresh"],
)
def test_merge_recovers_from_crashes(spark, odd_dir, tmp_path, name):
    job = discover_jobs()[name]
    with crash_at_commit(2, after_marker=False):
        job(spark, odd_dir, out_dir=str(tmp_path))
    with crash_at_commit(1, after_marker=True):
        job(spark, odd_dir, out_dir=str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, out_dir=str(tmp_path)), collect_job_sql()[name], odd_dir
    )


@pytest.mark.parametrize(("name", "table"), STREAM_INPUTS.items())
def test_stream_is_unaffected_by_arrival_order_batching_and_crashes(
    spark, odd_dir, tmp_path, name, table
):
    job = discover_jobs()[name]
    data_dir = str(tmp_path / "in")
    options = {"out_dir": str(tmp_path / "out"), "files_per_batch": 1}
    rows = random.Random(0).sample(EDGE_CASE_ROWS[table], len(EDGE_CASE_ROWS[table]))
    if table == "viewer_requests":
        add_rows(data_dir, "ratings", EDGE_CASE_ROWS["ratings"])

    add_rows(data_dir, table, rows[0::3])
    with crash_at_commit(1, after_marker=True):
        job(spark, data_dir, **options)
    add_rows(data_dir, table, rows[1::3])
    with crash_at_commit(1, after_marker=False):
        job(spark, data_dir, **options)
    add_rows(data_dir, table, rows[2::3])

    expected = job(spark, odd_dir).collect()
    assert_rows(job(spark, data_dir, **options), expected)
    assert_rows(job(spark, data_dir, **options), expected)


def test_stream_quarantines_the_same_pairs_as_the_batch_job(spark, odd_dir, tmp_path):
    for name in ("rating_upsert", "stream_sheet_ratings", "stream_sheet_ratings"):
        discover_jobs()[name](spark, odd_dir, out_dir=str(tmp_path))
    quarantined = (
        spark.read.parquet(f"{tmp_path}/pairs/status=quarantined")
        .drop("grade")
        .collect()
    )
    positions = sorted((row.line_id, row.pair_no) for row in quarantined)
    assert positions == [*((5, n) for n in range(5, 10)), (6, 5), (7, 1)]
    assert_rows(spark.read.parquet(f"{tmp_path}/bad_pairs"), quarantined)
