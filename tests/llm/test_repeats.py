"""Tests for passage deduplication against a brute-force sliding-window comparison."""

import random

import pytest

from tallymill.llm import jobs, jobs_sql
from tallymill.llm.repeats import drop_duplicate_passages, remove_duplicate_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    documents,
    generate_text,
    with_clashing_columns,
    clean_document_rows,
    split_words,
)
from tests.support import assert_rows, get_query_plan


def assert_matches_brute_force(result, rows, width):
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(clean_document_rows(rows)):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        starts = [
            i
            for i, window in enumerate(windows)
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        removed = {i for start in starts for i in range(start, start + width)}
        boundaries = sorted(removed ^ {i + 1 for i in removed})
        spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                spans,
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.removed_spans, split_words(r.text))
        for r in result.collect()
    ]
    assert sorted(actual) == expected


def test_sample_results_match_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, sample_dir),
        jobs_sql.REPEATED_PASSAGES,
        sample_dir,
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    result = remove_duplicate_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result.collect()
    assert (
        get_query_plan(result).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


@pytest.mark.parametrize("width", [1, 7, 10])
def test_overlapping_passages_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(40)))) for i in range(150)]
    assert_matches_brute_force(
        remove_duplicate_passages(
            documents(spark, rows), min_words=width, shard_bytes=500
        ),
        rows,
        width,
    )


def test_min_length_boundary_at_every_alignment(spark):
    rows = []
    for prefix_length in range(26):
        for length in (49, 50):
            passage = generate_text(f"{prefix_length} {length}", length)
            rows.append((len(rows), f"{'x ' * prefix_length}{passage} y"))
            rows.append((len(rows), f"{generate_text(len(rows), 11)} {passage} z"))
    assert_matches_brute_force(
        remove_duplicate_passages(documents(spark, rows)), rows, 50
    )


def test_handles_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "la " * 500), (21, "la " * 60 + "end")]
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_duplicate_passages(docs)
    assert_matches_brute_force(result, rows, 50)
    assert_rows(
        result.filter("doc_id = 1").select("text", "others", "`x.y z`"),
        [(None, "mine", "mine")],
    )
    deduplicated = drop_duplicate_passages(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert {row.doc_id for row in docs.collect()} - {
        row.doc_id for row in deduplicated.collect()
    } == {None, 9, 2**63 - 1}


def test_preserves_whitespace_around_removed_spans(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c\n")])
    assert_rows(
        remove_duplicate_passages(docs, min_words=3).select("text"),
        [("a b c",), (" x\n\ny\nz ",)],
    )
