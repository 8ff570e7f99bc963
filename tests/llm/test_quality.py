"""Tests for the pairwise quality ranker on held-out labels and edge cases."""

import zlib

import numpy as np
import pytest

from tallymill.llm import jobs, quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    clean_document_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"

# Every fourth document is synthetic low-quality text: uppercase with excessive exclamation marks.
MIXED_QUALITY_DOCUMENTS = [
    (
        i,
        (
            generate_text(i, 40 + i % 50)
            if i % 4
            else generate_text(i, 50).upper().replace(" ", "!! ")
        ),
    )
    for i in range(100, 300)
]
QUALITY_LABELS = [(i, int(i % 4 > 0)) for i in range(100, 180)]


def test_predicts_held_out_sample_labels(spark, sample_dir):
    rows = jobs.document_quality(spark, sample_dir).collect()
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_rows(sample_dir, "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_ranker_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.random((2, 50_000, 3))
    left_wins = (rng.random(50_000) < 1 / (1 + np.exp((right - left) @ weights)))[
        :, None
    ]
    ranker = quality.Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert ranker.weights == pytest.approx(weights, abs=0.1)


def test_ranker_learns_from_preference_table(spark):
    features = quality.extract_text_features(documents(spark, MIXED_QUALITY_DOCUMENTS))
    pairs = [(i + 1, i) for i in range(100, 160, 4)] + [(None, 100), (101, 999)]
    ranker = quality.fit_to_preferences(
        features, spark.createDataFrame(pairs, "winner long, loser long"), max_pairs=10
    )
    assert {row.doc_id for row in features.orderBy(ranker.strength()).take(50)} == set(
        range(100, 300, 4)
    )


@pytest.mark.parametrize(
    "share, n_rejected", [(None, 50), (0.0, 0), (0.6, 120), (1.0, 200)]
)
def test_threshold_is_a_quantile_of_all_documents(spark, share, n_rejected):
    scores = quality.score_quality(
        documents(spark, MIXED_QUALITY_DOCUMENTS),
        spark.createDataFrame(QUALITY_LABELS, LABELS_SCHEMA),
        reject_share=share,
    )
    assert scores.filter("predicted = 0").count() == n_rejected


def test_handles_edge_case_documents_and_labels(spark):
    label_rows = [
        *QUALITY_LABELS,
        *QUALITY_LABELS,
        (None, 1),
        (181, None),
        (182, 7),
        (183, 0),
        (183, 1),
        (999, 0),
        (2, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + MIXED_QUALITY_DOCUMENTS)
    )
    labels = with_clashing_columns(spark.createDataFrame(label_rows, LABELS_SCHEMA))
    rows = quality.score_quality(docs, labels).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id
        for doc_id, _ in clean_document_rows(
            EDGE_CASE_DOCUMENTS + MIXED_QUALITY_DOCUMENTS
        )
    )
    assert {row.doc_id for row in rows if row.score == 0} == {1, 2, 3}
    assert len({row.score for row in rows if row.doc_id in (8, 9)}) == 1
    filtered = quality.drop_low_quality(docs, labels)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == sorted(
        row.doc_id for row in rows if row.predicted
    )


@pytest.mark.parametrize("marks", [[], [(100, 0)], [(101, 1)]])
def test_all_documents_pass_without_training_pairs(spark, marks):
    scores = quality.score_quality(
        documents(spark, MIXED_QUALITY_DOCUMENTS),
        spark.createDataFrame(marks, LABELS_SCHEMA),
    )
    assert scores.filter("predicted = 1").count() == len(MIXED_QUALITY_DOCUMENTS)
