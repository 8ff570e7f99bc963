"""Tests for language model token counts, probability normalization and held-out performance."""

import math
import random
import zlib
from collections import Counter

import pytest

from tallymill.llm import jobs
from tallymill.llm.language_model import LanguageModel
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    clean_document_rows,
    split_words,
)
from tests.support import assert_rows


def tokenize_with_eos(text):
    return [*split_words(text.translate(ASCII_LOWERCASE_MAP)), None]


def compute_unigram_scores(rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in tokenize_with_eos(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize_with_eos(text)]
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), math.fsum(
            math.log10((n + 0.1) / total) for n in frequencies
        )


def test_sample_counts_are_exact_and_model_beats_unigram_baseline(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    result = jobs.language_model_scores(spark, sample_dir)
    assert_rows(
        result.select("doc_id", "n_tokens", "n_known", "base_score"),
        compute_unigram_scores(rows, train_rows),
    )
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == dict(rows).keys() - dict(
        train_rows
    ).keys()
    assert {row.train_tokens for row in held_out} == {
        sum(len(tokenize_with_eos(text)) for _, text in train_rows)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_edge_case_documents(spark, without_broadcasts):
    train_rows = [*EDGE_CASE_DOCUMENTS[1:-1], (30, ("x" * 100 + " ") * 50)]
    model = LanguageModel.train(
        with_clashing_columns(documents(spark, train_rows)), hash_bits=12
    )
    rows = [*EDGE_CASE_DOCUMENTS, train_rows[-1]]
    result = model.score(with_clashing_columns(documents(spark, rows)))
    assert_rows(
        result.drop("score"),
        compute_unigram_scores(
            clean_document_rows(rows), clean_document_rows(train_rows)
        ),
    )
    assert all(-math.inf < row.score < 0 for row in result.collect())


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    [row] = (
        LanguageModel.train(documents(spark, []), hash_bits=8)
        .score(documents(spark, [(1, "a b")]))
        .collect()
    )
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_probabilities_of_one_word_texts_sum_to_nearly_one(spark):
    # Use more distinct words than output classes to exercise the dedicated, shared and rare classes.
    words = generate_text(0, 1500).split() * 20 + generate_text(1, 1000).split()
    model = LanguageModel.train(
        documents(spark, list(enumerate(words)), 1), hash_bits=16, mixes=6, rate=30.0
    )
    texts = [*set(words), "", "unknown-word"]
    total = sum(
        10**row.score
        for row in model.score(documents(spark, list(enumerate(texts)))).collect()
    )
    assert 0.9 < total <= 1


def test_skip_gram_features_span_unseen_word_after_save_and_load(spark, tmp_path):
    rng = random.Random(0)

    def make_text(shift):
        return " ".join(
            f"open{i} {rng.random()} close{(i + shift) % 8}"
            for i in rng.choices(range(8), k=30)
        )

    LanguageModel.train(
        documents(spark, [(i, make_text(0)) for i in range(1500)]), hash_bits=12
    ).save(str(tmp_path))
    scores = LanguageModel.load(spark, str(tmp_path)).score(
        documents(spark, [(0, make_text(0)), (1, make_text(1))])
    )
    matched, mismatched = sorted(scores.collect())
    assert abs(matched.base_score - mismatched.base_score) < 1
    assert matched.score > mismatched.score + 30
