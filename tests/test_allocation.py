"""Tests for topic model fitting, using synthetic books whose words are numbered nouns."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from tallymill.models.topics import fit_topics
from tallymill.sources.workspace import measure


def fit_topic_model(spark, texts, n_topics, n_iterations):
    books = measure(
        spark.createDataFrame([(words,) for words in texts], "words array<string>")
    )
    lexicon_df = books.rows.selectExpr("explode(words) AS word").distinct()
    return books.rows, fit_topics(books, lexicon_df, n_topics, n_iterations)


def test_iteration_counts_every_book_exactly_once(spark):
    texts = [
        [f"n{book_id}x{position}" for position in range(book_id)]
        for book_id in range(40)
    ]
    _, model = fit_topic_model(spark, texts, 4, 1)
    _, initial_model = fit_topic_model(spark, texts, 4, 0)
    before, after = (
        pipeline.stages[-1].topicsMatrix().toArray().sum(axis=1)
        for pipeline in (initial_model, model)
    )
    learning_rate = 5**-0.51
    assert after == pytest.approx(
        (1 - learning_rate) * before + learning_rate * (math.log(41) + 1)
    )


def test_saved_model_perplexity_and_priors_are_comparable_to_mllib(spark, tmp_path):
    rng = np.random.default_rng(0)
    word_distributions = rng.dirichlet([0.2] * 4, 400) @ rng.dirichlet([0.05] * 300, 4)
    texts = [
        [f"n{noun_id}" for noun_id in rng.choice(300, rng.integers(1, 200), p=probs)]
        for probs in word_distributions
    ]
    books_df, model = fit_topic_model(spark, texts, 4, 20)
    model.save(f"{tmp_path}/model")
    vectorizer, idf_model, lda_model = PipelineModel.load(f"{tmp_path}/model").stages
    features_df = idf_model.transform(vectorizer.transform(books_df))
    mllib_model = LDA(
        k=4, maxIter=20, subsamplingRate=1.0, learningOffset=4.0, seed=0
    ).fit(features_df)
    assert lda_model.logPerplexity(features_df) < 1.01 * mllib_model.logPerplexity(
        features_df
    )
    priors = [
        lda.estimatedDocConcentration().toArray() for lda in (lda_model, mllib_model)
    ]
    assert priors[0] == pytest.approx(priors[1], rel=0.2)
