"""Variational Bayes for latent Dirichlet allocation, using the updates and convergence criterion of MLlib's online LDA.

Each task infers topics for batches of documents, and Spark aggregates the sufficient statistics. Only the model, whose
size scales with the vocabulary, passes through the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, unwrap_udt

from tallymill.operators.stretches import expand_ranges, lengths_to_offsets
from tallymill.sources.workspace import measure, resolve_output_folder

_TOLERANCE = 1e-3
_WEIGHTS_PER_BATCH = 1 << 20


def fit_lda(estimator: LDA, documents: DataFrame, n_terms: int) -> LocalLDAModel:
    """Fit LDA on sparse ``features`` vectors of size ``n_terms``, making ``maxIter`` full passes over the documents."""
    spark = documents.sparkSession
    sparse = documents.select(unwrap_udt("features").alias("vector")).select(
        "vector.indices", "vector.values"
    )
    non_empty = measure(sparse, keep=size("indices") > 0)
    placeholder_df = spark.createDataFrame(
        [(Vectors.sparse(n_terms, {}),)], ["features"]
    )
    initial_model = estimator.fit(placeholder_df.coalesce(1), {estimator.maxIter: 0})
    topics = initial_model.topicsMatrix().toArray().T
    prior = initial_model.estimatedDocConcentration().toArray()
    for iteration in range(1, estimator.getMaxIter() + 1):
        learning_rate = (
            estimator.getLearningOffset() + iteration
        ) ** -estimator.getLearningDecay()
        expected_counts, log_theta_sum = _run_e_step(non_empty.rows, topics, prior)
        topics = (1 - learning_rate) * topics + learning_rate * (
            expected_counts + 1 / len(prior)
        )
        updated_prior = prior + learning_rate * _newton_step(
            prior, log_theta_sum / non_empty.n_rows
        )
        prior = updated_prior if (updated_prior > 0).all() else prior
    return _copy_with_parameters(spark, initial_model, topics, prior)


def _run_e_step(
    documents: DataFrame, topics: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected topic-term counts and expected log topic proportions (log theta), summed over documents."""
    weights = np.exp(_dirichlet_expectation(topics)).T.copy()

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_stats = np.zeros(weights.T.shape)
        log_theta_sum = np.zeros(len(prior))
        for batch in batches:
            for term_ids, counts in _iter_padded_batches(
                batch, _WEIGHTS_PER_BATCH // len(prior)
            ):
                batch_weights = weights[term_ids]
                log_theta = _dirichlet_expectation(
                    _infer_document_topics(batch_weights, counts, prior)
                )
                theta = np.exp(log_theta)
                ratios = _count_to_weight_ratios(batch_weights, counts, theta)
                log_theta_sum += log_theta.sum(axis=0)
                for total, topic_theta in zip(term_stats, theta.T):
                    total += np.bincount(
                        term_ids.ravel(),
                        (ratios * topic_theta[:, None]).ravel(),
                        len(total),
                    )
        sums = np.column_stack([term_stats * weights.T, log_theta_sum])
        yield pa.record_batch(
            {"topic": np.arange(len(prior)), "sums": [row.tobytes() for row in sums]}
        )

    def merge_stats(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(partial.as_buffer()) for partial in partials["sums"])
        return pa.table({"topic": partials["topic"][:1], "sums": [total.tobytes()]})

    schema = "topic bigint, sums binary"
    totals = (
        documents.mapInArrow(compute_stats, schema)
        .groupBy("topic")
        .applyInArrow(merge_stats, schema)
    )
    sums = np.array([np.frombuffer(row.sums) for row in sorted(totals.collect())])
    return sums[:, :-1], sums[:, -1]


def _iter_padded_batches(
    batch: pa.RecordBatch, max_elements: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield zero-padded matrices of term ids and counts, one row per document."""
    lengths = batch["indices"].value_lengths().to_numpy()
    indices, values = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    starts = lengths_to_offsets(lengths)
    buckets = np.log2(np.maximum(lengths, 8)).astype(int)
    for bucket in np.unique(buckets):
        bucket_rows = (buckets == bucket).nonzero()[0]
        batch_size = max(1, max_elements // lengths[bucket_rows].max())
        for batch_rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            is_term = np.arange(lengths[batch_rows].max()) < lengths[batch_rows, None]
            positions = expand_ranges(starts[batch_rows], lengths[batch_rows])
            term_ids = np.zeros(is_term.shape, np.intp)
            counts = np.zeros(is_term.shape)
            term_ids[is_term], counts[is_term] = indices[positions], values[positions]
            yield term_ids, counts


def _infer_document_topics(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet topic parameters (gamma), iterating until the mean change is within tolerance."""
    result = np.empty((len(counts), len(prior)))
    gamma = np.ones_like(result)
    rows = np.arange(len(result))
    is_active = np.ones(len(result), bool)
    while len(rows):
        log_theta = _digamma(gamma)
        theta = np.exp(log_theta - log_theta.max(axis=1, keepdims=True))
        prev_gamma = gamma
        gamma = (
            prior
            + theta
            * (_count_to_weight_ratios(weights, counts, theta)[:, None] @ weights)[:, 0]
        )
        converged = is_active & ~(
            np.abs(gamma - prev_gamma).sum(axis=1) > _TOLERANCE * len(prior)
        )
        if converged.any():
            result[rows[converged]], is_active[converged] = gamma[converged], False
            if is_active.sum() < 0.8 * len(rows):
                weights = weights[is_active]
                counts = counts[is_active]
                gamma = gamma[is_active]
                rows = rows[is_active]
                is_active = is_active[is_active]
    return result


def _count_to_weight_ratios(
    weights: np.ndarray, counts: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each term count by the term's weight under its document's topic mixture."""
    return counts / ((weights @ theta[:, :, None])[:, :, 0] + 1e-100)


def _newton_step(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Return the Newton step towards the maximum-likelihood Dirichlet prior for the documents' topic proportions."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    return (
        gradient
        - (gradient / curvature).sum()
        / ((1 / curvature).sum() - 1 / _trigamma(prior.sum()))
    ) / curvature


def _dirichlet_expectation(concentration: np.ndarray) -> np.ndarray:
    return _digamma(concentration) - _digamma(concentration.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma as the asymptotic series at ``x + 6`` minus the six recurrence terms, summed in pairs."""
    shifted, product = x + 6, x * (x + 5)
    inv_square = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
        + 1 / (42 * shifted**7)
    )
    return series + sum(1 / (x + step) ** 2 for step in range(6))


def _copy_with_parameters(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Copy the model with new topics and prior. MLlib can only set these by loading a saved model."""
    folder = resolve_output_folder(spark, None)
    model.save(f"{folder}/start")
    saved = spark.read.parquet(f"{folder}/start/data")
    params = {
        "topicsMatrix": Matrices.dense(*topics.T.shape, topics.ravel()),
        "docConcentration": Vectors.dense(prior),
    }
    data = spark.createDataFrame(
        [saved.drop(*params).first().asDict() | params], saved.schema
    )
    data.coalesce(1).write.parquet(f"{folder}/fitted/data")
    spark.read.text(f"{folder}/start/metadata").write.text(f"{folder}/fitted/metadata")
    return LocalLDAModel.load(f"{folder}/fitted")
