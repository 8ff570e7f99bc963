"""Document quality scoring, learned from pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and the odds that one document is preferred to
another are the exponential of the difference of their strengths. Strengths are only relative, so the threshold between
good and bad is a quantile of the strengths across the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from tallymill.llm.arrays import lengths_to_offsets, split_text_batches
from tallymill.llm.tables import select_document_texts, exclude_documents
from tallymill.llm.words import Words, window_hashes
from tallymill.operators.joins import lookup_join
from tallymill.sources.workspace import materialize

# Byte classes whose relative frequencies are features. An extra class covers control and non-ASCII bytes.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "|",
    ":;'\"()-",
)
_SYMBOLS = "".join(sorted(set(punctuation).difference(*_BYTE_CLASSES)))
_BATCH_BYTES = 2 << 20

# Number of histogram bins between the lowest and highest possible strength.
_QUANTILE_BINS = 1 << 16


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per text feature."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, winners: np.ndarray, losers: np.ndarray, penalty: float = 1e-4
    ) -> "Ranker":
        """Minimize the logistic loss of the pairs' feature differences, plus a ridge penalty, by Newton's method."""
        differences = winners - losers
        weights = np.zeros(differences.shape[1])
        for _ in range(100 if len(differences) else 0):
            residuals = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient = penalty * weights - differences.T @ residuals / len(residuals)
            hessian = (
                (differences.T * (residuals * (1 - residuals)))
                @ differences
                / len(residuals)
            )
            step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
            weights -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(tuple(weights.tolist()))

    def strength(self) -> Column:
        """Return the strength of a row's ``features``, or null for a text without words."""
        terms = " + ".join(
            [
                "0D",
                *(
                    f"features[{i}] * {weight!r}D"
                    for i, weight in enumerate(self.weights)
                ),
            ]
        )
        return expr(f"if(features IS NULL, NULL, {terms})")

    def step(self) -> float:
        """Return the bin width for quantiles. Features lie in [0, 1], so there are at most ``_QUANTILE_BINS`` bins."""
        return sum(map(abs, self.weights)) / _QUANTILE_BINS or 1.0


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)`` with byte-class, word, line and repetition ratios; null for texts without words."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words = Words(batch["text"])
            matrix = np.column_stack(
                [*_byte_features(words), *_word_features(words)]
            ).astype(np.float32)
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
            features = pa.ListArray.from_arrays(
                offsets, matrix.ravel(), mask=pa.array(words.counts == 0)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return select_document_texts(docs).mapInArrow(
        extract, "doc_id long, features array<float>"
    )


def fit_to_preferences(
    features: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on ``(winner, loser)`` id pairs, sampling them if there are more than ``max_pairs``."""
    pairs = preferences.select("winner", "loser").distinct()
    for side in ("winner", "loser"):
        side_features = features.dropna().selectExpr(
            f"doc_id AS {side}", f"features AS {side}_features"
        )
        pairs = lookup_join(pairs, side_features.dropDuplicates([side]), [side])
    sample = _sample_by_hash(pairs, ["winner", "loser"], max_pairs)
    return Ranker.fit(
        _to_feature_matrix(sample["winner_features"]),
        _to_feature_matrix(sample["loser_features"]),
    )


def fit_to_labels(
    labelled: DataFrame, max_examples: int = 20_000, n_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on ``(doc_id, features, good)`` rows, using random pairs of a good and a bad document.

    At most ``max_examples`` documents per class are used. If either class is missing, all strengths are equal.
    """
    samples = (
        _sample_by_hash(labelled.filter(condition), ["doc_id"], max_examples)
        for condition in ("good", "NOT good")
    )
    positives, negatives = (
        _to_feature_matrix(sample["features"]) for sample in samples
    )
    if not len(positives) or not len(negatives):
        return Ranker(())
    rng = np.random.default_rng(0)
    return Ranker.fit(rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    pass_score: float = 0.3,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= pass_score``).

    ``labels`` has ``doc_id`` and ``quality``, 1 or 0; other values, nulls and ids with conflicting labels are ignored.
    The score is the probability of being preferred to a fixed reference, calibrated so that the ``reject_share``
    quantile of all documents scores exactly ``pass_score``. The default is the quantile that best agrees with the
    labels. Identical texts get the same prediction. Texts without words score 0; if either label class is missing,
    all other texts pass.
    """
    features = materialize(extract_text_features(docs))
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("mark"))
    )
    doc_labels = doc_labels.filter("mark IN (0, 1)").selectExpr(
        "doc_id", "mark = 1 AS good"
    )
    labelled = materialize(features.dropna().join(doc_labels.hint("merge"), "doc_id"))
    ranker = fit_to_labels(labelled, max_examples)
    if reject_share is None:
        threshold = _find_best_threshold(features, labelled, ranker)
    else:
        threshold = _estimate_quantile(features, ranker, reject_share)
    # This form ensures that a strength at the threshold yields exactly pass_score.
    probability = pass_score / (
        pass_score + (1 - pass_score) * exp(threshold - ranker.strength())
    )
    scored = features.select("doc_id", coalesce(probability, lit(0.0)).alias("score"))
    return scored.withColumn("predicted", (col("score") >= pass_score).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``score_quality`` with the given options, keeping all columns."""
    rejected = (
        score_quality(docs, labels, **options)
        .filter("predicted = 0")
        .select("doc_id")
        .distinct()
    )
    return exclude_documents(docs, rejected)


def _estimate_quantile(features: DataFrame, ranker: Ranker, quantile: float) -> float:
    """Estimate the strength at ``quantile`` using a coarse histogram, then a finer one within the selected bin."""
    df = features.select(ranker.strength().alias("strength")).dropna()
    estimate = 0.0
    rank = quantile * df.count()
    for bin_width in (ranker.step(), ranker.step() / _QUANTILE_BINS):
        bin_col = floor(col("strength") / bin_width)
        bins, counts = _collect_histogram(df.groupBy(bin_col.alias("level")).count())
        idx = np.searchsorted(counts.cumsum(), rank, "right")
        if idx == len(bins):
            return (int(bins.max(initial=0)) + 2) * bin_width
        df = df.filter(bin_col == int(bins[idx]))
        rank = rank - counts[:idx].sum()
        estimate = int(bins[idx]) * bin_width
    return estimate


def _find_best_threshold(
    features: DataFrame, labelled: DataFrame, ranker: Ranker
) -> float:
    """Return the threshold with the fewest misclassified labels, breaking ties by the widest margin in the corpus."""
    if not any(ranker.weights):
        return -1.0
    bin_col = floor(ranker.strength() / ranker.step()).alias("level")
    df = features.select(bin_col, lit(0).alias("loss")).union(
        labelled.select(bin_col, expr("if(good, 1, -1)"))
    )
    bins, loss = _collect_histogram(df.dropna().groupBy("level").agg(F.sum("loss")))
    # Candidate threshold i rejects the lowest i bins and lies halfway between the bins on either side.
    errors = lengths_to_offsets(loss)
    bounds = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
    best_idx = np.where(errors == errors.min(), np.diff(bounds), 0).argmax()
    return float(bounds[best_idx] + 1 + bounds[best_idx + 1]) / 2 * ranker.step()


def _collect_histogram(histogram: DataFrame) -> list[np.ndarray]:
    return [
        column.to_numpy() for column in histogram.toArrow().sort_by("level").columns
    ]


def _sample_by_hash(df: DataFrame, key_columns: list[str], limit: int) -> pa.Table:
    """Return the ``limit`` rows with the smallest key hashes.

    Prefiltering saves the final task from merging a full set of top rows from every partition.
    """
    hash_fraction = pmod(xxhash64(*key_columns), lit(2**53)) / 2**53
    candidates = df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, *key_columns).limit(limit).toArrow()


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .astype(float)
        .reshape(len(features), -1 if len(features) else 0)
    )


def _byte_features(words: Words) -> Iterator[np.ndarray]:
    """Yield square roots of byte-class ratios, so a few unusual bytes have an effect but many do not dominate."""
    byte_to_class = np.zeros(256, np.int32)
    n_classes = len(_BYTE_CLASSES) + 2
    for class_id, chars in enumerate([*_BYTE_CLASSES, _SYMBOLS], 1):
        byte_to_class[list(chars.encode())] = class_id
    sizes = np.diff(words.text_offsets)
    cells = (
        np.repeat(np.arange(len(sizes)) * n_classes, sizes) + byte_to_class[words.data]
    )
    counts = np.bincount(cells, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
    yield from np.sqrt(counts.T / np.maximum(sizes, 1))


def _word_features(words: Words) -> Iterator[np.ndarray]:
    n_texts = len(words.counts)
    text_indices = words.owners()
    lengths = words.ends - words.starts

    def average_per_word(
        weights: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, weights, n_texts) / np.maximum(words.counts, 1)

    yield 1 / np.sqrt(1 + words.counts)
    yield 1 / np.log2(2 + words.counts)
    for min_length, max_length in ((1, 1), (2, 3), (4, 6), (7, 12), (13, math.inf)):
        yield average_per_word((min_length <= lengths) & (lengths <= max_length))
    yield average_per_word(words.data[words.starts] - ord("A") < 26)
    yield average_per_word(np.isin(words.data[words.ends - 1], list(b".,")))
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    yield average_per_word(
        hashes[bigram_starts] == hashes[bigram_starts + 1], text_indices[bigram_starts]
    )
    for width in (1, 2, 5):
        starts = words.window_starts(width)
        ngrams = text_indices[starts] << 40 | (
            window_hashes(hashes, starts, width) >> 24
        ).view(np.int64)
        ngrams, counts = np.unique(ngrams, return_counts=True)
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, ngrams >> 40, counts - 1)
        yield average_per_word(counts - 1, ngrams >> 40)
        yield max_repeats / np.maximum(words.counts, 1)
