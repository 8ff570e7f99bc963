"""Train a language model on a corpus and score documents by log-probability.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Exact token counts are stored in
a table. Only the *common* tokens, whose number is bounded, are broadcast to tasks. The most frequent each get their own
predictor outcome, the rest are bucketed by suffix hash, and all rare and unknown tokens share the last outcome. Tokens
that share an outcome split its probability in proportion to their counts.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallymill.llm.arrays import lengths_to_offsets, split_text_batches
from tallymill.llm.maxent import (
    UPDATES_SCHEMA,
    WIDTH,
    Events,
    Predictor,
    apply_averaged_updates,
)
from tallymill.llm.tables import select_document_texts
from tallymill.llm.words import Words
from tallymill.operators.joins import lookup_join
from tallymill.sources.tables import write_table
from tallymill.sources.workspace import Measured, materialize, measure

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

# Minimum relative frequency and maximum length of a common token. Together they cap the broadcast at 32 MB.
_MIN_COMMON_FREQUENCY = 2**-20
_MAX_COMMON_TOKEN_BYTES = 32

_RARE_OUTCOME = WIDTH * WIDTH - 1
_DEDICATED_OUTCOMES = WIDTH * WIDTH // 2
_SMOOTHING = 0.1
_COUNT_BYTES, _EVENT_BYTES = 8 << 20, 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``(token, n)`` counts of the training corpus and the predictor's weights."""

    counts: Measured
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, *, hash_bits: int = 17, mixes: int = 2, rate: float = 0.5
    ) -> "LanguageModel":
        """Train a model with ``2 ** hash_bits`` weight rows for one epoch.

        Documents are hashed into ``mixes`` splits. For each split, all tasks run gradient descent from the current
        weights and their updates are averaged, so the result depends slightly on the partitioning. With empty input,
        the vocabulary contains only the unknown token.
        """
        texts = select_document_texts(docs)
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token binary, n long"
        )
        counts = _measure_counts(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
        vocab_broadcast = _broadcast_vocabulary(counts)
        weights = np.zeros((1 << hash_bits, WIDTH), np.float32)
        for split in range(mixes):
            split_texts = texts.filter(pmod(xxhash64("doc_id"), lit(mixes)) == split)
            weights = _run_gradient_descent(split_texts, vocab_broadcast, weights, rate)
        return cls(counts, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        rows = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("row")
        weights = pc.list_flatten(rows["weights"]).to_numpy().reshape(-1, WIDTH)
        return cls(_measure_counts(spark.read.parquet(f"{folder}/counts")), weights)

    def save(self, folder: str) -> None:
        """Write the Parquet tables ``counts`` and ``weights``."""
        rows = pa.ListArray.from_arrays(
            np.arange(0, self.weights.size + 1, WIDTH, np.int32), self.weights.ravel()
        )
        weights = pa.table({"row": np.arange(len(rows)), "weights": rows})
        write_table(
            self.counts.rows.sparkSession.createDataFrame(weights), f"{folder}/weights"
        )
        write_table(self.counts.rows, f"{folder}/counts")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

        Both scores are log10 probabilities. ``score`` comes from the model. ``base_score`` is a unigram baseline with
        add-0.1 smoothing, including the unknown token. In the model, the unknown token's count is the number of
        singleton tokens plus one. An empty text consists of just the end token.
        """
        totals = self.counts.totals
        vocab_broadcast = _broadcast_vocabulary(self.counts)
        weights_broadcast = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab = _Vocabulary(*vocab_broadcast.value)
            predictor = Predictor(vocab.unigram, weights_broadcast.value)
            for batch in split_text_batches(batches, _EVENT_BYTES):
                yield vocab.score(batch, predictor)

        schema = "doc_id long, n_tokens long, base_score double, score double, rare array<binary>"
        scores = select_document_texts(docs).mapInArrow(score_partition, schema)
        scores = materialize(scores.withColumn("row", monotonically_increasing_id()))
        rare_counts = lookup_join(
            scores.select("row", explode("rare").alias("token")),
            self.counts,
            ["token"],
            "left",
        )
        rare_terms = rare_counts.groupBy("row").agg(
            count_if(col("n").isNull()).alias("n_unknown"),
            F.sum(log10(coalesce("n", lit(0)) + _SMOOTHING)).alias("rare_base"),
            F.sum(log10(coalesce("n", lit(totals["singles"] + 1)))).alias("rare_score"),
        )
        normalizer = float(
            np.log10(totals["tokens"] + _SMOOTHING * (self.counts.n_rows + 1))
        )
        joined = (
            scores.drop("rare").join(rare_terms.hint("merge"), "row", "left").fillna(0)
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_unknown")).alias("n_known"),
            (col("base_score") + col("rare_base") - col("n_tokens") * normalizer).alias(
                "base_score"
            ),
            (col("score") + col("rare_score")).alias("score"),
        )


class _Vocabulary:
    """Common tokens sorted by descending count. The lookup arrays have one extra entry for all other tokens."""

    def __init__(
        self,
        tokens: pa.Array,
        counts: np.ndarray,
        outcomes: np.ndarray,
        rare_count: int,
    ):
        self.tokens = tokens
        self.outcomes = np.append(outcomes, _RARE_OUTCOME)
        self.unigram = np.bincount(self.outcomes, np.append(counts, rare_count))
        # Both terms exclude rare-token counts, which are joined from the counts table later.
        self.base_terms = np.append(np.log10(counts + _SMOOTHING), 0)
        self.share_terms = np.log10(np.append(counts, 1) / self.unigram[self.outcomes])

    def events(self, texts: pa.Array) -> Events:
        return self._read(texts)[0]

    def score(self, batch: pa.RecordBatch, predictor: Predictor) -> pa.RecordBatch:
        events, tokens, offsets, rare_tokens = self._read(batch["text"])
        log_probs = predictor.log10_probabilities(events) + self.share_terms[tokens]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "base_score": np.add.reduceat(self.base_terms[tokens], offsets[:-1]),
                "score": np.add.reduceat(log_probs, offsets[:-1]),
                "rare": rare_tokens,
            }
        )

    def _read(self, texts: pa.Array) -> tuple[Events, np.ndarray, np.ndarray, pa.Array]:
        """Tokenize the texts and return their events, token ids, per-text offsets and per-text rare tokens."""
        words = Words(texts, lower=True)
        values = pa.concat_arrays([words.values(), pa.array([_END_TOKEN])])
        order = np.insert(np.arange(len(words)), words.firsts[1:], len(words))
        tokens = self._numbers(values)[order]
        offsets = lengths_to_offsets(words.counts + 1)
        is_rare = tokens == len(self.tokens)
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[offsets].astype(np.int32),
            values.take(order[is_rare]),
        )
        return (
            Events.of(tokens, self.outcomes[tokens], words.counts + 1),
            tokens,
            offsets,
            rare_tokens,
        )

    def _numbers(self, values: pa.Array) -> np.ndarray:
        return (
            pc.index_in(values, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
            .astype(np.int64)
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNT_BYTES):
        yield pa.record_batch(
            Words(batch["text"], lower=True).values().value_counts().flatten(),
            ["token", "n"],
        )
        yield pa.record_batch({"token": [_END_TOKEN], "n": [len(batch)]})


def _measure_counts(counts: DataFrame) -> Measured:
    return measure(
        counts, tokens=coalesce(F.sum("n"), lit(0)), singles=count_if(col("n") == 1)
    )


def _broadcast_vocabulary(counts: Measured) -> Broadcast:
    """Broadcast the ``_Vocabulary`` arguments. Singleton tokens are excluded so the rare outcome occurs in training."""
    n_tokens = counts.totals["tokens"]
    is_common = (col("n") > max(1, n_tokens * _MIN_COMMON_FREQUENCY)) & (
        length("token") <= _MAX_COMMON_TOKEN_BYTES
    )
    common = (
        counts.rows.filter(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    tokens = common["token"].combine_chunks().cast(pa.binary())
    token_counts = common["n"].to_numpy()
    suffix_hashes = np.array(
        [zlib.crc32(token[-3:]) for token in tokens.to_pylist()], np.int64
    )
    outcomes = _DEDICATED_OUTCOMES + suffix_hashes % (
        _RARE_OUTCOME - _DEDICATED_OUTCOMES
    )
    outcomes[:_DEDICATED_OUTCOMES] = np.arange(
        min(len(token_counts), _DEDICATED_OUTCOMES)
    )
    rare_count = n_tokens - int(token_counts.sum()) + counts.totals["singles"] + 1
    return counts.rows.sparkSession.sparkContext.broadcast(
        (tokens, token_counts, outcomes, rare_count)
    )


def _run_gradient_descent(
    texts: DataFrame, vocab_broadcast: Broadcast, weights: np.ndarray, rate: float
) -> np.ndarray:
    weights_broadcast = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _Vocabulary(*vocab_broadcast.value)
        events = (
            vocab.events(batch["text"])
            for batch in split_text_batches(batches, _EVENT_BYTES)
        )
        yield Predictor(vocab.unigram, weights_broadcast.value).learn(events, rate)

    updated_weights = apply_averaged_updates(
        weights, texts.select("text").mapInArrow(train_partition, UPDATES_SCHEMA)
    )
    weights_broadcast.unpersist()
    return updated_weights
