"""A maximum-entropy next-token predictor with feature hashing and distributed training.

The model is a two-level hierarchical softmax over ``WIDTH`` classes of ``WIDTH`` members, so an outcome's probability
is P(class) * P(member | class). At each level, the logits are the unigram log-probabilities plus one weight row per
context feature. Features are hashed to rows, so the model has a fixed size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.arrays import pack_bytes, concat_ranges, mix64, unpack_bytes

WIDTH = 32

# Token lags for each feature template: bigram, trigram, and skip-grams that skip one and two tokens.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

UPDATES_SCHEMA = "block long, change binary, examples binary"

_MINIBATCH = 2048
_BLOCK_ROWS = 128

# A row's step size decays with the square root of its example count, which is offset by this prior.
_PRIOR_EXAMPLES = 100


@dataclass(frozen=True)
class Events:
    """Next-token examples: one context hash per template and token, and the target outcomes."""

    contexts: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, outcomes: np.ndarray, lengths: np.ndarray
    ) -> "Events":
        """Build events from concatenated token ids and per-text lengths. Contexts never cross text boundaries."""
        positions = concat_ranges(0, lengths)
        lagged_tokens = {
            lag: np.where(positions < lag, -1, np.roll(tokens, lag))
            for lag in set().union(*TEMPLATES)
        }
        contexts = np.empty((len(TEMPLATES), len(tokens)), np.int64)
        for i, template in enumerate(TEMPLATES):
            key = i + 1
            for lag in template:
                key = key * 0x1000193 + lagged_tokens[lag]
            contexts[i] = mix64(key).view(np.int64)
        return cls(contexts, outcomes)

    def minibatches(self, order: np.ndarray | None = None) -> Iterator["Events"]:
        """Yield minibatches that fit in the CPU cache, following ``order`` if given and the input order otherwise."""
        for start in range(0, len(self.outcomes), _MINIBATCH):
            indices = (
                slice(start, start + _MINIBATCH)
                if order is None
                else order[start : start + _MINIBATCH]
            )
            yield Events(self.contexts[:, indices], self.outcomes[indices])


class Predictor:
    """The task-local model. The first half of ``weights`` predicts classes, and the second half predicts members."""

    def __init__(self, unigram_counts: np.ndarray, weights: np.ndarray):
        """Initialize the biases from ``unigram_counts``, which holds one count per outcome."""
        counts = unigram_counts.reshape(WIDTH, WIDTH) + 1e-12
        stacked_counts = np.vstack([counts.sum(axis=1), counts])
        self.biases = np.log(
            stacked_counts / stacked_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self.weights = weights

    def log10_probabilities(self, events: Events) -> np.ndarray:
        """Return the log10 probability of each event's outcome."""
        log_probs = []
        for minibatch in events.minibatches():
            _, exp_logits, normalizers, targets = self._forward(minibatch)
            log_probs.append(
                np.log10(exp_logits.ravel()[targets] / normalizers, dtype=float)
                .reshape(2, -1)
                .sum(axis=0)
            )
        return np.concatenate(log_probs)

    def learn(self, batches: Iterable[Events], learning_rate: float) -> pa.RecordBatch:
        """Run one epoch of minibatch SGD on the log-loss and return the weight deltas in ``UPDATES_SCHEMA`` format."""
        initial_weights, self.weights = self.weights, self.weights.copy()
        example_counts = np.zeros(len(initial_weights), np.float32)
        rng = np.random.default_rng(0)
        # View pairs of weights as complex numbers to halve the scatter-add work.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(WIDTH // 2)
        for events in batches:
            for minibatch in events.minibatches(rng.permutation(len(events.outcomes))):
                rows, errors, normalizers, targets = self._forward(minibatch)
                errors /= -normalizers[:, None]
                errors.ravel()[targets] += 1
                old_counts = example_counts[rows]
                np.add.at(example_counts, rows.ravel(), np.float32(1))
                new_counts = example_counts[rows]
                # The second term prevents overshooting when many events in a minibatch update the same row.
                steps = 1 / (
                    np.sqrt(new_counts + _PRIOR_EXAMPLES) / learning_rate
                    + 2 * (new_counts - old_counts)
                )
                for row, step in zip(rows, steps):
                    indices = (row * len(pair_offsets))[:, None] + pair_offsets
                    np.add.at(
                        weight_pairs,
                        indices.ravel(),
                        (errors * step[:, None]).view(np.complex64).ravel(),
                    )
        return _pack_updates(self.weights - initial_weights, example_counts)

    def _forward(
        self, events: Events
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return weight row indices, exp(logits), normalizers and flat target indices, for classes then members."""
        half = len(self.weights) // 2
        classes, members = np.divmod(events.outcomes, WIDTH)
        rows = np.hstack(
            [
                events.contexts & (half - 1),
                half + ((events.contexts >> 32) + classes & (half - 1)),
            ]
        )
        logits = self.biases.take(
            np.concatenate([np.zeros_like(classes), classes + 1]), axis=0
        )
        for row in rows:
            logits += self.weights.take(row, axis=0)
        exp_logits = np.exp(logits, out=logits)
        targets = np.arange(0, exp_logits.size, WIDTH) + np.concatenate(
            [classes, members]
        )
        return rows, exp_logits, exp_logits @ np.ones(WIDTH, np.float32), targets


def apply_averaged_updates(weights: np.ndarray, updates: DataFrame) -> np.ndarray:
    """Add the mean of the per-task deltas to each weight row, weighted by each task's example count for that row.

    Blocks of rows are averaged in a distributed, streaming pass, so at most one model-sized result is collected.
    """
    averaged = (
        updates.repartition("block")
        .mapInArrow(_average_blocks, "block long, change binary")
        .toArrow()
    )
    blocks = weights.reshape(-1, _BLOCK_ROWS * WIDTH).copy()
    blocks[averaged["block"].to_numpy()] += unpack_bytes(
        averaged["change"], np.float16
    )[0].reshape(-1, blocks.shape[1])
    return blocks.reshape(weights.shape)


def _pack_updates(delta: np.ndarray, example_counts: np.ndarray) -> pa.RecordBatch:
    updated_blocks = np.flatnonzero(example_counts.reshape(-1, _BLOCK_ROWS).any(axis=1))

    def pack_blocks(values: np.ndarray) -> pa.Array:
        blocks = values.reshape(len(example_counts) // _BLOCK_ROWS, -1)[updated_blocks]
        return pack_bytes(
            blocks.ravel(), np.arange(len(updated_blocks) + 1) * blocks.shape[1]
        )

    columns = {
        "block": updated_blocks,
        "change": pack_blocks(delta.astype(np.float16)),
        "examples": pack_blocks(example_counts),
    }
    return pa.record_batch(columns)


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    total_counts = defaultdict(float)
    for batch in batches:
        deltas = unpack_bytes(batch["change"], np.float16)[0].reshape(
            -1, _BLOCK_ROWS, WIDTH
        )
        example_counts = (
            unpack_bytes(batch["examples"], np.float32)[0]
            .reshape(-1, _BLOCK_ROWS, 1)
            .astype(float)
        )
        for block, delta, counts in zip(
            batch["block"].to_pylist(), deltas, example_counts
        ):
            sums[block] += counts * delta
            total_counts[block] += counts
    means = [
        (sums[block] / np.maximum(total_counts[block], 1)).astype(np.float16).tobytes()
        for block in sums
    ]
    yield pa.record_batch(
        {"block": pa.array(sums, pa.int64()), "change": pa.array(means, pa.binary())}
    )
