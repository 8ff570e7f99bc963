"""Similarity search over 64-bit fingerprints by Hamming distance, using the general pigeonhole principle.

Split the bits into partitions and give partition ``i`` a threshold ``t[i] >= -1``, with
``sum(t[i] + 1) = distance + 1``. Two fingerprints within the distance then differ in at most ``t[i]`` bits of some
partition ``i``. Any such allocation finds every neighbour, so each fingerprint uses the one that minimizes its
estimated candidate count: it skips partitions where its value is a hot key, and searches a larger radius in others.
(Qin et al., "GPH: Similarity Search in Hamming Space".)
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from tallymill.llm.arrays import slice_by_size, concat_ranges
from tallymill.llm.components import union_sets
from tallymill.operators.joins import lookup_join
from tallymill.session import get_shuffle_partitions
from tallymill.sources.workspace import measure

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50

# Value counts are kept for slices of at most this many bits; the slices of a partition are assumed independent.
_SLICE_BITS = 16

_ROWS_PER_TASK = 500_000
_PAIRS_PER_BATCH = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    Every candidate is verified, but each task emits only a spanning forest of its matches, so a cluster of
    near-duplicates yields about one edge per member. A bucket with more than ``tile_rows`` index entries or probes is
    split into tiles across tasks. ``n_partitions`` is the number of bit partitions and affects only performance; by
    default partitions widen as the input grows.
    """
    spark = fingerprints.sparkSession
    distinct = measure(fingerprints.select("fingerprint").distinct())
    total = distinct.n_rows
    if not total:
        return distinct.rows.selectExpr("fingerprint AS a", "fingerprint AS b")
    df = distinct.rows.coalesce(
        max(spark.sparkContext.defaultParallelism, total // _ROWS_PER_TASK)
    )
    cooccurrence = _sum_counts(df, _count_bit_pairs, (64, 64)) / total
    partitions = group_bits(
        cooccurrence, n_partitions or choose_partition_count(total, max_distance)
    )
    slices = [
        bits for partition in partitions for bits in _split_into_slices(partition)
    ]
    counts = _sum_counts(
        df, partial(_count_slice_values, slices), (len(slices), 1 << _SLICE_BITS)
    )
    distance_counts = spark.sparkContext.broadcast(
        {
            bits[0]: _count_by_distance(n, len(bits), max_distance)
            for bits, n in zip(slices, counts)
        }
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                _estimate_threshold_costs(values, bits, distance_counts.value, total)
                for bits in partitions
            ]
            yield from _emit_index_and_probe_entries(
                values, partitions, allocate_thresholds(np.array(costs))
            )

    entries = df.mapInArrow(
        generate_entries, "bucket long, fingerprint long, is_probe boolean"
    )
    return _group_by_tile_batch(entries, tile_rows).applyInArrow(
        lambda tile_batch: _verify_candidates(tile_batch, max_distance),
        "a long, b long",
    )


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost, assuming uniformly distributed bits.

    Narrow partitions need fewer probes, while wide ones produce fewer false-positive candidates.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = 64 // n_partitions
        probes = sum(
            _hamming_ball_size(width, (max_distance + 1 + i) // n_partitions - 1)
            for i in range(n_partitions)
        )
        return probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Group bits into partitions of near-equal width, greedily adding the most correlated unassigned bit.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated bits confines skew
    to a few partitions, which threshold allocation can then avoid.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned, partitions = list(range(64)), []
    for partition_id in range(n_partitions):
        bits = []
        for _ in range((64 + partition_id) // n_partitions):
            bits.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds as ``[partition, fingerprint]``, by dynamic programming over partitions.

    ``costs[partition, t + 1, fingerprint]`` is the cost of threshold ``t``, from -1 to the maximum distance.
    """
    n_partitions, n_choices, n = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_choices)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.full((n_partitions, n), n_choices - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][allocation[0], np.arange(n)]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _sum_counts(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape),
        ).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total[cells]})

    sums = (
        df.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        sums["cell"].to_numpy(), sums["n"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(64) & 1).astype(float)
    return bits.T @ bits


def _count_slice_values(slices: list[list[int]], values: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount(_extract_bits(values, bits), minlength=1 << _SLICE_BITS)
            for bits in slices
        ]
    )


def _split_into_slices(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _SLICE_BITS] for start in range(0, len(bits), _SLICE_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


def _count_by_distance(counts: np.ndarray, width: int, max_distance: int) -> np.ndarray:
    """Count the fingerprints that differ from each slice value in exactly ``r`` bits, indexed as ``[r, value]``."""
    values = np.arange(1 << width)
    distance_counts = np.zeros((max_distance + 1, len(values)), np.float32)
    distance_counts[0] = counts[values]
    for bit in range(width):
        distance_counts[1:] += distance_counts[:-1, values ^ (1 << bit)]
    return distance_counts


def _estimate_threshold_costs(
    values: np.ndarray,
    bits: list[int],
    distance_counts: dict[int, np.ndarray],
    total: int,
) -> np.ndarray:
    """Estimate the candidates within ``t`` bits in this partition plus the probe cost, as ``[t + 1, fingerprint]``."""
    counts, *other_slices = (
        distance_counts[part[0]][:, _extract_bits(values, part)]
        for part in _split_into_slices(bits)
    )
    for slice_counts in other_slices:
        counts = np.array(
            [
                (counts[: r + 1] * slice_counts[r::-1]).sum(axis=0) / total
                for r in range(len(counts))
            ]
        )
    probes = np.array(
        [[_hamming_ball_size(len(bits), radius)] for radius in range(len(counts))],
        float,
    )
    return np.vstack(
        [np.zeros(len(values)), counts.cumsum(axis=0) + _PROBE_COST * probes]
    )


def _emit_index_and_probe_entries(
    values: np.ndarray, partitions: list[list[int]], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each partition and fingerprint, emit an index entry and a probe for every bucket within its threshold."""

    def build_batch(
        buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bucket": buckets,
                "fingerprint": fingerprints,
                "is_probe": np.full(len(fingerprints), is_probe),
            }
        )

    for partition_id, bits in enumerate(partitions):
        buckets = partition_id << 32 | _extract_bits(values, bits)
        yield build_batch(buckets, values, False)
        for radius in range(thresholds[partition_id].max(initial=-1) + 1):
            masks = np.array(
                [
                    sum(1 << bit for bit in flips)
                    for flips in combinations(range(len(bits)), radius)
                ],
                int,
            )
            should_probe = thresholds[partition_id] >= radius
            yield build_batch(
                (buckets[should_probe, None] ^ masks).ravel(),
                np.repeat(values[should_probe], len(masks)),
                True,
            )


def _group_by_tile_batch(entries: DataFrame, tile_rows: int) -> GroupedData:
    """Group entries into batches of whole tiles. A normal bucket is one tile; a skewed one is salted into a grid."""
    sizes = entries.groupBy("bucket").agg(
        expr("count_if(is_probe) AS probes"), expr("count_if(!is_probe) AS held")
    )
    grids = sizes.selectExpr(
        "*",
        *(
            f"greatest(ceil({side} / {tile_rows}), 1) AS {side}_parts"
            for side in ("probes", "held")
        ),
    )
    replicated_row_count = expr("sum(probes * held_parts + held * probes_parts)")
    skewed_buckets = measure(
        grids, keep=expr("probes_parts * held_parts > 1"), copies=replicated_row_count
    )
    n_batches = max(
        4 * get_shuffle_partitions(entries.sparkSession),
        skewed_buckets.totals["copies"] // _ROWS_PER_TASK,
    )
    salted = lookup_join(entries, skewed_buckets, ["bucket"], "left").selectExpr(
        *entries.columns,
        "pmod(xxhash64(fingerprint), coalesce(if(is_probe, probes_parts, held_parts), 1)) AS own",
        "explode(sequence(0L, coalesce(if(is_probe, held_parts, probes_parts), 1) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(bucket, if(is_probe, own, other), if(is_probe, other, own)) AS tile"
    )
    tiled = salted.selectExpr(tile_expr, "fingerprint", "is_probe")
    return tiled.withColumn("bundle", pmod("tile", lit(n_batches))).groupBy("bundle")


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    tiles = entries["tile"].to_numpy()
    is_probe = entries["is_probe"].to_numpy()
    values, value_ids = np.unique(
        entries["fingerprint"].to_numpy(), return_inverse=True
    )
    # Matches are symmetric, so each probe is compared only with the smaller fingerprints in its tile.
    tile_offsets = np.unique(tiles, return_inverse=True)[1] * len(values)
    index = np.sort((tile_offsets + value_ids)[~is_probe])
    probe_ids = value_ids[is_probe]
    starts = np.searchsorted(index, tile_offsets[is_probe])
    counts = np.searchsorted(index, tile_offsets[is_probe] + probe_ids) - starts
    indexed_ids = index % len(values)
    roots = np.arange(len(values))
    for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
        left = np.repeat(probe_ids[batch], counts[batch])
        right = indexed_ids[concat_ranges(starts[batch], counts[batch])]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        union_sets(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(values))
    return pa.table({"a": values[roots[is_non_root]], "b": values[is_non_root]})
