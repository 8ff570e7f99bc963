"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallymill.llm import jobs, pigeonhole, simhash
from tallymill.llm.components import connected_components
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_DOCUMENTS,
    documents,
    read_rows,
    find_connected_components,
    with_clashing_columns,
    clean_document_rows,
    split_words,
)
from tests.support import assert_rows


def fingerprint(text) -> int:
    words = split_words(text.translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    group_ids = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    return [(doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in rows]


def to_signed_int64(value) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_sample_results_match_brute_force(spark, sample_dir):
    expected = expected_groups(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_rows(
        jobs.near_duplicate_documents(spark, sample_dir),
        [(i, f"{h:016x}", group_id) for i, h, group_id in expected],
    )


def test_handles_edge_case_documents(spark, without_broadcasts):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = expected_groups(clean_document_rows(EDGE_CASE_DOCUMENTS))
    assert_rows(
        simhash.find_near_duplicate_groups(docs),
        [(i, to_signed_int64(h), group_id) for i, h, group_id in expected],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {group_id for _, _, group_id in expected}
    )


@pytest.mark.parametrize(
    "distance, n_partitions", [(3, None), (3, 2), (3, 3), (0, None), (5, 4)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, n_partitions):
    rng = random.Random(distance)

    def flip_random_bits(value, n, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, n))

    centres = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    # Enough fingerprints share 32 bits to make skipping those bit partitions cheaper and to trigger bucket tiling.
    dense_cluster = [flip_random_bits(centres[0], 8, range(32)) for _ in range(1200)]
    fingerprints = {
        to_signed_int64(value): value for value in centres + neighbours + dense_cluster
    }
    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    edges = pigeonhole.find_hamming_edges(
        df, distance, n_partitions=n_partitions, tile_rows=20
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(4), allocation, i].sum(),
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    partitions = pigeonhole.group_bits(bits.T @ bits / 2000, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_bit_partition_count_decreases_with_input_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 8, 11)
    ] == [4, 3, 2]


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(-100, 100)),
        *((500, leaf) for leaf in range(501, 700)),
        (900, 901),
        (901, 900),
        (7, 7),
    ]
    df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    labels = dict(connected_components(df, links_per_task=20).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == 3
