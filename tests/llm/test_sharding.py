"""Tests for virtual slots, the versioned slot map and positions within shards."""

import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import jobs, sharding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    clean_document_rows,
)
from tests.support import get_query_plan


def get_shard_sizes(rows) -> list[int]:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return sorted(totals.values())


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, sample_dir):
    result = jobs.document_shards(spark, sample_dir)
    rows = result.collect()
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in sorted(texts.items())
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 8 and sizes[-1] < 1.005 * sizes[0]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    assert "Python" not in get_query_plan(result) and "Arrow" not in get_query_plan(
        result
    )


def test_adding_shard_minimizes_data_movement_and_retains_old_versions(spark, tmp_path):
    records = sharding.documents_to_records(
        documents(spark, [(i, generate_text(i, 1 + i % 40)) for i in range(3000)])
    )
    map_v1 = sharding.update_slot_map(records, str(tmp_path))
    assert sharding.update_slot_map(records, str(tmp_path)) == map_v1
    map_v2 = sharding.update_slot_map(records, str(tmp_path), n_shards=9)
    assert (map_v1.version, map_v2.version) == (1, 2)
    assert [
        sharding.load_slot_map(spark, str(tmp_path), version)
        for version in (1, None, 3)
    ] == [map_v1, map_v2, None]
    before, after = (
        sorted(sharding.assign_shards(records, slot_map).collect())
        for slot_map in (map_v1, map_v2)
    )
    moved_bytes = sum(
        old.size for old, new in zip(before, after) if old.shard != new.shard
    )
    assert moved_bytes < 1.05 * sum(get_shard_sizes(after)) / 9
    assert get_shard_sizes(after)[-1] < 1.01 * get_shard_sizes(after)[0]


def test_splits_group_exceeding_shard_size(spark, tmp_path):
    records = sharding.documents_to_records(
        documents(
            spark, [(i, generate_text(i if i % 3 else 0, 20)) for i in range(3000)]
        )
    )
    slot_map = sharding.update_slot_map(records, str(tmp_path))
    rows = sharding.add_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).collect()
    assert (
        len(slot_map.split_groups) == 1
        and get_shard_sizes(rows)[-1] < 1.01 * get_shard_sizes(rows)[0]
    )
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_writes_edge_case_documents_to_shards(spark, tmp_path):
    records = sharding.documents_to_records(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assigned = sharding.assign_shards(
        records, sharding.update_slot_map(records, f"{tmp_path}/map")
    )
    rows = sharding.write_shards(
        sharding.add_shard_positions(assigned), f"{tmp_path}/shards"
    ).collect()
    assert sorted((row.doc_id, row.text or "") for row in rows) == clean_document_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert {row.size for row in rows if not row.text} == {1} and {
        row.record for row in rows
    } == {"mine"}
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


@given(
    st.lists(
        st.tuples(st.integers(-1, 6), st.integers(0, 50)), min_size=1, max_size=60
    ),
    st.integers(1, 6),
)
def test_rebalanced_shards_differ_by_at_most_one_slot(slots, n_shards):
    shards, sizes = zip(*slots)
    totals = defaultdict(int, dict.fromkeys(range(n_shards), 0))
    for shard, size in zip(
        sharding.rebalance(shards, dict(enumerate(sizes)), n_shards, 0),
        sizes,
        strict=True,
    ):
        totals[shard] += size
    assert len(totals) == n_shards and max(totals.values()) - min(
        totals.values()
    ) <= max(sizes)
