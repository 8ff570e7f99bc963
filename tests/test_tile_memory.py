"""Tests for per-task memory usage during tile scoring."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from tallymill.operators.blocks import pair_blocks, store_blocks
from tallymill.operators.neighbours import SearchLimits, nearest_neighbours, tiles
from tests.support import assert_rows
from tests.test_neighbours import as_table, brute_force_neighbours


def entries(block_id):
    """Build an Arrow table of entries for 1,000 users who each rated 20 of 400 titles."""
    rng = np.random.default_rng(block_id)
    ids = np.arange(1000).repeat(20) + 1000 * block_id
    keys = rng.random((1000, 400)).argsort()[:, :20].ravel()
    empty_lists = pa.array([[]] * len(ids), pa.list_(pa.int64()))
    columns = {
        "key": keys,
        "id": ids,
        "grade": rng.integers(1, 11, len(ids)),
        "offers": np.ones(len(ids), bool),
    }
    return pa.table(
        columns | {"profile_keys": empty_lists, "profile_grades": empty_lists}
    )


def test_peak_memory_does_not_scale_with_entries_scanned():
    probes = tiles._index_probes(entries(0))
    peaks = []
    blocks = [tiles._index_entries(entries(block_id)) for block_id in range(16)]
    for n_blocks in (2, 16):
        tracemalloc.start()
        result = tiles._score(probes, blocks[:n_blocks], 10, 3)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(result) == 10 * 1000
    assert peaks[1] < 1.5 * peaks[0]


def test_peak_memory_for_many_queries_is_bounded_by_result_size():
    query_batches = [entries(block_id) for block_id in range(40)]
    probes = tiles._index_probes(pa.concat_tables(query_batches))
    blocks = [tiles._index_entries(entries(block_id)[:1000]) for block_id in range(2)]
    tracemalloc.start()
    result = tiles._score(probes, blocks, 10, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(result) == 10 * 40_000
    assert result == pa.concat_tables(
        tiles._score(tiles._index_probes(batch), blocks, 10, 1)
        for batch in query_batches
    )
    assert peak < 2 * result.nbytes


def test_top_k_results_for_short_histories_stay_within_tile_limit(spark, monkeypatch):
    ratings = {f"p{i}": {"hit": i % 10} for i in range(1000)}
    k = 60
    limits = SearchLimits(tile_entries=12_000)
    original_score = tiles._score

    def bounded_score(*args, **kwargs):
        result = original_score(*args, **kwargs)
        if len(result) > limits.tile_entries:
            raise MemoryError(f"One task holds {len(result)} winners.")
        return result

    monkeypatch.setattr(tiles, "_score", bounded_score)
    assert_rows(
        nearest_neighbours(as_table(spark, ratings), k, limits=limits),
        brute_force_neighbours(ratings, k),
    )


def test_buffered_block_is_sent_once_per_task(spark):
    def combine(block, others):
        return pa.Table.from_pylist(
            [{"own": block["id"].min(), "other": other["id"].min()} for other in others]
        )

    buffered_blocks, streamed_blocks = (
        store_blocks(
            spark.range(n * 10_000),
            "id",
            n,
            lambda table: {"id": table["id"].to_numpy()},
        )
        for n in (4, 12)
    )
    pairs_df = pair_blocks(
        buffered_blocks,
        streamed_blocks,
        combine,
        StructType.fromDDL("own long, other long"),
    )
    assert sorted(pairs_df.collect()) == [(i, j) for i in range(4) for j in range(12)]
    sent_bytes = (
        pairs_df._jdf.queryExecution()
        .executedPlan()
        .metrics()
        .apply("pythonDataSent")
        .value()
    )
    streamed_bytes = 4 * 12 * 80_000
    assert streamed_bytes < sent_bytes < 1.5 * streamed_bytes


def test_large_batch_is_partitioned_in_small_chunks(spark):
    def expand(batch):
        return pa.table(
            {"id": batch["id"], "dealt_bytes": np.full(len(batch), batch.nbytes)}
        )

    def build(table):
        if (max_chunk_bytes := table["dealt_bytes"].to_numpy().max()) > 16 << 20:
            raise MemoryError(f"{max_chunk_bytes} bytes were dealt at once.")
        return {"id": table["id"].combine_chunks()}

    df = spark.range(0, 4000, 1, 1).selectExpr(
        "id", "array_repeat(id, 1000) AS members"
    )
    stored_block = pa.ipc.open_stream(
        store_blocks(df, "id", 1, build, expand).first().content
    ).read_all()
    assert sorted(stored_block["id"][0].as_py()) == list(range(4000))
