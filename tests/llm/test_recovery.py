"""Tests for job recovery after executor loss and for resuming an interrupted pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm import jobs
from tests.llm.support import documents, generate_text
from tests.support import assert_rows

SHUFFLING_JOBS = [
    jobs.packed_documents,
    jobs.document_shards,
    jobs.language_model_scores,
    jobs.nearest_embeddings,
    jobs.repeated_passages,
]


def simulate_executor_loss(jsc, shuffle_ids) -> int:
    """Drop all cached blocks and the given shuffles' map outputs. Return the number of map outputs lost."""
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    statuses = jsc.env().mapOutputTracker().shuffleStatuses()
    n_lost = 0
    for status in map(statuses.get, shuffle_ids):
        if status.isDefined():
            n_lost += status.get().numAvailableMapOutputs()
            status.get().removeOutputsOnExecutor(jsc.env().executorId())
    return n_lost


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_recomputation(spark, sample_dir, job):
    jsc = spark.sparkContext._jsc
    first_shuffle_id = jsc.sc().newShuffleId()
    result = job(spark, sample_dir)
    expected = result.collect()
    shuffle_ids = range(first_shuffle_id, jsc.sc().newShuffleId())
    n_lost = 0
    for lost_shuffle_ids in (shuffle_ids[::2], shuffle_ids[1::2], shuffle_ids):
        n_lost += simulate_executor_loss(jsc, lost_shuffle_ids)
        assert_rows(result, expected)
    assert expected and n_lost


def test_pipeline_resumes_after_completed_stage(spark, tmp_path):
    out_dir = tmp_path / "out"
    documents(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40))]
    ).write.parquet(f"{out_dir}/substring_dedup")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(2, 13)]}),
        tmp_path / "benchmark.parquet",
    )
    pieces = corpus_pipeline.run(
        spark, str(tmp_path), str(out_dir), after="substring_dedup"
    )
    assert [piece.doc_id for piece in pieces.collect()] == [1]
    assert sorted(stage.name for stage in out_dir.iterdir()) == [
        "decontamination",
        "packing",
        "substring_dedup",
    ]


@pytest.mark.parametrize("stage", ["near_dedup", "packing", "no_such_stage"])
def test_pipeline_rejects_resume_after_incomplete_stage(spark, tmp_path, stage):
    (tmp_path / "near_dedup").mkdir()
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["half"]}),
        tmp_path / "near_dedup" / "part-0.parquet",
    )
    with pytest.raises(ValueError, match=stage):
        corpus_pipeline.run(spark, "unused", str(tmp_path), after=stage)
