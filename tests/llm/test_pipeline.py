"""End-to-end pipeline test on synthetic data, and empty-input tests for every job."""

import inspect

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm import jobs
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, encode_text

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {i: generate_text(i, 100 + 10 * i) for i in range(60)} | {
        60: generate_text(60, 20_000)
    }
    # Synthetic low-quality text: uppercase with excessive exclamation marks.
    low_quality = {
        i: generate_text(i, 5 * i - 400).upper().replace(" ", "!! ")
        for i in range(100, 160)
    } | {160: None, 161: ""}
    duplicates = {200: clean[1], 201: clean[60] + " more"}
    overlapping = {
        300: f"{generate_text(300, 80)} {generate_text(2, 55)}",
        301: generate_text(59, 120),
    }
    contaminated = {400: f"{generate_text(400, 150)} {generate_text('item', 13)}"}
    rows = [
        *(clean | low_quality | duplicates | overlapping | contaminated).items(),
        (3, clean[3]),
        (None, generate_text(500, 100)),
    ]
    columns = {
        "doc_id": [i for i, _ in rows],
        "text": [t for _, t in rows],
        "n_chars": [len(t or "") for _, t in rows],
    }
    tables = {
        "documents": columns
        | {name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS},
        "labels": {
            "doc_id": [*clean, *low_quality],
            "quality": [1] * len(clean) + [0] * len(low_quality),
        },
        "benchmark": {"item_id": [1], "text": [generate_text("item", 20)]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")

    pieces = corpus_pipeline.run(
        spark, str(tmp_path), out_dir=f"{tmp_path}/out"
    ).collect()

    final_docs = clean | {300: generate_text(300, 80) + " "}
    expected = [
        [*(clean | duplicates | overlapping | contaminated).items(), (3, clean[3])],
        (clean | overlapping | contaminated).items(),
    ]
    for (name, _), expected_rows in zip(
        corpus_pipeline.STAGES,
        [*expected, (final_docs | contaminated).items(), final_docs.items()],
    ):
        stage_output = pq.read_table(tmp_path / "out" / name)
        assert stage_output.column_names == list(tables["documents"])
        assert sorted(
            (row["doc_id"], row["text"]) for row in stage_output.to_pylist()
        ) == sorted(expected_rows)
        assert all(
            row["n_chars"] == len(row["text"]) for row in stage_output.to_pylist()
        )
    ids = np.frombuffer(b"".join(row.ids for row in sorted(pieces)), "<u4")
    assert ids.tolist() == [
        i for _, text in sorted(final_docs.items()) for i in encode_text(text)
    ]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
