"""Tests for tokenization, both sequence packing algorithms and token file output."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import jobs
from tallymill.llm.packing import assemble_sequences, pack_pieces, plan_runs
from tallymill.llm.token_files import (
    best_fit_decreasing,
    load_matrix,
    write_token_files,
)
from tallymill.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    encode_text,
    tokenizer,
    tokenizer_file,
    with_clashing_columns,
    clean_document_rows,
)

FRAGMENTS = [
    *" \n\t.,'!1asZé 　😀\x00",
    "  ",
    " the",
    "'ll",
    ".\n",
    "\n\n",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=12,
)
LENGTHS = st.lists(st.integers(1, 30), max_size=80)


@cache
def encoder(name) -> Encoder:
    return Encoder(tokenizer_file(name).read_text())


def pack_best_fit(bins, lengths, capacity):
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            contents for contents in bins if sum(contents) + length <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def pack_match_then_best_fit(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    return pack_best_fit(
        bins, [length for length in lengths if 3 * length <= capacity], capacity
    )


def check_sequence_lengths(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=1500)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(LENGTHS)
def test_plan_matches_reference_packing(lengths):
    runs = plan_runs(Counter(lengths), 30)
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for i in range(run.count)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert check_sequence_lengths(placements) == sorted(
        map(sum, pack_match_then_best_fit(lengths, 30))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_runs(
                {length: rng.randrange(1, 2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10 * 1024
    )


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_runs({9: 1}, 8)


@given(LENGTHS)
def test_segment_tree_best_fit_matches_reference(lengths):
    sequences, offsets = best_fit_decreasing(np.array(lengths, int), 30)
    assert check_sequence_lengths(zip(sequences, offsets, lengths)) == sorted(
        map(sum, pack_best_fit([], lengths, 30))
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    pieces = tokenize_into_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), capacity=64
    )
    packed = pack_pieces(with_clashing_columns(pieces), 64)
    assert {row["count"] for row in packed.collect()} == {"mine"}
    actual = Counter()
    for row in assemble_sequences(packed).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        parts = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        actual.update(zip(row.doc_ids, map(tuple, parts)))
    encoded_docs = [
        (doc_id, encode_text(text))
        for doc_id, text in clean_document_rows(EDGE_CASE_DOCUMENTS)
    ]
    expected = [
        (i, tuple(ids[max(end - 64, 0) : end]))
        for i, ids in encoded_docs
        for end in range(len(ids), 0, -64)
    ]
    assert actual == Counter(expected)


def test_packing_does_not_depend_on_partitioning(spark):
    rows = [(i, generate_text(i, i % 9)) for i in range(900)]
    single_partition, multi_partition = (
        pack_pieces(tokenize_into_pieces(documents(spark, rows, n), capacity=32), 32)
        for n in (1, 5)
    )
    assert sorted(single_partition.collect()) == sorted(multi_partition.collect())


def test_sample_documents_are_packed_tightly(spark, sample_dir):
    rows = jobs.packed_documents(spark, sample_dir).collect()
    ids = {
        doc_id: encode_text(text)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert check_sequence_lengths(
        (row.doc_id, row.start, row.length) for row in rows
    ) == sorted(map(len, ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.piece == -(-row.start // 1024) and (
            row.piece == 0 or row.length == 1024
        )
    sequence_lengths = check_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert (
        max(sequence_lengths) <= 1024
        and len(sequence_lengths) < 1.01 * sum(sequence_lengths) / 1024
    )


def read_packed_documents(index, out_dir, capacity):
    """Validate segment boundaries and position IDs against the index and return sorted (doc_id, ids) pairs."""
    rows_by_matrix = defaultdict(list)
    pieces = defaultdict(list)
    for row in index.collect():
        rows_by_matrix[row.matrix].append(row)
    for name, rows in rows_by_matrix.items():
        matrix = load_matrix(out_dir, name)
        boundaries = matrix["cu_seqlens"].tolist()
        assert (
            matrix["input_ids"].shape
            == matrix["position_ids"].shape
            == (boundaries[-1] // capacity, capacity)
        )
        assert matrix["position_ids"].ravel().tolist() == [
            position for n in np.diff(boundaries) for position in range(n)
        ]
        for row in rows:
            flat_offset = row.sequence * capacity + row.offset
            assert (
                boundaries[boundaries.index(flat_offset) + 1]
                == flat_offset + row.length
            )
            ids = matrix["input_ids"][
                row.sequence, row.offset : row.offset + row.length
            ]
            pieces[row.doc_id, row.start].append(ids.tolist())
    encoded_docs = defaultdict(list)
    for (doc_id, _), copies in sorted(pieces.items()):
        for copy_index, ids in enumerate(copies):
            encoded_docs[doc_id, copy_index] += ids
    return sorted((doc_id, ids) for (doc_id, _), ids in encoded_docs.items())


@pytest.mark.parametrize("as_table", [False, True])
def test_token_files_round_trip_edge_case_documents(spark, tmp_path, as_table):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    index = write_token_files(docs, str(tmp_path), capacity=100, as_table=as_table)
    assert any(tmp_path.glob("matrices/*.npy")) != as_table
    assert read_packed_documents(index, str(tmp_path), 100) == [
        (i, encode_text(text)) for i, text in clean_document_rows(EDGE_CASE_DOCUMENTS)
    ]


def test_writes_matrices_to_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./store", tmp_path.as_uri()
    )
    index = write_token_files(
        documents(spark, EDGE_CASE_DOCUMENTS), "viewfs://tokens/store/out", capacity=100
    )
    assert read_packed_documents(index, f"{tmp_path}/out", 100) == [
        (i, encode_text(text)) for i, text in clean_document_rows(EDGE_CASE_DOCUMENTS)
    ]


def test_matrix_written_to_table_by_two_tasks_is_deduplicated_on_load(spark, tmp_path):
    docs = spark.range(2, numPartitions=2).selectExpr(
        "1 AS doc_id", "'one text twice' AS text"
    )
    index = write_token_files(docs, str(tmp_path), capacity=3, as_table=True)
    assert (
        read_packed_documents(index, str(tmp_path), 3)
        == [(1, encode_text("one text twice"))] * 2
    )
    assert (
        write_token_files(docs.limit(0), f"{tmp_path}/none", as_table=True).collect()
        == []
    )


def test_token_files_round_trip_samples_and_rerun_is_idempotent(
    spark, sample_dir, tmp_path
):
    jobs.token_matrices(spark, sample_dir, out_dir=str(tmp_path))
    files = sorted((tmp_path / "matrices").iterdir())
    index = jobs.token_matrices(spark, sample_dir, out_dir=str(tmp_path))
    assert sorted((tmp_path / "matrices").iterdir()) == files
    expected = [
        (i, encode_text(text))
        for i, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    ]
    assert read_packed_documents(index, str(tmp_path), 1024) == expected


@pytest.mark.parametrize("as_table", [False, True])
def test_token_ids_over_16_bits_widen_matrix_dtype(spark, tmp_path, as_table):
    index = write_token_files(
        documents(spark, [(1, "")]),
        str(tmp_path),
        capacity=3,
        end_id=70_000,
        as_table=as_table,
    )
    assert load_matrix(str(tmp_path), index.first().matrix)["input_ids"].tolist() == [
        [70_000, 0, 0]
    ]
