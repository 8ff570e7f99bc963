"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re

import pytest

from tallymill.llm import jobs, jobs_sql
from tallymill.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    documents,
    generate_text,
    with_clashing_columns,
    clean_document_rows,
)
from tests.support import assert_rows, settings

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(ASCII_LOWERCASE_MAP),
            )
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in clean_document_rows(rows):
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[words[start : start + width]]
        boundaries = sorted(matched_positions ^ {i + 1 for i in matched_positions})
        spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            map(str, matched_ids - {None})
        ), 20 * len(matched_positions) >= len(words) > 0


def test_contamination_matches_sql_on_sample_data(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert result.filter("contaminated").count() > 0


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_overlap_with_two_word_vocabulary_and_varied_item_lengths(
    spark, broadcast_limit
):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aB", k=rng.randrange(120)))) for i in range(200)]
    items = [(i, "-".join(rng.choices("Ab", k=i))) for i in range(7, 30)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = benchmark_overlap(
            documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        )
        assert_rows(result, brute_force_contamination(rows, items))


def test_handles_edge_case_documents_and_items(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "one " + generate_text(5, 19)),
        (21, "one " + generate_text(5, 20)),
        (22, "école école"),
        (23, "two"),
    ]
    items = [
        (1, None),
        (2, "?!"),
        (10, "ONE"),
        (10, "ONE"),
        (9, "one."),
        (None, "two_words"),
        (3, "ÉCOLE école"),
    ]
    items.append((4, generate_text(3, 14)))
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)),
    )
    expected = list(brute_force_contamination(rows, items))
    assert_rows(benchmark_overlap(docs, benchmark), expected)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in decontaminated.collect()) == sorted(
        row[0] for row in expected if not row[-1]
    )


def test_winnowing_selects_about_one_fifth_of_ngrams(spark):
    df = spark.createDataFrame(
        [(generate_text(0, 5000).split(),)], "words array<string>"
    )
    assert 900 < winnow(df, [13], 5).count() < 1100


@pytest.mark.parametrize("spans", [[13], [8, 13], [1, 2, 4, 13]])
def test_winnowing_emits_minimum_ngram_of_each_span_once(spark, spans):
    rng = random.Random(0)
    lengths = [0, 1, 4, 12, 13, 14, 255, 256, 257, 268, 269, 512, 700]
    df = spark.createDataFrame(
        [(n, rng.choices("ab", k=n)) for n in lengths], "id int, words array<string>"
    )
    expected = set()
    for span in spans:
        width = min(span, 5)
        all_ngrams = winnow(df, [width], width).orderBy("place").collect()
        for n in lengths:
            ngrams = [tuple(ngram) for ngram in all_ngrams if ngram.id == n]
            assert [position for *_, position in ngrams] == list(range(n - width + 1))
            expected |= {
                min(ngrams[start : start + span - width + 1])
                for start in range(n - span + 1)
            }
    assert_rows(winnow(df, spans, 5), expected)


def test_detects_items_of_any_length_at_any_offset_in_long_documents(spark):
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(1, 16)]
    benchmark_text = " and ".join(text for _, text in items)
    rows = [(n, f"{generate_text(n, n)} {benchmark_text}") for n in range(110, 260)]
    result = benchmark_overlap(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows(result, brute_force_contamination(rows, items))
