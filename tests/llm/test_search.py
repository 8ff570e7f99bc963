"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import pytest

from tallymill.llm import jobs, jobs_sql
from tallymill.llm.search import quantize, top_inner_products
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import assert_rows, get_query_plan

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_search(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: sum(w * candidate.get(term, 0) for term, w in vectors[query_id].items())
            for i, candidate in vectors.items()
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda i: (-scores[i], i))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def test_sample_results_match_sql(spark, sample_dir):
    result = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.NEAREST_EMBEDDINGS, sample_dir)
    assert "Broadcast" not in get_query_plan(
        result
    ) and "Cartesian" not in get_query_plan(result)


@pytest.mark.parametrize("block_rows", [13, 1000])
def test_sparse_vectors_with_many_ties(spark, block_rows):
    rng = random.Random(1)
    vectors = {
        i: {t << 40: rng.randint(-2, 2) for t in rng.sample(range(12), i % 5)}
        for i in range(-20, 130)
    }
    rows = [(i, list(vector), list(vector.values())) for i, vector in vectors.items()]
    df = with_clashing_columns(
        spark.createDataFrame(rows + rows[:30], SPARSE_VECTOR_SCHEMA)
    )
    result = top_inner_products(df.filter("vec_id % 3 = 0"), df, 7, block_rows)
    assert_rows(result, brute_force_search(vectors, range(-18, 130, 3), 7))


@pytest.mark.parametrize("largest_weight", [3, 2**29])
def test_rare_and_frequent_terms_with_small_and_large_weights(spark, largest_weight):
    rng = random.Random(2)
    terms = {
        i: {*rng.sample(range(4), 2), *rng.sample(range(4, 200), 3)}
        for i in range(3000)
    }
    vectors = {
        i: {term: rng.randint(-largest_weight, largest_weight) for term in terms[i]}
        for i in terms
    }
    df = spark.createDataFrame(
        [(i, list(vector), list(vector.values())) for i, vector in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    result = top_inner_products(df.filter("vec_id % 15 = 0"), df)
    assert_rows(result, brute_force_search(vectors, range(0, 3000, 15), 10))


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
        (5, []),
        (6, [0.5]),
        (7, [0.0, 1.0, 9.0]),
    ]
    df = quantize(
        with_clashing_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
    )
    expected = [(0, 1, 6, 524288), (0, 2, 5, 0), (0, 3, 7, -1024)]
    assert_rows(top_inner_products(df.filter("vec_id < 5"), df), expected)


def test_raises_on_potential_score_overflow(spark):
    df = spark.createDataFrame(
        [(1, [0], [2**32]), (2, [0], [2**32])], SPARSE_VECTOR_SCHEMA
    )
    with pytest.raises(Exception, match="too large"):
        top_inner_products(df, df).collect()
