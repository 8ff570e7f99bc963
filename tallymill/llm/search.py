"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is a tile. Neither side
is broadcast or collected, so both can scale. Each tile builds an inverted index of its candidates, accumulates the
postings into one dense score array per query and keeps the top ``k``; Spark merges the per-tile results.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.arrays import concat_ranges
from tallymill.operators.ranking import top_per_group
from tallymill.session import get_shuffle_partitions

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Queries are batched so that their score arrays fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

# Terms in at least one of every this many rows are stored densely: updating all scores is cheaper than indexing them.
_DENSE_ONE_IN = 8
_ALL_ROWS = slice(None)

_Posting = tuple[np.ndarray | slice, np.ndarray]


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to sparse rows ``(vec_id, terms, weights)`` with weights ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are treated as
    zero-padded.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    dense = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "dense"
    )
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite)
        .select("vec_id", dense)
        .selectExpr(
            "vec_id",
            "array_compact(transform(dense, (weight, term) -> if(weight != 0, term, NULL))) AS terms",
            "array_remove(dense, 0L) AS weights",
        )
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16384
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``, or all if there are fewer.

    Both inputs are sparse rows: ``vec_id``, distinct integer ``terms`` and matching integer ``weights``. Candidates
    with the query's own id are excluded, those with no shared terms score 0, ties go to the smaller id, and duplicate
    rows count once. Scores are exact; an error is raised if the weights could overflow a 64-bit score.
    """
    columns = [
        "bigint(vec_id) AS vec_id",
        *(f"CAST({name} AS array<long>) AS {name}" for name in ("terms", "weights")),
    ]
    queries, candidates = (
        side.selectExpr(*columns).dropna() for side in (queries, candidates)
    )
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_candidate_blocks = max(
        math.ceil(candidates.count() / block_rows),
        math.ceil(n_partitions / n_query_blocks),
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        blocked = df.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks)))
        replicated = blocked.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        # Tiles are compute-heavy relative to their size, so AQE must not coalesce these partitions.
        return replicated.repartition(n_partitions, "query_block", "block").groupBy(
            "query_block", "block"
        )

    tiles = group_by_tile(
        queries, "query_block", n_query_blocks, "block", n_candidate_blocks
    ).cogroup(
        group_by_tile(
            candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
        )
    )
    hits = tiles.applyInArrow(
        lambda query_block, block: _search_tile(query_block, block, k),
        from_arrow_schema(_HITS_SCHEMA),
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


class _SparseRows:
    """Sparse rows in coordinate (COO) format: flat arrays with one element per entry."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
        )
        self.terms, self.weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
        )

    def longest(self) -> float:
        """Return the maximum L2 norm of any row, with a lower bound of 1."""
        return math.sqrt(
            np.bincount(self.rows, self.weights.astype(float) ** 2).max(initial=1)
        )

    def postings(self, dtype: type) -> dict[int, _Posting]:
        """Map each term to its row indices and weights. Frequent terms are zero-padded to cover all rows."""
        order = np.argsort(self.terms, kind="stable")
        terms, starts = np.unique(self.terms[order], return_index=True)
        sorted_rows = self.rows[order]
        sorted_weights = self.weights[order].astype(dtype)
        postings = {}
        for term, (start, end) in zip(
            terms.tolist(), pairwise([*starts.tolist(), len(order)])
        ):
            rows = sorted_rows[start:end]
            weights = sorted_weights[start:end]
            if len(rows) * _DENSE_ONE_IN >= len(self.ids):
                padded = np.zeros(len(self.ids), dtype)
                padded[rows] = weights
                rows, weights = _ALL_ROWS, padded
            postings[term] = rows, weights
        return postings


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _HITS_SCHEMA.empty_table()
    query_table = _deduplicate_by_id(query_table)
    candidates = _SparseRows(_deduplicate_by_id(candidate_table))
    # By Cauchy-Schwarz, no partial sum of an inner product exceeds the product of the two norms.
    score_bound = _SparseRows(query_table).longest() * candidates.longest()
    if score_bound >= 2**63:
        raise OverflowError("The weights are too large for 64-bit scores.")
    dtype = np.int32 if score_bound < 2**30 else np.int64
    postings, hits = candidates.postings(dtype), []
    batch_size = max(_SCORES_PER_BATCH // len(candidates.ids), 1)
    for start in range(0, len(query_table), batch_size):
        queries = _SparseRows(query_table.slice(start, batch_size))
        scores = np.zeros((len(queries.ids), len(candidates.ids)), dtype)
        for term, query_posting in queries.postings(dtype).items():
            if term in postings:
                _accumulate_scores(scores, query_posting, postings[term])
        query_rows, candidate_rows = _select_top_k(
            scores, queries.ids[:, None] != candidates.ids, k
        )
        hits.append(
            [
                queries.ids[query_rows],
                candidates.ids[candidate_rows],
                scores[query_rows, candidate_rows],
            ]
        )
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table["vec_id"].to_numpy(), return_index=True)[1])


def _accumulate_scores(
    scores: np.ndarray, query_posting: _Posting, candidate_posting: _Posting
) -> None:
    """Add one term's weight products to the scores of the query-candidate pairs that share it."""
    (query_rows, query_weights), (candidate_rows, candidate_weights) = (
        query_posting,
        candidate_posting,
    )
    if query_rows is _ALL_ROWS:
        scores[:, candidate_rows] += query_weights[:, None] * candidate_weights
    else:
        for query_row, query_weight in zip(query_rows.tolist(), query_weights.tolist()):
            scores[query_row][candidate_rows] += query_weight * candidate_weights


def _select_top_k(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices of each query's top ``k`` eligible scores; ties go to the lowest index.

    ``np.partition`` finds the k-th highest score, so only scores at or above it need sorting.
    """
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(np.where(eligible, scores, np.iinfo(scores.dtype).min), kth)[
        :, kth, None
    ]
    query_rows, candidate_rows = np.divmod(
        np.flatnonzero(eligible & (scores >= cutoff)), scores.shape[1]
    )
    top_k = np.lexsort((-scores[query_rows, candidate_rows], query_rows))[
        concat_ranges(0, np.bincount(query_rows)) < k
    ]
    return query_rows[top_k], candidate_rows[top_k]
