"""Connected components by iterative graph contraction, for graphs of any size and node degree."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from tallymill.llm.arrays import mix64
from tallymill.operators.joins import lookup_join
from tallymill.sources.workspace import measure


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` and its component's unique ``label``, given edges ``(a, b)`` between 64-bit node ids.

    In each iteration, every task runs union-find on its local edges, and each node takes the top-ranked candidate label
    across tasks. Labels are ranked by a newly salted hash each iteration, so even a path graph shrinks by a constant
    factor. Edges are then contracted by relabeling their endpoints, and this repeats until none remain. Candidates are
    aggregated map-side before the shuffle, so no single task has to collect all edges of a node.
    """
    remaining = measure(edges.select("a", "b").filter("a != b"))
    label_maps = []
    while remaining.n_rows:
        emit_candidates = partial(
            _emit_label_candidates, salt=len(label_maps), limit=links_per_task
        )
        coalesced = remaining.rows.coalesce(
            math.ceil(remaining.n_rows / links_per_task)
        )
        candidates = coalesced.mapInArrow(
            emit_candidates, "node long, label long, priority long"
        )
        label_map = measure(
            candidates.groupBy("node").agg(min_by("label", "priority").alias("label"))
        )
        label_maps.append(label_map)
        relabeled = remaining.rows
        for _ in "ab":
            joined = lookup_join(
                relabeled, label_map.select("node AS a", "label"), ["a"]
            )
            relabeled = joined.selectExpr("b AS a", "label AS b")
        remaining = measure(
            relabeled.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    labels = (
        label_maps.pop().rows
        if label_maps
        else remaining.rows.selectExpr("a AS node", "b AS label")
    )
    for label_map in reversed(label_maps):
        resolved = lookup_join(
            label_map.rows,
            labels.selectExpr("node AS label", "label AS final"),
            ["label"],
            "left",
        )
        labels = resolved.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place on ``(left, right)`` pairs. ``roots`` maps each element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _emit_label_candidates(
    batches: Iterator[pa.RecordBatch], *, salt: int, limit: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(np.column_stack([batch["a"], batch["b"]]))
        if sum(map(len, edge_buffer)) >= limit:
            yield _label_local_components(np.concatenate(edge_buffer), salt)
            edge_buffer = []
    if edge_buffer:
        yield _label_local_components(np.concatenate(edge_buffer), salt)


def _label_local_components(edges: np.ndarray, salt: int) -> pa.RecordBatch:
    endpoints = edges.ravel()
    hashes = mix64(mix64(endpoints) + np.uint64(salt)).view(np.int64)
    priorities, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    union_sets(roots, node_indices[0::2], node_indices[1::2])
    return pa.record_batch(
        {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
    )
