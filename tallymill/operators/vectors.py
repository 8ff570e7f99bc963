"""Exact nearest-neighbour search over dense vectors.

The space is partitioned into Voronoi cells around pivots (Lu et al., "Efficient Processing of k Nearest Neighbor Joins
using MapReduce", 2012). Each point first searches its own cell for an upper bound on its nearest-neighbour distance.
The triangle inequality then prunes the cells that cannot contain a closer point. Tasks compare tiles of bounded size
and emit one row per point.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from tallymill.operators.ranking import first_per_group, top_per_group
from tallymill.session import get_shuffle_partitions
from tallymill.sources.workspace import materialize, measure

MAX_CELLS = 2048
TIE_DECIMALS = 10

# Allows for rounding error in distances computed from dot products, and for distances that count as tied.
_TOLERANCE = 1e-6

_SAMPLE_PER_CELL = 16
_KMEANS_ITERATIONS = 5
_BATCH_ROWS = 256


def find_nearest_points(points: DataFrame, tile_size: int = 16384) -> DataFrame:
    """Return the ``nearest`` other name and its Euclidean ``distance`` for each ``(name, vector)``.

    Distances that are equal to ``TIE_DECIMALS`` decimal places are ties, broken by the smaller name. The tolerance in
    the pruning bounds assumes coordinates of order one or less.
    """
    points = measure(points)
    pivots = _compute_pivots(
        points.rows,
        math.ceil(
            min(MAX_CELLS, points.n_rows / 16, 16 + math.sqrt(points.n_rows) / 4)
        ),
    )
    assigned = materialize(_place(points.rows, pivots))
    # Among duplicate vectors, only the two smallest names can be a nearest neighbour.
    targets = materialize(top_per_group(assigned, ["vector"], ["name"], 2).drop("rank"))
    cell_stats = targets.groupBy("cell").agg(
        F.max("radius"), ceil(count("*") / tile_size).alias("parts")
    )
    cell_stats = materialize(cell_stats)
    radii = np.full(len(pivots), -np.inf)
    for cell, radius, _ in cell_stats.collect():
        radii[cell] = radius
    part_counts = broadcast(cell_stats.select("cell", "parts"))
    part_id = pmod(xxhash64("name"), "parts")
    targets = targets.join(part_counts, "cell").withColumn("part", part_id)

    local_nearest = _search_cells(
        assigned.join(part_counts, "cell").withColumn("part", part_id),
        targets,
        tile_size,
    )
    with_bounds = assigned.join(
        local_nearest.select("name", "distance"), "name", "left"
    )
    queries = materialize(_assign_candidate_cells(with_bounds, pivots, radii))
    queries = queries.select("name", "vector", explode("cells").alias("cell")).join(
        part_counts, "cell"
    )
    candidates = _search_cells(
        queries.withColumn("part", expr("explode(sequence(0L, parts - 1))")),
        targets,
        tile_size,
    )
    return first_per_group(
        candidates, ["name"], [F.round("distance", TIE_DECIMALS), "nearest"]
    )


def _compute_pivots(points: DataFrame, n_cells: int) -> np.ndarray:
    """Compute k-means centroids from a sample of the points. They affect only the pruning, never the result."""
    distinct = points.select("vector").distinct().orderBy(xxhash64("vector"))
    sample = np.array(
        [row.vector for row in distinct.limit(n_cells * _SAMPLE_PER_CELL).collect()]
    )
    pivots = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        cells = np.array([row.argmin() for row in _iter_distance_rows(sample, pivots)])
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _place(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Assign each point to the ``cell`` of its nearest pivot, with the distance to that pivot as ``radius``."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        distances = _distances(_to_matrix(vectors), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "radius"]
        )

    assigned = points.withColumn(
        "place", arrow_udf(assign_cells, "cell bigint, radius double")("vector")
    )
    return assigned.select("name", "vector", "place.*")


def _assign_candidate_cells(
    points: DataFrame, pivots: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """List the ``cells`` that may contain a target within each point's ``distance``, or all cells if that is null."""

    def prune_cells(vectors: pa.Array, upper_bounds: pa.Array) -> pa.Array:
        distances = _distances(_to_matrix(vectors), pivots)
        inter_pivot_distances = _distances(pivots[distances.argmin(axis=1)], pivots)
        boundary_distances = (
            distances**2 - distances.min(axis=1, keepdims=True) ** 2
        ) / (2 * inter_pivot_distances + _TOLERANCE)
        upper_bounds = upper_bounds.fill_null(np.inf).to_numpy()[:, None]
        is_candidate = (
            np.maximum(boundary_distances, distances - radii)
            <= upper_bounds + _TOLERANCE
        )
        return pa.array(
            [np.flatnonzero(row) for row in is_candidate], pa.list_(pa.int64())
        )

    return points.select(
        "name",
        "vector",
        arrow_udf(prune_cells, "array<bigint>")("vector", "distance").alias("cells"),
    )


def _search_cells(visitors: DataFrame, targets: DataFrame, tile_size: int) -> DataFrame:
    """Find the nearest target in the same ``cell`` and ``part`` for each query point in ``visitors``.

    Query points are salted into buckets (``shift``) of bounded size.
    """
    bucket_counts = visitors.groupBy("cell").agg(
        ceil(F.sum(1 / col("parts")) / tile_size).alias("shifts")
    )
    # Safe to broadcast: one row per cell, so at most MAX_CELLS rows.
    bucket_counts = broadcast(materialize(bucket_counts))
    visitors = visitors.join(bucket_counts, "cell").withColumn(
        "shift", pmod(F.hash("name"), "shifts")
    )
    targets = targets.join(bucket_counts, "cell").withColumn(
        "shift", expr("explode(sequence(0L, shifts - 1))")
    )
    tile_keys = ["cell", "part", "shift"]
    n_partitions = get_shuffle_partitions(visitors.sparkSession)
    visitors, targets = (
        df.select(
            *(col(name).alias(name) for name in [*tile_keys, "name", "vector"])
        ).repartition(n_partitions, *tile_keys)
        for df in (visitors, targets)
    )
    tiles = visitors.groupBy(*tile_keys).cogroup(targets.groupBy(*tile_keys))
    return tiles.applyInArrow(
        _nearest_in_tile, "name string, nearest string, distance double"
    )


def _nearest_in_tile(visitors: pa.Table, targets: pa.Table) -> pa.Table:
    results = []
    if visitors.num_rows and targets.num_rows:
        targets = targets.sort_by("name")
        target_names = targets["name"].to_pylist()
        index_by_name = {name: i for i, name in enumerate(target_names)}
        query_vectors = _to_matrix(visitors["vector"].combine_chunks())
        target_vectors = _to_matrix(targets["vector"].combine_chunks())
        for name, point, (lower_bounds, offset) in zip(
            visitors["name"].to_pylist(),
            query_vectors,
            _squared_distance_lower_bounds(query_vectors, target_vectors),
        ):
            if name in index_by_name:
                lower_bounds[index_by_name[name]] = np.inf
            search_radius = (
                np.linalg.norm(target_vectors[lower_bounds.argmin()] - point)
                + 2 * 10.0**-TIE_DECIMALS
            )
            candidates = np.flatnonzero(
                lower_bounds <= float(search_radius**2 - offset)
            )
            if len(candidates):
                exact_distances = np.linalg.norm(
                    target_vectors[candidates] - point, axis=1
                )
                best_idx = exact_distances.round(TIE_DECIMALS).argmin()
                results.append(
                    {
                        "name": name,
                        "nearest": target_names[candidates[best_idx]],
                        "distance": exact_distances[best_idx],
                    }
                )
    schema = pa.schema(
        {"name": pa.string(), "nearest": pa.string(), "distance": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)


def _squared_distance_lower_bounds(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield a row and a scalar offset per point, whose sum is a tight lower bound on its squared target distances.

    The rows come from a float32 matrix product. Scaling down the squared norms compensates for its rounding errors.
    """
    centre = targets.mean(axis=0)
    shrink_factor = 1 - 2 * (targets.shape[1] + 4) * float(np.finfo(np.float32).eps)
    points = points - centre
    targets = targets - centre
    left = np.column_stack([points, np.ones(len(points))]).astype(np.float32)
    right = np.column_stack(
        [-2 * targets, shrink_factor * (targets**2).sum(axis=1)]
    ).astype(np.float32)
    for start in range(0, len(points), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        yield from zip(
            left[batch] @ right.T, shrink_factor * (points[batch] ** 2).sum(axis=1)
        )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_distance_rows(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(points), _BATCH_ROWS):
        yield from _distances(points[start : start + _BATCH_ROWS], targets)


def _distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (targets**2).sum(axis=1)
        - 2 * points @ targets.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
