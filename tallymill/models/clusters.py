"""K-means on standardized features, with deterministic initialization for reproducible results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count_if, desc, expr, lit

from tallymill.operators.ranking import rank_rows
from tallymill.sources.workspace import materialize, measure

_Centroids = dict[int, Sequence[float]]


def k_means(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    convergence_ratio: float = 0.98,
    max_steps: int = 100,
) -> DataFrame:
    """Add a ``cluster`` column from 1 to ``k``. Features are scaled to unit variance; constant features are ignored.

    Lloyd's algorithm is initialized with equal-sized buckets of the first feature, so the result is never worse than
    that split. It converges once ``convergence_ratio`` of the rows are nearest to their assigned centroid, and raises
    if that takes more than ``max_steps`` iterations. Each iteration is one aggregation that collects only the ``k``
    centroids.
    """
    stddevs = {
        name: expr(f"if(min({name}) < max({name}), stddev_samp({name}), NULL)")
        for name in features
    }
    measured = measure(df, **stddevs)
    point = array(
        *(
            col(name) / stddev if stddev else lit(0.0)
            for name, stddev in measured.totals.items()
        )
    )
    ranked = rank_rows(measured.rows.withColumn("_point", point), [features[0], key])
    points = materialize(ranked)
    mean = array(*(avg(col("_point")[i]) for i in range(len(features)))).alias("mean")

    label = expr(f"int((rank - 1) * {k} div {measured.n_rows or 1}) + 1")
    centroids = dict(points.groupBy(label).agg(mean).collect())
    for step in range(max_steps + 1 if centroids else 0):
        if step == max_steps:
            raise RuntimeError(
                f"The clusters have not settled after {max_steps} steps."
            )
        reseeded = _reseed_empty_cluster(points, key, centroids, k)
        new_label = _nearest(centroids)["cluster"]
        clusters = points.groupBy(new_label.alias("number")).agg(
            mean, count_if(new_label == label).alias("stayed")
        )
        clusters = clusters.collect()
        if (
            not reseeded
            and sum(cluster.stayed for cluster in clusters)
            >= convergence_ratio * measured.n_rows
        ):
            break
        label = new_label
        centroids = {cluster.number: cluster.mean for cluster in clusters}
    return points.select(*df.columns, label.alias("cluster"))


def _nearest(centroids: _Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        distance = " + ".join(
            f"pow(_point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )
        candidates.append(
            f"named_struct('distance', {distance}, 'cluster', {cluster_id})"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_cluster(
    points: DataFrame, key: str, centroids: _Centroids, k: int
) -> bool:
    """Reseed one empty cluster in place at the point farthest from all centroids. Return whether one was reseeded."""
    empty_ids = [
        cluster_id for cluster_id in range(1, k + 1) if cluster_id not in centroids
    ]
    if not empty_ids:
        return False
    distances = points.withColumn("_gap", _nearest(centroids)["distance"])
    farthest = distances.filter("_gap > 1e-24").orderBy(desc("_gap"), key).first()
    if farthest:
        centroids[empty_ids[0]] = farthest["_point"]
    return farthest is not None
