"""The Spark session configuration that the jobs are tuned for, and partition sizing helpers."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let a task keep one writer open per output partition, instead of first sorting by the partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Iterations and micro-batches repeat their plans; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TASK_BYTES = 64 << 20


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF`` and any overrides. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tallymill").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_bytes: float) -> int:
    """Estimate the partition count needed to sort or aggregate ``n_bytes`` without spilling.

    The result is at least ``get_shuffle_partitions``.
    """
    return max(get_shuffle_partitions(spark), math.ceil(n_bytes / _TASK_BYTES))


def estimate_coalesced_partitions(spark: SparkSession, n_bytes: float) -> int:
    """Estimate the shuffle partition count for ``n_bytes`` after adaptive query execution (AQE) coalescing."""
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        != "true"
    ):
        return get_shuffle_partitions(spark)
    target_partitions = math.ceil(
        n_bytes
        / get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, target_partitions),
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size config value such as ``10MB``, ``134217728b`` or ``-1`` into bytes."""
    value = spark.conf.get(key).strip().lower().removesuffix("b")
    if value[-1].isdigit():
        return int(value)
    return int(value[:-1]) * 1024 ** ("kmgtp".index(value[-1]) + 1)
