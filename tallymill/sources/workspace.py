"""Shared storage for checkpoints and default outputs, so results survive the loss of an executor."""

import tempfile
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without and gets a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint folder."""
    return out_dir or f"{get_checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint a repartitioned DataFrame so that joins and aggregations on its partition keys avoid a shuffle.

    A checkpoint cannot preserve the partitioning of an adaptive plan, so AQE is disabled on the session for this step.
    """
    conf = rows.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    previous_value = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        return materialize(rows)
    finally:
        conf.set(aqe_key, previous_value)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, estimated in-memory size and any additional aggregates."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]

    def select(self, *columns: str) -> "Measured":
        """Select or rename columns with SQL expressions; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*columns))


def measure(
    rows: DataFrame, *, keep: Column | None = None, **totals: Column
) -> Measured:
    """Materialize ``rows``, optionally filtered by ``keep``, and collect the row count and size in the same pass.

    The aggregates in ``totals`` are computed over all rows, before filtering.
    """
    observation = Observation()
    row_size = F.expr(
        " + ".join(
            _estimated_size_sql(f"`{field.name}`", field.dataType)
            for field in rows.schema
        )
    )
    if keep is not None:
        row_size = when(keep, row_size)
    metrics = {"_rows": count(row_size), "_bytes": F.sum(row_size), **totals}
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    materialized = materialize(observed if keep is None else observed.filter(keep))
    metric_values = dict(observation.get)
    return Measured(
        materialized,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes") or 0,
        metric_values,
    )


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"12L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _estimated_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size_sql}), 8L)"
    return "8L"
