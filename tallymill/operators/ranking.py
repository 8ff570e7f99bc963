"""Top-k and ranking operators that avoid shuffling a whole table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallymill.sources.workspace import materialize

Order = Sequence[Column | str]

# Up to this k, Spark by default limits every group to its top k before the shuffle.
MAX_TOP = 1000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``group_cols`` is empty, with a one-based ``rank``.

    Each task emits only its local top ``k`` rows per group, so even a very large group adds little shuffle cost.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group in the given order."""
    numbered = df.withColumn(
        "_place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return numbered.filter("_place = 1").drop("_place")


def rank_rows(
    df: DataFrame, order_by: Order, running_total_of: str | None = None
) -> DataFrame:
    """Add a global ``rank`` and, optionally, the ``running_total`` of an integer column.

    ``order_by`` must leave no ties. The table is sorted into range partitions; only one summary row per partition is
    collected, to compute each partition's starting offsets.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_place"), count("*"), F.sum(running_total_of or lit(0))
    )
    partition_ids, first_row_ids, counts, totals = (
        list(zip(*sorted(partition_stats.collect()))) or [()] * 4
    )
    offsets = {
        "_range": partition_ids,
        "_shift": [
            first_rank - row_id
            for first_rank, row_id in zip(accumulate(counts, initial=1), first_row_ids)
        ],
        "_before": list(accumulate(totals, initial=0))[:-1],
    }
    offsets = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in offsets.items()}
    )
    ranked = sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    new_cols = [(col("_place") + col("_shift")).alias("rank")]
    if running_total_of:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols.append(
            (col("_before") + F.sum(running_total_of).over(running_window)).alias(
                "running_total"
            )
        )
    return ranked.select(*df.columns, *new_cols)


def rank_with_shares(
    counts: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Add each item's ``rank`` and ``share`` of its group's total ``n``. Intended for small groups, such as letters."""
    window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "share": col("n") / F.sum("n").over(window),
            "rank": row_number().over(window.orderBy(desc("n"), item_col)),
        }
    )
