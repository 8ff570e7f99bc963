"""Assign consecutive row numbers within groups of any size, without sorting a whole group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, greatest, lit, pmod, xxhash64

_CELLS = 1 << 16
_MIN_CELL_ROWS = 64


def add_group_row_numbers(
    df: DataFrame, group_col: str, key_cols: list[str]
) -> DataFrame:
    """Add ``number``, a zero-based row number per group, in a pseudorandom order determined only by ``key_cols``.

    Each group is hashed into buckets of roughly equal size, and a row's number is its bucket's offset plus its position
    in the bucket. The offsets are broadcast, so the number of groups must be small; there are at most ``_CELLS`` more
    buckets than groups. ``df`` is scanned three times and shuffled once.
    """
    group_sizes = df.groupBy(group_col).count()
    rows_per_bucket = group_sizes.agg(
        greatest(F.sum("count") / _CELLS, lit(_MIN_CELL_ROWS))
    ).scalar()
    bucket_counts = group_sizes.select(
        group_col, ceil(col("count") / rows_per_bucket).alias("_parts")
    )
    bucketed_df = df.join(broadcast(bucket_counts), group_col).withColumn(
        "_cell", pmod(xxhash64(*key_cols), "_parts")
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_cell"))
    offsets = (
        bucketed_df.groupBy(group_col, "_cell")
        .count()
        .select(group_col, "_cell", (running_total - col("count")).alias("_start"))
    )
    row_number = (
        col("_start")
        + F.row_number().over(Window.partitionBy(group_col, "_cell").orderBy(*key_cols))
        - 1
    )
    return bucketed_df.join(broadcast(offsets), [group_col, "_cell"]).select(
        *df.columns, row_number.alias("number")
    )
