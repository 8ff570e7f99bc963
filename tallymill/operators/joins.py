"""Equi-joins that keep tasks balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle, and it
detects skew by input size rather than output cardinality. These joins detect hot keys first and salt only those.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.operators.blocks import (
    Block,
    choose_block_count,
    pair_blocks,
    store_blocks,
)
from tallymill.session import get_shuffle_partitions, get_conf_bytes
from tallymill.sources.workspace import Measured, materialize, measure

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
_MIN_HOT_ROWS = 1000

# Fraction of rows sampled to detect hot keys in a lookup join. It affects only the salting, never the result.
_KEY_SAMPLE_FRACTION = 0.02

# Spark's broadcast threshold is meant for compressed file size, which is a fraction of the in-memory size.
_COMPRESSION_RATIO = 4

# With a table this small, a task can handle the join fan-out however many rows match.
_TINY_ROWS = 5000

_BUNDLE_ROWS = 1024
_SALT_COLUMNS = ("_left_part", "_right_part")

# Above this many blocks, scanning the lookup once per block costs more than shuffling unmerged partial aggregates.
_MAX_BLOCKS = 256
_BLOCK_ROWS = 1_500_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup is materialized and measured, then broadcast if it fits the session's broadcast threshold. Otherwise
    this falls back to a shuffle join with salted hot keys. Detecting them takes an extra pass over ``df``, so it is
    materialized first if ``costly`` is set.
    """
    lookup = lookup if isinstance(lookup, Measured) else measure(lookup)
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup.rows), list(on), how)
    return shuffled_join(materialize(df) if costly else df, lookup.rows, on, how)


def shuffled_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but assume a large lookup: read it once, without materializing or broadcasting it."""
    # Spark only estimates the size of derived DataFrames; the merge hint prevents an oversized broadcast.
    return _salted_join(
        df, lookup.hint("merge"), on, how, _build_lookup_salt_grid(df, on)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return it unfiltered to avoid a shuffle."""
    distinct_keys = measure(keys.distinct())
    return (
        lookup_join(df, distinct_keys, keys.columns, "left_semi")
        if _is_broadcastable(distinct_keys)
        else df
    )


def skew_join(
    left: DataFrame,
    right: DataFrame | Measured,
    on: Sequence[str],
    *,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to balance both input and output across tasks.

    Each hot key is salted on a 2D grid: left rows are assigned a grid row, right rows a grid column, and each cell
    becomes a separate join key. Detecting hot keys takes an extra pass over both sides; if the left side is expensive
    to compute, pass ``left_keys``, any DataFrame with roughly the same key distribution. A right side measured as tiny
    is broadcast without salting. Neither side is broadcast unless the right side was measured as broadcastable.
    """
    if isinstance(right, Measured) and _is_broadcastable(right):
        if right.n_rows <= _TINY_ROWS:
            return left.join(broadcast(right.rows), list(on))
        right = right.rows
    else:
        # Spark's size estimate ignores explode fan-out, so it would collect those rows on the driver to broadcast.
        right = (right.rows if isinstance(right, Measured) else right).hint("merge")
    left_keys = left if left_keys is None else left_keys
    tagged_keys = left_keys.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    counts = tagged_keys.groupBy(*on).agg(
        expr("double(count_if(_is_left)) AS _left"),
        expr("double(count_if(NOT _is_left)) AS _right"),
    )
    return _salted_join(left, right, on, "inner", _build_salt_grid(counts, on))


@contextmanager
def repeated_join(
    table: Measured, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``table`` to successive lookups with one row per key, for iterative jobs.

    The table is salted, partitioned, packed into bundles of bounded size, sorted and cached once. Each iteration then
    shuffles only its lookup and joins bundles instead of rows. The cache is unpersisted when the context exits, so
    materialize the result before then.
    """
    value_cols = [name for name in table.rows.columns if name not in on]
    grid = None if _is_broadcastable(table) else _build_lookup_salt_grid(table.rows, on)
    df = (
        _salt_and_replicate(table.rows, grid, on, *_SALT_COLUMNS)
        if grid
        else table.rows
    )
    keys = [*on, *_SALT_COLUMNS] if grid else list(on)
    ordered = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *value_cols)
    bundles = ordered.withColumn(
        "_bundle", expr(f"monotonically_increasing_id() div {_BUNDLE_ROWS}")
    )
    bundles = bundles.groupBy(*keys, "_bundle").agg(
        collect_list(struct(*value_cols)).alias("_rows")
    )
    cached = bundles.drop("_bundle").sortWithinPartitions(*keys).persist()

    def join(lookup: DataFrame) -> DataFrame:
        replicated = (
            _salt_and_replicate(lookup, grid, on, *reversed(_SALT_COLUMNS))
            if grid
            else lookup
        )
        joined = cached.join(replicated.hint("merge"), keys)
        return joined.selectExpr(
            *on,
            "inline_outer(_rows)",
            *(name for name in lookup.columns if name not in on),
        )

    try:
        yield join
    finally:
        cached.unpersist()


@contextmanager
def clustered_join(
    table: Measured, on: str, by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``repeated_join``, for results that will be grouped by the ``by`` column. The join key ``on`` is dropped.

    The table is partitioned into blocks on ``by``, with hot keys salted, and each lookup is streamed against them. Each
    task sees many rows from few groups, so the aggregation shuffles a few partial sums per group instead of nearly one
    per row.
    """
    spark = table.rows.sparkSession
    n_blocks = choose_block_count(spark, table.n_rows, _BLOCK_ROWS)
    if _is_broadcastable(table) or n_blocks > _MAX_BLOCKS:
        with repeated_join(table, [on]) as fallback_join:
            yield lambda lookup: fallback_join(lookup).drop(on)
        return

    def to_block(rows: pa.Table) -> Block:
        return {name: rows[name].combine_chunks() for name in rows.column_names}

    def to_encoded_block(rows: pa.Table) -> Block:
        keys = rows[on].combine_chunks().dictionary_encode()
        return to_block(rows.drop_columns(on)) | {
            "_keys": keys.dictionary,
            on: keys.indices,
        }

    grid = _build_lookup_salt_grid(table.rows, [by])
    df = (
        _salt_and_replicate(table.rows, grid, [by], *_SALT_COLUMNS)
        if grid
        else table.rows
    )
    df = df.select(
        *table.rows.columns,
        xxhash64(by, *(_SALT_COLUMNS if grid else ())).alias("_hash"),
    )
    build_df = store_blocks(df, "_hash", n_blocks, to_encoded_block)
    table_schema = table.rows.drop(on).schema
    n_lookup_blocks = choose_block_count(
        spark, table.rows.select(approx_count_distinct(on)).first()[0], _BLOCK_ROWS
    )

    def join(lookup: DataFrame) -> DataFrame:
        lookup_schema = lookup.drop(on).schema

        def join_blocks(block: Block, lookup_blocks: Iterator[Block]) -> pa.Table:
            results = []
            for lookup_block in lookup_blocks:
                match_indices = pc.index_in(block["_keys"], lookup_block[on]).take(
                    block[on]
                )
                arrays = [
                    block[name].filter(match_indices.is_valid())
                    for name in table_schema.names
                ]
                arrays += [
                    lookup_block[name].take(match_indices.drop_null())
                    for name in lookup_schema.names
                ]
                results.append(
                    pa.table(arrays, names=table_schema.names + lookup_schema.names)
                )
            return pa.concat_tables(results)

        stream_df = store_blocks(
            lookup.withColumn("_hash", xxhash64(on)), "_hash", n_lookup_blocks, to_block
        )
        return pair_blocks(
            build_df,
            stream_df,
            join_blocks,
            StructType([*table_schema, *lookup_schema]).toNullable(),
        )

    yield join


def salt_hot_keys(df: DataFrame, key: str, by: str) -> tuple[DataFrame, list[str]]:
    """Add a ``_part`` salt (hashed from ``by`` for hot keys, else 0) and return the rows and their partition keys."""
    with_grid, n_salts = df, lit(1)
    if grid := _build_lookup_salt_grid(df, [key]):
        with_grid = df.join(broadcast(grid.rows), key, "left")
        n_salts = coalesce("_left_parts", n_salts)
    return with_grid.select(*df.columns, pmod(xxhash64(by), n_salts).alias("_part")), [
        key,
        "_part",
    ]


def join_prepartitioned(
    df: DataFrame, lookup: Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but shuffle only the lookup if ``df`` is partitioned on the keys from ``salt_hot_keys``."""
    if "_part" not in df.columns or _is_broadcastable(lookup):
        return lookup_join(df, lookup, [key], how)
    # Only hot keys have nonzero salts, and there are at most twice as many hot keys as shuffle partitions.
    hot_keys = df.filter("_part > 0").groupBy(key).agg(F.max("_part").alias("_last"))
    salts = expr("explode(sequence(0L, coalesce(_last, 0))) AS _part")
    replicated = lookup.rows.join(broadcast(hot_keys), key, "left").select(
        *lookup.rows.columns, salts
    )
    return df.join(replicated.hint("merge"), [key, "_part"], how)


def _is_broadcastable(table: Measured) -> bool:
    threshold = get_conf_bytes(
        table.rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return table.n_bytes <= _COMPRESSION_RATIO * threshold


def _build_lookup_salt_grid(df: DataFrame, on: Sequence[str]) -> Measured | None:
    """Build the salt grid for a lookup join from a sample of ``df``. The lookup side is never split."""
    keys = df.select(*on).sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(*on)
    return _build_salt_grid(
        keys.agg(
            expr(f"count(*) / {_KEY_SAMPLE_FRACTION}D AS _left"), expr("0D AS _right")
        ),
        on,
    )


def _build_salt_grid(counts: DataFrame, on: Sequence[str]) -> Measured | None:
    """Return the hot keys with the number of salt buckets for each side, or None if there are no hot keys.

    A hot key costs more than half the average task load. There can be at most twice as many such keys as shuffle
    partitions, which makes the result safe to broadcast.
    """
    costs = counts.selectExpr("*", "_left * _right + _left + _right AS _cost")
    limit = costs.selectExpr(
        f"greatest(sum(_cost) / {2 * get_shuffle_partitions(counts.sparkSession)}, {_MIN_HOT_ROWS})"
    )
    hot_keys = costs.withColumn("_cells", ceil(col("_cost") / limit.scalar())).filter(
        "_cells > 1"
    )
    # Square cells minimize replication of the input rows.
    n_right_salts = (
        "greatest(1, least(_cells, floor(sqrt(_cells * _right / (_left + 1)))))"
    )
    hot_keys = hot_keys.withColumn("_right_parts", expr(n_right_salts))
    grid = measure(
        hot_keys.selectExpr(
            *on, "ceil(_cells / _right_parts) AS _left_parts", "_right_parts"
        )
    )
    return grid if grid.n_rows else None


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    grid: Measured | None,
) -> DataFrame:
    if grid is None:
        return left.join(right, list(on), how)
    salted_keys = [*on, *_SALT_COLUMNS]
    # A fixed partition count keeps AQE from coalescing partitions with small input but large output.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left = _salt_and_replicate(left, grid, on, *_SALT_COLUMNS).repartition(
        n_partitions, *salted_keys
    )
    right = _salt_and_replicate(right, grid, on, *reversed(_SALT_COLUMNS)).repartition(
        n_partitions, *salted_keys
    )
    return left.join(right, salted_keys, how).drop(*_SALT_COLUMNS)


def _salt_and_replicate(
    df: DataFrame, grid: Measured, on: Sequence[str], own_salt: str, other_salt: str
) -> DataFrame:
    """Salt each row by hash, so retries are deterministic, and replicate it across all of the other side's salts.

    Null keys never match, but a left join keeps their rows, so they are salted like any other key.
    """
    hot_keys = grid.rows.withColumnsRenamed({name: f"_hot_{name}" for name in on})
    with_grid = df.join(
        broadcast(hot_keys),
        [col(name).eqNullSafe(col(f"_hot_{name}")) for name in on],
        "left",
    )
    return with_grid.select(
        *df.columns,
        coalesce(pmod(xxhash64(*df.columns), col(f"{own_salt}s")), lit(0)).alias(
            own_salt
        ),
        expr(f"explode(sequence(0L, coalesce({other_salt}s, 1) - 1)) AS {other_salt}"),
    )
