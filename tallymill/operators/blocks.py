"""Block nested-loop joins, for jobs where a row-level join would be many times larger than its input.

Each table is shuffled once into blocks of flat arrays, serialized as one row per block. A task keeps one build-side
block in memory and streams a partition of the other side's blocks. Stored blocks are read repeatedly but never
replicated, so disk usage is linear in the input and memory usage is proportional to the block size. Read I/O grows
with the product of the two block counts.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.stretches import find_run_starts, sort_with_indices
from tallymill.sources.workspace import materialize

Block = dict[str, np.ndarray | pa.Array]

_BLOCK_SCHEMA = "block int, content binary"
_BUFFER_BYTES = 8 << 20
_TASKS_PER_CORE = 2


def choose_block_count(spark: SparkSession, n_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for ``n_rows``, and at least enough for the block pairs to use all cores."""
    return max(
        math.ceil(n_rows / rows_per_block),
        math.ceil(math.sqrt(_target_task_count(spark))),
    )


def store_blocks(
    df: DataFrame,
    partition_col: str,
    n_blocks: int,
    build_block: Callable[[pa.Table], Block],
    expand: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Partition rows by the integer ``partition_col``, apply ``build_block`` to each partition and materialize it.

    If given, ``expand`` is applied before partitioning. A ``_hash`` column is used only for partitioning, then dropped.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            table = expand(table) if expand else table
            block_ids, order = sort_with_indices(
                table[partition_col].to_numpy() % n_blocks
            )
            table = table.select(
                [name for name in table.column_names if name != "_hash"]
            ).combine_chunks()
            starts = find_run_starts(block_ids)
            for block_id, indices in zip(
                block_ids[starts].tolist(), np.split(order, starts[1:])
            ):
                yield _serialize_block(block_id, table.take(indices), "zstd")

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        arrays = build_block(
            pa.concat_tables(_read(fragment) for fragment in fragments["content"])
        )
        # A "#" prefix distinguishes NumPy arrays from Arrow arrays.
        columns = {
            "#" * isinstance(values, np.ndarray)
            + name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        serialized = _serialize_block(
            fragments["block"][0].as_py(), pa.table(columns), None
        )
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches([serialized])

    fragments = df.mapInArrow(partition_batches, _BLOCK_SCHEMA).repartitionById(
        n_blocks, "block"
    )
    return materialize(
        fragments.groupBy("block").applyInArrow(merge_fragments, _BLOCK_SCHEMA)
    )


def pair_blocks(
    build_df: DataFrame,
    stream_df: DataFrame,
    combine: Callable[[Block, Iterator[Block]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``combine`` to every pair of a ``build_df`` block and a coalesced partition of ``stream_df`` blocks."""
    n_partitions = max(
        2,
        math.ceil(
            _target_task_count(build_df.sparkSession)
            / max(build_df.rdd.getNumPartitions(), 1)
        ),
    )
    streamed = stream_df.selectExpr("content AS other_content").coalesce(n_partitions)
    # Send the build block only with a partition's first row. The id's lower 33 bits are the row index in the partition.
    streamed = streamed.selectExpr(
        "*", f"monotonically_increasing_id() % {1 << 33} = 0 AS is_first"
    )

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_blocks = {}

        def iter_stream_blocks() -> Iterator[tuple[int, Block]]:
            for batch in batches:
                for block_id, data, other in zip(
                    batch["block"].to_pylist(), batch["content"], batch["other_content"]
                ):
                    if data.is_valid:
                        build_blocks[block_id] = _deserialize_block(data)
                    yield block_id, _deserialize_block(other)

        for block_id, pairs in groupby(iter_stream_blocks(), lambda pair: pair[0]):
            yield from combine(
                build_blocks[block_id], (other for _, other in pairs)
            ).to_batches(1 << 16)
        pa.default_memory_pool().release_unused()

    # The cross join buffers a partition of its right side in memory and streams the left side.
    product = streamed.crossJoin(build_df.hint("shuffle_replicate_nl"))
    payloads = product.selectExpr(
        "block", "if(is_first, content, NULL) AS content", "other_content"
    )
    return payloads.mapInArrow(combine_batches, schema)


def _target_task_count(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        slice_rows = len(batch) * _BUFFER_BYTES // max(batch.nbytes, 1) + 1
        for start in range(0, len(batch), slice_rows):
            buffer.append(batch.slice(start, slice_rows))
            n_bytes += buffer[-1].nbytes
            if n_bytes >= _BUFFER_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_block(
    block_id: int, table: pa.Table, compression: str | None
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            "content": [sink.getvalue().to_pybytes()],
        }
    )


def _read(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _deserialize_block(content: pa.BinaryScalar) -> Block:
    table, arrays = _read(content), {}
    for name in table.column_names:
        values = table[name][0].values
        arrays[name.removeprefix("#")] = (
            values.to_numpy(zero_copy_only=False) if name[0] == "#" else values
        )
    return arrays
