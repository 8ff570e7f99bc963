"""Size-balanced sharding using a fixed number of virtual slots and a persisted, versioned slot-to-shard map.

Records are rows with ``doc_id``, ``size`` (in bytes) and ``group_hash``. They are hashed to slots by group, which keeps
each group colocated. Rebalancing updates the map instead of rehashing, so only records in reassigned slots move. A
group larger than a whole shard would cause skew, so its records are hashed by id instead.

Only built-in DataFrame functions are used, and only per-slot totals are collected to the driver.
"""

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.numbering import add_group_row_numbers
from tallymill.sources.filesystem import list_subfolders_with_marker, touch
from tallymill.sources.tables import write_table

_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, plus the oversized groups that are split across all slots."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    split_groups: tuple[int, ...] = ()

    def slot(self) -> Column:
        """Return a column expression for a record's virtual slot."""
        is_split = array_contains(
            _numbers(self.split_groups, "long"), col("group_hash")
        )
        key = when(is_split, col("doc_id")).otherwise(col("group_hash"))
        return pmod(xxhash64(key), lit(len(self.shards))).cast("int")


def documents_to_records(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus a separator) and ``group_hash`` (a hash of the text), dropping null ids."""
    text = coalesce(col("text").cast("string"), lit(""))
    new_columns = {
        "size": octet_length(text).cast("long") + 1,
        "group_hash": xxhash64(text),
    }
    return docs.filter("doc_id IS NOT NULL").withColumns(new_columns)


def update_slot_map(
    records: DataFrame,
    folder: str,
    *,
    n_shards: int = 8,
    n_slots: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Rebalance the slot map in ``folder`` for these records, saving a new version if it changed.

    Slots are reassigned only while shard sizes differ by more than ``tolerance`` times their mean. ``n_slots`` applies
    only to the first version, and should be a few hundred times the largest expected shard count.
    """
    stored = load_slot_map(records.sparkSession, folder)
    updated = stored or SlotMap(0, 0, (-1,) * n_slots)
    slot_sizes = _collect_slot_sizes(records, updated)
    target_size = sum(slot_sizes.values()) / n_shards
    if skewed_slots := [
        slot for slot, size in slot_sizes.items() if size > target_size
    ]:
        groups = (
            records.filter(updated.slot().isin(skewed_slots))
            .groupBy("group_hash")
            .agg(F.sum("size").alias("size"))
        )
        # Safe to collect: fewer than n_shards groups can exceed the target shard size.
        skewed_groups = {
            row.group_hash for row in groups.filter(col("size") > target_size).collect()
        }
        updated = replace(
            updated,
            split_groups=tuple(sorted(skewed_groups.union(updated.split_groups))),
        )
        slot_sizes = _collect_slot_sizes(records, updated)
    updated = replace(
        updated,
        n_shards=n_shards,
        shards=rebalance(updated.shards, slot_sizes, n_shards, tolerance),
    )
    return (
        stored
        if updated == stored
        else _save_slot_map(
            records.sparkSession, folder, replace(updated, version=updated.version + 1)
        )
    )


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a committed version of the slot map (the latest by default), or return None if it does not exist."""
    versions = [
        int(name.removeprefix("version="))
        for name in list_subfolders_with_marker(spark, folder, _COMMITTED)
    ]
    version = max(versions, default=None) if version is None else version
    if version not in versions:
        return None
    row = spark.read.parquet(f"{folder}/version={version}").first()
    return SlotMap(version, row.n_shards, tuple(row.shards), tuple(row.split_groups))


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` without a shuffle. Other columns pass through."""
    with_slots = records.withColumn("virtual_slot", slot_map.slot())
    return with_slots.withColumn(
        "shard", _numbers(slot_map.shards, "int")[col("virtual_slot")]
    )


def add_shard_positions(records: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``position`` within each shard. Duplicate rows get distinct positions."""
    nested = records.drop("position").select(
        "shard", "doc_id", struct("*").alias("record")
    )
    return add_group_row_numbers(nested, "shard", ["doc_id"]).selectExpr(
        "record.*", "number AS position"
    )


def write_shards(records: DataFrame, folder: str) -> DataFrame:
    """Write the records partitioned by ``shard``, using multiple tasks per shard, and read the result back."""
    sorted_records = records.hint("rebalance", "virtual_slot").sortWithinPartitions(
        "shard", "virtual_slot", "doc_id"
    )
    return write_table(sorted_records, folder, ["shard"])


def rebalance(
    shards: Sequence[int],
    slot_sizes: Mapping[int, int],
    n_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Reassign slots to even out shard sizes while preserving most existing assignments.

    Slots without a valid shard are assigned, largest first, to the smallest shard. Slots then move from the largest
    shard to the smallest as long as the size gap exceeds the tolerance and the move reduces it.
    """
    assignments = [
        shard if 0 <= shard < n_shards else slot % n_shards
        for slot, shard in enumerate(shards)
    ]
    shard_slots = [[] for _ in range(n_shards)]
    unassigned = []
    for size, slot in sorted((size, slot) for slot, size in slot_sizes.items() if size):
        (
            shard_slots[shards[slot]] if 0 <= shards[slot] < n_shards else unassigned
        ).append((size, slot))
    shard_sizes = [sum(size for size, _ in slots) for slots in shard_slots]

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(shard_slots[shard], (size, slot))
        shard_sizes[shard] += size
        assignments[slot] = shard

    heap = sorted((total, shard) for shard, total in enumerate(shard_sizes))
    for size, slot in reversed(unassigned):
        total, shard = heap[0]
        assign_slot(shard, size, slot)
        heapq.heapreplace(heap, (total + size, shard))
    mean = sum(shard_sizes) / n_shards
    while (gap := max(shard_sizes) - min(shard_sizes)) > tolerance * mean:
        largest = shard_sizes.index(max(shard_sizes))
        smallest = shard_sizes.index(min(shard_sizes))
        bytes_to_move = min(shard_sizes[largest] - mean, mean - shard_sizes[smallest])
        index = max(
            bisect_right(shard_slots[largest], (bytes_to_move, len(shards))) - 1, 0
        )
        if shard_slots[largest][index][0] >= gap:
            break
        size, slot = shard_slots[largest].pop(index)
        shard_sizes[largest] -= size
        assign_slot(smallest, size, slot)
    return tuple(assignments)


def _collect_slot_sizes(records: DataFrame, slot_map: SlotMap) -> dict[int, int]:
    return dict(records.groupBy(slot_map.slot()).agg(F.sum("size")).collect())


def _save_slot_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> SlotMap:
    slot_map_df = spark.range(0, 1, 1, 1).select(
        lit(slot_map.n_shards).alias("n_shards"),
        _numbers(slot_map.shards, "int").alias("shards"),
        _numbers(slot_map.split_groups, "long").alias("split_groups"),
    )
    write_table(slot_map_df, f"{folder}/version={slot_map.version}")
    touch(spark, f"{folder}/version={slot_map.version}/{_COMMITTED}")
    return slot_map


def _numbers(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
