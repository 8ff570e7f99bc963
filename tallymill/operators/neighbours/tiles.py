"""Score query persons against the posting lists they probe, in tiles of bounded size."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.operators.blocks import (
    Block,
    choose_block_count,
    pair_blocks,
    store_blocks,
)
from tallymill.operators.joins import skew_join
from tallymill.operators.neighbours.lists import PACKED_COLUMNS, Reading
from tallymill.operators.stretches import (
    first_k_mask,
    batches,
    expand_ranges,
    find_run_starts,
    sum_runs,
    sort_with_indices,
    lengths_to_offsets,
)
from tallymill.session import estimate_partitions
from tallymill.sources.workspace import measure

_FOUND = pa.schema(
    {
        "id": pa.int64(),
        "other_id": pa.int64(),
        "n_common": pa.int64(),
        "distance": pa.decimal128(31),
    }
)

# Queries are batched so that the entries they read fit in the CPU cache and their title slots fit in a few MB.
_ENTRIES_AT_ONCE = 1 << 14
_SEEKERS_AT_ONCE = 1 << 10
_SLOTS_AT_ONCE = 1 << 20

# Blocks are processed in chunks of about this many rows to keep intermediate arrays small.
_ROWS_AT_ONCE = 1 << 16

# Costs of shuffling one entry and of opening a pair of blocks, relative to reading one entry from a stored block.
_SHUFFLE_COST = 16
_PAIR_COST = 20_000
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class Workload:
    """Total entries read by all queries, length of the longest rating history, and maximum entries per task."""

    work: float
    most_titles: int
    tile_entries: int


def score_tiles(
    inputs: Reading,
    self_join_lists: DataFrame | None,
    k: int,
    min_common: int,
    workload: Workload,
) -> DataFrame:
    """Return ``(id, other_id, n_common, distance)`` rows that include each query's ``k`` nearest on its posting lists.

    All lists must be materialized; ``self_join_lists`` are probed by their own members. Each tile emits only its top
    ``k`` per query, so the full set of person pairs is never materialized. When cheaper, a tile pairs a stored block of
    queries with a stored block of candidates, and no list is replicated. Otherwise a tile is a set of queries that
    receives a copy of every list it probes.
    """
    # A block holds all entries of its persons, so the longest history must fit in a tile.
    if workload.work > workload.tile_entries >= workload.most_titles:
        spark = inputs.probes.sparkSession
        probes = inputs.probes.select("key", "id", "grade")
        if self_join_lists is not None:
            members = self_join_lists.selectExpr(
                "key", "inline(arrays_zip(ids, grades, seeks)) AS (id, grade, seeks)"
            )
            probes = probes.union(members.where("seeks").drop("seeks"))
        list_dfs = [
            df.select("key", *PACKED_COLUMNS).drop("seeks")
            for df in (self_join_lists, inputs.lists)
            if df is not None
        ]
        lists = reduce(DataFrame.union, list_dfs)
        sizes = lists.selectExpr(
            "bigint(NULL) AS id", "size(ids) + size(profile_keys) div 2 AS entries"
        )
        agg_exprs = (
            "count(id)",
            "approx_count_distinct(id)",
            "coalesce(sum(entries), 0)",
        )
        n_probes, n_queries, n_entries = (
            sizes.union(probes.selectExpr("id", "0L")).selectExpr(*agg_exprs).first()
        )
        # Queries with short histories hold more top-k results than probes.
        n_query_rows = max(n_probes, min(k * n_queries, math.ceil(workload.work)))
        n_query_blocks, n_entry_blocks = (
            choose_block_count(spark, n, math.ceil(workload.tile_entries / 2))
            for n in (n_query_rows, n_entries)
        )
        if (
            n_query_blocks * n_entries
            + n_entry_blocks * n_probes
            + n_query_blocks * n_entry_blocks * _PAIR_COST
            <= _SHUFFLE_COST * workload.work
        ):
            query_blocks = store_blocks(probes, "id", n_query_blocks, _index_probes)
            entry_blocks = store_blocks(
                lists, "id", n_entry_blocks, _index_entries, _unpack_entries
            )
            return pair_blocks(
                query_blocks,
                entry_blocks,
                partial(_score, k=k, min_common=min_common),
                from_arrow_schema(_FOUND),
            )
    return _score_replicated(inputs, self_join_lists, k, min_common, workload)


def _score_replicated(
    inputs: Reading,
    self_join_lists: DataFrame | None,
    k: int,
    min_common: int,
    workload: Workload,
) -> DataFrame:
    n_partitions = estimate_partitions(
        inputs.probes.sparkSession, workload.work * _ENTRY_BYTES
    )
    n_tiles = n_partitions * max(
        1, math.ceil(workload.work / workload.tile_entries / n_partitions)
    )
    tile_expr = f"int(id % {n_tiles})"
    probes = inputs.probes.selectExpr(
        f"{tile_expr} AS probe_tile", "key AS probed", "id", "grade"
    )
    replicated_lists = []
    if self_join_lists is not None:
        tiles_expr = f"array_compact(array_distinct(zip_with(ids, seeks, (id, seeks) -> if(seeks, {tile_expr}, NULL))))"
        replicated_lists.append(
            self_join_lists.selectExpr(
                f"explode({tiles_expr}) AS tile", "true AS own", "key", *PACKED_COLUMNS
            )
        )
    if inputs.lists is not None:
        tile_keys = measure(
            probes.selectExpr("probed AS key", "probe_tile AS tile").distinct()
        )
        probed_lists = skew_join(inputs.lists, tile_keys, ["key"])
        replicated_lists.append(
            probed_lists.selectExpr("tile", "false AS own", "key", *PACKED_COLUMNS)
        )
    lists = reduce(DataFrame.union, replicated_lists)

    def score_tile(tile_probes: pa.Table, tile_lists: pa.Table) -> pa.Table:
        if not tile_lists:
            return _FOUND.empty_table()
        entries = _unpack_entries(tile_lists)
        is_self_join = (
            tile_lists["own"]
            .to_numpy()
            .repeat(pc.list_value_length(tile_lists["ids"]).to_numpy())
        )
        is_in_tile = entries["id"].to_numpy() % n_tiles == tile_lists["tile"][0].as_py()
        is_query = pc.list_flatten(tile_lists["seeks"]).to_numpy()
        member_probes = entries.select(["key", "id", "grade"]).filter(
            is_self_join & is_in_tile & is_query
        )
        shuffled_probes = pa.table(
            tile_probes.select(["probed", "id", "grade"]).columns,
            schema=member_probes.schema,
        )
        return _score(
            _index_probes(pa.concat_tables([shuffled_probes, member_probes])),
            [_index_entries(entries)],
            k,
            min_common,
        )

    grouped_probes = probes.repartitionById(n_partitions, "probe_tile").groupBy(
        "probe_tile"
    )
    cogrouped = grouped_probes.cogroup(
        lists.repartitionById(n_partitions, "tile").groupBy("tile")
    )
    return cogrouped.applyInArrow(score_tile, from_arrow_schema(_FOUND))


def _unpack_entries(lists: pa.Table) -> pa.Table:
    """Flatten the packed posting lists into one row per entry."""
    flat = {
        name: pc.list_flatten(lists[name]) for name in PACKED_COLUMNS if name != "seeks"
    }
    keys = lists["key"].to_numpy().repeat(pc.list_value_length(lists["ids"]).to_numpy())
    entries = {
        "key": keys,
        "id": flat["ids"],
        "grade": flat["grades"],
        "offers": flat["offers"],
    }
    offsets = lengths_to_offsets(flat["profile_sizes"].to_numpy()).astype(np.int32)
    for name in ("profile_keys", "profile_grades"):
        entries[name] = pa.ListArray.from_arrays(offsets, flat[name].combine_chunks())
    return pa.table(entries)


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    # Encoding all values at once would take several times their memory.
    chunks = [
        slice(start, start + _ROWS_AT_ONCE)
        for start in range(0, len(values), _ROWS_AT_ONCE)
    ]
    indices = np.empty(len(values), np.int32)
    dictionaries = []
    for chunk in chunks:
        dictionary, indices[chunk] = np.unique(
            values[chunk].to_numpy(), return_inverse=True
        )
        dictionaries.append(dictionary)
    distinct = np.concatenate([np.empty(0, np.int64), *dictionaries])
    distinct.sort()
    distinct = distinct[find_run_starts(distinct)]
    for chunk, dictionary in zip(chunks, dictionaries):
        indices[chunk] = distinct.searchsorted(dictionary)[indices[chunk]]
    return distinct, indices


def _downcast_grades(grades: pa.ChunkedArray) -> np.ndarray:
    """Downcast the grades to int8 if they all fit."""
    original = grades.to_numpy()
    downcast = original.astype(np.int8)
    return downcast if np.array_equal(downcast, original) else original


def _index_probes(probes: pa.Table) -> Block:
    """Group the probes by query. ``sizes`` holds the probe count for each of ``ids``; ``key`` indexes into ``keys``."""
    (ids, query_idx), (keys, key_idx) = _dictionary_encode(
        probes["id"]
    ), _dictionary_encode(probes["key"])
    order = query_idx.argsort()
    grades = _downcast_grades(probes["grade"])[order]
    return {
        "ids": ids,
        "keys": keys,
        "sizes": np.bincount(query_idx),
        "key": key_idx[order],
        "grade": grades,
    }


def _index_entries(entries: pa.Table) -> Block:
    """Group the entries by posting list. ``person`` indexes into ``ids``; profiles are stored once per id."""
    (ids, person_idx), (keys, key_idx) = _dictionary_encode(
        entries["id"]
    ), _dictionary_encode(entries["key"])
    order = key_idx.argsort()
    person_rows = np.empty(len(ids), np.int32)
    person_rows[person_idx] = np.arange(len(person_idx), dtype=np.int32)
    persons = entries.select(["offers", "profile_keys", "profile_grades"]).take(
        person_rows
    )
    titles, slots = _dictionary_encode(pc.list_flatten(persons["profile_keys"]))
    return {
        "keys": keys,
        "starts": lengths_to_offsets(np.bincount(key_idx)).astype(np.int32),
        "person": person_idx[order],
        "grade": _downcast_grades(entries["grade"])[order],
        "ids": ids,
        "offers": persons["offers"].to_numpy(),
        "profile_sizes": pc.list_value_length(persons["profile_keys"]).to_numpy(),
        "profile_titles": titles,
        "profile_slots": slots,
        "profile_grades": _downcast_grades(pc.list_flatten(persons["profile_grades"])),
    }


def _score(
    probes: Block, offered: Iterable[Block], k: int, min_common: int
) -> pa.Table:
    """Return each query's ``k`` nearest across all blocks, by distance, then most common titles, then smallest id."""
    n_queries = len(probes["ids"])
    chunks = list(
        batches(np.arange(n_queries), n_queries, probes["sizes"] + k, _ROWS_AT_ONCE)
    )
    top_k = [[np.empty(0, np.int64)] * 4 for _ in chunks]
    thresholds = np.full(n_queries, np.inf)
    for entries in offered:
        tile = _Tile(probes, entries)
        for i, chunk in enumerate(chunks):
            candidates = [top_k[i], *tile.score(chunk, k, min_common, thresholds)]
            query_idx, other, n_common, distance = candidates = [
                np.concatenate(column) for column in zip(*candidates)
            ]
            order = np.lexsort((other, query_idx))
            selected = order[
                _nearest(query_idx[order], n_common[order], distance[order], k)
            ]
            top_k[i], kth = [values[selected] for values in candidates], selected[
                ~first_k_mask(query_idx[selected], k - 1)
            ]
            thresholds[query_idx[kth]] = distance[kth]
        del tile
    return pa.Table.from_batches(
        [_build_result_batch(probes["ids"], *top_k.pop(0)) for _ in chunks], _FOUND
    )


def _build_result_batch(
    ids: np.ndarray,
    query_idx: np.ndarray,
    other: np.ndarray,
    n_common: np.ndarray,
    distance: np.ndarray,
) -> pa.RecordBatch:
    decimal_type = _FOUND.field("distance").type
    distance = (
        pa.array(distance.tolist(), decimal_type)
        if distance.dtype == object
        else pa.array(distance).cast(decimal_type)
    )
    return pa.record_batch([ids[query_idx], other, n_common, distance], schema=_FOUND)


class _Tile:
    """A block of probes paired with a block of entries, with a lookup from each probed key to its entries."""

    def __init__(self, probes: Block, entries: Block):
        self.probes = probes
        self.entries = entries
        self.rank_bits = len(entries["ids"]).bit_length()
        self.probe_starts = lengths_to_offsets(probes["sizes"])
        self.profile_starts = lengths_to_offsets(entries["profile_sizes"])
        list_idx = np.minimum(
            entries["keys"].searchsorted(probes["keys"]), len(entries["keys"]) - 1
        )
        self.firsts = entries["starts"][list_idx]
        self.lengths = (entries["starts"][1:][list_idx] - self.firsts) * (
            entries["keys"][list_idx] == probes["keys"]
        )
        self.slots = (
            pc.index_in(probes["keys"], pa.array(entries["profile_titles"]))
            .fill_null(-1)
            .to_numpy()
        )
        self.is_useful = (self.lengths > 0) | (self.slots >= 0)
        self.is_graded = probes["keys"] >= 0

        # Fall back to Python integers if a sum of squares could overflow 64 bits.
        grades = probes["grade"], entries["grade"], entries["profile_grades"]
        grade_range = max(int(values.max(initial=0)) for values in grades) - min(
            int(values.min(initial=0)) for values in grades
        )
        self.number = (
            np.int64 if grade_range**2 * len(probes["key"]) < 2**63 else object
        )

        # Maps (query index within the batch, profile title slot) to the most recent probe. The extra last slot
        # absorbs probes whose key is in no profile.
        n_slots = len(entries["profile_titles"]) + 1
        self.latest_probe = np.full(
            (min(math.ceil(_SLOTS_AT_ONCE / n_slots), _SEEKERS_AT_ONCE), n_slots), -1
        )
        self.n_probed = 0

    def score(
        self, chunk: slice, k: int, min_common: int, thresholds: np.ndarray
    ) -> Iterable[tuple[np.ndarray, ...]]:
        """Yield the ``k`` nearest candidates within each query's distance threshold, for one chunk of queries.

        Each yielded batch holds arrays of query indices, candidate ids, common title counts and distances.
        """
        probe_slice = slice(
            self.probe_starts[chunk.start], self.probe_starts[chunk.stop]
        )
        has_match = self.is_useful[self.probes["key"][probe_slice]]
        keys = self.probes["key"][probe_slice][has_match]
        grades = self.probes["grade"][probe_slice][has_match]
        probe_queries = np.arange(chunk.start, chunk.stop).repeat(
            self.probes["sizes"][chunk]
        )[has_match]
        starts = find_run_starts(probe_queries)
        min_cost = math.ceil(_ENTRIES_AT_ONCE / len(self.latest_probe))
        costs = np.maximum(np.add.reduceat(self.lengths[keys], starts), min_cost)
        for batch in batches(starts, len(probe_queries), costs, _ENTRIES_AT_ONCE):
            queries, probe_query_idx = np.unique(
                probe_queries[batch], return_inverse=True
            )
            query_idx, candidate_idx, n_common, distance = self._distances(
                keys[batch], grades[batch], probe_query_idx
            )
            eligible = (
                (n_common >= min_common)
                & (distance.astype(float) <= thresholds[queries][query_idx])
            ).nonzero()[0]
            is_other = (
                self.entries["ids"][candidate_idx[eligible]]
                != self.probes["ids"][queries][query_idx[eligible]]
            )
            valid = eligible[is_other & self.entries["offers"][candidate_idx[eligible]]]
            top_k = valid[
                _nearest(query_idx[valid], n_common[valid], distance[valid], k)
            ]
            yield queries[query_idx[top_k]], self.entries["ids"][
                candidate_idx[top_k]
            ], n_common[top_k], distance[top_k]

    def _distances(
        self, keys: np.ndarray, grades: np.ndarray, probe_query_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute distances for the pairs that a batch of probes generates, ordered by query and candidate id.

        ``probe_query_idx`` is each probe's zero-based query index within the batch. Returns arrays of query indices,
        candidate indices, common title counts and distances.
        """
        lengths = self.lengths[keys]
        probe_slots = self.slots[keys]
        probe_grades = grades.astype(self.number)
        entry_idx = expand_ranges(self.firsts[keys], lengths)
        is_graded = self.is_graded[keys].repeat(lengths)
        differences = (
            probe_grades.repeat(lengths) - self.entries["grade"][entry_idx]
        ) * is_graded
        pairs, order = sort_with_indices(
            (probe_query_idx << self.rank_bits).repeat(lengths)
            | self.entries["person"][entry_idx]
        )
        pair_starts = find_run_starts(pairs)
        n_common = sum_runs(is_graded[order], pair_starts)
        distance = sum_runs(differences[order] ** 2, pair_starts)
        query_idx = pairs[pair_starts] >> self.rank_bits
        candidate_idx = pairs[pair_starts] & ((1 << self.rank_bits) - 1)
        if probe_slots.max() >= 0:
            first_probe, self.n_probed = self.n_probed, self.n_probed + len(keys)
            self.latest_probe[probe_query_idx, probe_slots] = np.arange(
                first_probe, self.n_probed
            )
            sizes = self.entries["profile_sizes"][candidate_idx]
            rating_idx = expand_ranges(self.profile_starts[candidate_idx], sizes)
            slots = (query_idx * self.latest_probe.shape[1]).repeat(
                sizes
            ) + self.entries["profile_slots"][rating_idx]
            probe_idx = self.latest_probe.take(slots) - first_probe
            matched = (probe_idx >= 0).nonzero()[0]
            pair_idx = np.arange(len(candidate_idx)).repeat(sizes)[matched]
            profile_differences = (
                probe_grades[probe_idx[matched]]
                - self.entries["profile_grades"][rating_idx[matched]]
            )
            np.add.at(n_common, pair_idx, 1)
            np.add.at(distance, pair_idx, profile_differences**2)
        return query_idx, candidate_idx, n_common, distance


def _nearest(
    query_idx: np.ndarray, n_common: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs. Input must be sorted by query; ties keep input order."""
    # Prefilter with one integer sort, so only the few pairs within each query's k-th distance need an exact sort.
    coarse_keys = query_idx << 32 | np.minimum(distance, 2**32 - 1).astype(np.int64)
    offsets = np.append(find_run_starts(query_idx), len(query_idx))
    thresholds = np.sort(coarse_keys)[np.minimum(offsets[:-1] + k, offsets[1:]) - 1]
    candidates = (coarse_keys <= thresholds.repeat(np.diff(offsets))).nonzero()[0]
    for sort_key in (-n_common, distance, query_idx):
        candidates = candidates[sort_key[candidates].argsort(kind="stable")]
    return candidates[first_k_mask(query_idx[candidates], k)]
