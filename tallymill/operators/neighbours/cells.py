"""Inverted index for finding neighbours who share only hot titles.

A *cell* is a set of hot titles with one grade each. Its members are all persons whose profile contains that set. Two
persons at distance 0 share the cell made of exactly their common titles, and ties within it go to the smallest id.
Scanning the first few members of a person's cells is therefore almost always enough, and exceptions are easy to detect.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallymill.operators.joins import skew_join, lookup_join
from tallymill.operators.neighbours.lists import (
    Reading,
    build_list_key_sql,
    pack,
    pack_in_chunks,
)
from tallymill.operators.ranking import top_per_group
from tallymill.sources.workspace import materialize, measure

_ENTRY_COLUMNS = ("key", "id", "0 AS grade", "profile", "seeks", "offers")
_PROBE_COLUMNS = ("key", "id", "0 AS grade")
_PERSON_COLUMNS = ("id", "profile", "seeks", "offers")

# Number of cell sizes generated per pass before single-member cells are pruned.
_SIZES_PER_PASS = 4


class CellIndex:
    """Index of cells with at least ``min_common`` titles, built from the output of ``assign_person_ids``."""

    def __init__(self, persons: DataFrame, k: int, min_common: int, prefix_size: int):
        self._k = k
        self._min_common = min_common
        self._n_heads = prefix_size
        cells = _cells(persons.filter(F.size("profile") >= min_common), min_common)
        self._own = cells.filter("seeks")
        self._members = cells.filter("offers")
        top_members = top_per_group(
            self._members.selectExpr(*_ENTRY_COLUMNS), ["key"], ["id"], prefix_size
        )
        self._heads = materialize(pack(top_members, "key"))

    def first_reading(self) -> Reading:
        """Build the first-pass scan, covering the first members of each query person's cells."""
        return Reading(self._own.selectExpr(*_PROBE_COLUMNS), self._heads)

    def doubts(self, neighbours: DataFrame) -> DataFrame:
        """Return the unresolved cells, around which a query may have missed a better match than its k-th neighbour.

        If the k-th neighbour is at distance 0, these are the truncated cells whose unscanned members could win the tie.
        Otherwise they are all the query's cells of ``min_common`` titles, and ``bound`` is the k-th distance, if any.
        """
        kth_neighbours = neighbours.filter(col("rank") == self._k).selectExpr(
            "id", "other_id", "n_common", "distance AS bound"
        )
        truncated_cells = self._heads.filter(F.size("ids") == self._n_heads).selectExpr(
            "key", "array_max(ids) AS last_read"
        )
        query_cells = lookup_join(
            self._own.select("id", "key", "cell"), truncated_cells, ["key"], "left"
        )
        query_cells = lookup_join(query_cells, kth_neighbours, ["id"], "left")
        wins_tie = (
            "size(cell) > n_common OR (size(cell) = n_common AND last_read < other_id)"
        )
        is_unresolved = f"if(bound = 0, last_read IS NOT NULL AND ({wins_tie}), size(cell) = {self._min_common})"
        return query_cells.filter(is_unresolved).select("id", "key", "cell", "bound")

    def second_reading(self, unresolved_cells: DataFrame, chunk_size: int) -> Reading:
        """Build a full scan of every cell with the same titles as an unresolved cell and grades within its bound.

        The distance over a subset of the common titles is a lower bound on the full one, so no closer match is missed.
        """
        base_cells = self._members.filter(F.size("cell") == self._min_common)
        base_cells = materialize(
            base_cells.selectExpr(
                "key", "cell.key AS titles", "cell.grade AS theirs"
            ).distinct()
        )
        range_queries = unresolved_cells.filter("NOT bound <=> 0").selectExpr(
            "id", "bound", "cell.key AS titles", "cell.grade AS own"
        )
        distance_sql = " + ".join(
            f"pow(double(own[{i}]) - theirs[{i}], 2)" for i in range(self._min_common)
        )
        # The tolerance factor covers double-precision rounding error in very large squares.
        in_range = skew_join(range_queries, base_cells, ["titles"]).filter(
            f"bound IS NULL OR {distance_sql} <= bound * 1.000001D"
        )
        probes = materialize(
            in_range.selectExpr(*_PROBE_COLUMNS).union(
                unresolved_cells.filter("bound = 0").selectExpr(*_PROBE_COLUMNS)
            )
        )
        member_counts = self._members.groupBy("key").agg(count("*").alias("size"))
        member_counts = member_counts.join(probes.select("key").distinct(), "key")
        members = lookup_join(
            self._members.selectExpr(*_ENTRY_COLUMNS), member_counts, ["key"]
        )
        return Reading(probes, pack_in_chunks(members, chunk_size))


def _cells(persons: DataFrame, min_common: int) -> DataFrame:
    """Generate all cells of ``min_common`` titles, plus at least the larger cells that have two or more members."""
    level = persons.select(*_PERSON_COLUMNS, lit(0).alias("bits"))
    size = 0
    passes = []
    while True:
        levels = []
        while len(levels) < _SIZES_PER_PASS:
            level, size = _extend_cells(level), size + 1
            if size >= min_common:
                levels.append(level)
        cell_sql = (
            "filter(profile, (rating, place) -> bit_get(bits, place) = 1) AS cell"
        )
        cells = (
            reduce(DataFrame.union, levels)
            .selectExpr("*", cell_sql)
            .withColumn("key", expr(build_list_key_sql("cell")))
        )
        cells = measure(cells, longest=expr("coalesce(max(size(profile)), 0)"))
        passes.append(cells.rows.drop("bits"))
        if cells.totals["longest"] <= size:
            return reduce(DataFrame.union, passes)
        frontier = cells.rows.filter(F.size("cell") == size)
        level = lookup_join(
            frontier,
            frontier.groupBy("key").count().filter("count > 1"),
            ["key"],
            "left_semi",
        )


def _extend_cells(cells: DataFrame) -> DataFrame:
    """Extend each ``bits`` mask by one profile title, setting only higher bits so that no subset is generated twice."""
    higher_bits_sql = "filter(transform(profile, (rating, place) -> shiftleft(1, place)), bit -> bit > bits)"
    return cells.selectExpr(
        *_PERSON_COLUMNS,
        f"explode(transform({higher_bits_sql}, bit -> bits + bit)) AS bits",
    )
