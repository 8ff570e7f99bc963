"""Exact k-nearest-neighbour search.

The distance between two persons is the sum of squared grade differences over the titles both rated. A self-join of
the ratings on title is quadratic in each title's rater count, so the strategy depends on size:

1. A non-hot title has a bounded posting list of raters, which each of them scans (``tiles``).
2. Grades for *hot* titles are stored in a short per-person profile, attached to that person's posting list entries.
   Persons who share only hot titles are found through an index of their profiles (``cells``). A second pass
   handles the queries whose first-pass results cannot be proven complete.
3. A *wide* person has too many hot titles for that index. They stay on those titles' lists and scan all raters.
4. A query too large for one tile falls back to a salted join and a distributed aggregation.

Every strategy yields exact distances, and none prunes a true neighbour. The cost is linear in the number of ratings
as long as wide persons are rare; if most persons are wide it approaches that of the self-join, but without skew.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from tallymill.operators.joins import skew_join, join_prepartitioned, lookup_join
from tallymill.operators.neighbours.cells import CellIndex
from tallymill.operators.neighbours.census import (
    TITLE_HASH,
    SearchLimits,
    find_hot_titles,
    assign_person_ids,
    find_surplus_duplicates,
)
from tallymill.operators.neighbours.lists import (
    Reading,
    build_list_key_sql,
    filter_by_profile_size,
    pack,
    pack_in_chunks,
)
from tallymill.operators.neighbours.tiles import Workload, score_tiles
from tallymill.operators.ranking import first_per_group, top_per_group
from tallymill.operators.ratings import (
    compute_pair_distances,
    get_person_partition_keys,
    filter_ratings_by_titles,
    repartition_ratings,
)
from tallymill.sources.workspace import (
    Measured,
    materialize,
    materialize_partitioned,
    measure,
)

# When either side has fewer persons per rating than this, it is worth filtering out titles that none of them rated.
_FEW_PERSONS = 0.005


def nearest_neighbours(
    grades: DataFrame,
    k: int = 1,
    min_common: int = 1,
    *,
    seekers: DataFrame | None = None,
    among: DataFrame | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each person's ``k`` nearest neighbours as ``(person, rank, other_person, n_common, distance)``.

    ``grades`` must be materialized, with one row per person and title. Neighbours share at least ``min_common`` titles;
    ties go to more shared titles, then to the smaller name. ``seekers`` and ``among`` are DataFrames with a ``person``
    column that restrict the query persons and the candidates, respectively. If either is small, ``grades`` is only
    scanned, and just the ratings of those persons' titles are shuffled.
    """
    roles = {"seeks": seekers, "offers": among}
    for role, persons in roles.items():
        if persons is not None:
            role_members = measure(persons.select("person").distinct())
            roles[role] = role_members.rows
            if role_members.n_rows < _FEW_PERSONS * grades.count():
                grades = materialize(
                    filter_ratings_by_titles(
                        grades,
                        join_prepartitioned(
                            grades, role_members, "person", "left_semi"
                        ),
                    )
                )
    return _NeighbourSearch(
        grades, find_hot_titles(grades, limits), roles, k, min_common, limits
    ).run()


def closest(
    distances: DataFrame, k: int, query_col: str = "person", other: str = "other_person"
) -> DataFrame:
    """Return the top ``k`` rows per query with a ``rank``, by ``distance``, descending ``n_common``, then ``other``."""
    return top_per_group(
        distances, [query_col], ["distance", desc("n_common"), other], k
    )


class _NeighbourSearch:
    """State for a single search. Persons are represented by ids assigned in name order until the final step."""

    def __init__(
        self,
        grades: DataFrame,
        hot_titles: Measured,
        roles: dict,
        k: int,
        min_common: int,
        limits: SearchLimits,
    ):
        self._grades = grades.select(
            *get_person_partition_keys(grades), "title", "grade"
        )
        self._crowded = hot_titles
        self._k = k
        self._min_common = min_common
        self._limits = limits
        self._ordinary_grades = self._grades
        self._crowd_grades = None
        if hot_titles.n_rows:
            self._ordinary_grades = lookup_join(
                self._grades, hot_titles.select("title"), ["title"], "left_anti"
            )
            self._crowd_grades = materialize(
                lookup_join(self._grades, hot_titles, ["title"]).drop("title", "_part")
            )
        self._ordinary_grades = self._ordinary_grades.selectExpr(
            "* EXCEPT (title)", f"{TITLE_HASH} AS title_hash"
        )
        self._everyone = assign_person_ids(
            self._grades, self._crowd_grades, roles, min_common, limits.crowd
        )
        self._totals = hot_titles.totals | self._everyone.totals
        self._fits_tile = f"seeks AND n_titles <= {limits.history}"
        self._persons, self._twins = self._everyone, None
        if self._totals["n_wide"] or self._totals["any_cells"]:
            self._twins = find_surplus_duplicates(self._everyone.rows, k)
            self._persons = measure(
                self._everyone.rows.join(self._twins, "id", "left_anti").drop("digest")
            )
        self._lists = materialize_partitioned(self._title_lists())

    def run(self) -> DataFrame:
        """Run the search and return the result described in ``nearest_neighbours``."""
        posting_lists = self._lists
        scan = self._crowd_reading()
        if not self._totals["any_cells"]:
            return self._named(self._first_pass(scan, posting_lists))
        index = CellIndex(
            self._persons.rows,
            self._k,
            self._min_common,
            self._k + self._limits.spare_heads,
        )
        neighbours = materialize(
            self._first_pass(scan + index.first_reading(), posting_lists)
        )
        unresolved_cells = materialize(index.doubts(neighbours))
        unresolved_queries = self._persons.rows.filter(self._fits_tile).join(
            unresolved_cells.select("id").distinct(), "id"
        )
        unresolved_queries = measure(unresolved_queries.select("id", "person"))
        if unresolved_queries.n_rows:
            # Only cell members can have been missed, so rescan just their entries.
            scan = Reading(scan.probes) + index.second_reading(
                unresolved_cells, self._limits.crowd
            )
            neighbours = self._second_pass(
                neighbours,
                unresolved_queries,
                scan,
                filter_by_profile_size(posting_lists, max(self._min_common, 1)),
            )
        return self._named(neighbours)

    def _title_lists(self) -> DataFrame:
        """Build a packed posting list of raters for each non-hot title, with an even surrogate key."""
        persons = self._persons.select(
            "person", "id", f"{self._fits_tile} AS seeks", "offers", "profile"
        )
        entries = join_prepartitioned(self._ordinary_grades, persons, "person").drop(
            "person", "_part"
        )
        # Repartition first: a task holds few raters per title, so map-side aggregation would only wrap single entries.
        posting_lists = pack(
            repartition_ratings(
                entries, self._totals["n_ratings"], "title_hash", adaptive=False
            ),
            "title_hash",
        )
        eligible_lists = posting_lists.filter(
            "size(ids) > 1 AND array_contains(offers, true)"
        )
        return eligible_lists.withColumn("key", monotonically_increasing_id() * 2)

    def _crowd_reading(self) -> Reading:
        """Build the hot-title scan: every query probes a title's wide raters, and wide queries also probe the rest."""
        if self._crowd_grades is None:
            return Reading(
                self._grades.sparkSession.range(0).selectExpr(
                    "id AS key", "id", "0 AS grade"
                )
            )
        hot_grades = lookup_join(self._crowd_grades, self._persons, ["person"])
        if not self._totals["n_wide"]:
            return Reading(
                hot_grades.filter(self._fits_tile).select("key", "id", "grade")
            )
        candidate_key_sql = build_list_key_sql("key")
        probe_keys_sql = (
            f"explode(if(wide, array(key, {candidate_key_sql}), array(key))) AS key"
        )
        entries = hot_grades.filter("offers").selectExpr(
            "* EXCEPT (key)",
            f"if(wide, key, {candidate_key_sql}) AS key",
            f"if(wide, {self._totals['n_wide']}, n_raters) size",
        )
        probes = hot_grades.filter(self._fits_tile).selectExpr(
            probe_keys_sql, "id", "grade"
        )
        return Reading(probes, pack_in_chunks(entries, self._limits.crowd))

    def _first_pass(self, scan: Reading, posting_lists: DataFrame) -> DataFrame:
        """Find neighbours for all queries from the title lists and ``scan``, using a join for oversized histories."""
        query_fraction = self._totals["n_sought"] / max(self._totals["n_ratings"], 1)
        candidates = self._score(
            scan, posting_lists, own_work=self._totals["work"] * query_fraction
        )
        if self._totals["longest"] > self._limits.history:
            oversized_queries = self._persons.rows.filter(
                f"seeks AND NOT ({self._fits_tile})"
            )
            candidates = candidates.unionByName(self._by_join(oversized_queries))
        return closest(candidates, self._k, "id", "other_id")

    def _second_pass(
        self,
        neighbours: DataFrame,
        unresolved_queries: Measured,
        scan: Reading,
        posting_lists: DataFrame,
    ) -> DataFrame:
        """Refine the results of unresolved queries, this time scanning their non-hot title lists through probes."""
        query_grades = join_prepartitioned(
            self._ordinary_grades, unresolved_queries, "person"
        )
        query_grades = query_grades.join(
            posting_lists.select("title_hash", "key"), "title_hash"
        )
        scan = Reading(
            lookup_join(
                scan.probes, unresolved_queries.select("id"), ["id"], "left_semi"
            ),
            scan.lists,
        )
        new_candidates = self._score(
            scan
            + Reading(
                query_grades.select("key", "id", "grade"),
                posting_lists.drop("title_hash"),
            )
        )
        # Each query has few rows at this point, so one shuffle covers both deduplication and ranking.
        candidates = (
            neighbours.drop("rank").unionByName(new_candidates).repartition("id")
        )
        return closest(
            first_per_group(candidates, ["id", "other_id"], ["distance"]),
            self._k,
            "id",
            "other_id",
        )

    def _score(
        self,
        scan: Reading,
        self_join_lists: DataFrame | None = None,
        own_work: float = 0,
    ) -> DataFrame:
        """Score candidates in tiles, falling back to a join for queries whose probes would fill over half a tile."""
        tile_entries = self._limits.tile_entries
        workload = Workload(own_work, self._totals["most_titles"], tile_entries)
        if scan.lists is None:
            return score_tiles(
                scan, self_join_lists, self._k, self._min_common, workload
            )
        scan = Reading(materialize(scan.probes), materialize(scan.lists))
        oversized_queries = scan.overloaded(tile_entries // 2)
        workload = replace(
            workload, work=own_work + oversized_queries.totals["other_work"]
        )
        if not oversized_queries.n_rows:
            return score_tiles(
                scan, self_join_lists, self._k, self._min_common, workload
            )
        scan = Reading(
            lookup_join(scan.probes, oversized_queries, ["id"], "left_anti"), scan.lists
        )
        tile_results = score_tiles(
            scan, self_join_lists, self._k, self._min_common, workload
        )
        join_results = self._by_join(
            self._persons.rows.join(oversized_queries.rows, "id")
        )
        return lookup_join(
            tile_results, oversized_queries, ["id"], "left_anti", costly=True
        ).unionByName(join_results)

    def _by_join(self, seekers: DataFrame) -> DataFrame:
        """Find the nearest neighbours of a few query persons by joining them to everyone who shares a title."""
        query_ids = measure(seekers.selectExpr("id AS person"))
        members = self._lists.selectExpr(
            "title_hash", "inline(arrays_zip(ids, grades)) AS (person, grade)"
        )
        query_grades = lookup_join(members, query_ids, ["person"], "left_semi")
        grade_pairs = query_grades.join(
            self._lists.hint("merge"), "title_hash"
        ).selectExpr(
            "person",
            "grade",
            "inline(arrays_zip(ids, grades, offers)) AS (other_person, other_grade, offers)",
        )
        if self._crowd_grades is not None:
            persons = self._persons.select("person", "id", "offers")
            hot_grades = materialize(
                lookup_join(self._crowd_grades, persons, ["person"]).drop(
                    "person", "n_raters"
                )
            )
            query_grades = lookup_join(
                hot_grades.selectExpr("key", "id AS person", "grade"),
                query_ids,
                ["person"],
                "left_semi",
            )
            candidate_grades = hot_grades.selectExpr(
                "key", "id AS other_person", "grade AS other_grade", "offers"
            )
            grade_pairs = grade_pairs.unionByName(
                skew_join(candidate_grades, measure(query_grades), ["key"]).drop("key")
            )
        distances = compute_pair_distances(
            grade_pairs.filter("offers AND person != other_person")
        )
        neighbours = closest(
            distances.filter(col("n_common") >= self._min_common), self._k
        )
        return neighbours.selectExpr(
            "person AS id", "other_person AS other_id", "n_common", "distance"
        )

    def _named(self, neighbours: DataFrame) -> DataFrame:
        """Copy each representative's results to its surplus duplicates, then map ids back to names."""
        if self._twins is not None:
            neighbours = materialize(neighbours)
            representative_results = neighbours.withColumnRenamed("id", "stand_in")
            representative_results = lookup_join(
                representative_results,
                self._twins.select("stand_in").distinct(),
                ["stand_in"],
                "left_semi",
            )
            neighbours = neighbours.unionByName(
                lookup_join(self._twins, representative_results, ["stand_in"]).drop(
                    "stand_in"
                )
            )
        other_persons = self._everyone.select(
            "id AS other_id", "person AS other_person"
        )
        with_names = lookup_join(neighbours, other_persons, ["other_id"], costly=True)
        with_names = lookup_join(
            with_names, self._everyone.select("id", "person"), ["id"], costly=True
        )
        return with_names.select(
            "person", "rank", "other_person", "n_common", "distance"
        )
