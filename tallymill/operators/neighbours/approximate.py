"""Approximate nearest-neighbour search with a bounded cost per person, regardless of title skew.

The raters of a hot title are never scanned. Instead, each person gets a *sketch* of their most-rated hot titles, and
every subset of ``min_common`` of those is hashed with exact grades, binned grades and no grades. Candidates are the
first few members of a person's hash buckets, plus the other raters of their non-hot titles. Buckets list short rating
histories first, as those have the fewest additional titles to disagree on. The top candidates are then scored exactly.
"""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.neighbours.census import (
    NO_PROFILE,
    SearchLimits,
    find_hot_titles,
)
from tallymill.operators.neighbours.lists import Reading, build_list_key_sql, pack
from tallymill.operators.neighbours.search import closest, nearest_neighbours
from tallymill.operators.neighbours.tiles import Workload, score_tiles
from tallymill.operators.ranking import top_per_group
from tallymill.operators.ratings import PAIR, find_common_titles, compute_pair_distances
from tallymill.sources.workspace import Measured, materialize, measure

# (width, shift) pairs for binning. Grades hash to the same bucket when (grade + shift) div width is equal.
_GRADE_BANDS = ((1, 0), (3, 0), (3, 1), (2**33, 2**31))


def approximate_best_matches(
    grades: DataFrame,
    min_common: int = 3,
    *,
    sketch_titles: int = 10,
    n_candidates: int = 8,
    limits: SearchLimits = SearchLimits(crowd=100),
) -> DataFrame:
    """Return at most one ``(person, other_person, n_common, distance)`` per person, with exact metrics for the pair."""
    hot_titles = find_hot_titles(grades, limits)
    hot_grades = lookup_join(grades, hot_titles, ["title"])
    sketches = top_per_group(
        hot_grades, ["person"], [desc("n_raters"), "title"], sketch_titles + 1
    )
    profiles = sketches.groupBy("person").agg(
        expr(
            f"sort_array(collect_list(struct(key, grade)) FILTER (WHERE rank <= {sketch_titles})) AS profile"
        ),
        expr(f"max(rank) > {sketch_titles} AS is_cut"),
    )
    rating_counts = grades.groupBy("person").count().filter(col("count") >= min_common)
    persons = measure(
        rating_counts.join(profiles, "person", "left")
        .orderBy("count", "person")
        .selectExpr(
            "person",
            "monotonically_increasing_id() AS id",
            f"count <= {limits.history} AS seeks",
            "true AS offers",
            f"coalesce(profile, {NO_PROFILE}) AS profile",
            "is_cut IS TRUE AS is_cut",
            "count",
        ),
        most_titles=expr("coalesce(max(count), 0)"),
    )
    non_hot_grades = lookup_join(
        grades, hot_titles.select("title"), ["title"], "left_anti"
    )
    posting_lists = pack(lookup_join(non_hot_grades, persons, ["person"]), "title")
    buckets = measure(_assign_buckets(persons.rows, sketch_titles, min_common))
    top_members = top_per_group(buckets.rows, ["key"], ["id"], n_candidates)
    top_members = top_members.withColumn(
        "size", expr("count(*) OVER (PARTITION BY key)")
    ).filter("size > 1")
    person_attrs = persons.select("id", "0 AS grade", "profile", "seeks", "offers")
    bucket_lists = materialize(
        pack(
            lookup_join(
                top_members.select("key", "id"), person_attrs, ["id"], costly=True
            ),
            "key",
        )
    )
    bucket_probes = lookup_join(
        buckets.rows, bucket_lists.select("key"), ["key"], "left_semi"
    ).withColumn("grade", lit(0))
    probes = materialize(
        persons.rows.selectExpr("id", "inline(profile)").unionByName(bucket_probes)
    )
    candidates = score_tiles(
        Reading(probes, bucket_lists),
        materialize(posting_lists.withColumn("key", monotonically_increasing_id() * 2)),
        n_candidates,
        min_common,
        Workload(
            hot_titles.totals["work"] + buckets.n_rows * n_candidates,
            persons.totals["most_titles"],
            limits.tile_entries,
        ),
    )
    return closest(
        _rescore_exactly(
            closest(candidates, n_candidates, "id", "other_id"), persons, grades
        ),
        1,
    ).drop("rank")


def assured_share(
    matches: DataFrame, grades: DataFrame, min_common: int, top_k: int, sample_size: int
) -> float:
    """Estimate the fraction of persons with candidates whose match is as close as one of their ``top_k`` neighbours.

    Runs an exact search for ``sample_size`` persons and subtracts two standard errors to get a lower confidence bound.
    """
    rating_counts = grades.groupBy("person").count().filter(col("count") >= min_common)
    sample = rating_counts.orderBy(xxhash64("person")).limit(sample_size)
    exact_neighbours = nearest_neighbours(grades, top_k, min_common, seekers=sample)
    thresholds = exact_neighbours.groupBy("person").agg(
        expr(f"max(if(rank = {top_k}, distance, NULL)) AS bar")
    )
    comparison = thresholds.join(matches, "person", "left")
    n, n_hits = comparison.selectExpr(
        "count(*)", "count_if(distance <= coalesce(bar, distance))"
    ).first()
    return (n_hits - 2 * math.sqrt(n_hits * (n - n_hits) / n)) / n if n else 1.0


def _rescore_exactly(
    candidates: DataFrame, persons: Measured, grades: DataFrame
) -> DataFrame:
    """Map ids to names and rescore inexact pairs, where a sketch was truncated or the query skipped the title lists."""
    pairs = lookup_join(
        candidates,
        persons.select("id", "person", "is_cut OR NOT seeks AS is_cut"),
        ["id"],
        costly=True,
    )
    other_persons = persons.select(
        "id AS other_id", "person AS other_person", "is_cut AS other_is_cut"
    )
    pairs = lookup_join(pairs, other_persons, ["other_id"], costly=True)
    pairs = materialize(
        pairs.selectExpr(
            *PAIR, "n_common", "distance", "is_cut OR other_is_cut AS is_cut"
        )
    )
    rescored = compute_pair_distances(
        find_common_titles(pairs.filter("is_cut"), grades)
    )
    return pairs.filter("NOT is_cut").drop("is_cut").unionByName(rescored)


def _assign_buckets(
    persons: DataFrame, sketch_titles: int, min_common: int
) -> DataFrame:
    """Return a ``(key, id)`` row for each person, subset of ``min_common`` sketch titles, and grade band."""
    masks = [
        sum(1 << i for i in indices)
        for indices in combinations(range(sketch_titles), min_common)
    ]
    valid_masks_sql = f"filter(array({', '.join(map(str, masks))}), bits -> bits < shiftleft(1L, size(profile)))"
    subsets = persons.withColumn("bits", expr(f"explode({valid_masks_sql})"))
    banded = subsets.selectExpr(
        "*", f"inline(array({', '.join(map(str, _GRADE_BANDS))})) AS (width, shift)"
    )
    ratings_sql = "filter(profile, (rating, place) -> bit_get(bits, place) = 1)"
    hash_input_sql = f"width, shift, transform({ratings_sql}, rating -> (rating.key, (rating.grade + shift) div width))"
    return banded.selectExpr(f"{build_list_key_sql(hash_input_sql)} AS key", "id")
