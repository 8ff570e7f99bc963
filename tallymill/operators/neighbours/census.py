"""Title and person statistics that the neighbour search uses to choose an execution strategy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.sources.workspace import Measured, materialize, measure

_MAX_PROFILE = 20
NO_PROFILE = "CAST(array() AS array<struct<key:bigint,grade:int>>)"

# Shuffle key for non-hot titles. ``find_hot_titles`` guarantees there are no hash collisions among them.
TITLE_HASH = "xxhash64(title)"


@dataclass(frozen=True)
class SearchLimits:
    """Thresholds at which the search switches strategy. They affect its cost, never its result."""

    crowd: int = 1000
    """Titles with more raters than this are treated as hot."""
    history: int = 10_000
    """Query persons with more titles than this are not processed in a single task."""
    tile_entries: int = 4_000_000
    """Approximate number of posting list entries and probes per task."""
    spare_heads: int = 16
    """Number of extra members per cell that the first pass scans beyond the requested neighbour count."""


def find_hot_titles(grades: DataFrame, limits: SearchLimits) -> Measured:
    """Return the hot titles, each with its ``n_raters`` and an odd surrogate ``key``.

    Titles with colliding hashes are also treated as hot, so that they get distinct keys.
    The totals include ``n_ratings`` and ``work``, the cost of every rater of each non-hot title scanning its list.
    """
    title_counts = grades.groupBy("title").agg(count("*").alias("n_raters"))
    is_hot = f"n_raters > {limits.crowd} OR count(*) OVER (PARTITION BY {TITLE_HASH}) > 1 AS is_crowded"
    hot_titles = measure(
        title_counts.selectExpr("*", is_hot).withColumn(
            "key", monotonically_increasing_id() * 2 + 1
        ),
        keep=col("is_crowded"),
        n_ratings=expr("coalesce(sum(n_raters), 0)"),
        work=expr(
            f"coalesce(sum(if(n_raters > {limits.crowd}, 0, n_raters * n_raters)), 0)"
        ),
    )
    return hot_titles.select("title", "n_raters", "key")


def assign_person_ids(
    grades: DataFrame,
    hot_grades: DataFrame | None,
    roles: dict[str, DataFrame | None],
    min_common: int,
    crowd: int,
) -> Measured:
    """Return one row per eligible person, with an ``id`` assigned in name order and a flag for each role.

    ``profile`` holds a person's hot-title grades, unless they are flagged ``wide``. A profile costs one cell per subset
    of its titles, so it is left empty when scanning all raters of those titles is cheaper.
    """
    digest = expr(
        "struct(bit_xor(xxhash64(1, title, grade)), bit_xor(xxhash64(2, title, grade))) AS digest"
    )
    persons = grades.groupBy("person").agg(count("*").alias("n_titles"), digest)
    for role, role_members in roles.items():
        if role_members is None:
            persons = persons.withColumn(role, lit(True))
        else:
            persons = persons.join(
                role_members.withColumn(role, lit(True)), "person", "left"
            ).fillna(False, [role])
    persons = persons.filter(f"n_titles >= {min_common} AND (seeks OR offers)")
    if hot_grades is None:
        persons = persons.selectExpr(
            "* EXCEPT (digest)", "false AS wide", f"{NO_PROFILE} AS profile"
        )
    else:
        profiles = top_per_group(
            hot_grades, ["person"], ["key"], _MAX_PROFILE + 1
        ).groupBy("person")
        profiles = profiles.agg(
            expr(
                f"count(*) > {_MAX_PROFILE} OR pow(2, count(*)) - 1 > 16 * sum(n_raters) / {crowd} AS wide"
            ),
            expr("sort_array(collect_list(struct(key, grade))) AS profile"),
        )
        persons = persons.join(profiles, "person", "left").withColumns(
            {
                "wide": expr("wide IS TRUE"),
                "profile": expr(f"if(wide IS FALSE, profile, {NO_PROFILE})"),
            }
        )
    return measure(
        persons.orderBy("person").withColumn("id", monotonically_increasing_id()),
        n_sought=expr("coalesce(sum(if(seeks, n_titles, 0)), 0)"),
        longest=expr("coalesce(max(if(seeks, n_titles, 0)), 0)"),
        most_titles=expr("coalesce(max(n_titles), 0)"),
        n_wide=expr("count(if(wide, 1, NULL))"),
        any_cells=expr(f"any(size(profile) >= {min_common})"),
    )


def find_surplus_duplicates(persons: DataFrame, k: int) -> DataFrame:
    """Map each ``id`` beyond the first ``k + 1`` in a duplicate group to the last retained id (``stand_in``).

    Duplicates have the same roles and the same grades, compared by a 128-bit digest, e.g. after a repeated import.
    Ties go to the smaller id, so a surplus duplicate is never among anyone's ``k`` nearest neighbours, and it has the
    same neighbours as its representative, ``stand_in``.
    """
    dedup_keys = ["digest", "seeks", "offers"]
    persons = persons.select("id", *dedup_keys)
    representatives = top_per_group(persons, dedup_keys, ["id"], k + 1).filter(
        col("rank") > k
    )
    duplicates = lookup_join(
        persons, representatives.selectExpr(*dedup_keys, "id AS stand_in"), dedup_keys
    )
    return materialize(duplicates.filter("id > stand_in").select("id", "stand_in"))
