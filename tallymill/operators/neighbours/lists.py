"""Posting lists of persons, packed into rows of flat arrays, and the probes used to query them.

An *entry* ``(key, id, grade, profile, seeks, offers)`` adds a person to the list ``key``. There are two kinds of list:

- A non-negative key identifies a title. Its entries carry grades, which contribute to the distance.
- A negative key identifies a list used only for candidate generation.

A list is scanned either by its own members or through *probes* ``(key, id, grade)``. Grades in a person's ``profile``
are not stored in any title's list; they count once for each query that finds that person on any list and has a probe
for the title. Every candidate that a query finds is therefore scored exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tallymill.operators.joins import lookup_join
from tallymill.sources.workspace import Measured, measure

PACKED_COLUMNS = {
    "ids": "members.id",
    "grades": "members.grade",
    "seeks": "members.seeks",
    "offers": "members.offers",
    "profile_sizes": "members.profile_size",
    "profile_keys": "flatten(members.profile).key",
    "profile_grades": "flatten(members.profile).grade",
}


@dataclass(frozen=True)
class Reading:
    """Inputs to a scan: the probes and, optionally, the packed posting lists they look up."""

    probes: DataFrame
    lists: DataFrame | None = None

    def __add__(self, other: "Reading") -> "Reading":
        posting_lists = (
            other.lists if self.lists is None else self.lists.unionByName(other.lists)
        )
        return Reading(self.probes.unionByName(other.probes), posting_lists)

    def overloaded(self, limit: int) -> Measured:
        """Return each query ``id`` that would scan more than ``limit`` entries; ``other_work`` totals the rest."""
        list_sizes = self.lists.groupBy("key").agg(F.expr("sum(size(ids)) AS size"))
        query_costs = (
            lookup_join(self.probes, list_sizes, ["key"])
            .groupBy("id")
            .agg(F.expr("sum(size) AS work"))
        )
        other_work = F.expr(f"coalesce(sum(if(work > {limit}, 0, work)), 0)")
        return measure(
            query_costs, keep=col("work") > limit, other_work=other_work
        ).select("id")


def pack(entries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect each group of entries into one row of flat arrays. The caller must keep the groups small."""
    member = F.expr(
        "struct(id, grade, seeks, offers, profile, tinyint(size(profile)) AS profile_size)"
    )
    grouped = entries.groupBy(*group_cols).agg(collect_list(member).alias("members"))
    return grouped.selectExpr(
        "* EXCEPT (members)",
        *(f"{expr} AS {name}" for name, expr in PACKED_COLUMNS.items()),
    )


def pack_in_chunks(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Pack lists into rows of about ``chunk_size`` entries. The ``size`` column is an upper bound on list length."""
    return pack(
        entries, "key", F.expr(f"pmod(hash(id), ceil(size / {chunk_size})) AS chunk")
    ).drop("chunk")


def filter_by_profile_size(posting_lists: DataFrame, min_size: int) -> DataFrame:
    """Keep members with at least ``min_size`` profile titles, dropping lists left with fewer than two members."""
    predicate = f"(value, place) -> profile_sizes[place] >= {min_size}"
    filtered_cols = {
        name: F.expr(f"filter({name}, {predicate})")
        for name in ("ids", "grades", "seeks", "offers", "profile_sizes")
    }
    for name in ("profile_keys", "profile_grades"):
        filtered_cols[name] = F.expr(
            f"filter({name}, (value, place) -> owner_sizes[place] >= {min_size})"
        )
    eligible_lists = posting_lists.filter(
        f"size(filter(profile_sizes, n -> n >= {min_size})) > 1"
    )
    owner_sizes = F.expr(
        "flatten(transform(profile_sizes, n -> array_repeat(n, int(n))))"
    )
    return (
        eligible_lists.withColumn("owner_sizes", owner_sizes)
        .withColumns(filtered_cols)
        .drop("owner_sizes")
    )


def build_list_key_sql(hash_input_sql: str) -> str:
    """Build the SQL for a negative hash key. A collision merges two lists, which costs time but loses no candidates."""
    return f"(xxhash64({hash_input_sql}) | shiftleft(1L, 63))"
