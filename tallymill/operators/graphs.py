"""Iterative graph algorithms over ratings. Each checkpoints to the shared directory to truncate its lineage."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallymill.operators.joins import lookup_join, repeated_join
from tallymill.sources.workspace import materialize, measure

_STEPS_PER_CHECKPOINT = 5


def find_match_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of ``(person, target)`` edges as ``(person, group_name, group_size)``.

    Each person points to their best match or has a self-loop. Distance is symmetric and ties are broken consistently,
    so every chain ends in a mutual pair, whose smaller member becomes the root. Pointer jumping resolves all roots in a
    number of iterations logarithmic in the longest chain. Each iteration materializes only the updated rows.
    """
    edges = materialize(edges)
    two_hop = lookup_join(
        edges, edges.selectExpr("person AS target", "target AS next"), ["target"]
    )
    initial = two_hop.selectExpr(
        "person",
        "if(next = person, least(person, target), target) AS target",
        "next = person AS arrived",
    )
    state = measure(initial, on_the_way=count_if(~col("arrived")))
    all_nodes = state
    resolved = state.rows.filter("arrived")
    while state.totals["on_the_way"]:
        unresolved = state.rows.filter("NOT arrived").drop("arrived")
        updated = lookup_join(
            unresolved,
            all_nodes.select("person AS target", "target AS next", "arrived"),
            ["target"],
        )
        updated = updated.selectExpr("person", "next AS target", "arrived").hint(
            "rebalance"
        )
        previous = state
        state = measure(updated, on_the_way=count_if(~col("arrived")))
        if state.totals == previous.totals:
            raise ValueError(
                "The pointers hold a cycle of more than two persons, so they are not best matches."
            )
        all_nodes = replace(all_nodes, rows=resolved.union(state.rows))
        resolved = resolved.union(state.rows.filter("arrived"))
    components = resolved.groupBy("target").agg(
        F.min("person").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(resolved, components, ["target"]).select(
        "person", "group_name", "group_size"
    )


def title_page_rank(
    edges: DataFrame, n_iter: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute title PageRank on the undirected graph of distinct ``(person, title)`` edges, initialized uniformly.

    Returns ``(title, degree, value)``. The graph is bipartite, so the final title ranks depend on just one side per
    iteration, and only that side is computed.
    """
    edges = measure(edges.select("person", "title"))
    n_nodes = (
        edges.rows.selectExpr("count(DISTINCT person) + count(DISTINCT title)").first()[
            0
        ]
        or 1
    )
    source, target = ("person", "title") if n_iter % 2 else ("title", "person")
    ranks = edges.rows.groupBy(source).agg(
        count("*").alias("degree"), lit(1 / n_nodes).alias("value")
    )
    degree = count("*").alias("degree")
    rank = ((1 - damping) / n_nodes + damping * F.sum("share")).alias("value")
    with repeated_join(edges, ["person"]) as join_on_person, repeated_join(
        edges, ["title"]
    ) as join_on_title:
        join_on = {"person": join_on_person, "title": join_on_title}
        for step in range(1, n_iter + 1):
            contributions = join_on[source](
                ranks.selectExpr(source, "value / degree AS share")
            )
            ranks = contributions.groupBy(target).agg(degree, rank)
            source, target = target, source
            if step == n_iter or step % _STEPS_PER_CHECKPOINT == 0:
                ranks = materialize(ranks)
    return ranks
