"""Tests for the shuffle cost of finding connected components in the best-match graph."""

from tallymill.operators.graphs import find_match_components
from tests.costs import traffic
from tests.support import assert_rows


def test_long_chain_does_not_shuffle_all_nodes_in_every_iteration(spark):
    chain_edges = [(f"c{i:03d}", f"c{max(i - 1, 0):03d}") for i in range(100)]
    star_edges = [(f"s{i}", "s0") for i in range(5000)]
    with traffic(spark) as metrics:
        components_df = find_match_components(
            spark.createDataFrame(
                chain_edges + star_edges, "person string, target string"
            )
        )
        assert_rows(
            components_df,
            [(node, "c000", 100) for node, _ in chain_edges]
            + [(node, "s0", 5000) for node, _ in star_edges],
        )
    assert 0 < metrics["shuffled_rows"] < 2 * len(star_edges)
