"""Exact nearest-neighbour search over grades that avoids a full self-join on hot titles.

``search`` contains the algorithm and entry point, ``census`` detects hot titles and assigns ids, ``lists`` builds the
posting lists of raters, ``tiles`` scores them, and ``cells`` indexes titles with too many raters for a posting list.
``approximate`` trades exactness for a bounded cost per person.
"""

from tallymill.operators.neighbours.approximate import (
    approximate_best_matches,
    assured_share,
)
from tallymill.operators.neighbours.census import SearchLimits
from tallymill.operators.neighbours.search import closest, nearest_neighbours

__all__ = [
    "SearchLimits",
    "approximate_best_matches",
    "assured_share",
    "closest",
    "nearest_neighbours",
]
