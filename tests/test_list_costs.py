"""Per-title posting lists of raters are shuffled once, without the title strings."""

import random

import pytest

from tallymill.operators.neighbours import (
    SearchLimits,
    census,
    nearest_neighbours,
    search,
)
from tests.costs import traffic
from tests.support import assert_rows
from tests.test_neighbours import (
    LOW_SKEW_LIMITS,
    as_table,
    brute_force_neighbours,
    make_random_grades,
)


def test_title_length_has_little_effect_on_shuffle_size(spark):
    shuffle_bytes = []
    for length in (4, 200):
        titles, rng = [
            random.Random(n).randbytes(length).hex() for n in range(3000)
        ], random.Random(0)
        ratings = {
            f"p{n}": {title: rng.randint(1, 10) for title in rng.sample(titles, 200)}
            for n in range(600)
        }
        grades_df = as_table(spark, ratings)
        with traffic(spark) as metrics:
            nearest_neighbours(grades_df).collect()
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert (
        0
        < shuffle_bytes[1] - shuffle_bytes[0]
        < sum(len(title) for history in ratings.values() for title in history) / 4
    )


@pytest.mark.parametrize(
    "limits", [SearchLimits(), LOW_SKEW_LIMITS], ids=["lists", "cells"]
)
def test_search_handles_title_hash_collisions(spark, monkeypatch, limits):
    for module in (census, search):
        monkeypatch.setattr(module, "TITLE_HASH", "pmod(xxhash64(title), 300)")
    ratings = make_random_grades(seed=10)
    assert_rows(
        nearest_neighbours(as_table(spark, ratings), 3, 2, limits=limits),
        brute_force_neighbours(ratings, 3, 2),
    )
