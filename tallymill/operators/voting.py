"""Title recommendations based on the similarity-weighted grades of multiple neighbours.

Joining every neighbour's history to every person would let one shared account multiply the work by its history size.
To avoid this skew, a person's neighbours with long histories form a *neighbour group* (the ``panel`` column), and each
distinct group is aggregated once. A person's candidates are the titles of their other neighbours plus a shortlist of
the group's top titles, and the group's grades are joined only to candidates that can still reach the top k. The result
is exact if it ranks at least as high as any title outside the shortlist could; the few persons for whom it does not are
recomputed with all of their group's titles as candidates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline_outer,
    nth_value,
    when,
)

from tallymill.functions.numbers import similarity
from tallymill.operators.joins import skew_join, lookup_join, prefilter_by_keys
from tallymill.operators.ranking import rank_rows, top_per_group
from tallymill.operators.recommend import unseen_titles
from tallymill.session import estimate_partitions
from tallymill.sources.workspace import Measured, materialize, measure

# History and candidate rows store these columns as parallel arrays.
_VOTE_COLUMNS = ("title", "grade", "low", "high", "n_long")
_AGGREGATE_ROW_BYTES = 150
_INTEGER_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}


def compute_weighted_recommendations(
    neighbours: DataFrame,
    grades: DataFrame,
    k: int = 5,
    long_history: int = 1000,
    shortlist: int = 32,
) -> DataFrame:
    """Return the ``k`` unseen titles with the highest weighted mean grade among each person's neighbours.

    Returns ``(person, rank, title, predicted_grade, n_neighbours)``. Means are compared at six decimals, with ties
    broken by neighbour count descending, then title ascending. ``long_history`` and ``shortlist`` only affect
    performance.
    """
    long_history_persons = measure(
        grades.groupBy("person")
        .count()
        .filter(col("count") > long_history)
        .select("person")
    )
    title_index = _index_titles(grades, long_history_persons)
    indexed = lookup_join(grades, title_index, ["title"]).selectExpr(
        "person", "number AS title", *_VOTE_COLUMNS[1:]
    )
    weights = measure(
        neighbours.select(
            "person", "other_person", similarity(col("distance")).alias("weight")
        )
    )
    top_k = _recommend_indexed_titles(
        weights, _downcast_votes(indexed), long_history_persons, k, shortlist
    ).withColumnRenamed("title", "number")
    with_titles = lookup_join(
        top_k, title_index.select("number", "title"), ["number"], costly=True
    )
    return with_titles.select(
        "person", "rank", "title", "predicted_grade", "n_neighbours"
    )


def _index_titles(grades: DataFrame, long_history_persons: Measured) -> Measured:
    """Index each ``title`` with an order-preserving ``number``, and add its long-history grade range and count."""
    flagged = lookup_join(
        grades,
        long_history_persons.select("person", "true AS is_long"),
        ["person"],
        "left",
    )
    grade = when(col("is_long"), col("grade"))
    titles = flagged.groupBy("title").agg(
        F.min(grade).alias("low"),
        F.max(grade).alias("high"),
        count(grade).cast("int").alias("n_long"),
    )
    return measure(
        rank_rows(materialize(titles), ["title"]).withColumnRenamed("rank", "number")
    )


def _downcast_votes(votes: DataFrame) -> DataFrame:
    """Materialize the votes and downcast each vote column to the smallest integer type that fits its values.

    Each history is replicated to everyone who has its person as a neighbour, and narrow types save space in arrays.
    """
    # Bitwise NOT maps a negative value to the non-negative value that needs the same integer width.
    max_values = {
        name: expr(f"coalesce(max(greatest({name}, ~{name})), 0)")
        for name in _VOTE_COLUMNS
    }
    measured = measure(votes, **max_values)
    return measured.rows.withColumns(
        {
            name: col(name).cast(_smallest_integer_type(n))
            for name, n in measured.totals.items()
        }
    )


def _smallest_integer_type(max_value: int) -> str:
    return next(name for name, limit in _INTEGER_LIMITS.items() if max_value < limit)


def _recommend_indexed_titles(
    weights: Measured,
    grades: DataFrame,
    long_history_persons: Measured,
    k: int,
    shortlist: int,
) -> DataFrame:
    """Return the result of ``compute_weighted_recommendations`` for grades whose titles are already indexed."""
    short_history_grades = lookup_join(
        grades, long_history_persons, ["person"], "left_anti"
    )
    # This sort order keeps equal values adjacent, so replicated histories compress well.
    votes = expr(
        "sort_array(collect_list(struct(n_long, grade, low, high, title))) AS votes"
    )
    histories = short_history_grades.groupBy("person").agg(votes)
    histories = measure(
        histories.select("person", *(f"votes.{name}" for name in _VOTE_COLUMNS)),
        length=expr("coalesce(sum(pow(size(title), 2)) / sum(size(title)), 0)"),
    )
    vote_arrays = _join_neighbour_histories(weights.rows, histories)
    n_votes = (weights.n_rows + histories.n_rows) * histories.totals["length"]
    n_partitions = estimate_partitions(
        grades.sparkSession, n_votes * _AGGREGATE_ROW_BYTES
    )
    # Repartition by person while the votes are still a few bounded arrays; the aggregation then needs no shuffle.
    if not long_history_persons.n_rows:
        return _select_top_k(
            _aggregate_votes(vote_arrays.repartition(n_partitions, "person")), k
        )

    long_history_grades = materialize(
        lookup_join(
            grades.select("person", "title", "grade"),
            long_history_persons,
            ["person"],
            "left_semi",
        )
    )
    groups = _NeighbourGroups(
        weights.rows, long_history_persons, long_history_grades, shortlist
    )
    person_groups = groups.seated.rows.repartition(n_partitions, "person").hint(
        "shuffle_hash"
    )
    vote_totals = _aggregate_votes(
        _union_candidates(vote_arrays, groups.shortlists()).repartition(
            n_partitions, "person"
        )
    )
    top_k = materialize(
        _select_top_k(
            groups.add_votes(
                _prune_candidates(vote_totals, person_groups, k).join(
                    person_groups, "person", "left"
                )
            ),
            k,
        )
    )

    # Also recompute persons with a long history of their own, as the first pass did not exclude their seen titles.
    to_recompute = measure(
        groups.unproven(top_k.filter(col("rank") == k))
        .union(long_history_persons.rows)
        .distinct()
    )
    recompute_weights = lookup_join(weights.rows, to_recompute, ["person"], "left_semi")
    recompute_histories = prefilter_by_keys(
        histories.rows,
        to_recompute.rows.union(recompute_weights.select("other_person")),
    )
    vote_arrays = lookup_join(
        _join_neighbour_histories(
            recompute_weights, replace(histories, rows=recompute_histories)
        ),
        to_recompute,
        ["person"],
        "left_semi",
    )
    vote_arrays = _union_candidates(vote_arrays, groups.all_titles(to_recompute))
    vote_totals = lookup_join(
        unseen_titles(_aggregate_votes(vote_arrays), long_history_grades),
        groups.seated,
        ["person"],
        "left",
        costly=True,
    )
    return lookup_join(top_k, to_recompute, ["person"], "left_anti").union(
        _select_top_k(groups.add_votes(vote_totals), k)
    )


def _join_neighbour_histories(weights: DataFrame, histories: Measured) -> DataFrame:
    """Return every neighbour's history and ``weight`` for each ``person``, plus the person's own history."""
    vote_arrays = lookup_join(
        weights,
        histories.select("person AS other_person", *_VOTE_COLUMNS),
        ["other_person"],
    )
    # A person's own history has a null weight and no grades, which marks its titles as seen and excludes them.
    own_histories = histories.rows.selectExpr(
        "person", "title", *(f"array() AS {name}" for name in _VOTE_COLUMNS[1:])
    )
    return vote_arrays.drop("other_person").unionByName(
        own_histories, allowMissingColumns=True
    )


def _union_candidates(vote_arrays: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append the candidates, cast to the schema of ``vote_arrays`` because a plain union would widen its types."""
    return vote_arrays.union(
        candidates.select(
            *(col(name).cast(dtype) for name, dtype in vote_arrays.dtypes)
        )
    )


class _NeighbourGroups:
    """Groups of long-history neighbours, with each distinct group's grades per title.

    ``seated`` maps each person to their group (``panel``) and its members' weights (``seats``).
    """

    def __init__(
        self,
        weights: DataFrame,
        long_history_persons: Measured,
        long_history_grades: DataFrame,
        shortlist: int,
    ):
        person_groups = lookup_join(
            weights,
            long_history_persons.select("person AS other_person"),
            ["other_person"],
            "left_semi",
        )
        person_groups = person_groups.groupBy("person").agg(
            expr("sort_array(collect_list(struct(other_person, weight))) AS seats")
        )
        self.seated = measure(
            person_groups.selectExpr(
                "person", "seats.other_person AS panel", "seats.weight AS seats"
            )
        )
        members = (
            self.seated.rows.select("panel")
            .distinct()
            .selectExpr("*", "posexplode(panel) AS (seat, person)")
        )
        titles = skew_join(long_history_grades, measure(members), ["person"]).groupBy(
            "panel", "title"
        )
        self._titles = measure(
            titles.agg(expr("sort_array(collect_list(struct(grade, seat))) AS given"))
        )

        # For any weights, a title's mean is bounded by its min and max grade. A group's threshold (`bar`) is the sort
        # key that `shortlist` of its titles are guaranteed to reach; every title that could reach it is shortlisted.
        worst_case = self._titles.rows.selectExpr(
            "panel", f"{_place('array_min(given.grade)', 'size(given)')} AS bar"
        )
        thresholds = top_per_group(worst_case, ["panel"], ["bar"], shortlist).filter(
            col("rank") == shortlist
        )
        self._bars = measure(thresholds.drop("rank"))

    def shortlists(self) -> DataFrame:
        """Return candidate rows for the shortlisted titles of each person's group."""
        titles = lookup_join(self._titles.rows, self._bars, ["panel"], "left")
        shortlisted = titles.filter(
            f"bar IS NULL OR {_place('array_max(given.grade)', 'size(given)')} <= bar"
        )
        return _build_candidates(self.seated.rows, shortlisted)

    def all_titles(self, persons: Measured) -> DataFrame:
        """Return candidate rows for all titles of each given person's group."""
        return _build_candidates(
            lookup_join(self.seated.rows, persons, ["person"], "left_semi"),
            self._titles.rows,
        )

    def add_votes(self, vote_totals: DataFrame) -> DataFrame:
        """Add the groups' grades to vote totals that are already joined with ``seated``."""
        return lookup_join(
            vote_totals, self._titles, ["panel", "title"], "left", costly=True
        ).selectExpr(
            "person",
            "title",
            "coalesce(aggregate(given, points, (sum, vote) -> sum + seats[vote.seat] * vote.grade), points) AS points",
            "coalesce(aggregate(given, weights, (sum, vote) -> sum + seats[vote.seat]), weights) AS weights",
            "n_neighbours + coalesce(array_size(given), 0) AS n_neighbours",
        )

    def unproven(self, kth_results: DataFrame) -> DataFrame:
        """Return the persons whose k-th result is missing or could be outranked by a title outside the shortlist."""
        joined = lookup_join(self.seated.rows, self._bars, ["panel"]).join(
            kth_results, "person", "left"
        )
        misses_threshold = f"title IS NULL OR {_place('round(predicted_grade, 6)', 'int(n_neighbours)')} > bar"
        return joined.filter(misses_threshold).select("person")


def _place(grade: str, n_neighbours: str) -> str:
    """Return the SQL for a struct sort key, where a smaller key means a better-ranked title."""
    return f"(-double({grade}), -{n_neighbours}, title)"


def _build_candidates(persons: DataFrame, titles: DataFrame) -> DataFrame:
    titles = titles.selectExpr(
        "panel",
        "title",
        "int(NULL) AS grade",
        "array_min(given.grade) AS low",
        "array_max(given.grade) AS high",
        "size(given) AS n_long",
    )
    candidates = skew_join(
        persons.select("person", "panel"), measure(titles), ["panel"]
    )
    return candidates.selectExpr(
        "person",
        "0D AS weight",
        *(f"array({name}) AS {name}" for name in _VOTE_COLUMNS),
    )


def _aggregate_votes(vote_arrays: DataFrame) -> DataFrame:
    votes = vote_arrays.select(
        "person", "weight", inline_outer(arrays_zip(*_VOTE_COLUMNS))
    )
    vote_totals = votes.groupBy("person", "title").agg(
        expr("sum(weight * coalesce(grade, 0)) AS points"),
        expr("sum(weight) AS weights"),
        expr("count(grade) AS n_neighbours"),
        expr("any(weight IS NULL) AS seen"),
        expr("max(low) AS low"),
        expr("min(high) AS high"),
        expr("min(n_long) AS n_long"),
    )
    return vote_totals.filter("NOT seen").drop("seen")


def _prune_candidates(
    vote_totals: DataFrame, person_groups: DataFrame, k: int
) -> DataFrame:
    """Keep the candidates that could be in a person's top ``k`` once the group's votes are added.

    The group's effect on a mean is bounded by its total weight and by the title's grade range in long histories.
    """
    group_weights = person_groups.selectExpr(
        "person",
        "aggregate(seats, 0D, (sum, seat) -> sum + seat) AS pull",
        "size(seats) AS n",
    )
    mean = "try_divide(points, weights)"
    # The tolerance covers floating-point error from a different summation order.
    tolerance = f"1e-6 * greatest(abs({mean}), abs(double(low)), abs(double(high)))"
    lower_bound = f"rint(least({mean}, (points + pull * low) / (weights + pull)) * 1e6 - {tolerance})"
    upper_bound = f"rint(greatest({mean}, (points + pull * high) / (weights + pull)) * 1e6 + {tolerance})"
    columns = ["person", "title", "points", "weights", "n_neighbours"]
    with_bounds = vote_totals.join(group_weights, "person", "left").selectExpr(
        *columns,
        f"{lower_bound} AS lowest",
        f"{upper_bound} AS highest",
        "greatest(n_neighbours, 1) AS fewest",
        "n_neighbours + least(coalesce(n, 0), n_long) AS most",
    )
    worst_case_window = Window.partitionBy("person").orderBy(
        desc("lowest"), desc("fewest"), "title"
    )
    unbounded_window = worst_case_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_threshold = with_bounds.withColumn(
        "bar", nth_value(expr(_place("lowest", "fewest")), k).over(unbounded_window)
    )
    return with_threshold.filter(
        f"bar IS NULL OR {_place('highest', 'most')} <= bar"
    ).select(*columns)


def _select_top_k(vote_totals: DataFrame, k: int) -> DataFrame:
    predictions = vote_totals.selectExpr(
        "person", "title", "points / weights AS predicted_grade", "n_neighbours"
    )
    order = [expr("rint(predicted_grade * 1e6)").desc(), desc("n_neighbours"), "title"]
    top_k = top_per_group(predictions, ["person"], order, k)
    return top_k.select("person", "rank", "title", "predicted_grade", "n_neighbours")
