"""Baseline rating model: the global mean plus an item (``title``) bias and a user (``person``) bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallymill.operators.joins import clustered_join
from tallymill.sources.workspace import materialize, measure

_SWEEPS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class Biases:
    """The global mean rating, plus ``n_ratings`` and ``bias`` for each ``title`` and each ``person``."""

    mean: float
    titles: DataFrame
    persons: DataFrame


def fit_biases(ratings: DataFrame, sweeps: int = 10, shrinkage: float = 5.0) -> Biases:
    """Fit the biases by alternating least squares, updating titles first with person biases initialized to zero.

    ``shrinkage`` acts as a pseudo-count of zero-bias ratings, which regularizes rarely rated titles towards the mean.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    ratings = measure(ratings.select("person", "title", "grade"), mean=avg("grade"))
    mean = ratings.totals["mean"] or 0.0
    n_ratings = count("*").alias("n_ratings")
    bias = (F.sum(col("grade") - mean - col("bias")) / (shrinkage + count("*"))).alias(
        "bias"
    )
    with clustered_join(ratings, "person", "title") as join_on_person, clustered_join(
        ratings, "title", "person"
    ) as join_on_title:

        def fit_person_biases(titles: DataFrame) -> DataFrame:
            return (
                join_on_title(titles.select("title", "bias"))
                .groupBy("person")
                .agg(n_ratings, bias)
            )

        titles = (
            ratings.rows.withColumn("bias", lit(0.0))
            .groupBy("title")
            .agg(n_ratings, bias)
        )
        for sweep in range(2, sweeps + 1):
            titles = (
                join_on_person(fit_person_biases(titles).select("person", "bias"))
                .groupBy("title")
                .agg(n_ratings, bias)
            )
            if (sweeps - sweep) % _SWEEPS_PER_CHECKPOINT == 0:
                titles = materialize(titles)
        return Biases(mean, titles, materialize(fit_person_biases(titles)))
