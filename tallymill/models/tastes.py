"""Grade prediction by biased matrix factorization.

A predicted grade is the global mean plus the person and title biases plus the dot product of their latent factors.
Alternating least squares (ALS) accumulates the normal equations in a plain aggregation, so unlike a blocked solver it
never loads all of a person's ratings into one task and does not require 32-bit ids.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, greatest, least, lit

from tallymill.operators.joins import clustered_join, lookup_join
from tallymill.sources.tables import write_table
from tallymill.sources.workspace import materialize, measure

LOWEST_GRADE, HIGHEST_GRADE = 1.0, 10.0

_BIAS_PENALTY = 2.0
_SCHEMA = "kind string, name string, terms array<double>"


@dataclass(frozen=True)
class TasteModel:
    """Parameters as ``(kind, name, terms)`` rows: ``[bias, *factors]`` per person and title, plus the global mean."""

    terms: DataFrame

    @classmethod
    def fit(
        cls,
        grades: DataFrame,
        n_factors: int = 4,
        sweeps: int = 4,
        reg_param: float = 8.0,
    ) -> "TasteModel":
        """Fit with ALS. ``reg_param`` shrinks the factors of persons and titles with few ratings towards 0."""
        if sweeps < 1:
            raise ValueError("At least one sweep is needed.")
        grades = measure(
            grades.withColumn("grade", _clip_to_grade_range(col("grade"))),
            mean=avg("grade"),
        )
        mean = grades.totals["mean"] or (LOWEST_GRADE + HIGHEST_GRADE) / 2
        centred = grades.select("person", "title", f"grade - {mean!r}D AS excess")
        noise = (
            f"xxhash64({factor}, title) / pow(2, 65)" for factor in range(n_factors)
        )
        initial_terms = f"array(sum(excess) / (count(*) + {_BIAS_PENALTY}), {', '.join(noise)}) AS terms"
        titles = centred.rows.groupBy("title").agg(expr(initial_terms))
        penalties = [_BIAS_PENALTY] + [reg_param] * n_factors
        with (
            clustered_join(centred, "person", "title") as join_on_person,
            clustered_join(centred, "title", "person") as join_on_title,
        ):
            for _ in range(sweeps):
                persons = materialize(
                    _solve_least_squares(join_on_title(titles), "person", penalties)
                )
                titles = _solve_least_squares(
                    join_on_person(persons), "title", penalties
                )
            titles = materialize(titles)
        terms = persons.selectExpr("'person' AS kind", "person AS name", "terms")
        terms = terms.union(titles.selectExpr("'title'", "title", "terms"))
        return cls(
            terms.union(
                terms.sparkSession.sql(f"SELECT 'mean', NULL, array({mean!r}D)")
            )
        )

    def save(self, path: str) -> "TasteModel":
        """Write the model to ``path`` and return a model backed by the saved files."""
        return TasteModel(write_table(self.terms, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Read a saved model."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_grade`` to ``(person, title)`` rows. Unseen persons and titles get zero bias and factors."""
        mean = self.terms.filter("kind = 'mean'").first().terms[0]
        joined = pairs
        for kind in ("person", "title"):
            terms = self.terms.filter(col("kind") == kind).selectExpr(
                f"name AS {kind}", f"terms AS of_{kind}"
            )
            joined = lookup_join(joined, terms, [kind], "left", costly=True)
        products = "slice(zip_with(of_person, of_title, (a, b) -> a * b), 2, array_size(of_title))"
        components = (
            "of_person[0]",
            "of_title[0]",
            f"aggregate({products}, 0D, (total, product) -> total + product)",
        )
        grade = sum(
            (expr(f"coalesce({component}, 0)") for component in components), lit(mean)
        )
        return joined.select(
            *pairs.columns,
            F.round(_clip_to_grade_range(grade), 4).alias("predicted_grade"),
        )


def _clip_to_grade_range(grade: Column) -> Column:
    return greatest(lit(LOWEST_GRADE), least(lit(HIGHEST_GRADE), grade))


def _solve_least_squares(
    ratings: DataFrame, key: str, penalties: list[float]
) -> DataFrame:
    """Fit ``terms`` per key by ridge regression on mean-centred ratings (``excess``), with the other side fixed."""
    n_terms = len(penalties)
    features = ["1D", *(f"terms[{i}]" for i in range(1, n_terms))]
    sums = [f"sum({feature} * (excess - terms[0]))" for feature in features]
    sums += [
        f"sum({first} * {second})"
        for first, second in combinations_with_replacement(features, 2)
    ]

    def solve(equations: pa.Array) -> pa.Array:
        values = equations.flatten().to_numpy().reshape(-1, len(sums))
        rows, columns = np.triu_indices(n_terms)
        matrices = np.empty((len(values), n_terms, n_terms))
        matrices[:, rows, columns] = matrices[:, columns, rows] = values[:, n_terms:]
        solutions = np.linalg.solve(
            matrices + np.diag(penalties), values[:, :n_terms, None]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * n_terms, solutions.ravel()
        )

    equations = ratings.groupBy(key).agg(expr(f"array({', '.join(sums)}) AS equations"))
    return equations.select(
        key, arrow_udf(solve, "array<double>")("equations").alias("terms")
    )
