"""A naive Bayes text classifier stored as a DataFrame, so it scales to millions of labels and features.

Each label's feature frequencies are smoothed by interpolating with the corpus frequencies. A feature then scores the
same for every label it never occurred with, so only observed label-feature pairs need to be stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc, lit, log1p

from tallymill.operators.joins import lookup_join
from tallymill.operators.products import highest_sums
from tallymill.sources.tables import write_table
from tallymill.sources.workspace import materialize, measure

_SCHEMA = "feature string, label string, weight bigint"


@dataclass(frozen=True)
class Classifier:
    """A ``(feature, label, weight)`` table. The null-feature row is the default label for texts with no known features.

    Weights are log-likelihood ratios scaled by 1e6 and stored as integers. Their sums are independent of row order, so
    identical texts always get the same label.
    """

    weights: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, *, own_share: float, discount: float
    ) -> "Classifier":
        """Train on ``(label, feature, n)`` rows; a text with no features is given as one row with a null feature.

        ``own_share`` is the interpolation weight of the per-label distribution. ``discount`` is subtracted from every
        count, which suppresses features seen only once.
        """
        pair_counts = counts.groupBy("label", "feature").agg(
            coalesce(F.sum("n"), lit(0)).alias("n")
        )
        pair_counts = measure(pair_counts, total=F.sum("n"))
        label_counts = measure(
            pair_counts.rows.groupBy("label").agg(F.sum("n").alias("of_label"))
        )
        feature_counts = pair_counts.rows.groupBy("feature").agg(
            F.sum("n").alias("of_feature")
        )
        pairs = lookup_join(
            pair_counts.rows.filter(col("n") > discount), label_counts, ["label"]
        )
        pairs = lookup_join(pairs, feature_counts, ["feature"], costly=True)
        label_term = own_share * (col("n") - discount) / col("of_label")
        corpus_term = (
            (1 - own_share) * (col("of_feature") + 2) / lit(pair_counts.totals["total"])
        )
        weighted = pairs.withColumn(
            "weight", ceil(log1p(label_term / corpus_term) * 1e6)
        )
        default_label = label_counts.rows.orderBy(desc("of_label"), "label").limit(1)
        return cls(
            weighted.select("feature", "label", "weight").union(
                default_label.selectExpr("NULL", "label", "0L")
            )
        )

    def save(self, folder: str) -> "Classifier":
        """Write the model to ``folder`` and return a classifier backed by the saved table."""
        return Classifier(write_table(self.weights, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a saved model."""
        return cls(spark.read.schema(_SCHEMA).parquet(folder))

    def predict(
        self, counts: DataFrame, keys: Sequence[str], depth: int = 64
    ) -> DataFrame:
        """Predict each text's ``label`` from its distinct ``(*keys, feature, n)`` rows. An empty model returns no rows.

        Scoring is exact: ``depth`` is passed to ``highest_sums`` and only affects performance.
        """
        default = self.weights.filter("feature IS NULL").select("label").first()
        counts = materialize(counts)
        top_labels = highest_sums(
            counts.dropna(subset="feature"), self.weights.dropna(), keys, 1, depth=depth
        )
        predictions = (
            counts.select(*keys)
            .distinct()
            .join(top_labels, list(keys), "left")
            .select(*keys, "label")
        )
        return (
            predictions.fillna(default.label, ["label"])
            if default
            else predictions.limit(0)
        )
