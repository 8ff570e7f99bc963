"""Tests for model accuracy on held-out data and for model invariants."""

from datetime import datetime

import numpy as np
import pytest

from tallymill.models.classifier import Classifier
from tallymill.models.clusters import k_means
from tests.support import read_table_rows

OCTOBER = datetime(2024, 10, 1)
NOVEMBER = datetime(2024, 11, 1)


def metrics(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/metrics").first()


def split_by_time(data_dir):
    train, test = {}, {}
    for _, person, title, grade, rated_at in (
        row for row in read_table_rows(data_dir, "ratings") if None not in row
    ):
        split = train if rated_at < NOVEMBER else test
        split[person, title] = max(grade, split.get((person, title), grade))
    return train, test


def test_classifier_can_predict_label_ranked_fourth_for_every_word(spark):
    rows = [(f"{word} fan {i}", word, 9) for word in "abcd" for i in range(3)]
    rows += [("all", word, 9) for word in "abcd"]
    model = Classifier.fit(
        spark.createDataFrame(rows, ["label", "feature", "n"]),
        own_share=0.5,
        discount=0,
    )
    assert model.weights.dropna().count() == len(rows)
    features_df = spark.createDataFrame(
        [(1, word, 1) for word in "abcd"], ["book_id", "feature", "n"]
    )
    assert model.predict(features_df, ["book_id"], depth=2).collect() == [(1, "all")]


def assert_good_clusters(rows):
    points, labels = np.array([row[1:3] for row in rows]), np.array(
        [row[3] for row in rows]
    )
    points = points / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0, ddof=1), 1
    )
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.95
    quartiles = np.array_split(points[points[:, 0].argsort()], 4)
    assert ((points - centroids[labels - 1]) ** 2).sum() <= sum(
        part.var(0).sum() * len(part) for part in quartiles
    ) + 1e-9


@pytest.mark.parametrize(
    "values",
    [range(100), [0] * 400 + list(range(60))],
    ids=["even", "mostly one point"],
)
def test_k_means_handles_constant_feature(spark, values):
    rows = [(key, float(x), 0.1) for key, x in enumerate(values)]
    points_df = spark.createDataFrame(rows, "key int, x double, y double")
    assert_good_clusters(k_means(points_df, "key", ["x", "y"], 4).collect())


def test_k_means_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(
            spark.range(100).selectExpr("id", "pow(id, 6) AS x"),
            "id",
            ["x"],
            4,
            max_steps=1,
        )
