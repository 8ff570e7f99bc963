"""Models that alternate user and title updates must not shuffle one partial sum per rating in each iteration."""

from tallymill.models.biases import fit_biases
from tallymill.models.tastes import TasteModel
from tests.costs import traffic
from tests.support import assert_rows, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def assert_sweeps_shuffle_few_rows(spark, fit):
    """Assert that fitting without broadcasts gives the same result and shuffles few rows.

    The input is skewed: one user accounts for a third of the ratings.
    """
    person_expr = "if(id % 3 = 0, 'shared', string(id div 60)) AS person"
    grades_df = spark.range(30_000).selectExpr(
        person_expr, "string(pmod(hash(id), 500)) AS title", "int(id % 7) AS grade"
    )
    expected = fit(grades_df).collect()
    with settings(spark, LARGE_DATA_CONF), traffic(spark) as metrics:
        assert_rows(fit(grades_df), expected)
    assert 0 < metrics["shuffled_rows"] < 15_000


def test_taste_model_iterations_shuffle_few_partial_sums(spark):
    term_exprs = (
        "kind",
        "coalesce(name, '')",
        "posexplode(transform(terms, term -> round(term, 8)))",
    )
    assert_sweeps_shuffle_few_rows(
        spark, lambda df: TasteModel.fit(df, sweeps=1).terms.selectExpr(*term_exprs)
    )


def test_bias_model_iterations_shuffle_few_partial_sums(spark):
    bias_exprs = "person", "n_ratings", "round(bias, 8)"
    assert_sweeps_shuffle_few_rows(
        spark, lambda df: fit_biases(df, sweeps=2).persons.selectExpr(*bias_exprs)
    )
