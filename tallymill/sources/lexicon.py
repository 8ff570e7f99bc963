"""The noun lexicon used by the noun jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.words import build_lexicon
from tallymill.sources.tables import read_table


def read_nouns(
    spark: SparkSession, data_dir: str, nouns_dir: str | None = None
) -> DataFrame:
    """Read the ``noun_lexicon`` job's output from ``nouns_dir`` if given, otherwise build it from ``synsets``."""
    if nouns_dir is None:
        return build_lexicon(read_table(spark, data_dir, "synsets"))
    return spark.read.schema("word string, n_senses bigint").parquet(nouns_dir)
