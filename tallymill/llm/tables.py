"""Input table helpers and the train/holdout split for the training-data jobs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallymill.operators.joins import lookup_join
from tallymill.session import get_conf_bytes
from tallymill.sources.filesystem import get_total_bytes
from tallymill.sources.workspace import Measured

# Minimum amount of compressed text that justifies the overhead of a separate task.
_BYTES_PER_TASK = 512 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning tables smaller than one input split to avoid running on a single core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size = get_total_bytes(spark, path)
    if (
        not _BYTES_PER_TASK
        < size
        < get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    ):
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / _BYTES_PER_TASK)
    )
    return df.repartition(n_partitions, df.columns[0])


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with empty strings."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def exclude_documents(docs: DataFrame, ids: DataFrame | Measured) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``ids``."""
    return lookup_join(
        docs.filter("doc_id IS NOT NULL"), ids, ["doc_id"], "left_anti"
    ).select(column_names(docs))


def column_names(df: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted so that names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def is_held_out(n_buckets: int) -> Column:
    """Return a predicate that holds out about one in ``n_buckets`` documents, based only on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets == 0
