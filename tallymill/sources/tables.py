"""Read the input tables, each a Parquet file or folder named ``<name>.parquet``, and write plain Parquet output."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tallymill.session import get_conf_bytes
from tallymill.sources.filesystem import is_folder, replacing, get_total_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "text_archives": "archive_id bigint, file_path string, zip_bytes binary",
    "book_texts": (
        "book_id bigint, author string, file_name string, lang string, added_at timestamp_ntz, book_text string"
    ),
    "author_pages": "url string, author string, text_tag string, html string",
    "book_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "pdf_pages": "url string, page_no int, page_text string",
    "synsets": "synset_name string, pos string",
    "state_feeds": "feed_id bigint, fetched_at timestamp_ntz, csv_text string",
    "state_reports": (
        "report_id bigint, state_code string, report_date date, positive bigint, negative bigint, death bigint, "
        "total_test_results bigint, data_quality_grade string, received_at timestamp_ntz"
    ),
    "rating_sheets": "line_id bigint, file_name string, sent_at timestamp_ntz, csv_line string",
    "ratings": "rating_id bigint, person string, title string, grade int, rated_at timestamp_ntz",
    "movies": "movie_id bigint, title string, site_rating string, genre string, plot string, actors string",
    "viewer_requests": "request_id bigint, person string, other_person string, requested_at timestamp_ntz",
}

# Below this amount of compressed text, a separate task is not worth the overhead.
_BYTES_PER_TASK = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *, distinct: bool = False
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if it is too small to use all cores.

    A table with at least one full input split per core is not repartitioned, so large inputs avoid the extra shuffle.
    Rows are partitioned by the first column, which must be unique unless ``distinct`` is set to drop duplicate rows.
    """
    df = read_table(spark, data_dir, name)
    path = _table_path(data_dir, name)
    return (
        _repartition_if_small(df.distinct(), path, df.columns)
        if distinct
        else _repartition_if_small(df, path, df.columns[:1])
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Stream the files of an input table as they arrive, at most ``files_per_batch`` per micro-batch.

    ``spread`` repartitions small inputs in the same way as ``read_repartitioned``.
    """
    # Files copied in with an old modification time would be ignored under the default age limit.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _table_path(data_dir, name)
    # The file source accepts folders and globs but not a single file path, so match a single file with a glob.
    df = reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )
    return _repartition_if_small(df, path, df.columns[:1]) if spread else df


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet, overwriting any previous output, and read it back."""
    with replacing(df.sparkSession, folder) as target:
        df.write.parquet(target, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_with_quarantine(
    df: DataFrame, folder: str, is_rejected: Column
) -> tuple[DataFrame, DataFrame]:
    """Write each row to ``status=accepted`` or ``status=quarantined`` in one pass, and scan the two parts."""
    labelled = df.withColumn(
        "status", when(is_rejected, "quarantined").otherwise("accepted")
    )
    stored = write_table(labelled, folder, ["status"])
    return stored.filter("status = 'accepted'").drop("status"), stored.filter(
        "status = 'quarantined'"
    ).drop("status")


def _repartition_if_small(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    n_bytes = get_total_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        not _BYTES_PER_TASK
        < n_bytes
        < n_cores * get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    ):
        return df
    return df.repartition(
        min(n_cores, math.ceil(n_bytes / _BYTES_PER_TASK)), *partition_by
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
