"""Jobs that ingest books from ZIP archives and plain-text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from tallymill.functions.text import is_book_file
from tallymill.operators.words import add_document_word_counts
from tallymill.sources.archives import unpack_archives, unpack_books
from tallymill.sources.folders import read_archive_folder, read_text_corpus
from tallymill.sources.tables import (
    read_repartitioned,
    write_table,
    write_with_quarantine,
)
from tallymill.sources.workspace import materialize, resolve_output_folder


def expand_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Unpack ZIP archives into a table of member files, and list each member's size and SHA-256.

    Reads ``text_archives`` or the ZIP files in ``folder``. Writes the unpacked bytes to ``members``, splitting large
    members across rows by ``chunk_no``. Unreadable archives go to the ``status=quarantined`` partition.
    """
    unpacked = unpack_archives(_read_archives(spark, data_dir, folder)).filter(
        "member_no IS NOT NULL OR error IS NOT NULL"
    )
    members, _ = write_with_quarantine(
        unpacked, f"{resolve_output_folder(spark, out_dir)}/members", isnotnull("error")
    )
    first_chunks = members.filter("chunk_no = 1")
    return first_chunks.select(
        "archive_id", "member_no", "member_name", "size_bytes", "content_sha256"
    )


def archive_word_total(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the books and words in each ZIP archive, excluding headers and ``=`` underlines.

    Books are the top-level ``.txt`` members. For duplicate names the last member is used, as it would be after
    extraction. An unreadable archive gets null counts and is written to ``quarantine`` with the error.
    """
    chunks = unpack_books(_read_archives(spark, data_dir, folder))
    with_counts = add_document_word_counts(
        chunks, col("content").cast("string"), header_lines=0
    )
    archive_columns = ["archive_id", "file_path", "error"]
    n_books = expr("count_if(chunk_no = 1) AS n_books")
    totals = materialize(
        with_counts.groupBy(*archive_columns).agg(
            n_books, F.sum("n_words").alias("n_words")
        )
    )
    is_readable = isnull("error")
    write_table(
        totals.filter(~is_readable).select(*archive_columns),
        f"{resolve_output_folder(spark, out_dir)}/quarantine",
    )
    counts = (
        when(is_readable, col(name)).alias(name) for name in ("n_books", "n_words")
    )
    return totals.select("archive_id", is_readable.alias("readable"), *counts)


def archive_word_sum(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return one summary row with the total word count across archives and the number of unreadable archives."""
    return archive_word_total(
        spark, data_dir, folder=folder, out_dir=out_dir
    ).selectExpr(
        "count(*) AS n_archives",
        "count_if(NOT readable) AS n_unreadable",
        "coalesce(sum(n_books), 0) AS n_books",
        "coalesce(sum(n_words), 0) AS n_words",
    )


def text_folder_word_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count the words in each top-level ``.txt`` book, excluding its header and ``=`` underlines.

    Reads ``book_texts`` or the files in ``folder``.
    """
    books = (
        read_text_corpus(spark, folder)
        if folder
        else read_repartitioned(spark, data_dir, "book_texts")
    )
    with_counts = add_document_word_counts(
        books.filter(is_book_file(col("file_name"))), col("book_text")
    )
    return with_counts.select("book_id", "file_name", "n_words", "n_dropped")


def _read_archives(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return (
        read_archive_folder(spark, folder)
        if folder
        else read_repartitioned(spark, data_dir, "text_archives")
    )
