"""Jobs that build corpus tables from ingested books, whether or not an index page links to them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, isnotnull

from tallymill.functions.text import (
    clean_words,
    drop_tokens,
    is_book_file,
    skip_header_lines,
    tokenize,
)
from tallymill.operators.web import (
    WATERMARK,
    assemble_text,
    get_latest_downloads,
    read_saved_pages,
)
from tallymill.sources.archives import unpack_books
from tallymill.sources.folders import read_page_folder
from tallymill.sources.tables import (
    read_repartitioned,
    read_table,
    write_with_quarantine,
)
from tallymill.sources.workspace import resolve_output_folder


def saved_page_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a corpus from saved book pages, detecting which HTML tag contains each page's text.

    Reads ``book_pages`` or the HTML and MHT files in ``folder``. Writes ``corpus``; pages that yield no words go to its
    ``status=quarantined`` partition, with the reason in ``page_status``.
    """
    pages = (
        read_page_folder(spark, folder)
        if folder
        else read_repartitioned(spark, data_dir, "book_pages")
    )
    books = read_saved_pages(pages.select("fetch_id", "url", "html")).withColumnRenamed(
        "status", "page_status"
    )
    partitions = write_with_quarantine(
        books,
        f"{resolve_output_folder(spark, out_dir)}/corpus",
        col("page_status") != "ok",
    )
    return reduce(DataFrame.union, partitions).withColumnRenamed(
        "page_status", "status"
    )


def library_build(
    spark: SparkSession,
    data_dir: str,
    *,
    watermark: str = WATERMARK,
    out_dir: str | None = None,
) -> DataFrame:
    """Combine books from archives, text files, PDF pages and web pages into one table of normalized text.

    Strips each source's boilerplate: headers and ``=`` underlines, the watermark, or markup. Writes ``library``;
    unreadable archives go to its ``status=quarantined`` partition.
    """
    files = read_repartitioned(spark, data_dir, "book_texts").filter(
        is_book_file(col("file_name"))
    )
    pages = get_latest_downloads(read_repartitioned(spark, data_dir, "book_pages"))
    text = col("book_text")
    sources = [
        _summarize_books(
            _extract_archived_books(
                read_repartitioned(spark, data_dir, "text_archives")
            ),
            "archive",
            "key",
            _remove_tokens_containing(text, "="),
        ),
        _summarize_books(
            files,
            "text",
            "book_id",
            _remove_tokens_containing(skip_header_lines(text), "="),
        ),
        _summarize_books(
            assemble_text(read_table(spark, data_dir, "pdf_pages")),
            "pdf",
            "url",
            _remove_tokens_containing(text, watermark),
        ),
        _summarize_books(read_saved_pages(pages), "web", "url", col("clean_text")),
    ]
    folder = f"{resolve_output_folder(spark, out_dir)}/library"
    return write_with_quarantine(
        reduce(DataFrame.union, sources), folder, isnotnull("error")
    )[0].drop("error")


def _extract_archived_books(archives: DataFrame) -> DataFrame:
    """Return one row per book with its text after the header, and one per unreadable archive with the ``error``."""
    chunks = unpack_books(archives).filter("member_no IS NOT NULL OR error IS NOT NULL")
    sorted_chunks_sql = (
        "sort_array(collect_list(struct(chunk_no, string(content) AS text))).text"
    )
    books = chunks.groupBy(
        concat_ws("/", "archive_id", "member_name").alias("key"), "error"
    )
    return books.agg(expr(f"array_join({sorted_chunks_sql}, ' ') AS book_text"))


def _remove_tokens_containing(text: Column, substring: str) -> Column:
    return array_join(drop_tokens(tokenize(text), substring), " ")


def _summarize_books(rows: DataFrame, source: str, key: str, text: Column) -> DataFrame:
    return rows.withColumn("words", clean_words(text)).selectExpr(
        f"'{source}' AS source",
        f"string({key}) AS book_key",
        "bigint(size(words)) AS n_words",
        "bigint(size(array_distinct(words))) AS n_distinct",
        "array_join(words, ' ') AS clean_text",
        "error" if "error" in rows.columns else "string(NULL) AS error",
    )
