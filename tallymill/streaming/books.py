"""Streaming word and letter counts over incoming books and downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, size

from tallymill.functions.letters import letter_counts, letter_signature
from tallymill.functions.text import clean_words, normalize_text, split_words
from tallymill.operators.language import detect_language, sum_letter_counts
from tallymill.operators.web import TEXT_TAGS, clean_book_text, extract_elements
from tallymill.operators.words import count_words_and_books
from tallymill.sources.tables import read_table_stream
from tallymill.sources.workspace import resolve_output_folder
from tallymill.streaming.runner import upsert_stream


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``word_counts`` with each word's occurrence count, book count and first-seen date."""
    books = read_table_stream(
        spark, data_dir, "book_texts", files_per_batch, spread=True
    )
    first_added = F.min("added_at").cast("date").alias("first_added")
    counts = count_words_and_books(books, clean_words(col("book_text")), first_added)
    return upsert_stream(
        counts, f"{resolve_output_folder(spark, out_dir)}/word_counts", ["word"]
    )


def stream_author_language(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``author_languages`` with each author's word count, letter signature and detected language."""
    books = read_table_stream(
        spark, data_dir, "book_texts", files_per_batch, spread=True
    ).filter("author IS NOT NULL")
    normalized = books.select("author", normalize_text(col("book_text")).alias("text"))
    book_counts = normalized.select(
        "author",
        size(split_words(col("text"))).alias("n_words"),
        letter_counts(col("text")).alias("letters"),
    )
    author_counts = book_counts.groupBy("author").agg(
        F.sum("n_words").alias("n_words"), sum_letter_counts("letters").alias("letters")
    )
    detected = detect_language(
        author_counts.withColumn("signature", letter_signature(col("letters")))
    )
    languages = detected.select("author", "n_words", "signature", "guess")
    return upsert_stream(
        languages,
        f"{resolve_output_folder(spark, out_dir)}/author_languages",
        ["author"],
    )


def stream_book_page_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``page_counts`` with the latest download's word count per URL and tag, regardless of arrival order."""
    downloads = read_table_stream(
        spark, data_dir, "book_pages", files_per_batch, spread=True
    )
    n_words = size(split_words(clean_book_text(col("fragments")))).cast("bigint")
    counts = extract_elements(downloads, lit(list(TEXT_TAGS))).withColumn(
        "n_words", n_words
    )
    latest_counts = counts.groupBy("url", "tag").agg(
        F.max("fetch_id").alias("fetch_id"),
        max_by("n_words", "fetch_id").alias("n_words"),
    )
    return upsert_stream(
        latest_counts,
        f"{resolve_output_folder(spark, out_dir)}/page_counts",
        ["url", "tag"],
    )
