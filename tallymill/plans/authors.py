"""Per-author writing style statistics for the plain-text library. Books without an author are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, explode, expr, lit

from tallymill.functions.numbers import similarity
from tallymill.functions.text import clean_words, normalize_text
from tallymill.operators.joins import lookup_join
from tallymill.operators.language import count_letters
from tallymill.operators.ranking import rank_with_shares, top_per_group
from tallymill.operators.vectors import find_nearest_points
from tallymill.operators.words import (
    count_by_length_category,
    count_word_pairs,
    count_words,
    filter_by_lexicon,
    get_top_words,
    count_total_words,
    add_tf_idf,
)
from tallymill.sources.lexicon import read_nouns
from tallymill.sources.tables import read_repartitioned
from tallymill.sources.workspace import materialize


def author_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's books and words."""
    return count_total_words(
        _read_books_with_author(spark, data_dir),
        clean_words(col("book_text")),
        ["author"],
    )


def author_top_words(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find each author's most frequent words."""
    return get_top_words(_count_author_words(spark, data_dir), k, ["author"])


def author_top_nouns(
    spark: SparkSession, data_dir: str, *, k: int = 3, nouns_dir: str | None = None
) -> DataFrame:
    """Find each author's most frequent nouns."""
    nouns = filter_by_lexicon(
        _count_author_words(spark, data_dir), read_nouns(spark, data_dir, nouns_dir)
    )
    return get_top_words(nouns, k, ["author"])


def author_top_word_pairs(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each author's most frequent bigrams."""
    pairs = count_word_pairs(
        _read_books_with_author(spark, data_dir),
        clean_words(col("book_text")),
        ["author"],
    )
    top_k = top_per_group(
        pairs, ["author"], [desc("n"), "first_word", "second_word"], k
    )
    return top_k.select("author", "rank", "first_word", "second_word", "n")


def author_vocabulary(
    spark: SparkSession, data_dir: str, *, nouns_dir: str | None = None
) -> DataFrame:
    """Compare authors by word count, vocabulary size, words used once, mean word length and share of nouns."""
    lexicon = read_nouns(spark, data_dir, nouns_dir)
    counts = lookup_join(
        _count_author_words(spark, data_dir), lexicon, ["word"], "left"
    )
    vocabulary = counts.groupBy("author").agg(
        expr("sum(n) AS n_words"),
        expr("count(*) AS n_distinct"),
        expr("count_if(n = 1) AS n_once"),
        expr("sum(n * length(word)) / sum(n) AS mean_length"),
        expr("sum(if(n_senses IS NULL, 0, n)) / sum(n) AS noun_share"),
    )
    authors = (
        _read_books_with_author(spark, data_dir)
        .groupBy("author")
        .agg(count("*").alias("n_books"))
    )
    return authors.join(vocabulary, "author", "left").fillna(
        0, ["n_words", "n_distinct", "n_once"]
    )


def letter_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the letters and digits that each author uses."""
    letters = count_letters(
        _read_books_with_author(spark, data_dir),
        normalize_text(col("book_text")),
        ["author"],
    )
    return rank_with_shares(letters, ["author"], "letter")


def word_length_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank each author's word occurrences by length category."""
    word = explode(clean_words(col("book_text"))).alias("word")
    occurrences = _read_books_with_author(spark, data_dir).select(
        "author", lit(1).alias("n"), word
    )
    return rank_with_shares(
        count_by_length_category(occurrences, ["author"]), ["author"], "category"
    )


def author_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find each author's most distinctive words by TF-IDF, treating each author as one document."""
    scored = add_tf_idf(_count_author_words(spark, data_dir), "author")
    top_k = top_per_group(scored, ["author"], [F.round("score", 6).desc(), "word"], k)
    return top_k.selectExpr(
        "author", "rank", "word", "n", "n_owners AS n_authors", "score"
    )


def similar_authors(
    spark: SparkSession, data_dir: str, *, n_words: int = 50
) -> DataFrame:
    """Find each author's nearest neighbour by the relative frequencies of the library's top ``n_words`` words."""
    counts = materialize(_count_author_words(spark, data_dir))
    top_words = get_top_words(
        counts.groupBy("word").agg(F.sum("n").alias("n")), n_words
    ).select("word", "rank")
    with_ranks = counts.join(broadcast(top_words), "word", "left")
    author_counts = with_ranks.groupBy(col("author").alias("name")).agg(
        expr(
            "map_from_entries(collect_list(if(rank IS NULL, NULL, (rank, n)))) AS uses"
        ),
        expr("sum(n) AS total"),
    )
    frequencies_sql = f"transform(sequence(1, {n_words}), rank -> coalesce(try_element_at(uses, rank), 0) / total)"
    vectors = author_counts.selectExpr("name", f"{frequencies_sql} AS vector")
    return find_nearest_points(vectors).select(
        col("name").alias("author"),
        col("nearest").alias("nearest_author"),
        similarity(col("distance") ** 2).alias("score"),
    )


def _read_books_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "book_texts").filter(
        "author IS NOT NULL"
    )


def _count_author_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(
        _read_books_with_author(spark, data_dir),
        clean_words(col("book_text")),
        ["author"],
    )
