"""Library-wide word statistics. Text is normalized with ``normalize_text``, and books are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from tallymill.functions.letters import letter_counts, letter_signature
from tallymill.functions.text import clean_words, normalize_text
from tallymill.functions.times import is_before, period_start
from tallymill.operators.joins import lookup_join
from tallymill.operators.language import detect_language
from tallymill.operators.ranking import rank_rows, top_per_group
from tallymill.operators.sketches import find_frequent_words, build_vocabulary_sketches
from tallymill.operators.words import (
    count_words,
    count_words_and_books,
    filter_by_lexicon,
    frequency_order,
    get_top_words,
)
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.lexicon import read_nouns
from tallymill.sources.tables import read_repartitioned, write_table
from tallymill.sources.workspace import materialize, measure, resolve_output_folder


def top_words(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in the ``documents`` table."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return get_top_words(count_words(documents, clean_words(col("text"))), k)


def normalize_book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each book two ways: ``clean_text`` joins words across line breaks, ``spaced_text`` keeps them apart."""
    return read_repartitioned(spark, data_dir, "book_texts").select(
        "book_id",
        normalize_text(col("book_text")).alias("clean_text"),
        normalize_text(col("book_text"), keep_boundaries=True).alias("spaced_text"),
    )


def noun_lexicon(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the noun lexicon from the dictionary's word senses and write it to ``nouns``.

    Pass that folder to the noun jobs as ``nouns_dir``; otherwise they rebuild the lexicon.
    """
    return write_table(
        read_nouns(spark, data_dir), f"{resolve_output_folder(spark, out_dir)}/nouns"
    )


def word_frequencies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of the text covered at each rank.

    Writes ``frequencies``, sorted by rank within and across files.
    """
    counts = count_words_and_books(
        read_repartitioned(spark, data_dir, "book_texts"), _words()
    )
    counts = measure(counts, n_words=F.sum("n"))
    ranked = rank_rows(counts.rows, frequency_order(), running_total_of="n")
    coverage = col("running_total") / lit(counts.totals["n_words"])
    frequencies = ranked.select(
        "word", "n", "n_books", "rank", coverage.alias("coverage")
    ).orderBy("rank")
    return write_table(
        frequencies, f"{resolve_output_folder(spark, out_dir)}/frequencies"
    )


def noun_frequencies(
    spark: SparkSession, data_dir: str, *, nouns_dir: str | None = None
) -> DataFrame:
    """Rank the dictionary nouns that occur in the library by frequency."""
    counts = count_words(read_repartitioned(spark, data_dir, "book_texts"), _words())
    nouns = counts.join(read_nouns(spark, data_dir, nouns_dir), "word")
    return rank_rows(nouns.select("word", "n"), frequency_order())


def noun_book_index(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    nouns_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build an inverted index from each noun to its top ``k`` books by frequency, and write it to ``noun_index``."""
    books = read_repartitioned(spark, data_dir, "book_texts")
    words = books.select("book_id", posexplode(_words()).alias("place", "word"))
    nouns = filter_by_lexicon(words, read_nouns(spark, data_dir, nouns_dir))
    counts = nouns.groupBy("book_id", "word").agg(
        count("*").alias("n"), (F.min("place") + 1).alias("first_position")
    )
    counts = materialize(counts)
    top_books = top_per_group(counts, ["word"], frequency_order("book_id"), k)
    index = top_books.join(
        counts.groupBy("word").agg(count("*").alias("n_books")), "word"
    )
    index = index.select("word", "rank", "book_id", "n", "first_position", "n_books")
    return write_table(index, f"{resolve_output_folder(spark, out_dir)}/noun_index")


def book_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each book as English or Polish from its six most frequent letters."""
    predictions = _detect_book_languages(
        read_repartitioned(spark, data_dir, "book_texts")
    )
    return predictions.select(
        "book_id", "signature", "polish_distance", "english_distance", "guess"
    )


def language_guess_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of books by predicted language within each catalogue language."""
    predictions = _detect_book_languages(
        read_repartitioned(spark, data_dir, "book_texts").filter("lang IS NOT NULL")
    )
    counts = predictions.groupBy("lang", "guess").agg(count("*").alias("n_books"))
    return counts.withColumn(
        "share", col("n_books") / F.sum("n_books").over(Window.partitionBy("lang"))
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts of added books, added words and first-seen words, plus the cumulative vocabulary size."""
    month = period_start(col("added_at"), "month")
    books = read_repartitioned(spark, data_dir, "book_texts").withColumn(
        "month_start", month
    )
    counts = count_words(books, _words(), ["month_start"])
    # In both windows, each partition has at most one row per calendar month.
    counts = counts.withColumn(
        "is_new",
        col("month_start") == F.min("month_start").over(Window.partitionBy("word")),
    )
    word_totals = counts.groupBy("month_start").agg(
        F.sum("n").alias("n_words"), count_if("is_new").alias("n_new")
    )
    monthly = (
        books.groupBy("month_start")
        .agg(count("*").alias("n_books"))
        .join(word_totals, "month_start", "left")
    )
    return monthly.fillna(0).withColumn(
        "n_known", F.sum("n_new").over(Window.orderBy("month_start"))
    )


def word_count_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_before: str = "2024-10-01",
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally merge new books into the ``word_counts`` table, one batch per calendar month.

    ``n_before`` is a word's count in the initial load. Each batch is committed with its book IDs, and a run merges only
    unprocessed books. This handles late-arriving and redelivered books, and makes the job safe to restart at any point.
    """
    schema = "word string, n_before bigint, n bigint, n_books bigint"
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/word_counts", ["word"], schema
    )
    books = read_repartitioned(spark, data_dir, "book_texts")
    is_initial = is_before(col("added_at"), first_load_before)
    initial_batch_id = f"before-{first_load_before}"
    if not table.batches():
        initial_counts = count_words_and_books(books.filter(is_initial), _words())
        table.upsert(
            initial_counts.withColumn("n_before", col("n")),
            initial_batch_id,
            books.filter(is_initial).select("book_id"),
        )
    elif not table.has_batch(initial_batch_id):
        raise ValueError(
            f"The stored table starts with the batch {table.batches()[0]}, not with {initial_batch_id}."
        )
    book_months = books.select(
        "book_id", period_start(col("added_at"), "month").alias("month")
    )
    unprocessed = materialize(
        book_months.join(table.read_receipts("book_id bigint"), "book_id", "left_anti")
    )
    for (month,) in sorted(unprocessed.select("month").distinct().collect()):
        book_ids = unprocessed.filter(col("month") == month).select("book_id")
        month_books = books.filter(
            (col("added_at") >= month) & (col("added_at") < add_months(lit(month), 1))
        )
        batch = lookup_join(month_books, book_ids, ["book_id"], "left_semi")
        table.upsert(
            _merge_word_counts(count_words_and_books(batch, _words()), table.read()),
            str(month),
            book_ids,
        )
    return table.read()


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per author and for the whole library using HyperLogLog sketches."""
    sketches = build_vocabulary_sketches(
        read_repartitioned(spark, data_dir, "book_texts"), _words(), "author"
    )
    # Ensure the rollup emits a grand total row even when there are no books.
    placeholder = spark.range(1).selectExpr(
        "CAST(NULL AS string)", "0L", "CAST(NULL AS binary)"
    )
    author_rollup = sketches.union(placeholder).rollup("author")
    merged = author_rollup.agg(
        expr("if(grouping(author) = 1, 'all', 'author') AS scope"),
        F.sum("n_words").alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
    estimates = merged.filter("scope = 'all' OR author IS NOT NULL")
    return estimates.selectExpr(
        "scope", "coalesce(author, '') AS author", "n_words", "approx_distinct"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find words with a relative frequency of at least ``support``, without counting the whole vocabulary."""
    books = read_repartitioned(spark, data_dir, "book_texts")
    return find_frequent_words(books, normalize_text(col("book_text")), support, error)


def _words() -> Column:
    return clean_words(col("book_text"))


def _detect_book_languages(books: DataFrame) -> DataFrame:
    with_letter_counts = books.withColumn(
        "letters", letter_counts(normalize_text(col("book_text")))
    )
    return detect_language(
        with_letter_counts.withColumn("signature", letter_signature(col("letters")))
    )


def _merge_word_counts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    joined = incoming.alias("new").join(stored.alias("old"), "word", "left")
    return joined.selectExpr(
        "word",
        "coalesce(old.n_before, 0) AS n_before",
        "new.n + coalesce(old.n, 0) AS n",
        "new.n_books + coalesce(old.n_books, 0) AS n_books",
    )
