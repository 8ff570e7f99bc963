"""Word counts and derived statistics. ``words`` is always an array expression over the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    posexplode,
    size,
    substring_index,
)

from tallymill.functions.text import (
    HEADER_LINES,
    drop_tokens,
    length_category,
    skip_header_lines,
    tokenize,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.sources.workspace import materialize


def count_words(
    df: DataFrame, words: Column, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` per group, weighting rows by the ``weight`` column if given."""
    occurrences = df.select(
        *by,
        (col(weight) if weight else lit(1)).alias("n"),
        explode(words).alias("word")
    )
    return occurrences.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def count_words_and_books(
    books: DataFrame, words: Column, *aggregates: Column
) -> DataFrame:
    """Compute each ``word``'s count ``n``, document frequency ``n_books`` and any extra aggregates over its books.

    Each book's distinct words are appended to its word array. This replaces a shuffle by book and word with a
    single aggregation that is combined on the map side, and it works on streaming DataFrames.
    """
    with_words = books.withColumn("_words", words).withColumn(
        "_n_words", size("_words")
    )
    exploded = with_words.select(
        "*",
        posexplode(concat("_words", array_distinct("_words"))).alias("_place", "word"),
    )
    return exploded.groupBy("word").agg(
        expr("count_if(_place < _n_words) AS n"),
        expr("count_if(_place >= _n_words) AS n_books"),
        *aggregates
    )


def count_word_pairs(df: DataFrame, words: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences ``n`` of each bigram ``(first_word, second_word)`` per group. Bigrams never span rows."""
    with_words = df.select(*by, words.alias("words"))
    n_pairs = greatest(size("words") - 1, lit(0))
    pairs = arrays_zip(F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs))
    occurrences = with_words.select(
        *by, inline(pairs).alias("first_word", "second_word")
    )
    return occurrences.groupBy(*by, "first_word", "second_word").agg(
        count("*").alias("n")
    )


def add_document_word_counts(
    documents: DataFrame, text: Column, header_lines: int = HEADER_LINES
) -> DataFrame:
    """Add counts of raw tokens after the header: ``n_dropped`` for those containing ``=``, ``n_words`` for the rest."""
    tokenized = documents.withColumn(
        "_tokens", tokenize(skip_header_lines(text, header_lines))
    )
    with_counts = tokenized.withColumn(
        "n_words", size(drop_tokens(col("_tokens"), "=")).cast("bigint")
    )
    return with_counts.withColumn("n_dropped", size("_tokens") - col("n_words")).drop(
        "_tokens"
    )


def count_total_words(
    df: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_books`` and ``n_words`` per group, or over all rows if ``by`` is empty."""
    return df.groupBy(*by).agg(
        count("*").alias("n_books"),
        coalesce(F.sum(size(words)), lit(0)).alias("n_words"),
    )


def frequency_order(tiebreaker: str = "word") -> list[Column]:
    """Return the sort order for a frequency table: count descending, then ``tiebreaker`` ascending."""
    return [desc("n"), asc(tiebreaker)]


def get_top_words(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent words of each group as ``(*by, rank, word, n)``."""
    return top_per_group(counts, by, frequency_order(), k).select(
        *by, "rank", "word", "n"
    )


def count_by_length_category(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts ``n`` by the length ``category`` of each ``word``."""
    return counts.groupBy(*by, length_category(col("word")).alias("category")).agg(
        F.sum("n").alias("n")
    )


def build_lexicon(synsets: DataFrame, part_of_speech: str = "n") -> DataFrame:
    """Return each synset's head ``word`` and its sense count ``n_senses`` for a part of speech (nouns by default)."""
    senses = synsets.filter(col("pos") == part_of_speech)
    return senses.groupBy(substring_index("synset_name", ".", 1).alias("word")).agg(
        count("*").alias("n_senses")
    )


def filter_by_lexicon(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keep the rows whose ``word`` has an exact match in the lexicon."""
    return lookup_join(df, lexicon.select("word"), ["word"], "left_semi")


def add_tf_idf(counts: DataFrame, document_column: str) -> DataFrame:
    """Add the document frequency ``n_owners`` and the TF-IDF ``score`` to counts per document and word.

    The score is ``n * ln(n_documents / n_owners)``. Words that occur in every document are uninformative and dropped.
    """
    counts = materialize(counts)
    n_documents = counts.select(document_column).distinct().count()
    doc_freq = (
        counts.groupBy("word")
        .agg(count("*").alias("n_owners"))
        .filter(col("n_owners") < n_documents)
    )
    return lookup_join(counts, doc_freq, ["word"]).withColumn(
        "score", col("n") * ln(n_documents / col("n_owners"))
    )
