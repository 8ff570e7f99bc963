"""Letter frequencies and frequency-based language detection for English and Polish."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, posexplode, split

from tallymill.functions.letters import (
    ALPHABET,
    ENGLISH_SIGNATURE,
    POLISH_SIGNATURE,
    letter_at,
    letter_counts,
    signature_distance,
)


def count_letters(
    df: DataFrame, clean_text: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``letter`` that occurs in the normalized text, per group."""
    counts = df.select(
        *by, posexplode(letter_counts(clean_text)).alias("place", "n")
    ).filter("n > 0")
    totals = counts.groupBy(*by, "place").agg(F.sum("n").alias("n"))
    return totals.select(*by, letter_at(col("place")).alias("letter"), "n")


def count_letters_of_words(word_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` of each ``letter`` per group from word counts, splitting each distinct word only once."""
    letters = word_counts.select(*by, "n", explode(split("word", "")).alias("letter"))
    return letters.groupBy(*by, "letter").agg(F.sum("n").alias("n"))


def collect_letter_counts() -> Column:
    """Aggregate a group's ``letter`` and ``n`` rows into a ``letter_counts`` array."""
    counts = ", ".join(f"sum(if(letter = '{letter}', n, 0))" for letter in ALPHABET)
    return expr(f"array({counts})")


def sum_letter_counts(column: str) -> Column:
    """Aggregate a column of ``letter_counts`` arrays into their element-wise sum."""
    sums = ", ".join(f"sum({column}[{i}])" for i in range(len(ALPHABET)))
    return expr(f"array({sums})")


def detect_language(df: DataFrame) -> DataFrame:
    """Add ``polish_distance``, ``english_distance`` and the predicted language (``guess``) from a letter ``signature``.

    English requires a strictly smaller distance, so ties and empty signatures default to Polish.
    """
    distances = df.withColumns(
        {
            "polish_distance": signature_distance(col("signature"), POLISH_SIGNATURE),
            "english_distance": signature_distance(col("signature"), ENGLISH_SIGNATURE),
        }
    )
    return distances.withColumn(
        "guess", expr("if(english_distance < polish_distance, 'English', 'Polish')")
    )
