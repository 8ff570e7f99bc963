"""Letter counts and frequency-based language detection. Digits count as letters in normalized text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

ALPHABET = string.digits + string.ascii_lowercase

# The six most frequent letters of each language, most frequent first.
POLISH_SIGNATURE = "iaeozn"
ENGLISH_SIGNATURE = "etaoin"


def letter_counts(normalized_text: Column) -> Column:
    """Count each ``ALPHABET`` character in normalized text, returning an array in ``ALPHABET`` order.

    Computing one histogram per text is about ten times faster than exploding to one row per character.
    """
    return arrow_udf(_compute_letter_histograms, "array<bigint>")(
        coalesce(normalized_text, lit("")).cast("binary")
    )


def _compute_letter_histograms(texts: pa.Array) -> pa.Array:
    codes = np.frombuffer(ALPHABET.encode(), np.uint8)
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=128)[codes]
        for text in texts.to_pylist()
    ]
    return pa.array(counts, pa.list_(pa.int64()))


def unicode_letter_counts(text: Column) -> Column:
    """Count the lowercased Unicode letters in raw text, returning an array of ``(letter, n)`` structs."""
    return arrow_udf(_count_unicode_letters, "array<struct<letter:string,n:bigint>>")(
        text
    )


def _count_unicode_letters(texts: pa.Array) -> pa.Array:
    histograms = []
    for text in texts.to_pylist():
        codes, counts = np.unique(
            np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4"),
            return_counts=True,
        )
        histograms.append(
            [
                entry
                for entry in zip(map(chr, codes.tolist()), counts.tolist())
                if entry[0].isalpha()
            ]
        )
    return pa.array(
        histograms, pa.list_(pa.struct({"letter": pa.string(), "n": pa.int64()}))
    )


def letter_at(index: Column) -> Column:
    """Return the ``ALPHABET`` character at a zero-based index."""
    return substring(lit(ALPHABET), index + 1, 1)


def letter_signature(counts: Column, length: int = len(ENGLISH_SIGNATURE)) -> Column:
    """Concatenate the most frequent letters of a ``letter_counts`` array, breaking ties in ascending letter order."""
    entries = transform(
        counts,
        lambda n, index: struct((-n).alias("rarity"), letter_at(index).alias("letter")),
    )
    ranked = sort_array(F.filter(entries, lambda entry: entry["rarity"] < 0))
    return array_join(F.slice(ranked, 1, length)["letter"], "")


def signature_distance(signature: Column, expected: str) -> Column:
    """Compute the Hamming distance between ``signature`` and ``expected``, up to the length of the shorter one."""
    mismatches = [
        ~substring(signature, pos, 1).isin("", letter)
        for pos, letter in enumerate(expected, 1)
    ]
    return sum(mismatch.cast("int") for mismatch in mismatches)
