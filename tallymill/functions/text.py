"""Text normalization and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

# Number of header lines (title and imprint) at the start of a plain-text book.
HEADER_LINES = 8

# Matches the relative path of a plain-text book: a top-level .txt file.
BOOK_FILE = r"[^/]*\.txt"

# Unicode whitespace and the four ASCII separator control characters, for use inside a Java regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Word length categories as (name, max length). Longer words fall into LONGEST_CLASS.
LENGTH_CLASSES = (("Tiny", 1), ("Small", 4), ("Medium", 9))
LONGEST_CLASS = "Big"

# List the characters explicitly: Java then matches with a single table lookup, about three times faster than ranges.
_DISALLOWED_CHARS_PATTERN = f"[^{string.ascii_letters}{string.digits} ]"

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def normalize_text(text: Column, *, keep_boundaries: bool = False) -> Column:
    """Lowercase the text and remove all characters except ``a-z``, ``0-9`` and spaces.

    Words separated by a line break or tab are merged, unless ``keep_boundaries`` converts whitespace to spaces first.
    Characters are removed before lowercasing so that Spark can use its fast ASCII case mapping.
    """
    has_special_casing = text.contains(_DOTTED_I) | text.contains(_KELVIN)
    text = when(
        has_special_casing, translate(text, _DOTTED_I + _KELVIN, "ik")
    ).otherwise(text)
    if keep_boundaries:
        text = regexp_replace(text, f"[{WHITE_SPACE}]", " ")
    return lower(regexp_replace(text, _DISALLOWED_CHARS_PATTERN, ""))


def split_words(normalized_text: Column) -> Column:
    """Split normalized text into words, preserving order. Null input returns an empty array."""
    return array_remove(split(coalesce(normalized_text, lit("")), " "), "")


def clean_words(text: Column) -> Column:
    """Normalize raw text and split it into words."""
    return split_words(normalize_text(text))


def tokenize(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{WHITE_SPACE}]+"), 0)


def drop_tokens(tokens: Column, substring: str) -> Column:
    """Drop tokens that contain ``substring``, such as a watermark or an underline."""
    return F.filter(tokens, lambda token: ~token.contains(substring))


def skip_header_lines(text: Column, n_lines: int = HEADER_LINES) -> Column:
    """Skip the first ``n_lines`` lines (LF, CR or CRLF). Return an empty string for null input or if nothing is left."""
    return coalesce(get(split(text, r"\r\n?|\n", n_lines + 1), n_lines), lit(""))


def length_category(word: Column) -> Column:
    """Return the name of the word's length category."""
    category = lit(LONGEST_CLASS)
    for name, max_length in reversed(LENGTH_CLASSES):
        category = when(length(word) <= max_length, name).otherwise(category)
    return category


def is_book_file(path: Column) -> Column:
    """Check whether a relative path refers to a top-level ``.txt`` file."""
    return path.rlike(rf"\A{BOOK_FILE}\z")
