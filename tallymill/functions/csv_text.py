"""Parsing for CSV stored in a string column, where the schema can differ from row to row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Matches a quoted field and captures its content. An unterminated quote extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def csv_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF, preserving empty lines."""
    return split(strip_byte_order_mark(text), r"\r?\n")


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into any number of fields. Quotes inside an unquoted field are treated as literals."""
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def is_number(field: Column) -> Column:
    """Check whether the field consists only of digits, with an optional minus sign and fractional part."""
    return field.rlike(_NUMBER_PATTERN)


def is_integer(field: Column) -> Column:
    """Check whether the field consists only of digits, with an optional minus sign."""
    return field.rlike(_INTEGER_PATTERN)


def parse_number(field: Column) -> Column:
    """Parse the field as a double, returning null if it fails ``is_number``."""
    return when(is_number(field), field.try_cast("double"))


def parse_compact_date(field: Column) -> Column:
    """Parse a ``yyyyMMdd`` field as a date, returning null if it is invalid."""
    iso_date = concat_ws(
        "-", field.substr(1, 4), field.substr(5, 2), field.substr(7, 2)
    )
    return when(field.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
