"""Tests that compare column expressions with Python's string, CSV and fraction operations on generated input."""

import csv
import math
import re
import sys
from fractions import Fraction

import pyarrow as pa
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tallymill.functions.csv_text import csv_fields
from tallymill.functions.numbers import percentage
from tallymill.functions.text import (
    decode_utf8,
    length_category,
    normalize_text,
    skip_header_lines,
    tokenize,
)
from tallymill.operators.language import detect_language
from tallymill.operators.measures import measure_statistics

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate]
)


def fixed_size_lists(elements):
    return st.lists(elements, min_size=150, max_size=150)


def evaluate(spark, expr_fn, *columns):
    table = pa.table({f"c{i}": column for i, column in enumerate(columns)})
    result_df = spark.createDataFrame(table).select(
        expr_fn(*map(col, table.column_names))
    )
    return [row[0] for row in result_df.collect()]


def test_normalize_and_tokenize_match_python_for_every_character(spark):
    text = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert evaluate(spark, normalize_text, [text, None]) == [
        re.sub("[^a-z0-9 ]", "", text.lower()),
        None,
    ]
    assert evaluate(spark, tokenize, [text, None]) == [text.split(), []]


@few_large_examples
@given(fixed_size_lists(st.text('ab,"" ż\\', max_size=14)))
def test_csv_fields_matches_python_csv_module(spark, lines):
    assert evaluate(spark, csv_fields, lines) == [
        next(csv.reader([line])) or [""] for line in lines
    ]


def test_csv_fields_parses_very_long_quoted_field(spark):
    assert evaluate(spark, csv_fields, ['"' + 'a""' * 100_000 + '",b']) == [
        ['a"' * 100_000, "b"]
    ]


@few_large_examples
@given(fixed_size_lists(st.text("a\r\n\x0b\x85", max_size=12)))
def test_only_cr_and_lf_terminate_header_lines(spark, texts):
    expected = [
        b"".join(text.encode().splitlines(keepends=True)[2:]).decode() for text in texts
    ]
    assert evaluate(spark, lambda text: skip_header_lines(text, 2), texts) == expected


@few_large_examples
@given(
    fixed_size_lists(
        st.lists(
            st.sampled_from(b"a \xc2\xa0\xe2\x80\x85\xf0\xed\xff"), max_size=10
        ).map(bytes)
    )
)
def test_token_count_matches_python_for_invalid_utf8(spark, contents):
    expected = [len(content.decode(errors="replace").split()) for content in contents]
    assert (
        evaluate(spark, lambda content: size(tokenize(decode_utf8(content))), contents)
        == expected
    )


@few_large_examples
@given(
    fixed_size_lists(
        st.tuples(
            st.integers(-(10**9), 10**9),
            st.sampled_from([3200, -80_000, 2_000_000, 7, 10**10 + 1]),
        )
    )
)
def test_percentage_rounds_half_away_from_zero(spark, pairs):
    scaled_ratios = [
        Fraction(numerator * 10**6, denominator) for numerator, denominator in pairs
    ]
    expected = [
        math.copysign(math.floor(abs(ratio) + Fraction(1, 2)), ratio) / 10**4
        for ratio in scaled_ratios
    ]
    assert evaluate(spark, percentage, *map(list, zip(*pairs))) == expected


def test_percentage_handles_zero_null_and_extreme_operands(spark):
    numerators = [1.0, None, 1.0, 0.0001, 3e20]
    denominators = [0.0, 1.0, None, 200.0, 4e20]
    assert evaluate(spark, percentage, numerators, denominators) == [
        None,
        None,
        None,
        0.0001,
        75.0,
    ]
    assert evaluate(spark, percentage, [0.0000014], [0.000002]) == [70.0]


def test_statistics_handle_rounding_ties_small_fractions_and_large_values(spark):
    groups = {"half": [1.0, 1.01], "eighth": [0.0] * 7 + [1.0], "fine": [0.001, 2.001]}
    groups |= {"huge": [1e30, 1e30], "none": [None]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    stats_df = measure_statistics(
        spark.createDataFrame(rows, "measure string, value double"), []
    )
    assert {
        row.measure: (row.mean_value, row.variance_value) for row in stats_df.collect()
    } == {
        "half": (1.01, 0.0),
        "eighth": (0.13, 0.13),
        "fine": (1.0, 2.0),
        "huge": (1e30, 0.0),
        "none": (None, None),
    }


def test_length_category_boundaries(spark):
    words = ["x" * length for length in (1, 2, 4, 5, 9, 10)]
    assert evaluate(spark, length_category, words) == [
        "Tiny",
        "Small",
        "Small",
        "Medium",
        "Medium",
        "Big",
    ]


def test_detects_english_only_when_distance_is_strictly_smaller(spark):
    expected = [("etaoin", 4, 0, "English"), ("iaeozn", 0, 4, "Polish")]
    expected += [("eteozn", 2, 2, "Polish"), ("", 0, 0, "Polish")]
    signatures_df = spark.createDataFrame(
        [row[:1] for row in expected], "signature string"
    )
    assert detect_language(signatures_df).collect() == expected
