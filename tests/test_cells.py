"""Tests for parsing raw string values. The malformed values are synthetic."""

import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.functions import cells
from closebell.sources.literals import create_literal_df


def read(spark, texts, expression: str) -> list:
    df = create_literal_df(spark, "cell string", [{"cell": text} for text in texts])
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_whitespace_matches_unicode_definition():
    separators = set(map(chr, range(0x1C, 0x20)))
    assert (
        set(cells.WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_text_trims_only_leading_and_trailing_whitespace(spark):
    padded = f"{cells.WHITESPACE}a {chr(0xA0)}b{cells.WHITESPACE}"
    assert read(spark, [padded], cells.text("cell")) == [f"a {chr(0xA0)}b"]
    assert read(spark, [cells.WHITESPACE, "", None], cells.text("cell")) == [
        None,
        None,
        None,
    ]


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2024-2-9",
        "02/09/2024",
        "2024-02-09 10:00",
        "2024-02",
        "0000-01-01",
        "NaT",
        "",
        None,
    ]
    assert read(spark, invalid_dates, cells.parse_iso_date("cell")) == [None] * len(
        invalid_dates
    )
    valid_dates = {
        "\t2024-02-29\n": date(2024, 2, 29),
        "1999-12-31": date(1999, 12, 31),
    }
    assert read(spark, valid_dates, cells.parse_iso_date("cell")) == list(
        valid_dates.values()
    )


def test_non_decimal_strings_parse_to_null(spark):
    invalid_numbers = [
        "nan",
        "inf",
        "Infinity",
        "N/A",
        "1,200",
        "1d",
        "1f",
        "0x1F",
        "1e",
        "e5",
        ".",
        "-",
        "1 2",
        "１２",
        "",
        None,
    ]
    numeric_expr = cells.extract_numeric_string("cell")
    assert not any(read(spark, invalid_numbers, numeric_expr))
    for parse_expr in (
        cells.parse_double(numeric_expr),
        cells.parse_decimal(numeric_expr, "decimal(12,4)"),
        cells.parse_bigint(numeric_expr),
    ):
        assert read(spark, invalid_numbers, parse_expr) == [None] * len(invalid_numbers)


def test_extreme_exponents_parse_to_zero_or_null(spark):
    texts = ["0e50", "1e-999999999", "1e999999999", "-1e-99999999999999999999"]
    assert read(
        spark,
        texts,
        cells.parse_decimal(cells.extract_numeric_string("cell"), "decimal(12,4)"),
    ) == [0, 0, None, 0]
    assert read(
        spark, texts, cells.parse_bigint(cells.extract_numeric_string("cell"))
    ) == [0, 0, None, 0]


def test_bigint_truncation_is_exact_at_64_bit_limits(spark):
    texts = [
        f"{2**63 - 1}.99",
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9.007199254740993e15",
        "0." + "9" * 40,
    ]
    assert read(
        spark, texts, cells.parse_bigint(cells.extract_numeric_string("cell"))
    ) == [2**63 - 1, None, -(2**63), None, 2**53 + 1, 0]


NUMERIC_STRINGS = st.from_regex(
    r"[+-]?([0-9]{1,10}\.?[0-9]{0,7}|\.[0-9]{1,7})([eE][+-]?1?[0-9])?", fullmatch=True
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(texts=st.lists(NUMERIC_STRINGS, min_size=40, max_size=60))
def test_parsed_numbers_match_python_decimal(spark, texts):
    exact_values = [Decimal(text) for text in texts]
    overflow_threshold = Decimal("99999999.99995")
    expected_prices = [
        (
            value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(value) < overflow_threshold
            else None
        )
        for value in exact_values
    ]
    assert (
        read(
            spark,
            texts,
            cells.parse_decimal(cells.extract_numeric_string("cell"), "decimal(12,4)"),
        )
        == expected_prices
    )
    expected_volumes = [
        int(value) if -(2**63) <= int(value) < 2**63 else None for value in exact_values
    ]
    assert (
        read(spark, texts, cells.parse_bigint(cells.extract_numeric_string("cell")))
        == expected_volumes
    )


def test_all_plain_numeric_requires_one_unpadded_decimal_per_value(spark):
    texts = ["-12.5", "7", "1 2", " 7", "7\n", "", "1e3", "1.2.3", None]
    assert [
        bool(is_plain)
        for is_plain in read(spark, texts, cells.all_plain_numeric(["'3'", "cell"]))
    ] == [True] * 2 + [False] * 7
