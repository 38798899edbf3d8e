"""Test text and parsing functions against Python's standard library using generated strings."""

import math
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from pledgelake.functions.parsing import (
    parse_amount,
    parse_as,
    parse_date,
    parse_wall_time,
)
from pledgelake.functions.text import blank_to_null, format_word_caps, snake_case, strip
from pledgelake.functions.times import (
    calendar_month,
    format_timestamp,
    to_utc_date,
    to_utc_timestamp_ntz,
)
from pledgelake.schemas import INT
from tests.support import apply_column_function


def generate_texts(tokens, count=3000, longest=7):
    rng = Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest + 1))) for _ in range(count)
    ]


def assert_matches_reference(spark, column_fn, reference_fn, texts):
    assert dict(zip(texts, apply_column_function(spark, column_fn, texts))) == {
        text: reference_fn(text) for text in texts
    }


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    texts = generate_texts(
        [
            " ",
            "\t",
            "\n",
            "\r",
            "\xa0",
            "\x85",
            "　",
            " ",
            "​",
            "\x01",
            "a",
            "ก",
            "à",
            "👜",
        ]
    )
    assert_matches_reference(spark, strip, str.strip, texts)


def test_blank_to_null_preserves_tabs_by_default(spark):
    assert apply_column_function(spark, blank_to_null, ["  ", "\t", " a ", None]) == [
        None,
        "\t",
        "a",
        None,
    ]
    assert apply_column_function(
        spark, lambda text: blank_to_null(text, all_white_space=True), ["\t", "\xa0a"]
    ) == [None, "a"]


def test_parse_amount_matches_python_float_ignoring_commas(spark):
    def parse_amount_reference(text):
        try:
            number = float(text.replace(",", ""))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    tokens = [
        "1",
        "25",
        "0",
        "๕",
        "999",
        ".",
        ",",
        "_",
        "e",
        "E",
        "-",
        "+",
        " ",
        "\xa0",
        "d",
        "f",
        "inf",
        "nan",
        "0x",
    ]
    assert_matches_reference(
        spark,
        parse_amount,
        parse_amount_reference,
        generate_texts(tokens, count=20000, longest=5),
    )


def test_parse_date_matches_strptime(spark):
    def parse_date_reference(text):
        for date_format in ("%d/%m/%Y", "%Y-%m-%d"):
            try:
                return datetime.strptime(text.strip(), date_format).date()
            except ValueError:
                pass
        return None

    parts = [
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "0",
        "001",
        "25",
        "2024",
        "2568",
        "0000",
        "0001",
        "12025",
    ]
    texts = [
        separator.join((a, b, c))
        for separator in "/-"
        for a in parts
        for b in parts
        for c in parts
    ]
    assert_matches_reference(
        spark,
        parse_date,
        parse_date_reference,
        [*texts, " 5/1/2025\n", "2025-01-05 10:00:00", "2025", "2025-01", ""],
    )


def test_parse_wall_time_requires_complete_valid_timestamp(spark):
    valid_cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 14:05:00.25": datetime(2025, 3, 9, 14, 5, 0, 250000),
    }
    invalid_cases = [
        "2025-03-09",
        "2025-03-09T14:05:00",
        "2025-03-09 14:05:60",
        "2025-02-30 10:00:00",
        "2025-03-09 14:05:00\n",
    ]
    assert_matches_reference(
        spark, parse_wall_time, valid_cases.get, [*valid_cases, *invalid_cases]
    )


def test_integer_parsing_never_rounds_or_overflows(spark):
    texts = ["+007", "-2147483648", "2147483648", "1250.5", "12,500", " 1", "1e3", ""]
    assert apply_column_function(spark, lambda text: parse_as(text, INT), texts) == [
        7,
        -(2**31),
        *[None] * 6,
    ]


def test_format_word_caps_matches_python_title_case(spark):
    def format_word_caps_reference(text):
        normalized = " ".join(text.split())
        for separator in "/-.":
            normalized = normalized.replace(f" {separator}", separator).replace(
                f"{separator} ", separator
            )
        return " ".join(
            word if word.isupper() else word.title() for word in normalized.split(" ")
        )

    tokens = [
        "a",
        "gold",
        "GT",
        "B",
        "é",
        "È",
        "ß",
        "2",
        "'",
        "ก",
        "ั",
        "👜",
        " ",
        "  ",
        "\t",
        "\xa0",
        "/",
        "-",
        ".",
        "_",
        ":",
    ]
    assert_matches_reference(
        spark, format_word_caps, format_word_caps_reference, generate_texts(tokens)
    )


def test_format_word_caps_is_idempotent_on_examples(spark):
    texts = [" pale gold / ST ", "GT 2tone", "\t", None]
    expected = ["Pale Gold/St", "GT 2Tone", "", None]
    assert apply_column_function(spark, format_word_caps, texts) == expected
    assert apply_column_function(spark, format_word_caps, expected) == expected


@pytest.mark.parametrize(
    ("name", "cleaned"),
    [(" Year (Stamp)/DC ", "year_stamp_dc"), ("__Modèle__2", "modèle_2"), ("#", "")],
)
def test_snake_case(spark, name, cleaned):
    assert apply_column_function(spark, snake_case, [name, cleaned]) == [
        cleaned,
        cleaned,
    ]


def test_time_functions_ignore_session_time_zone(spark):
    def convert_timestamp(text):
        timestamp = text.cast("timestamp")
        timestamp_ntz = to_utc_timestamp_ntz(timestamp)
        return F.struct(
            format_timestamp(timestamp_ntz),
            to_utc_date(timestamp),
            calendar_month(timestamp_ntz),
        )

    (result,) = apply_column_function(
        spark, convert_timestamp, ["2025-03-09 02:30:59.999999Z"]
    )
    assert tuple(result) == ("2025-03-09 02:30:59", date(2025, 3, 9), date(2025, 3, 1))
