"""Parse numbers, dates and timestamps from strings. Invalid values become null.

Spark's casts are too lenient here (they accept ``5d`` as a number, ``2025`` as a date, and padding for every type), so
a regex validates the format and the cast validates the range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from pledgelake.functions.amounts import finite_or_null
from pledgelake.functions.text import (
    regexp_extract_or_null,
    full_match_or_null,
    full_match_pattern,
)

_THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
_DIGITS = "(?:[0-9๐-๙]++(?:_[0-9๐-๙]++)*+)"
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.{_DIGITS}?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_YEAR = r"(?!0000)\d{4}"


def _padded_pattern(pattern: str) -> str:
    """Build a full-match regex that allows leading and trailing Unicode whitespace."""
    return full_match_pattern(rf"\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+")


def parse_amount(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing commas, an exponent, underscores and Thai digits."""
    number = regexp_extract_or_null(
        F.replace(text, F.lit(",")), _padded_pattern(f"({_DECIMAL})"), 1
    )
    return finite_or_null(
        F.translate(number, f"{_THAI_DIGITS}_", "0123456789").try_cast("double")
    )


def parse_date(text: Column | str) -> Column:
    """Parse a Gregorian date in day/month/year or year-month-day format. Buddhist-era years aren't converted."""
    year_first = F.regexp_replace(
        text, _padded_pattern(r"(\d\d?)/(\d\d?)/(\d{4})"), "$3-$2-$1"
    )
    return regexp_extract_or_null(
        year_first, _padded_pattern(rf"({_YEAR}-\d\d?-\d\d?)"), 1
    ).try_cast("date")


def parse_wall_time(text: Column) -> Column:
    """A time like ``2025-03-09 14:05:00``, with up to six digits of fraction."""
    return full_match_or_null(
        text, rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
    ).try_cast("timestamp_ntz")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given data type. Integers are never rounded and never wrap on overflow."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return full_match_or_null(text, r"[+-]?\d+").try_cast(data_type)
        case DoubleType():
            return parse_amount(text)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_wall_time(text)
        case _:
            return text.try_cast(data_type)
