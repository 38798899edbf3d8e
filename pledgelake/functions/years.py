"""Classify product years, which are strings: a year, free text, "legacy code", "metal plate" or "Unknown"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgelake import rules
from pledgelake.functions.text import full_match_pattern
from pledgelake.rules import LEGACY_CODE, METAL_PLATE, UNKNOWN

_FOUR_DIGITS = full_match_pattern(r"\d{4}")
_ANY_INTEGER = full_match_pattern(r"\s*[+-]?\d{1,18}\s*")


def year_number(product_year: Column) -> Column:
    """Return the year as an integer if it is exactly four digits, otherwise null."""
    return F.when(product_year.rlike(_FOUR_DIGITS), product_year.try_cast("int"))


def year_segment(
    product_year: Column,
    strict: bool = True,
    mid_from: int = rules.MID_START_YEAR,
    recent_from: int = rules.RECENT_START_YEAR,
) -> Column:
    """Classify numeric years as recent, mid or legacy, and other values as unknown, legacy_code or encoded.

    A numeric year is exactly four digits or, if ``strict`` is false, any integer with optional padding and sign.
    """
    year = product_year.try_cast("bigint")
    year_text = F.lower(product_year)
    age_segment = (
        F.when(year < mid_from, "legacy")
        .when(year < recent_from, "mid")
        .otherwise("recent")
    )
    return (
        F.when(
            product_year.rlike(_FOUR_DIGITS if strict else _ANY_INTEGER), age_segment
        )
        .when(year_text.isin(METAL_PLATE, LEGACY_CODE), "legacy_code")
        .when((year_text != UNKNOWN.lower()) & (F.trim(product_year) != ""), "encoded")
        .otherwise("unknown")
    )


def plate_segment(
    brand: Column, product_year: Column, serial_brand: str = rules.SERIAL_BRAND
) -> Column:
    """Classify items of the serial-numbered brand by whether they have a metal plate. Other brands are "Unknown"."""
    segment = F.when(product_year == METAL_PLATE, METAL_PLATE).otherwise(
        f"not {METAL_PLATE}"
    )
    return F.when(brand == serial_brand, segment).otherwise(UNKNOWN)
