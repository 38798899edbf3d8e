"""Parse date stamps: the letter, shape, serial number or year that an appraiser copied from an item."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgelake import rules
from pledgelake.functions.choices import map_lookup
from pledgelake.functions.text import (
    DIGIT,
    regexp_extract_or_null,
    word_boundary_pattern,
    normalize_name,
    full_match_pattern,
)

YEAR = "(?:19|20)[0-9]{2}"


def normalize_stamp(stamp: Column | str, repair: bool = False) -> Column:
    """Uppercase and trim a stamp. ``repair`` also removes brackets and asterisks and fixes spacing and SQUARE typos."""
    if not repair:
        return normalize_name(stamp)
    cleaned = F.regexp_replace(stamp, r"[()\[\]*\p{IsWhite_Space}]+", " ")
    return F.regexp_replace(
        normalize_name(cleaned), "|".join(rules.SQUARE_MISSPELLINGS), "SQUARE"
    )


def extract_year(stamp: Column, bounded: bool = False) -> Column:
    """Extract the first year from 1900 to 2099 as a string. Unless ``bounded``, it may be part of a longer code."""
    return regexp_extract_or_null(
        stamp, word_boundary_pattern(YEAR) if bounded else YEAR
    )


def first_letter(normalized_stamp: Column) -> Column:
    """Extract the first A-Z letter, even if it is the start of the shape word."""
    return regexp_extract_or_null(normalized_stamp, "[A-Z]")


def shape_family(normalized_stamp: Column) -> Column:
    """Return the shape family used to look up a stamp's letter, if it has one, in the year-code table."""
    return (
        F.when(normalized_stamp.contains("SQUARE"), "square_shape")
        .when(normalized_stamp.contains("CIRCLE"), "circle_shape")
        .when(normalized_stamp.rlike("[0-9]"), "without_shape_new")
        .otherwise("without_shape_old")
    )


def extract_shape_letter(repaired_stamp: Column, shape: str) -> Column:
    """Extract the first letter that directly precedes the shape word, even if it ends another word."""
    return regexp_extract_or_null(repaired_stamp, f"[A-Z](?= ?{shape.upper()})")


def extract_year_letter(stamp: Column) -> Column:
    """Extract the date letter in audit notation: ``B Square``, ``D Circle``, a single uppercase letter, or null.

    If there is a shape word, use the nearest standalone letter before it, falling back to the nearest after it.
    Otherwise, use the first uppercase letter that isn't adjacent to a digit.
    """
    shape_pattern = word_boundary_pattern("(?iu:square|circle)")
    letter_pattern = word_boundary_pattern("[A-Za-z]")
    parts = F.split(stamp, shape_pattern, 2)
    nearest_letter = F.coalesce(
        regexp_extract_or_null(F.get(parts, 0), rf"(?s)\A.*({letter_pattern})", 1),
        regexp_extract_or_null(F.get(parts, 1), letter_pattern),
    )
    shape = F.when(
        regexp_extract_or_null(stamp, shape_pattern).rlike("[qQ]"), " Square"
    ).otherwise(" Circle")
    fallback_letter = regexp_extract_or_null(stamp, f"(?<!{DIGIT})[A-Z](?!{DIGIT})")
    return F.when(
        stamp.rlike(shape_pattern), F.concat(F.upper(nearest_letter), shape)
    ).otherwise(fallback_letter)


def era_year(
    stamp: Column,
    year_letter: Column,
    eras: Sequence[tuple[str, int, str]] = rules.LETTER_ERAS,
) -> Column:
    """Return the stamp's explicit year, falling back to an era-table lookup of its date letter, or null."""
    year_by_letter = {
        f"{letter} {shape}".strip(): year
        for shape, first_year, letters in eras
        for year, letter in enumerate(letters, first_year)
    }
    return F.coalesce(
        extract_year(stamp, bounded=True).cast("int"),
        map_lookup(year_letter, year_by_letter).cast("int"),
    )


def serial_number(stamp: Column) -> Column:
    """Extract the first sequence of exactly eight digits."""
    return regexp_extract_or_null(stamp, r"(?<!\d)\d{8}(?!\d)")


def serial_year(
    stamp: Column,
    prefix_years: Mapping[str, int] = rules.SERIAL_PREFIX_YEARS,
    inside_text: bool = True,
) -> Column:
    """Derive the year from hologram or serial text. Return "metal plate" if none is found, or null for "no stamp".

    An explicit year must be the entire text or follow an opening parenthesis. An eight-digit serial is dated by its
    prefix unless it is a hologram or standalone plate code. If ``inside_text`` is false, longer text isn't searched.
    """
    is_missing = F.trim(stamp).rlike(
        full_match_pattern(f"(?i)-*|{'|'.join(rules.MISSING_STAMP_VALUES)}")
    )
    mentions_plate = stamp.rlike(r"(?i)metal\s*plate")
    if inside_text:
        explicit_year = regexp_extract_or_null(
            stamp, rf"(?:\A(?={YEAR}\z)|\(\s*)({YEAR})", 1
        )
        is_serial = ~stamp.rlike(f"(?i)holo|{full_match_pattern('[a-z0-9]{6,9}')}")
        year_from_prefix = map_lookup(
            F.regexp_extract(stamp, r"(\d\d)\d{6}", 1), prefix_years
        ).cast("string")
        year = F.coalesce(explicit_year, F.when(is_serial, year_from_prefix))
    else:
        year = regexp_extract_or_null(
            stamp, full_match_pattern(rf"(?:\(\s*)?({YEAR})"), 1
        )
    return F.when(
        ~is_missing, F.coalesce(F.when(~mentions_plate, year), F.lit(rules.METAL_PLATE))
    )
