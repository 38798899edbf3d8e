"""Normalization and regex helpers for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = (
    f"{ASCII_WHITE_SPACE}\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java lookbehind works on whole code points only if the pattern contains one above U+FFFF, hence the last digit.
DIGIT = "[\\p{Nd}\N{MATHEMATICAL BOLD DIGIT ZERO}]"
_WORD_CHARACTER = rf"[\p{{L}}\p{{N}}_{DIGIT}]"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_LOWER_CASE = r"\p{IsLowercase}"


def full_match_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire string. Unlike ``$``, this doesn't ignore a trailing newline."""
    return rf"\A(?:{pattern})\z"


def word_boundary_pattern(pattern: str) -> str:
    """Require no letter, digit or underscore next to a match. Unlike with ``\\b``, it may follow a Thai vowel mark."""
    return f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first match of ``pattern``, or one of its capture groups. Return null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null.

    Use this before ``try_cast``: nulls pass through cheaply, but Spark throws and catches for every invalid string.
    """
    return regexp_extract_or_null(text, full_match_pattern(pattern))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike ``trim``, which removes only spaces."""
    # The cost of btrim grows with the size of its character set, and ASCII text needs only the smaller set.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.btrim(text, F.when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str, all_white_space: bool = False) -> Column:
    """Trim spaces, or all whitespace if ``all_white_space`` is set, and return null if the result is empty."""
    return empty_to_null(strip(text) if all_white_space else F.trim(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize a brand, model or stamp for comparison by trimming spaces and uppercasing."""
    return F.upper(F.trim(text))


def snake_case(name: Column | str) -> Column:
    """Lowercase a name and join its alphanumeric sequences with single underscores."""
    return F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_"), F.lit("_"))


def format_word_caps(text: Column) -> Column:
    """Normalize whitespace and title-case each run of letters, leaving all-uppercase words unchanged.

    ``' pale gold / ST '`` becomes ``'Pale Gold/St'`` and ``'GT 2tone'`` becomes ``'GT 2Tone'``.
    """

    def capitalize_word(word: Column) -> Column:
        runs = F.regexp_extract_all(word, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
        title_cased = F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")
        return F.when(word.rlike(_LOWER_CASE), title_cased).otherwise(word)

    single_spaced = F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    normalized = F.regexp_replace(F.trim(single_spaced), " ?([/.-]) ?", "$1")
    capitalized = F.array_join(
        F.transform(F.split(normalized, " "), capitalize_word), " "
    )
    # Fast path: most descriptions are plain words with uniform casing and don't need to be split.
    return (
        F.when(text.rlike(full_match_pattern("[A-Z0-9]++(?: [A-Z0-9]++)*+")), text)
        .when(
            text.rlike(full_match_pattern("[A-Z]?[a-z]++(?: [A-Z]?[a-z]++)*+")),
            F.initcap(text),
        )
        .otherwise(capitalized)
    )
