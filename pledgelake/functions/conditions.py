"""Grade an item's condition from the appraiser's free text."""

import re
from collections.abc import Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgelake import rules
from pledgelake.functions.choices import any_of, first_match, map_lookup
from pledgelake.rules import GRADES, UNKNOWN, Grade

# Regex fragments for a percentage range: the dash between the bounds and the trailing percent sign.
_DASH = r"\s*[-–]\s*"
_PERCENT_SIGN = r"\s*[%％]"


def keyword_score(condition: Column | str, grades: Sequence[Grade] = GRADES) -> Column:
    """Return the score of the first grade with a case-insensitive keyword match, or null if none matches.

    Keywords are plain substrings: "bought 1999" scores 99, and "damaged" scores 82 because it contains "aged".
    """
    return first_match(_keyword_rules(condition, grades))


def keyword_scores(condition: Column | str, grades: Sequence[Grade] = GRADES) -> Column:
    """Return the scores of all grades with a keyword match, in evaluation order."""
    sentinel = min(grade.score for grade in grades) - 1
    scores = [
        F.when(predicate, score).otherwise(sentinel)
        for predicate, score in _keyword_rules(condition, grades)
    ]
    return F.array_remove(F.array(*scores), sentinel)


def _keyword_rules(
    condition: Column | str, grades: Sequence[Grade]
) -> list[tuple[Column, int]]:
    # A non-nullable column lets codegen skip the null check in each of the many predicates.
    text = F.coalesce(F.lower(condition), F.lit(""))

    def matches_grade(grade: Grade) -> Column:
        return any_of(
            [
                *map(text.contains, grade.keywords),
                *(text == phrase for phrase in grade.whole_texts),
            ]
        )

    return [(matches_grade(grade), grade.score) for grade in grades]


def percent_score(
    condition: Column | str,
    brand: Column | str,
    grades: Sequence[Grade] = GRADES,
    brand_scores: Mapping[str, int] = rules.BRAND_SCORES,
) -> Column:
    """Return the brand's fixed score if any, else that of the first grade whose percentage range is in the text."""

    def matches_grade(grade: Grade) -> Column:
        range_pattern = "|".join(
            _DASH.join(map(re.escape, band.split("-"))) for band in grade.percents
        )
        # Prefilter on the ranges' common leading digits: a substring check is far cheaper than the regex.
        leading_digits = commonprefix(grade.percents).partition("-")[0]
        is_candidate = F.contains(condition, F.lit(leading_digits))
        return is_candidate & F.rlike(
            condition, F.lit(rf"(?=\d)(?:{range_pattern}){_PERCENT_SIGN}")
        )

    brand_rules = [
        (F.upper(brand) == name, score) for name, score in brand_scores.items()
    ]
    return first_match(
        [
            *brand_rules,
            *(
                (matches_grade(grade), grade.score)
                for grade in grades
                if grade.percents
            ),
        ]
    )


def grade_label(
    score: Column, condition: Column | str, grades: Sequence[Grade] = GRADES
) -> Column:
    """Map a score to its published label. Ungraded text becomes "Unknown", and a null condition stays null."""
    label = map_lookup(score, {grade.score: grade.label for grade in grades})
    return F.coalesce(label, F.when(F.isnotnull(condition), UNKNOWN))


def label_score(label: Column, grades: Sequence[Grade] = GRADES) -> Column:
    """Map a published label to its score, or null if the label isn't recognized."""
    return map_lookup(label, {grade.label: grade.score for grade in grades}).cast("int")


def condition_segment(
    score: Column, cutoffs: tuple[float, float] = rules.CONDITION_THRESHOLDS
) -> Column:
    """Bucket a score into the low, medium or high band. A null score becomes "Unknown"."""
    low, mid, high = rules.CONDITION_BANDS
    return (
        F.when(score.isNull(), UNKNOWN)
        .when(score < cutoffs[0], low)
        .when(score < cutoffs[1], mid)
        .otherwise(high)
    )
