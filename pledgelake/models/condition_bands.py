"""Refit the cut points between the low, medium and high condition bands."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from pledgelake.operators.filters import is_priced
from pledgelake.operators.grading import grade_by_keyword, score_counts
from pledgelake.rules import CONDITION_BANDS
from pledgelake.schemas import BIGINT, DOUBLE, INT, TEXT, schema
from pledgelake.sources.tables import create_local_df

BANDS_SCHEMA = schema(
    band=TEXT,
    row_count=BIGINT,
    min_score=INT,
    max_score=INT,
    mean_score=DOUBLE,
    upper_cut=DOUBLE,
)

ScoreCounts = Sequence[tuple[int, int]]


def fit_condition_bands(contracts: DataFrame) -> DataFrame:
    """Find the three contiguous score bands that minimize squared error over the priced contracts.

    Spark aggregates the contracts to one count per grade, allowing an exhaustive search of splits in exact arithmetic.
    """
    counts = score_counts(grade_by_keyword(contracts.filter(is_priced()))).collect()
    histogram = sorted((score, count) for score, count in counts if score is not None)
    splits = [
        [histogram[start:end] for start, end in pairwise((0, *cuts, len(histogram)))]
        for cuts in combinations(range(1, len(histogram)), len(CONDITION_BANDS) - 1)
    ]
    # The total sum of squares is constant across splits, so maximizing the explained sum of squares minimizes error.
    best_split = max(
        splits,
        key=lambda bands: sum(
            _band_row_count(band) * _band_mean(band) ** 2 for band in bands
        ),
        default=[],
    )
    upper_cuts = [
        *(
            float((_band_mean(lower) + _band_mean(upper)) / 2)
            for lower, upper in pairwise(best_split)
        ),
        None,
    ]
    rows = [
        (
            name,
            _band_row_count(band),
            band[0][0],
            band[-1][0],
            float(_band_mean(band)),
            upper_cut,
        )
        for name, band, upper_cut in zip(CONDITION_BANDS, best_split, upper_cuts)
    ]
    return create_local_df(contracts.sparkSession, rows, BANDS_SCHEMA)


def _band_row_count(band: ScoreCounts) -> int:
    return sum(count for _, count in band)


def _band_mean(band: ScoreCounts) -> Fraction:
    return Fraction(sum(score * count for score, count in band), _band_row_count(band))
