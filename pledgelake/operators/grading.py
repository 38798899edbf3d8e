"""DataFrame-level condition grading and imputation of missing scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.conditions import (
    condition_segment,
    grade_label,
    keyword_score,
    percent_score,
)
from pledgelake.operators.joins import attach_scalar
from pledgelake.rules import DEFAULT_SCORE, GRADES, Grade


def _with_grade(df: DataFrame, score: Column, grades: Sequence[Grade]) -> DataFrame:
    return df.withColumn("score", score).withColumn(
        "label", grade_label(F.col("score"), "condition", grades)
    )


def grade_by_keyword(df: DataFrame, grades: Sequence[Grade] = GRADES) -> DataFrame:
    """Add ``score`` and ``label`` by applying the keyword rules to ``condition``."""
    return _with_grade(df, keyword_score("condition", grades), grades)


def grade_by_percent(df: DataFrame, grades: Sequence[Grade] = GRADES) -> DataFrame:
    """Add ``score`` and ``label`` by applying the percentage rules to ``condition`` and ``brand``."""
    return _with_grade(df, percent_score("condition", "brand", grades), grades)


def score_counts(graded: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``score``: one row per grade, plus one for ungraded rows."""
    return graded.groupBy("score").agg(F.count("*").alias("row_count"))


def median_score(counts: DataFrame, default: float | None = DEFAULT_SCORE) -> DataFrame:
    """Return one row with the exact, interpolated median score from ``counts``, or ``default`` if it has no scores."""
    median = F.percentile("score", 0.5, F.col("row_count"))
    return counts.agg(F.coalesce(median, F.lit(default)).alias("median_score"))


def fill_scores(graded: DataFrame, median: Column) -> DataFrame:
    """Add ``condition_score`` (the score, or ``median`` if null), an ``imputed`` flag and ``condition_segment``."""
    imputed_df = graded.withColumns(
        {"condition_score": F.coalesce("score", median), "imputed": F.isnull("score")}
    )
    return imputed_df.withColumn(
        "condition_segment", condition_segment(F.col("condition_score"))
    )


def impute_median(
    graded: DataFrame, default: float | None = DEFAULT_SCORE
) -> DataFrame:
    """Impute missing scores with the input's ``median_score``. Only one count per grade is shuffled."""
    with_median_df = attach_scalar(
        graded, "median_score", median_score(score_counts(graded), default)
    )
    return fill_scores(with_median_df, F.col("median_score"))
