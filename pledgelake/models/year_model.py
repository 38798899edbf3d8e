"""A model that predicts product years from stamps, for brands and spellings that no rule-based decoder covers.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994). Several features are
extracted from each stamp, such as its serial prefix or date letter. The list stores the median year and its expected
error for every feature value seen in training, and prediction uses the feature with the lowest expected error. The
list is a DataFrame, so it scales with the data.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions import stamps
from pledgelake.functions.text import regexp_extract_or_null, full_match_or_null, strip
from pledgelake.functions.times import calendar_day
from pledgelake.schemas import STAMP_COLUMN
from pledgelake.sources.scratch import materialize

# Weight, in rows, of the prior that smooths each rule's expected error towards that of the global median.
PRIOR_ROWS = 4
_ANY_STAMP = "any"


def _with_stamp_features(df: DataFrame) -> DataFrame:
    """Add ``cues``, a struct of string features, each null if it can't be extracted from the stamp.

    A stamp's layout is its text with every digit replaced by 9 and every short run of letters by A.
    """
    stamp, layout, brand, date_letter = map(
        F.col, ("_stamp", "_layout", "_brand", "_date_letter")
    )
    helper_cols = {
        "_layout": F.regexp_replace(
            F.regexp_replace(stamp, r"\d", "9"), "(?<![A-Z])[A-Z]{1,3}(?![A-Z])", "A"
        ),
        "_brand": F.upper(strip("brand")),
        "_date_letter": F.coalesce(
            regexp_extract_or_null(stamp, "(?<![A-Z])[A-Z](?![A-Z])"),
            stamps.first_letter(stamp),
        ),
    }
    features = {
        "layout": [layout],
        "written_year": [stamps.extract_year(stamp, bounded=True)],
        "written_year_in_layout": [stamps.extract_year(stamp), layout],
        "serial_prefix": [regexp_extract_or_null(stamp, r"(\d\d)\d\d[\dX]{3}", 1)],
        "brand_digits": [brand, layout, regexp_extract_or_null(stamp, r"\d\d")],
        "letter": [stamps.shape_family(stamp), date_letter],
        "brand_letter": [brand, layout, date_letter],
    }

    def encode_feature(name: str) -> Column:
        return F.concat(
            F.lit(name),
            *(token for part in features[name] for token in (F.lit("|"), part)),
        ).alias(name)

    prepared_df = df.withColumn(
        "_stamp", stamps.normalize_stamp(STAMP_COLUMN, repair=True)
    ).withColumns(helper_cols)
    return prepared_df.select(
        *df.columns, F.struct(*map(encode_feature, features)).alias("cues")
    )


def _median_years(forms: DataFrame) -> DataFrame:
    """Compute the median ``year``, row count (``rows``) and total absolute error (``missed``) for each ``cue``.

    Rows are pre-aggregated to one count per feature value and year, so each median covers at most 200 values.
    """
    features_df = _with_stamp_features(
        forms.groupBy("brand", STAMP_COLUMN, "known_year").count()
    )
    year_counts = (
        features_df.select(
            F.explode(F.array(F.lit(_ANY_STAMP), "cues.*")).alias("cue"),
            "known_year",
            "count",
        )
        .filter(F.isnotnull("cue"))
        .groupBy("cue", "known_year")
        .agg(F.sum("count").alias("rows"))
    )
    medians = year_counts.groupBy("cue").agg(
        F.percentile("known_year", 0.5, F.col("rows")).cast("int").alias("year"),
        F.sum("rows").alias("rows"),
        F.collect_list(F.struct("known_year", "rows")).alias("seen"),
    )

    def add_absolute_error(acc: Column, year_count: Column) -> Column:
        return acc + year_count.rows * F.abs(year_count.known_year - F.col("year"))

    return medians.withColumn(
        "missed", F.aggregate("seen", F.lit(0.0), add_absolute_error)
    ).drop("seen")


@dataclass(frozen=True)
class YearModel:
    """A fitted decision list.

    ``rules`` holds the ``year`` and ``expected_miss`` of each ``cue`` that outperforms the ``median_year`` baseline.
    """

    median_year: int | None
    rules: DataFrame

    @classmethod
    def fit(cls, forms: DataFrame) -> Self:
        """Fit the model on forms with a ``brand``, a stamp and a ``known_year`` from 1900 to 2099."""
        medians = materialize(_median_years(forms))
        row_count = F.col("rows")
        total_error = F.col("missed")
        baseline = medians.filter(F.col("cue") == _ANY_STAMP).agg(
            F.max("year"), F.max(total_error / row_count)
        )
        median_year, baseline_error = baseline.first()
        # Estimating the median uses one degree of freedom, so one row doesn't count as evidence of its accuracy.
        expected_error = (total_error + PRIOR_ROWS * F.lit(baseline_error)) / (
            row_count - 1 + PRIOR_ROWS
        )
        rules = medians.select("cue", "year", expected_error.alias("expected_miss"))
        return cls(
            median_year,
            materialize(rules.filter(F.col("expected_miss") < baseline_error)),
        )

    def predict(self, forms: DataFrame) -> DataFrame:
        """Add ``predicted_year``, which is null only if the model was fitted on no rows."""
        features_df = _with_stamp_features(forms)
        feature_names = features_df.schema["cues"].dataType.names
        for name in feature_names:
            rules = self.rules.select(
                "cue", F.struct("expected_miss", "year").alias(f"_{name}")
            )
            features_df = features_df.join(
                rules, F.col(f"cues.{name}") == F.col("cue"), "left"
            ).drop("cue")
        best_year = F.least(*(f"_{name}" for name in feature_names))["year"]
        return features_df.select(
            *forms.columns,
            F.coalesce(best_year, F.lit(self.median_year)).alias("predicted_year"),
        )


def predict_years(contracts: DataFrame, holdout_from: date) -> DataFrame:
    """Train on forms with a known year dated before ``holdout_from``, and predict the year of all other forms."""
    known_year = full_match_or_null(F.trim("product_year"), stamps.YEAR).cast("int")
    forms = contracts.select(
        "form_id",
        "brand",
        STAMP_COLUMN,
        known_year.alias("known_year"),
        "transaction_date",
    )
    is_train = (
        F.isnotnull("known_year") & (calendar_day("transaction_date") < holdout_from)
    ).eqNullSafe(True)
    return YearModel.fit(forms.filter(is_train)).predict(
        forms.filter(~is_train).drop("transaction_date")
    )
