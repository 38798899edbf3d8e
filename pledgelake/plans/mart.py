"""The pricing mart: one row of model-ready features for every priced contract.

Apart from the median score, the plan is row-level transformations and two lookup joins, so contracts are never
shuffled.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.amounts import effective_price
from pledgelake.functions.conditions import label_score
from pledgelake.functions.times import calendar_day
from pledgelake.functions.years import year_segment
from pledgelake.operators.columns import cast_columns
from pledgelake.operators.dating import derive_product_year
from pledgelake.operators.filters import extract_priced, filter_usable_amount
from pledgelake.operators.grading import (
    fill_scores,
    grade_by_keyword,
    impute_median,
    median_score,
    score_counts,
)
from pledgelake.operators.keyed import merge_upsert
from pledgelake.operators.lookups import join_color_segment
from pledgelake.plans.bronze import BRONZE
from pledgelake.schemas import PRICING_MART, SOURCE_CONTRACT, STAGED_CONTRACT
from pledgelake.sources.scratch import materialize
from pledgelake.sources.warehouse import Table, Warehouse

MART = Table("gold.pricing_mart", PRICING_MART)


class SilverModels:
    """Transformation steps from bronze to the mart, as lazy DataFrames that compose into a single Spark plan."""

    def __init__(self, bronze: DataFrame, palette: DataFrame, codes: DataFrame):
        self.staging = cast_columns(bronze, STAGED_CONTRACT)
        self.graded = (
            grade_by_keyword(self.staging)
            .withColumn("condition", F.col("label"))
            .drop("label")
        )
        self.colored = join_color_segment(self.graded, palette)
        self.dated = derive_product_year(self.colored, codes).drop(
            "shape_type", "letter"
        )
        self.classed = self.dated.withColumns(
            {
                "year_letter": F.col("product_year"),
                "product_year_segment": year_segment(F.col("product_year")),
                "transaction_date": calendar_day("transaction_date"),
            }
        )

    @property
    def scored(self) -> DataFrame:
        """Mart rows before imputation, with a null ``score`` for ungraded conditions."""
        return filter_usable_amount(
            self.classed.withColumn("estimate_amount", effective_price()),
            "estimate_amount",
        )

    @cached_property
    def features(self) -> DataFrame:
        """Final rows in the mart schema, with missing scores imputed from the median."""
        return impute_median(self.scored).select(*PRICING_MART.names)

    def expose(self, warehouse: Warehouse) -> None:
        """Register each step as a silver view named after its attribute."""
        for name in ("staging", "graded", "colored", "dated", "classed", "features"):
            warehouse.expose(f"silver.{name}", getattr(self, name))


def build_mart(contracts: DataFrame, palette: DataFrame, codes: DataFrame) -> DataFrame:
    """Build the mart from source contracts without writing any tables."""
    return SilverModels(extract_priced(contracts), palette, codes).features


def publish_mart(
    bronze: DataFrame, palette: DataFrame, codes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Register the silver views, overwrite the gold mart without validation and return the written table."""
    models = SilverModels(bronze, palette, codes)
    models.expose(warehouse)
    return warehouse.replace(MART, models.features)


def forms_as_contracts(forms: DataFrame) -> DataFrame:
    """Cast the wide forms table to the source contract schema.

    Estimates that overflow the narrower type become null. The mart doesn't use a priced form's estimate.
    """
    return cast_columns(
        forms, SOURCE_CONTRACT, nullable_on_overflow=["estimate_amount"]
    )


def apply_corrections(
    corrections: DataFrame, palette: DataFrame, codes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace each corrected form's rows in bronze and the mart with its priced corrections.

    Grade and product year are derived only for the corrections; other rows just have their imputed scores refreshed.
    The lookups must match those used to build the mart. The job is idempotent and safe to rerun after an interruption.
    """
    corrections = materialize(corrections.filter(F.isnotnull("form_id")))
    corrected_ids = materialize(corrections.select("form_id").distinct())
    priced = extract_priced(corrections)
    bronze = merge_upsert(warehouse.read(BRONZE), priced, "form_id", keys=corrected_ids)
    existing = warehouse.read(MART).drop("condition_score", "condition_segment")
    unimputed = existing.withColumn("score", label_score(F.col("condition")))
    scored = merge_upsert(
        unimputed,
        SilverModels(priced, palette, codes).scored,
        "form_id",
        keys=corrected_ids,
    )
    # Compute the median in a separate job: with the merge twice in one plan, Spark handled skew in only one of them.
    (median,) = median_score(score_counts(scored)).first()
    refreshed = fill_scores(scored, F.lit(median)).select(*PRICING_MART.names)
    # Preserve the amount types that bronze was loaded with.
    drafts = [
        warehouse.draft(Table(BRONZE.name), bronze),
        warehouse.draft(MART, refreshed),
    ]
    for draft in drafts:
        warehouse.publish(draft)
    return warehouse.read(MART)
