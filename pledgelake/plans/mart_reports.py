"""Analytical reports on the pricing mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.times import calendar_month
from pledgelake.functions.years import year_number
from pledgelake.operators.joins import attach
from pledgelake.operators.medians import cube_medians, group_medians
from pledgelake.plans.prices import normalize_name_keys

SEGMENTS = ("color_segment", "product_year_segment", "condition_segment")
DIMENSIONS = ("brand", *SEGMENTS)


def price_cube(mart: DataFrame) -> DataFrame:
    """Return the row count, price total and exact median price, cubed by brand and the three segments.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with brand as the most significant bit.
    """
    return cube_medians(
        mart, DIMENSIONS, "estimate_amount", "median_price", total="price_total"
    )


def value_by_age(mart: DataFrame) -> DataFrame:
    """Return the median price, mean condition score and value retention per brand and age in years.

    ``retained`` is the median price as a fraction of the brand's median price at its lowest age.
    """
    age = F.year("transaction_date") - year_number(F.col("product_year"))
    with_age = (
        normalize_name_keys(mart, ("brand",))
        .withColumn("age", age)
        .filter(F.col("age") >= 0)
    )
    by_age = group_medians(
        with_age,
        ["brand", "age"],
        "estimate_amount",
        "median_price",
        scores=F.col("condition_score"),
    )
    baseline_price = F.first("median_price").over(
        Window.partitionBy("brand").orderBy("age")
    )
    return by_age.select(
        "brand",
        "age",
        "row_count",
        "median_price",
        (F.col("scores") / F.col("row_count")).alias("mean_score"),
        (F.col("median_price") / baseline_price).alias("retained"),
    )


def segment_drift(mart: DataFrame) -> DataFrame:
    """Measure the drift (0 to 1) of each month's brand and segment distributions against all prior months.

    Drift is the total variation distance. It equals the sum of the positive changes in share, so values that are
    absent from a month don't need a row.
    """
    dimension_counts = (
        mart.filter(F.isnotnull("transaction_date"))
        .groupBy(calendar_month("transaction_date").alias("month"), *DIMENSIONS)
        .count()
    )
    value_counts = (
        dimension_counts.unpivot(
            ["month", "count"], list(DIMENSIONS), "feature", "value"
        )
        .groupBy("feature", "value", "month")
        .agg(F.sum("count").alias("value_rows"))
    )

    def sum_prior_months(column: str, *keys: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*keys)
            .orderBy("month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    monthly_totals = (
        value_counts.groupBy("feature", "month")
        .agg(F.sum("value_rows").alias("month_rows"))
        .withColumn("earlier_rows", sum_prior_months("month_rows", "feature"))
        .filter(F.isnotnull("earlier_rows"))
    )
    with_prior = value_counts.withColumn(
        "earlier_value_rows",
        F.coalesce(sum_prior_months("value_rows", "feature", "value"), F.lit(0)),
    )
    share_delta = F.col("value_rows") / F.col("month_rows") - F.col(
        "earlier_value_rows"
    ) / F.col("earlier_rows")
    by_month = attach(with_prior, monthly_totals, ["feature", "month"]).groupBy(
        *monthly_totals.columns
    )
    return by_month.agg(
        F.least(F.sum(F.greatest(share_delta, F.lit(0.0))), F.lit(1.0)).alias("drift")
    )
