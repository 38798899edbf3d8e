"""Price model: a price level per brand and product model, multiplied by a factor for each item attribute.

The model is additive on the log scale, so every prediction can be explained exactly. Inputs are entered manually and
have unbounded cardinality, so the model is stored as a table with one row per value and applied with joins. Median
levels and clipped residuals make it robust to mistyped prices. Attribute effects are fitted jointly by ridge regression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.conditions import label_score
from pledgelake.functions.text import normalize_name, strip
from pledgelake.functions.years import year_number
from pledgelake.models.ridge import fit_effects
from pledgelake.operators.joins import attach
from pledgelake.schemas import BIGINT, DOUBLE, TEXT, schema
from pledgelake.sources.scratch import materialize
from pledgelake.sources.warehouse import Table, Warehouse

MODEL_SCHEMA = schema(feature=TEXT, value=TEXT, log_value=DOUBLE, row_count=BIGINT)
BASE = "base"
LEVELS = ("brand", "model")
FREE_TEXT_ATTRIBUTES = ("sub_model", "size", "color", "hardware", "material")
ATTRIBUTES = (*FREE_TEXT_ATTRIBUTES, "color_segment", "condition", "age", "quarter")

# Prior weight, in rows, for shrinking a product model's level toward its brand's when fitting attribute effects.
BRAND_PRIOR_ROWS = 0.25
# Prior weight, in rows, for shrinking each attribute effect toward zero.
PRIOR_ROWS = 5.0
MAX_RESIDUAL = 1.0
MAX_AGE = 20
BUDDHIST_ERA_OFFSET = 543


def with_model_inputs(items: DataFrame) -> DataFrame:
    """Add an ``inputs`` struct of non-null string features derived from mart columns, excluding monetary amounts."""
    raw_year = year_number(F.col("product_year"))
    age = F.col("_age")
    year = F.when(raw_year > 2400, raw_year - BUDDHIST_ERA_OFFSET).otherwise(raw_year)
    age_bucket = (
        F.when(age >= MAX_AGE, f"{MAX_AGE}+")
        .when(age < 0, "0")
        .otherwise(age.cast("string"))
    )
    features = {
        "brand": F.col("_brand"),
        "model": F.concat("_brand", F.lit(" | "), F.upper(strip("model"))),
        **{attribute: normalize_name(attribute) for attribute in FREE_TEXT_ATTRIBUTES},
        "color_segment": F.col("color_segment"),
        "condition": F.coalesce(
            label_score(F.col("condition")).cast("string"), F.lit("ungraded")
        ),
        "age": F.coalesce(age_bucket, "product_year_segment"),
        "quarter": F.trunc("transaction_date", "quarter").cast("string"),
    }
    inputs = F.struct(
        *(
            F.coalesce(column, F.lit("")).alias(name)
            for name, column in features.items()
        )
    )
    temp_columns = {
        "_age": F.year("transaction_date") - year,
        "_brand": F.upper(strip("brand")),
    }
    return (
        items.withColumns(temp_columns).withColumn("inputs", inputs).drop(*temp_columns)
    )


def round_to_thousandths(log_value: Column) -> Column:
    """Round a log value to three decimals to limit the distinct values an exact percentile keeps in memory."""
    return F.rint(log_value * 1000) / 1000


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model backed by a warehouse table.

    ``base`` is the log price of an average item, or None if the training set was empty. ``tables`` maps each feature to
    a table of ``log_value`` by ``value``: a log price for brands and product models, and a log factor for attributes.
    """

    base: float | None
    tables: Mapping[str, DataFrame]

    @classmethod
    def train(cls, examples: DataFrame, warehouse: Warehouse, table_name: str) -> Self:
        """Fit a model, publish it as one table of encoded inputs and log values, and reload it from the warehouse.

        ``examples`` must have ``inputs`` and a positive ``price``. It is scanned four times, so materialize it first.
        """
        effects = materialize(fit_attribute_effects(examples))
        with_effects = _join_feature_tables(
            examples, _split_by_feature(effects, ATTRIBUTES)
        )
        levels = _compute_level_medians(
            with_effects, F.log("price") - sum(_log_factors().values())
        )
        warehouse.replace(
            Table(table_name, MODEL_SCHEMA, partition_by="feature"),
            levels.union(effects),
        )
        return cls.load(warehouse, table_name)

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str) -> Self:
        """Load a published model. Feature partitions are read separately so Spark can decide which to broadcast."""
        base_row = warehouse.read(table_name, [BASE]).first()
        tables = {
            feature: warehouse.read(table_name, [feature])
            for feature in LEVELS + ATTRIBUTES
        }
        return cls(base_row and base_row.log_value, tables)

    def predict(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows with ``inputs``; it is null only if the training set was empty.

        The prediction is ``base_price`` times the exponential of the summed per-feature ``log_factors``. ``model_rows``
        is the number of training examples for the item's product model. Unseen product models fall back to the brand
        level, and other unseen values to the average.
        """
        base = F.lit(self.base).cast("double")
        brand_level = F.coalesce("_brand.log_value", base)
        model_level = F.coalesce("_model.log_value", brand_level)
        factors = {
            "brand": brand_level - base,
            "model": model_level - brand_level,
            **_log_factors(),
        }
        log_factors = F.struct(
            *(factor.alias(name) for name, factor in factors.items())
        )
        with_factors = _join_feature_tables(items, self.tables).withColumn(
            "log_factors", log_factors
        )
        return with_factors.select(
            *items.columns,
            F.exp(sum((F.col(f"log_factors.{name}") for name in factors), base)).alias(
                "predicted_price"
            ),
            F.exp(base).alias("base_price"),
            "log_factors",
            F.zeroifnull("_model.row_count").alias("model_rows"),
        )


def fit_attribute_effects(examples: DataFrame) -> DataFrame:
    """Fit a log factor per attribute value by regressing residuals from the product model's level on the attributes.

    All examples are used. The fewer rows a product model has, the more its level is shrunk toward the brand level.
    """
    levels = materialize(_compute_level_medians(examples, F.log("price")))
    base_row = levels.filter(F.col("feature") == BASE).select("log_value").first()
    brand_level = F.coalesce("_brand.log_value", F.lit(base_row and base_row.log_value))
    model_weight = F.col("_model.row_count") / (
        F.col("_model.row_count") + BRAND_PRIOR_ROWS
    )
    level = brand_level + F.zeroifnull(
        model_weight * (F.col("_model.log_value") - brand_level)
    )
    raw_residual = F.log("price") - level
    limit = F.lit(MAX_RESIDUAL)
    residual = F.greatest(F.least(raw_residual, limit), -limit).alias("residual")
    residuals = _join_feature_tables(
        examples, _split_by_feature(levels, LEVELS)
    ).select("inputs.*", residual)
    return _center_effects(fit_effects(residuals, ATTRIBUTES, "residual", PRIOR_ROWS))


def _split_by_feature(df: DataFrame, features: tuple[str, ...]) -> dict[str, DataFrame]:
    return {feature: df.filter(F.col("feature") == feature) for feature in features}


def _join_feature_tables(
    items: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each feature table, adding its ``log_value`` and ``row_count`` as a ``_<feature>`` struct."""
    for feature, table in tables.items():
        lookup = table.selectExpr(
            "value as _value", f"struct(log_value, row_count) as _{feature}"
        )
        items = items.join(
            lookup, F.col(f"inputs.{feature}") == F.col("_value"), "left"
        ).drop("_value")
    return items


def _log_factors() -> dict[str, Column]:
    return {
        attribute: F.zeroifnull(f"_{attribute}.log_value") for attribute in ATTRIBUTES
    }


def _compute_level_medians(examples: DataFrame, log_price: Column) -> DataFrame:
    """Compute the median ``log_price`` per product model, per brand and overall."""
    counts = examples.select(
        "inputs.brand",
        "inputs.model",
        round_to_thousandths(log_price).alias("log_price"),
    )
    counts = counts.groupBy(*counts.columns).count()
    medians = counts.rollup(*LEVELS).agg(
        F.percentile("log_price", 0.5, F.col("count")).alias("log_value"),
        F.sum("count").alias("row_count"),
    )
    feature = (
        F.when(F.isnotnull("model"), "model")
        .when(F.isnotnull("brand"), "brand")
        .otherwise(BASE)
    )
    levels = medians.withColumns(
        {"feature": feature, "value": F.coalesce("model", "brand")}
    )
    return levels.filter(~F.col("value").eqNullSafe("")).select(*MODEL_SCHEMA.names)


def _center_effects(effects: DataFrame) -> DataFrame:
    """Center effects on each feature's weighted mean, except quarter effects, which are centered on the latest quarter.

    Future dates are therefore priced like the latest quarter. Every quarter keeps its own effect, but the latest is
    chosen by percentile so that a few mistyped years can't shift it.
    """
    quarters = effects.filter(F.col("feature") == "quarter").withColumn(
        "day", F.unix_date(F.try_to_date("value"))
    )
    cutoff_day = quarters.agg(F.percentile("day", 0.9975, F.col("row_count"))).scalar()
    latest_effect = (
        quarters.filter(F.col("day") <= cutoff_day)
        .agg(F.max_by("effect", "day"))
        .scalar()
    )
    average = F.sum(F.col("effect") * F.col("row_count")) / F.sum("row_count")
    center = F.coalesce(F.when(F.col("feature") == "quarter", latest_effect), "average")
    with_average = attach(
        effects, effects.groupBy("feature").agg(average.alias("average")), ["feature"]
    )
    return with_average.withColumn(
        "log_value", F.round(F.col("effect") - center, 6)
    ).select(*MODEL_SCHEMA.names)
