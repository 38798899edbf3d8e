"""Queries for model training, evaluation and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgelake.models import price_effects, pricing
from pledgelake.models.condition_bands import fit_condition_bands
from pledgelake.models.palette_proposals import propose_segments
from pledgelake.models.price_model import PriceModel
from pledgelake.models.year_model import predict_years
from pledgelake.plans.mart import build_mart
from pledgelake.sources.tables import read_input, read_inputs, read_mart_inputs
from pledgelake.sources.warehouse import Warehouse

HOLDOUT_FROM = date(2025, 10, 1)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in the mix of product models."""
    return price_effects.monthly_price_index(
        read_input(spark, data_dir, "source_contracts")
    )


def price_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price multiplier for each brand and each colour, age and condition segment, all else equal."""
    return price_effects.feature_effects(build_mart(*read_mart_inputs(spark, data_dir)))


def condition_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low, medium and high condition bands to the current scores and return them with their thresholds."""
    return fit_condition_bands(read_input(spark, data_dir, "source_contracts"))


def price_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train the price model on mart rows before ``holdout_from``, save it and return its holdout predictions."""
    mart = build_mart(*read_mart_inputs(spark, data_dir))
    return pricing.predict_holdout(mart, Warehouse(spark, warehouse_dir), holdout_from)


def price_model_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = HOLDOUT_FROM.year,
) -> DataFrame:
    """Backtest the price model against a median-price baseline, retraining for each quarter of ``year``."""
    mart = build_mart(*read_mart_inputs(spark, data_dir))
    return pricing.backtest(
        mart,
        Warehouse(spark, warehouse_dir),
        [date(year, month, 1) for month in (1, 4, 7, 10)],
    )


def price_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Return an 80% prediction interval for each holdout item's price, so loans can be sized on the lower bound."""
    mart = build_mart(*read_mart_inputs(spark, data_dir))
    return pricing.predict_ranges(mart, Warehouse(spark, warehouse_dir), holdout_from)


def unpriced_form_scoring(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on the full mart, then save and return a suggested price for each active, unpriced form."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_mart_inputs(spark, data_dir)
    model = PriceModel.train(
        pricing.build_examples(build_mart(*inputs)), warehouse, pricing.CURRENT_MODEL
    )
    return pricing.suggest_prices(pricing.get_unpriced_items(*inputs), model, warehouse)


def price_explanations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each feature's contribution to each suggested price, as a multiplier and as an amount."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_mart_inputs(spark, data_dir)
    model = PriceModel.train(
        pricing.build_examples(build_mart(*inputs)), warehouse, pricing.CURRENT_MODEL
    )
    return pricing.explain_prices(pricing.get_unpriced_items(*inputs), model)


def product_year_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train a model to predict product years from stamps and score every form outside the training set."""
    return predict_years(read_input(spark, data_dir, "source_contracts"), holdout_from)


def palette_segment_proposals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propose a demand segment per brand and colour from prices, to fill palette gaps and review existing entries."""
    contracts, palette = read_inputs(
        spark, data_dir, "source_contracts", "color_palette"
    )
    return propose_segments(contracts, palette, Warehouse(spark, warehouse_dir))
