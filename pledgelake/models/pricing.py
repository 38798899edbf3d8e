"""Jobs that train, evaluate and apply the price model."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.choices import map_lookup
from pledgelake.models.price_model import (
    PriceModel,
    round_to_thousandths,
    with_model_inputs,
)
from pledgelake.operators.filters import is_pending_price
from pledgelake.operators.lookups import deduplicate_year_codes, deduplicate_palette
from pledgelake.operators.medians import group_medians
from pledgelake.operators.tuning import split_generated_code
from pledgelake.plans.mart import SilverModels
from pledgelake.plans.prices import MODEL_KEY
from pledgelake.schemas import BIGINT, DATE, DOUBLE, schema
from pledgelake.session import run_concurrently
from pledgelake.sources.scratch import materialize
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

HOLDOUT_MODEL = "models.price_holdout"
RANGE_MODEL = "models.price_range"
CURRENT_MODEL = "models.price"
HOLDOUT_PREDICTIONS = Table(
    "gold.holdout_predictions",
    schema(form_id=BIGINT, transaction_date=DATE, price=BIGINT, predicted_price=DOUBLE),
)
HOLDOUT_ERROR = Table(
    "reports.holdout_error",
    schema(holdout_from=DATE, test_rows=BIGINT, model_error=DOUBLE),
)
SUGGESTIONS = Table("gold.price_suggestions")
BACKTEST_REPORT_SCHEMA = schema(
    quarter_start=DATE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    baseline_error=DOUBLE,
    model_error=DOUBLE,
)

# Prior weight, in calibration rows, for shrinking each bucket's prediction interval toward the pooled interval.
POOLED_ROWS = 10


def build_examples(mart: DataFrame) -> DataFrame:
    """Materialize labeled examples from the mart: ``inputs``, ``price`` and the columns identifying each deal."""
    price = F.col("estimate_amount").alias("price")
    return materialize(
        with_model_inputs(mart).select(
            "form_id", "transaction_date", "brand", "model", "inputs", price
        )
    )


def split_by_date(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split examples into those before ``cutoff`` and those on or after it. Rows with a null date are dropped."""
    return examples.filter(F.col("transaction_date") < cutoff), examples.filter(
        F.col("transaction_date") >= cutoff
    )


def log_error(prediction: Column | str) -> Column:
    """Return the absolute log error, which penalizes predicting half and double the price equally."""
    return F.abs(F.log(prediction) - F.log("price"))


def predict_holdout(
    mart: DataFrame, warehouse: Warehouse, holdout_from: date
) -> DataFrame:
    """Train on deals before ``holdout_from``, write and return the holdout predictions, and report their error."""
    train_df, test_df = split_by_date(build_examples(mart), holdout_from)
    predictions = PriceModel.train(train_df, warehouse, HOLDOUT_MODEL).predict(test_df)
    saved_predictions = warehouse.replace(
        HOLDOUT_PREDICTIONS, predictions.select(*HOLDOUT_PREDICTIONS.schema.names)
    )
    report = saved_predictions.agg(
        F.lit(holdout_from), F.count("*"), F.avg(log_error("predicted_price"))
    )
    report = warehouse.replace(HOLDOUT_ERROR, report.toDF(*HOLDOUT_ERROR.schema.names))
    log.info(
        "mean absolute log error from %s on: %s",
        holdout_from,
        report.first().model_error,
    )
    return saved_predictions


def backtest(
    mart: DataFrame, warehouse: Warehouse, quarter_starts: Sequence[date]
) -> DataFrame:
    """Compare the model's error with a median-price baseline for each quarter, fitting both on all earlier deals."""
    examples = build_examples(mart)
    jobs = [
        partial(_backtest_quarter, examples, warehouse, start)
        for start in quarter_starts
    ]
    return create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, *jobs),
        BACKTEST_REPORT_SCHEMA,
    )


def _backtest_quarter(examples: DataFrame, warehouse: Warehouse, start: date) -> tuple:
    """Return the backtest report row for the quarter beginning on ``start``."""
    train_df, test_df = split_by_date(examples, start)
    model = PriceModel.train(
        train_df, warehouse, f"models.price_before_{start:%Y_%m_%d}"
    )
    train_rows, overall_price = group_medians(
        train_df, [], "price", "overall_price"
    ).first() or (0, None)
    baseline_prices = materialize(
        group_medians(train_df, MODEL_KEY, "price", "listed_price")
    )
    predictions = model.predict(
        test_df.filter(F.trunc("transaction_date", "quarter") == start)
    )
    metrics = predictions.join(baseline_prices, list(MODEL_KEY), "left").agg(
        F.count("*"),
        F.avg(log_error(F.coalesce("listed_price", F.lit(overall_price)))),
        F.avg(log_error("predicted_price")),
    )
    return start, train_rows, *metrics.first()


def predict_ranges(
    mart: DataFrame, warehouse: Warehouse, holdout_from: date, coverage: float = 0.8
) -> DataFrame:
    """Return prediction intervals (``low_price``, ``high_price``) for holdout deals at the target ``coverage``.

    Uses split conformal prediction: the model is trained on 80% of the deals before ``holdout_from`` and calibrated on
    its residuals for the other 20%. Rare and unseen product models are much more uncertain, so items are bucketed by
    the order of magnitude of ``model_rows``, and each bucket's residual quantiles are shrunk toward the pooled ones.
    """
    train_df, test_df = split_by_date(build_examples(mart), holdout_from)
    fold = F.pmod(F.xxhash64("inputs", "transaction_date"), F.lit(5))
    # Calibrate on the fold after the first non-empty one, so some rows always remain for training.
    is_calibration = fold == F.lit(train_df.agg(F.min(fold)).first()[0]) + 1
    model = PriceModel.train(train_df.filter(~is_calibration), warehouse, RANGE_MODEL)

    support_bucket = F.ceil(F.log10(F.col("model_rows") + 1))
    residual = round_to_thousandths(F.log(F.col("price") / F.col("predicted_price")))
    residuals = model.predict(train_df.filter(is_calibration)).groupBy(
        support_bucket.alias("familiarity"), residual.alias("miss")
    )
    quantiles = F.percentile(
        "miss", [(1 - coverage) / 2, (1 + coverage) / 2], F.col("count")
    )
    bucket_stats = {
        bucket: stats
        for bucket, *stats in residuals.count()
        .rollup("familiarity")
        .agg(quantiles, F.sum("count"))
        .collect()
    }
    pooled_quantiles, _ = bucket_stats.pop(None, ([0.0, 0.0], 0))

    def compute_margin(bound: int) -> Column:
        margins = {
            bucket: (
                count * bucket_quantiles[bound] + POOLED_ROWS * pooled_quantiles[bound]
            )
            / (count + POOLED_ROWS)
            for bucket, (bucket_quantiles, count) in bucket_stats.items()
        }
        return F.coalesce(
            map_lookup(support_bucket, margins), F.lit(pooled_quantiles[bound])
        )

    low, high = (
        F.col("predicted_price") * F.exp(compute_margin(bound)) for bound in (0, 1)
    )
    return model.predict(test_df).select(
        "form_id", "price", low.alias("low_price"), high.alias("high_price")
    )


def get_unpriced_items(
    contracts: DataFrame, palette: DataFrame, year_codes: DataFrame
) -> DataFrame:
    """Return one row per active form without a confirmed price, with ``inputs`` derived using the mart's rules."""
    pending = contracts.filter(is_pending_price())
    models = SilverModels(
        pending, deduplicate_palette(palette), deduplicate_year_codes(year_codes)
    )
    return split_generated_code(with_model_inputs(models.classed))


def suggest_prices(
    items: DataFrame, model: PriceModel, warehouse: Warehouse
) -> DataFrame:
    """Write and return a ``suggested_price`` for each unpriced item, alongside the appraiser's estimate."""
    suggestions = model.predict(items).select(
        "form_id",
        "brand",
        "model",
        F.col("estimate_amount").cast("int").alias("estimate_amount"),
        F.col("predicted_price").alias("suggested_price"),
    )
    return warehouse.replace(SUGGESTIONS, suggestions)


def explain_prices(items: DataFrame, model: PriceModel) -> DataFrame:
    """Return one row per item and feature with its contribution relative to the base price, ranked by magnitude.

    ``suggested_price`` equals ``base_price`` times the product of ``price_factor``, and also ``base_price`` plus the
    sum of ``price_change``. The difference is allocated in proportion to the log factors, so the attribution is
    independent of feature order.
    """
    predictions = model.predict(items)
    feature_names = predictions.schema["log_factors"].dataType.names
    contributions = [
        F.struct(
            (-F.abs(f"log_factors.{name}")).alias("weakness"),
            F.lit(name).alias("feature"),
            F.col(f"inputs.{name}").alias("value"),
            F.col(f"log_factors.{name}").alias("log_factor"),
        )
        for name in feature_names
    ]
    log_ratio = F.log(F.col("predicted_price") / F.col("base_price"))
    price_per_log_unit = F.col("base_price") * F.coalesce(
        F.try_divide(F.expm1(log_ratio), log_ratio), F.lit(1.0)
    )
    return predictions.select(
        "*",
        F.posexplode(F.sort_array(F.array(*contributions))).alias("stronger", "reason"),
    ).select(
        "form_id",
        "brand",
        "model",
        F.col("predicted_price").alias("suggested_price"),
        "base_price",
        (F.col("stronger") + 1).alias("place"),
        "reason.feature",
        "reason.value",
        F.exp("reason.log_factor").alias("price_factor"),
        (price_per_log_unit * F.col("reason.log_factor")).alias("price_change"),
    )
