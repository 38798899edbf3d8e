"""Reports on confirmed prices by normalized (trimmed, case-insensitive) brand and model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.text import normalize_name
from pledgelake.functions.times import calendar_day, calendar_month
from pledgelake.operators.filters import is_active, is_priced
from pledgelake.operators.joins import attach
from pledgelake.operators.medians import group_medians
from pledgelake.operators.running import with_latest_preceding_items
from pledgelake.operators.trailing import compute_trailing_stats
from pledgelake.operators.tuning import group_by_salted_keys
from pledgelake.sources.scratch import materialize

MODEL_KEY = ("brand", "model")
QUANTILE_SKETCH_SIZE = 1000


def normalize_name_keys(
    df: DataFrame, key_columns: tuple[str, ...] = MODEL_KEY
) -> DataFrame:
    """Drop rows with a null or blank key column, then trim and upper-case the key columns."""
    for column in key_columns:
        df = df.filter(F.trim(column) != "")
    return df.withColumns({column: normalize_name(column) for column in key_columns})


def select_deals(
    contracts: DataFrame, key_columns: tuple[str, ...] = MODEL_KEY
) -> DataFrame:
    """Return the priced contracts whose key columns are all non-blank, with those columns normalized."""
    return normalize_name_keys(contracts.filter(is_priced()), key_columns)


def select_dated_deals(
    contracts: DataFrame, key_columns: tuple[str, ...] = MODEL_KEY
) -> DataFrame:
    """Return the deals that have a transaction date, adding ``deal_day`` and ``month`` columns."""
    timestamp = F.col("transaction_date")
    deals = select_deals(contracts.filter(timestamp.isNotNull()), key_columns)
    return deals.withColumns(
        {"deal_day": calendar_day(timestamp), "month": calendar_month(timestamp)}
    )


def price_guide(contracts: DataFrame) -> DataFrame:
    """Estimate each model's 10th, 50th and 90th percentile price with a KLL sketch (rank error within about 0.3%)."""
    salted_groups = group_by_salted_keys(select_deals(contracts), *MODEL_KEY)
    partials = salted_groups.agg(
        F.kll_sketch_agg_bigint("actual_price", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    sketches = partials.groupBy(*MODEL_KEY).agg(
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        .cast("int")
        .alias(f"p{percentile}")
        for percentile in (10, 50, 90)
    )
    return sketches.select(
        *MODEL_KEY, F.kll_sketch_get_n_bigint("sketch").alias("row_count"), *quantiles
    )


def top_models_by_month(contracts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` models by total price, with the month-over-month ratio of their median price."""
    monthly = group_medians(
        select_dated_deals(contracts),
        ["month", *MODEL_KEY],
        "actual_price",
        "median_price",
        price_total=F.col("actual_price"),
    )
    model_window = Window.partitionBy(*MODEL_KEY).orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(model_window), 1) == F.col(
        "month"
    )
    ratio = F.when(
        is_consecutive_month,
        F.col("median_price") / F.lag("median_price").over(model_window),
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("price_total"), *MODEL_KEY)
    )
    ranked = (
        monthly.withColumn("median_ratio", ratio)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
    )
    return ranked.select(
        "month",
        "place",
        *MODEL_KEY,
        "row_count",
        "price_total",
        "median_price",
        "median_ratio",
    )


def estimate_accuracy(contracts: DataFrame) -> DataFrame:
    """Measure estimate error against confirmed prices per brand and month, and count the estimates within 10%."""
    estimate = F.col("estimate_amount").cast("bigint")
    price = F.col("actual_price")
    abs_error = F.abs(estimate - price)
    estimated_deals = select_dated_deals(
        contracts.filter(F.col("estimate_amount") > 0), ("brand",)
    )
    monthly = group_medians(
        estimated_deals.withColumn("ratio", estimate / price),
        ["brand", "month"],
        "ratio",
        "median_ratio",
        band_width=0.001,
        error_total=abs_error / price,
        close_rows=(abs_error * 10 <= price).cast("int"),
    )
    mean_error = (F.col("error_total") / F.col("row_count")).alias("mean_error")
    return monthly.select(
        "brand", "month", "row_count", mean_error, "median_ratio", "close_rows"
    )


def price_outliers(
    contracts: DataFrame, factor: float = 3.0, min_deals: int = 10
) -> DataFrame:
    """Return the deals priced more than ``factor`` times above or below their model's median.

    Models with fewer than ``min_deals`` deals are skipped.
    """
    deals = select_deals(contracts).select("form_id", *MODEL_KEY, "actual_price")
    medians = group_medians(
        deals, MODEL_KEY, "actual_price", "median_price"
    ).withColumnRenamed("row_count", "peer_rows")
    price = F.col("actual_price").cast("double")
    median = F.col("median_price")
    side = F.when(price > median * factor, "high").when(price * factor < median, "low")
    with_median = attach(
        deals, materialize(medians.filter(F.col("peer_rows") >= min_deals)), MODEL_KEY
    )
    return with_median.select(
        *deals.columns, median, "peer_rows", side.alias("side")
    ).filter(F.isnotnull("side"))


def trailing_comparables(contracts: DataFrame, window_days: int = 90) -> DataFrame:
    """Return each dated deal with its model's deal count and min, median and max price in the prior ``window_days``."""
    deals = select_dated_deals(contracts).select(
        "form_id", *MODEL_KEY, "deal_day", "actual_price"
    )
    trailing_stats = materialize(
        compute_trailing_stats(
            deals, MODEL_KEY, "deal_day", "actual_price", window_days
        )
    )
    return attach(deals, trailing_stats, [*MODEL_KEY, "deal_day"], "left").select(
        *deals.columns,
        F.coalesce("row_count", F.lit(0)).alias("comparables"),
        *(F.col(stat).alias(f"{stat}_price") for stat in ("low", "median", "high")),
    )


def latest_comparables(contracts: DataFrame, top_n: int = 5) -> DataFrame:
    """For each active, unpriced form, return the ``top_n`` latest prior deals of its model, ranked newest first."""
    form_columns = ["form_id", *MODEL_KEY, "transaction_date"]
    deal = F.struct(
        F.col("form_id").alias("deal_form_id"),
        F.col("transaction_date").alias("deal_date"),
        F.col("actual_price").alias("deal_price"),
    )
    active = normalize_name_keys(
        contracts.filter(is_active()).dropna(subset=form_columns)
    )
    timeline = active.select(*form_columns, F.when(is_priced(), deal).alias("deal"))
    unpriced = with_latest_preceding_items(
        timeline, MODEL_KEY, "transaction_date", "deal", top_n
    ).distinct()
    exploded = unpriced.select(
        *form_columns, F.posexplode("latest").alias("earlier_places", "deal")
    )
    return exploded.select(
        *form_columns, (F.col("earlier_places") + 1).alias("place"), "deal.*"
    )
