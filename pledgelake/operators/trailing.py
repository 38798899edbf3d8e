"""Trailing-window statistics and as-of joins at daily granularity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pledgelake.operators.joins import attach
from pledgelake.operators.medians import contains_median, log_scale, pick_median
from pledgelake.sources.scratch import materialize

# Buckets per histogram level. Each level narrows the median search to one or two buckets.
NUM_BUCKETS = 20
HISTOGRAM_LEVELS = 2
_STAT_COLUMNS = ("rows_below", "row_count", "low", "high")


def compute_trailing_stats(
    rows: DataFrame, keys: Sequence[str], day: str, value: str, days: int
) -> DataFrame:
    """Compute ``row_count``, ``low``, exact ``median`` and ``high`` per group and day over the preceding ``days`` days.

    Days with an empty trailing window are omitted. The key, day and value columns must not be null.
    """
    candidates = find_median_candidates(rows, keys, day, value, days)
    medians = pick_median(
        candidates, [*keys, "_day"], value, "_rows", "median", carried=["low", "high"]
    )
    return medians.select(
        *keys,
        F.date_from_unix_date("_day").alias(day),
        "row_count",
        "low",
        "median",
        "high",
    )


def find_median_candidates(
    rows: DataFrame, keys: Sequence[str], day: str, value: str, days: int
) -> DataFrame:
    """Return the distinct values close to the trailing-window median for each group and day.

    Replicating each value to every window that contains it would multiply the data by ``days``. Instead, window
    functions over daily histograms find the bucket of each day's median, then a sub-bucket within it. Each value then
    joins to a single row listing the days that need its bucket, so the join does not fan out. Dates are split into
    periods, each with its own bucket boundaries, so the buckets adapt to trends.
    """
    period_days = 3 * days
    epoch_day = F.unix_date(day)
    periods = F.sequence(
        F.floor(epoch_day / period_days), F.floor((epoch_day + days) / period_days)
    )
    period_values = rows.select(
        *keys, F.explode(periods).alias("_period"), epoch_day.alias("_day"), value
    )
    group = [*keys, "_period"]
    bucketed = materialize(_count_daily_values_by_bucket(period_values, group, value))

    median_buckets = _initial_window_stats(bucketed, group, value, days).filter(
        F.floor(F.col("_day") / period_days) == F.col("_period")
    )
    for level in reversed(range(HISTOGRAM_LEVELS)):
        median_buckets = _refine_median_buckets(
            median_buckets,
            bucketed.withColumn("_band", F.floor(F.col("_band") / NUM_BUCKETS**level)),
            group,
            days,
        )

    targets_by_bucket = median_buckets.groupBy(*group, "_band").agg(
        F.collect_list(F.struct("_day", *_STAT_COLUMNS)).alias("_asking")
    )
    targets_in_range = F.filter(
        "_asking", lambda target: (target["_day"] - F.col("_day")).between(1, days)
    )
    candidates = attach(bucketed, targets_by_bucket, [*group, "_band"]).select(
        *keys, value, "_rows", F.inline(targets_in_range)
    )
    return candidates.groupBy(*keys, "_day", *_STAT_COLUMNS, value).agg(
        F.sum("_rows").alias("_rows")
    )


def _count_daily_values_by_bucket(
    period_values: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Count rows per group, day and distinct value, and assign each value to its finest-level bucket.

    Buckets are quantiles of a logistic distribution fitted to the group, so they hold similar numbers of rows.
    """
    log_value = log_scale(value)
    total_buckets = NUM_BUCKETS**HISTOGRAM_LEVELS
    group_stats = period_values.groupBy(*group).agg(
        F.avg(log_value).alias("_mean"), F.stddev(log_value).alias("_deviation")
    )
    z_score = F.zeroifnull(F.try_divide(log_value - F.col("_mean"), "_deviation"))
    bucket = F.least(
        F.floor(total_buckets / (1 + F.exp(-1.8 * z_score))), F.lit(total_buckets - 1)
    )
    counts = period_values.groupBy(*group, "_day", value).agg(
        F.count("*").alias("_rows")
    )
    return attach(counts, materialize(group_stats), group).select(
        *counts.columns, bucket.alias("_band")
    )


def _trailing_sum(count_col: str, day_window: WindowSpec, days: int) -> Column:
    """Sum over the preceding ``days`` days as the difference of two cumulative sums.

    Spark recomputes a sliding frame for every row, but evaluates an expanding frame incrementally.
    """
    end_window, start_window = (
        day_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        for upper_bound in (-1, -days - 1)
    )
    return F.zeroifnull(F.sum(count_col).over(end_window)) - F.zeroifnull(
        F.sum(count_col).over(start_window)
    )


def _initial_window_stats(
    bucketed: DataFrame, group: Sequence[str], value: str, days: int
) -> DataFrame:
    """Compute each day's trailing-window statistics, starting with all values in bucket 0."""
    daily_stats = bucketed.groupBy(*group, "_day").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("_rows").alias("_rows"),
    )
    day_window = Window.partitionBy(*group).orderBy("_day")
    window_stats = daily_stats.select(
        *group,
        "_day",
        F.lit(0).alias("_band"),
        F.lit(0).alias("rows_below"),
        _trailing_sum("_rows", day_window, days).alias("row_count"),
        F.min("low").over(day_window.rangeBetween(-days, -1)).alias("low"),
        F.max("high").over(day_window.rangeBetween(-days, -1)).alias("high"),
    )
    return window_stats.filter(F.col("row_count") > 0)


def _refine_median_buckets(
    median_buckets: DataFrame, bucketed: DataFrame, group: Sequence[str], days: int
) -> DataFrame:
    """Narrow each day's median bucket to the one or two sub-buckets that contain the median."""
    cumulative_cols = [f"_up_to_{index}" for index in range(NUM_BUCKETS)]
    sub_buckets = bucketed.withColumns(
        {
            "_part": F.col("_band") % NUM_BUCKETS,
            "_band": F.floor(F.col("_band") / NUM_BUCKETS),
        }
    )
    daily_histograms = sub_buckets.unionByName(
        median_buckets, allowMissingColumns=True
    ).groupBy(*group, "_band", "_day")
    daily_histograms = daily_histograms.agg(
        *(F.max(stat_col).alias(stat_col) for stat_col in _STAT_COLUMNS),
        *(
            F.expr(f"sum(if(_part <= {index}, _rows, 0)) as {name}")
            for index, name in enumerate(cumulative_cols)
        ),
    )
    day_window = Window.partitionBy(*group, "_band").orderBy("_day")
    window_histograms = daily_histograms.withColumn(
        "_up_to",
        F.array(*(_trailing_sum(name, day_window, days) for name in cumulative_cols)),
    )
    exploded = window_histograms.filter(F.isnotnull("row_count")).select(
        "*", F.posexplode("_up_to").alias("_part", "_through")
    )

    preceding_count = F.zeroifnull(F.get("_up_to", F.col("_part") - 1))
    rows_below = F.col("rows_below") + preceding_count
    sub_bucket_size = F.col("_through") - preceding_count
    median_sub_buckets = exploded.filter(
        (sub_bucket_size > 0)
        & contains_median(rows_below, sub_bucket_size, F.col("row_count"))
    )
    refined = median_sub_buckets.withColumns(
        {
            "_band": F.col("_band") * NUM_BUCKETS + F.col("_part"),
            "rows_below": rows_below,
        }
    )
    return refined.select(*median_buckets.columns)


def join_as_of(
    rows: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    day: str,
    effective_date_col: str,
) -> DataFrame:
    """Left-join each row to the latest ``daily_df`` row with the same keys and ``effective_date_col`` <= ``day``.

    ``daily_df`` must have one row per key and day, neither of them null. The window runs over distinct days only, so
    the work per key is bounded by the number of calendar days.
    """
    value_cols = [column for column in daily_df.columns if column not in keys]
    history = daily_df.select(
        *keys,
        F.col(effective_date_col).alias(day),
        F.struct(*value_cols).alias("_known"),
    )
    timeline = history.unionByName(
        rows.select(*keys, day).dropna().distinct(), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(day, F.isnull("_known"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = (
        timeline.withColumn(
            "_latest", F.last("_known", ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("_known"))
        .select(*keys, day, "_latest.*")
    )
    return attach(rows, forward_filled, [*keys, day], "left")
