"""Exact per-group medians that scale to arbitrarily large groups.

Spark's built-in exact median collects every distinct value of a group in one task. This module first builds a histogram
over a fixed number of logarithmic buckets (``_band``). The counts identify the one or two buckets that contain each
group's median, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.operators.joins import attach
from pledgelake.sources.scratch import materialize

# At a width of 3%, about 700 buckets cover all positive 32-bit prices.
BAND_WIDTH = 0.03


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    band_width: float = BAND_WIDTH,
    **sums: Column,
) -> DataFrame:
    """Compute each group's ``row_count``, the sum of each of ``sums``, and its interpolated median as ``output_col``.

    Rows with a null ``value_col`` are excluded. Null keys are grouped like any other key. ``band_width`` does not
    affect the result; reduce it for tightly clustered values.
    """
    # Also grouping by the summed columns lets both consumers of the counts reuse one shuffle, and so one scan.
    counts = _count_values_by_bucket(
        df.withColumns(sums), [*keys, *sums], value_col, band_width
    )
    buckets = counts.groupBy(*keys, "_band").agg(
        F.sum("_rows").alias("_rows"),
        *(F.sum(F.col(sum_col) * F.col("_rows")).alias(sum_col) for sum_col in sums),
    )
    candidates = attach(
        counts.drop(*sums),
        _find_median_buckets(buckets, keys, list(sums)),
        [*keys, "_band"],
    )
    return pick_median(
        candidates, keys, value_col, "_rows", output_col, carried=list(sums)
    )


def cube_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, total: str
) -> DataFrame:
    """Compute the ``row_count``, sum (as ``total``) and median of ``value_col`` for every subset of ``keys``.

    ``rolled_up`` is the grouping ID: one bit per omitted key, with the first key as the most significant bit. Only the
    bucket counts are replicated for every grouping set. A value is replicated only to groups whose median falls in
    its bucket.
    """
    counts = materialize(_count_values_by_bucket(df, keys, value_col, BAND_WIDTH))
    base_buckets = counts.groupBy(*keys, "_band").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col(value_col) * F.col("_rows")).alias(total),
    )
    masked_keys = {
        f"_kept_{key}": F.when(
            F.getbit("rolled_up", F.lit(len(keys) - position)) == 0, F.col(key)
        )
        for position, key in enumerate(keys, 1)
    }
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(keys) - 1))
    expanded = base_buckets.withColumn(
        "rolled_up", F.explode(grouping_ids)
    ).withColumns(masked_keys)
    group_cols = ["rolled_up", *masked_keys]
    buckets = expanded.groupBy(*group_cols, "_band").agg(
        F.sum("_rows").alias("_rows"), F.sum(total).alias(total)
    )
    median_buckets = attach(
        expanded.drop("_rows", total),
        materialize(_find_median_buckets(buckets, group_cols, [total])),
        [*group_cols, "_band"],
    )

    candidates = attach(counts, median_buckets, [*keys, "_band"]).groupBy(
        *group_cols, value_col, "rows_below", "row_count", total
    )
    medians = pick_median(
        candidates.agg(F.sum("_rows").alias("_rows")),
        group_cols,
        value_col,
        "_rows",
        output_col,
        carried=[total],
    )
    return medians.withColumnsRenamed(dict(zip(masked_keys, keys)))


def log_scale(value_col: str) -> Column:
    """Apply a signed log transform, which preserves order for all numbers, including zero and negatives."""
    return F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double")))


def contains_median(
    rows_below: Column, range_size: Column, row_count: Column
) -> Column:
    """Check whether the ``range_size`` sorted rows after the first ``rows_below`` include a median row of the group."""
    return (rows_below * 2 <= row_count) & ((rows_below + range_size) * 2 >= row_count)


def pick_median(
    candidates: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's median from a contiguous range of weighted values that contains it.

    Each row must also have the group's ``row_count`` and ``rows_below``, the number of rows in all lower buckets.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_below = (
        F.min("rows_below").over(running_window)
        + F.sum(weight_col).over(running_window)
        - F.col(weight_col)
    )
    return (
        candidates.withColumn("rows_below", rows_below)
        .filter(
            contains_median(F.col("rows_below"), F.col(weight_col), F.col("row_count"))
        )
        .groupBy(*keys, "row_count", *carried)
        .agg(F.avg(value_col).alias(output_col))
    )


def _count_values_by_bucket(
    df: DataFrame, keys: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Count rows per group and distinct non-null value, and assign each value to a bucket."""
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    return counts.withColumn("_band", F.floor(log_scale(value_col) / band_width))


def _find_median_buckets(
    buckets: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return the buckets containing each group's median, with ``rows_below`` and the group's ``row_count`` and sums."""
    running_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats = buckets.withColumns(
        {
            "rows_below": F.sum("_rows").over(running_window) - F.col("_rows"),
            "row_count": F.sum("_rows").over(group_window),
            **{sum_col: F.sum(sum_col).over(group_window) for sum_col in sum_cols},
        }
    )
    return bucket_stats.filter(
        contains_median(F.col("rows_below"), F.col("_rows"), F.col("row_count"))
    ).drop("_rows")
