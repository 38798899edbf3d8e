"""Skew-safe running totals, ranks, lookbacks and run-length encoding, with hot keys split across tasks."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pledgelake.functions.choices import constant_array
from pledgelake.operators.hot_keys import (
    SLICE,
    is_hot_key,
    is_tied_slice,
    tied_slice_salt,
    plan_slices,
    slice_hot_keys,
)
from pledgelake.operators.joins import attach
from pledgelake.sources.scratch import materialize


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount_col`` per key, and the key's overall ``total``.

    Rows that tie on ``order_col`` share a running total, and nulls sort last. ``amount_col`` must not be null.
    """
    sliced = slice_hot_keys(df, keys, order_col)
    slice_totals = (
        sliced.filter(is_hot_key())
        .groupBy(*keys, SLICE)
        .agg(F.sum(amount_col).alias("_in_slice"))
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_summary = slice_totals.withColumns(
        {
            "_through_slice": F.sum("_in_slice").over(key_window),
            "_in_key": F.sum("_in_slice").over(_unbounded_frame(key_window)),
        }
    )
    slice_window = Window.partitionBy(*keys, SLICE, "_lane").orderBy(
        F.asc_nulls_last(order_col)
    )
    local_totals = sliced.withColumn("_lane", tied_slice_salt()).withColumns(
        {
            "running_total": F.sum(amount_col).over(slice_window),
            "total": F.sum(amount_col).over(_unbounded_frame(slice_window)),
        }
    )
    slice_offset = F.coalesce(F.col("_through_slice") - F.col("_in_slice"), F.lit(0))
    running_total = F.when(is_tied_slice(), F.col("_through_slice")).otherwise(
        slice_offset + F.col("running_total")
    )
    return attach(
        local_totals, materialize(slice_summary), [*keys, SLICE], "left"
    ).select(
        *df.columns,
        running_total.alias("running_total"),
        F.coalesce("_in_key", "total").alias("total"),
    )


def with_rank(
    df: DataFrame, order_col: str, output_col: str, same_values: DataFrame | None = None
) -> DataFrame:
    """Add the global rank as ``output_col``: 1 plus the number of rows that sort strictly earlier. Nulls sort last.

    Each slice is ranked independently and offset by the row count of the preceding slices. Planning and counting the
    slices takes extra passes over the column; if ``df`` is expensive to read, pass a cheaper DataFrame with the same
    ``order_col`` values as ``same_values``.
    """
    stats_source = df if same_values is None else same_values
    slice_id = plan_slices(stats_source, [], order_col)
    slice_sizes = Counter(
        dict(stats_source.groupBy(slice_id.alias(SLICE)).count().collect())
    )
    slice_offsets = constant_array(
        [
            0,
            *accumulate(
                slice_sizes[index] for index in range(max(slice_sizes, default=0))
            ),
        ],
        int,
    )
    slice_window = Window.partitionBy(SLICE, "_lane").orderBy(
        F.asc_nulls_last(order_col)
    )
    sliced = df.withColumn(SLICE, slice_id).withColumn("_lane", tied_slice_salt())
    return sliced.withColumn(
        output_col, F.get(slice_offsets, SLICE) + F.rank().over(slice_window)
    ).drop(SLICE, "_lane")


def _last_n_preceding(item_col: str, max_items: int, window: WindowSpec) -> Column:
    """Return an array of the last ``max_items`` non-null items before the current row, nearest first."""
    lags = [
        F.expr(f"lag(`{item_col}`, {offset}) ignore nulls").over(window)
        for offset in range(1, max_items + 1)
    ]
    return F.array_compact(F.array(*lags))


def with_latest_preceding_items(
    df: DataFrame, keys: Sequence[str], order_col: str, item_col: str, max_items: int
) -> DataFrame:
    """Return the rows where ``item_col`` is null, each with a ``latest`` array of its key's preceding items.

    The array holds up to ``max_items`` items with the greatest ``order_col`` strictly less than the row's own. Ties
    are ordered by item, descending. ``order_col`` must not be null. Avoids joining each row to all earlier rows.
    """
    sliced = slice_hot_keys(df, keys, order_col)
    is_query_row = F.isnull(item_col)
    latest_first_window = Window.partitionBy(*keys, SLICE).orderBy(
        is_query_row, F.desc(order_col), F.desc(item_col)
    )
    slice_tails = (
        sliced.filter(is_hot_key())
        .select(
            *keys,
            SLICE,
            order_col,
            item_col,
            F.row_number().over(latest_first_window).alias("_place"),
        )
        .filter(F.col("_place") <= max_items)
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE, order_col, item_col)
    is_slice_start = ~F.equal_null(F.lag(SLICE).over(key_window), F.col(SLICE))
    slice_summary = (
        slice_tails.withColumns(
            {
                "_before_slice": _last_n_preceding(item_col, max_items, key_window),
                "_opens_slice": is_slice_start,
            }
        )
        .filter("_opens_slice")
        .select(*keys, SLICE, "_before_slice")
    )
    slice_window = Window.partitionBy(*keys, SLICE, "_lane").orderBy(
        order_col, item_col
    )
    query_rows = (
        sliced.withColumn("_lane", tied_slice_salt())
        .withColumn("latest", _last_n_preceding(item_col, max_items, slice_window))
        .filter(is_query_row)
    )
    latest = F.coalesce(
        F.slice(F.concat("latest", "_before_slice"), 1, max_items), "latest"
    )
    return attach(
        query_rows, materialize(slice_summary), [*keys, SLICE], "left"
    ).select(
        *(column for column in df.columns if column != item_col), latest.alias("latest")
    )


def collapse_consecutive_values(
    df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Run-length encode the non-null ``value_col`` per key, ordered by the unique ``order_col``.

    Each run has its sequence number within the key (``run``), its first ``order_col`` value (``run_start``), the start
    of the next run (``next_start``), and its ``run_length``.
    """
    slice_window = Window.partitionBy(key, SLICE).orderBy(order_col)
    boundary_cols = {
        "_starts": ~F.equal_null(F.lag(value_col).over(slice_window), F.col(value_col)),
        "_rows_to_end": F.count("*").over(_unbounded_frame(slice_window))
        - F.row_number().over(slice_window)
        + 1,
    }
    local_runs = materialize(
        slice_hot_keys(df, [key], order_col)
        .withColumns(boundary_cols)
        .filter("_starts")
        .select(
            key,
            SLICE,
            F.row_number().over(slice_window).cast("bigint").alias("run"),
            value_col,
            F.col(order_col).alias("run_start"),
            F.lead(order_col).over(slice_window).alias("next_start"),
            (
                F.col("_rows_to_end") - F.lead("_rows_to_end", 1, 0).over(slice_window)
            ).alias("run_length"),
        )
    )
    return (
        local_runs.filter(~is_hot_key())
        .drop(SLICE)
        .unionByName(
            _merge_runs_across_slices(local_runs.filter(is_hot_key()), key, value_col)
        )
    )


def _merge_runs_across_slices(
    local_runs: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Renumber runs consecutively across a key's slices and merge runs that span a slice boundary."""
    slice_stats = local_runs.groupBy(key, SLICE).agg(
        F.count("*").alias("_runs"),
        F.min("run_start").alias("_slice_start"),
        F.min_by(value_col, "run").alias("_first_value"),
        F.max_by(value_col, "run").alias("_last_value"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE)
    continues_run = F.equal_null(
        F.lag("_last_value").over(key_window), F.col("_first_value")
    )
    slice_summary = slice_stats.withColumn(
        "_new_runs", F.col("_runs") - continues_run.cast("int")
    ).select(
        key,
        SLICE,
        (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias("_runs_before"),
        F.lead("_slice_start").over(key_window).alias("_next_slice_start"),
    )
    renumbered = attach(local_runs, slice_summary, [key, SLICE]).withColumns(
        {
            "run": F.col("_runs_before") + F.col("run"),
            "next_start": F.coalesce("next_start", "_next_slice_start"),
        }
    )
    return renumbered.groupBy(key, "run", value_col).agg(
        F.min("run_start").alias("run_start"),
        F.max_by("next_start", "run_start").alias("next_start"),
        F.sum("run_length").alias("run_length"),
    )
