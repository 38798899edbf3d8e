"""Data profiling: column statistics, cardinality and value frequencies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pledgelake.operators.joins import attach
from pledgelake.operators.tuning import group_by_salted_keys
from pledgelake.schemas import TEXT

# HyperLogLog sketches use 2^14 buckets, giving a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[int, StructField], dict[str, Column]]
) -> DataFrame:
    """Compute one row of metrics per column in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            *(
                metric.alias(name)
                for name, metric in build_metrics(position, field).items()
            ),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*metric_structs).alias("_lines")).select(F.inline("_lines"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return the name, position and data type of each column, with its non-null, null and blank counts."""

    def build_metrics(position: int, field: StructField) -> dict[str, Column]:
        is_blank = f"trim(`{field.name}`) = ''" if field.dataType == TEXT else "false"
        return {
            "position": F.lit(position),
            "data_type": F.lit(field.dataType.simpleString()),
            "non_null_count": F.expr(f"count(`{field.name}`)"),
            "null_count": F.expr(f"count(*) - count(`{field.name}`)"),
            "blank_count": F.expr(f"count(if({is_blank}, 1, null))"),
        }

    return _aggregate_per_column(df, build_metrics)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and HLL ``distinct_estimate`` without shuffling raw values."""
    hashes = df.selectExpr(
        *(
            f"if(`{name}` is null, null, xxhash64(`{name}`)) as `{name}`"
            for name in df.columns
        )
    )
    sketches = (
        F.struct(
            F.count(hashes[index]).alias("rows"),
            F.hll_sketch_agg(hashes[index], HLL_LG_CONFIG_K).alias("sketch"),
        )
        for index in range(len(df.columns))
    )
    partial_aggs = (
        group_by_salted_keys(hashes).agg(*sketches).drop("_lane").toDF(*df.columns)
    )

    def build_metrics(position: int, _: StructField) -> dict[str, Column]:
        partial_agg = partial_aggs[position - 1]
        estimate = F.hll_sketch_estimate(F.hll_union_agg(partial_agg["sketch"]))
        return {
            "non_null_count": F.zeroifnull(F.sum(partial_agg["rows"])),
            "distinct_estimate": estimate,
        }

    return _aggregate_per_column(partial_aggs, build_metrics)


def amount_profile(
    df: DataFrame, amount: Column, row_count: Column | int = 1
) -> DataFrame:
    """Return one row that splits ``total_rows`` into null, zero and usable amounts. Negative amounts count as usable.

    For pre-aggregated input, each row is weighted by ``row_count``.
    """
    conditions = {
        "null_count": amount.isNull(),
        "zero_count": amount == 0,
        "usable_count": amount != 0,
    }
    counts = [
        F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.agg(F.zeroifnull(F.sum(F.lit(row_count))).alias("total_rows"), *counts)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its counts and ``rarity_rank``, rarest first. Null has a ``value_count`` of 0.

    The ranking window runs only over the distinct counts, of which there are at most sqrt(2n) for n rows.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    frequencies = counts.withColumn(
        "value_count", F.when(F.isnull(column), 0).otherwise(F.col("row_count"))
    )
    preceding_window = Window.orderBy("value_count").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = (
        frequencies.groupBy("value_count")
        .count()
        .select("value_count", rank.alias("rarity_rank"))
    )
    ranked = attach(frequencies, ranks, ["value_count"])
    return ranked.select(column, "value_count", "row_count", "rarity_rank").orderBy(
        "value_count", column
    )


def frequent_values(
    df: DataFrame, column: str, min_support: float, tolerance: float
) -> DataFrame:
    """Return values found in at least ``min_support`` of the non-null rows, with ``estimated_rows`` and ``total_rows``.

    Builds a frequent-items sketch in a single pass, so the long tail is never shuffled. The total is exact, estimates
    are within ``tolerance / 2`` times the total, and no value below ``min_support - tolerance`` is returned.
    """
    # The sketch counts nulls separately, but they still take up one slot in the top-k result.
    max_results = int(1 / (min_support - tolerance)) + 2
    max_items_tracked = max(int(8 / tolerance), max_results)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
    )
    partial_aggs = group_by_salted_keys(df).agg(
        sketch.alias("_sketch"), F.count(column).alias("_rows")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("_sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_results))
    summary = partial_aggs.groupBy(F.lit(True)).agg(
        top_k.alias("_top"), F.sum("_rows").alias("total_rows")
    )
    candidates = summary.select(F.inline("_top"), "total_rows").toDF(
        column, "estimated_rows", "total_rows"
    )
    return candidates.dropna().filter(
        F.col("estimated_rows") >= F.col("total_rows") * (min_support - tolerance / 2)
    )
