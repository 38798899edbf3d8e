"""Skew handling for operators that process each key's rows in order.

A window sends all rows of a key to one task, which is fine for non-skewed keys. A hot key is range-partitioned on the
order column into slices that are processed in parallel; the state each slice needs from earlier ones comes from a
summary with one row per slice. As in Spark's own sort, a sample is used to choose the hot keys and range boundaries.
Sampling affects load balancing, but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from pledgelake.functions.choices import constant_array
from pledgelake.session import get_parallelism

SLICE = "_slice"
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 8
MAX_CUTS = 16384
SAMPLE_ROWS_PER_SLICE = 100


def slice_hot_keys(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add the ``SLICE`` column computed by ``plan_slices``."""
    return df.withColumn(SLICE, plan_slices(df, keys, order_col))


def plan_slices(df: DataFrame, keys: Sequence[str], order_col: str) -> Column:
    """Return each row's slice index: 0 for non-skewed keys, and increasing with ``order_col`` within a hot key.

    Odd slices hold the values between two boundaries. Even slices hold a single value: a boundary or, in the last
    slice, null. A very frequent order value will be chosen as a boundary, so it gets its own slice.
    """
    num_ranges = min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_CUTS)
    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    quantiles = constant_array(
        (index / num_ranges for index in range(1, num_ranges)), float
    )
    sample_df = df.select(*keys, order_col).sample(
        min(1.0, SAMPLE_ROWS_PER_SLICE * num_ranges / max(df.count(), 1)), seed=0
    )
    sample_size, top_keys, boundaries = sample_df.agg(
        F.count("*"),
        F.call_function(
            "approx_top_k", key_hash, F.lit(num_ranges), F.lit(16 * num_ranges)
        ),
        F.percentile_approx(order_col, quantiles, 8 * num_ranges).cast("array<string>"),
    ).first()
    hot_key_hashes = [
        entry["item"] for entry in top_keys if entry["count"] * num_ranges > sample_size
    ]
    slice_index = _find_slice_index(
        F.col(order_col),
        df.schema[order_col].dataType,
        list(dict.fromkeys(boundaries or ())),
    )
    return F.when(key_hash.isin(hot_key_hashes), slice_index).otherwise(0)


def _find_slice_index(
    value: Column, dtype: DataType, boundaries: Sequence[str]
) -> Column:
    """Find a value's slice index by binary search over the sorted ``boundaries``."""
    typed_boundaries = constant_array(boundaries, str).cast(ArrayType(dtype))
    strides = F.lit(
        [1 << power for power in reversed(range(max(len(boundaries), 1).bit_length()))]
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(typed_boundaries, index + stride) < value, index + stride
        ).otherwise(index)

    def to_slice_index(index: Column) -> Column:
        return 2 * index + F.when(F.get(typed_boundaries, index) == value, 2).otherwise(
            1
        )

    return F.when(value.isNull(), 2 * len(boundaries) + 2).otherwise(
        F.aggregate(strides, F.lit(0), advance_search, to_slice_index)
    )


def is_hot_key() -> Column:
    """Return whether the row's key was split into slices."""
    return F.col(SLICE) > 0


def is_tied_slice() -> Column:
    """Return whether the row is in a slice that holds a single order value."""
    return is_hot_key() & (F.col(SLICE).bitwiseAND(1) == 0)


def tied_slice_salt() -> Column:
    """Return a salt that spreads a tied slice across partitions, since its rows can be processed independently."""
    return F.when(is_tied_slice(), F.spark_partition_id()).otherwise(0)
