"""Partition a key's values into ranges with roughly equal row counts.

Unlike Spark's range partitioner, this exposes the boundaries to the query plan, so later steps can identify rows with
a neighbour in another range. The boundaries (splitters) are sampled. They affect load balancing but never results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pledgelake.functions.choices import evaluate_once, constant_array
from pledgelake.session import get_parallelism

# Ranges are hash-partitioned across tasks, so several per task are needed to limit skew.
RANGES_PER_TASK = 16
MAX_RANGES = 1 << 16
SAMPLE_ROWS_PER_RANGE = 8


@dataclass(frozen=True)
class Splitters:
    """Range boundaries in ascending order. Range ``r`` covers ``values[r - 1] < key <= values[r]``."""

    values: Column
    count: int

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> "Splitters":
        """Sample boundaries for an integer or short string ``key``. Each boundary is a key that occurs in ``df``."""
        n_ranges = min(RANGES_PER_TASK * get_parallelism(df.sparkSession), MAX_RANGES)
        fraction = min(1.0, SAMPLE_ROWS_PER_RANGE * n_ranges / max(df.count(), 1))
        keys = df.sample(fraction, seed=0).select(key.alias("key"))
        sorted_keys = sorted(value for (value,) in keys.collect() if value is not None)
        bounds = dict.fromkeys(
            sorted_keys[SAMPLE_ROWS_PER_RANGE - 1 :: SAMPLE_ROWS_PER_RANGE]
        )
        return cls(
            constant_array(map(str, bounds), str).cast(
                ArrayType(keys.schema["key"].dataType)
            ),
            len(bounds),
        )

    def range_of(self, key: Column) -> Column:
        """Return the range index of ``key`` (the number of boundaries below it) using binary search."""
        strides = F.lit(
            [1 << power for power in reversed(range(max(self.count, 1).bit_length()))]
        )

        def binary_search(value: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    self.at(index + stride - 1) < value, index + stride
                ).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        return evaluate_once(key, binary_search)

    def at(self, index: Column) -> Column:
        """Return the upper bound of range ``index``, or null if there is none."""
        return F.get(self.values, index)
