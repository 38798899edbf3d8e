"""Performance tuning helpers that change how Spark executes a plan without changing its result."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 2**24
_NUM_SALT_BUCKETS = 1024


def group_by_salted_keys(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by the keys and a salt (``_lane``), as the first stage of a two-stage sketch aggregation.

    Without salting, a single task would merge a key's sketches from every scan task. With a million scan tasks, a task
    in either stage merges only about a thousand.
    """
    return rows.withColumn("_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling any rows.

    Spark fuses consecutive row-level operators into one method. The JVM does not JIT-compile methods over 8,000 bytes,
    and interpreting them is two to three times slower. A no-op coalesce ends the codegen stage.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)
