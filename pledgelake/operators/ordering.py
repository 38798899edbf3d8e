"""Global sorting and top-N previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark pads part-file numbers to five digits, so file names only sort in partition order up to this limit.
MAX_NAME_ORDERED_FILES = 100_000


def sort_by_key(
    df: DataFrame, key: str, max_partitions: int = MAX_NAME_ORDERED_FILES
) -> DataFrame:
    """Sort by ``key`` ascending, with nulls last, into at most ``max_partitions`` partitions.

    Rows with the same key may span partitions, so a hot key is spread across tasks.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    sort_cols = (F.asc_nulls_last(key), "_origin")
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    # An explicit partition count stops AQE from coalescing small partitions, so pass one only to enforce the limit.
    partition_args = (
        [max_partitions]
        if int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > max_partitions
        else []
    )
    return (
        with_partition_id.repartitionByRange(*partition_args, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )


def preview(df: DataFrame, *sort_cols: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows by ``sort_cols``. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(count)
