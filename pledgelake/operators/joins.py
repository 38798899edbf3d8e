"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 96 << 20
# Per-row hash table overhead, excluding the row's values.
_BYTES_PER_ROW = 64


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is at most ``max_bytes``.

    Larger inputs fall back to a shuffle join. Use this when shuffling the other side would cost far more than Spark's
    auto-broadcast threshold assumes.
    """
    size_bytes = (
        rows.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    return F.broadcast(rows) if size_bytes <= max_bytes else rows


def attach(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates grouped by ``keys`` back to the rows. The join is null-safe, matching ``groupBy`` semantics.

    Adaptive query execution can split a skewed key only when both join inputs come directly from a shuffle, which an
    aggregate already partitioned by the join keys doesn't. The null-safe comparison forces that extra shuffle.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(agg_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def skew_safe_semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs in ``right_df``.

    In a plain semi-join, Spark won't split a skewed key if a downstream operator could reuse the join's partitioning,
    and it never splits the right side.
    """
    return attach(
        rows.filter(F.isnotnull(key)),
        right_df.select(key).distinct(),
        [key],
        "left_semi",
    )


def attach_scalar(rows: DataFrame, name: str, one_value: DataFrame) -> DataFrame:
    """Add a single-value aggregate as a column, using a scalar subquery to avoid shuffling the rows."""
    return rows.withColumn(name, one_value.scalar())
