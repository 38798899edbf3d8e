"""Operators for tables with one row per key: deduplication, upserts and ingestion metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_keep_last(
    df: DataFrame, key: str, order_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_cols`` values (nulls sort lowest).

    Columns in ``sum_cols`` are instead summed across all rows for the key.
    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [
        column for column in df.columns if column != key and column not in sum_cols
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    deduped_df = df.groupBy(key).agg(
        latest_row, *(F.sum(column).alias(column) for column in sum_cols)
    )
    return deduped_df.select(
        *(
            f"_last.{column}" if column in value_cols else column
            for column in df.columns
        )
    )


def merge_upsert(
    target: DataFrame, source: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``, replacing matched rows in full, even where source values are null.

    If provided, ``keys`` lists the keys to replace and must include every key in ``source``.
    Target rows whose key is in ``keys`` but not in ``source`` are deleted.
    """
    unmatched_df = target.join(
        source.select(key) if keys is None else keys, key, "left_anti"
    ).select(*target.columns)
    return unmatched_df.unionByName(source.select(*target.columns))


def ingest_counters(df: DataFrame, key: Column, *group_cols: str) -> DataFrame:
    """Count a batch's source, skipped (null key), upserted (distinct key) and duplicate rows by ``group_cols``."""
    counts_df = (
        df.withColumn("_key", key)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(F.isnull("_key")).alias("skipped_rows"),
            F.count_distinct("_key").alias("upserted_rows"),
        )
    )
    return counts_df.withColumn(
        "duplicate_rows", F.expr("source_rows - skipped_rows - upserted_rows")
    )
