"""Cell-level comparison of two tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.text import strip

ALL_COLUMNS = "(all)"


def normalize_for_diff(value: Column) -> Column:
    """Cast a value to a stripped string, so null, empty and blank compare equal, while 97 and 97.0 don't."""
    return F.coalesce(strip(value.cast("string")), F.lit(""))


def _cells_differ(new: Column, old: Column) -> Column:
    """Return whether two cells differ, skipping normalization in the common case of identical raw values."""
    return ~F.equal_null(new, old) & (
        normalize_for_diff(new) != normalize_for_diff(old)
    )


def shared_columns(new: DataFrame, old: DataFrame, key: str) -> list[str]:
    """Return the non-key columns present in both tables."""
    return [column for column in new.columns if column != key and column in old.columns]


def common_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys present in both tables."""
    return (
        new.select(key)
        .dropna()
        .distinct()
        .join(old.select(key).distinct(), key, "left_semi")
    )


def key_counts(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows for every non-null key in any of the tables, with one count column per table."""
    tagged_dfs = [
        df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(F.isnotnull(key))
        .groupBy(key)
        .agg(*counts)
    )


def align_on_key(
    new: DataFrame, old: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join on keys that occur exactly once in each table, returning the ``new`` and ``old`` cells as string arrays.

    Duplicate keys have no unique row to compare, so they are dropped. They are pre-aggregated before the shuffle.
    """
    cells = F.array(*(F.col(column).cast("string") for column in columns))

    def filter_unique_keys(df: DataFrame, side: str) -> DataFrame:
        keyed_df = df.filter(F.isnotnull(key)).select(key, cells.alias(side))
        counts_df = keyed_df.groupBy(key).agg(
            F.any_value(side).alias(side), F.count("*").alias("_rows")
        )
        return counts_df.filter(F.col("_rows") == 1).drop("_rows")

    return filter_unique_keys(new, "new").join(filter_unique_keys(old, "old"), key)


def table_diff(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Return one row per changed cell, with the key, ``column``, ``new_value`` and ``old_value``.

    Only shared columns and keys that occur once on each side are compared; use ``key_counts`` to find the other keys.
    """
    columns = shared_columns(new, old, key)
    changed = align_on_key(new, old, key, columns).filter(F.col("new") != F.col("old"))
    cells = changed.select(
        key, F.inline(F.arrays_zip(F.lit(columns), "new", "old"))
    ).toDF(key, "column", "new", "old")
    return cells.filter(_cells_differ(F.col("new"), F.col("old"))).select(
        key,
        "column",
        *(
            normalize_for_diff(F.col(side)).alias(f"{side}_value")
            for side in ("new", "old")
        ),
    )


def diff_summary(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Count ``changed_cells``, ``changed_keys`` and ``compared_keys`` per shared ``column``, plus an "(all)" total."""
    columns = shared_columns(new, old, key)
    flags = align_on_key(new, old, key, columns).select(
        F.zip_with("new", "old", _cells_differ).alias("_changed")
    )
    metrics = flags.agg(
        F.array(
            *(F.count_if(F.get("_changed", index)) for index in range(len(columns)))
        ).alias("_cells"),
        F.count_if(F.array_contains("_changed", True)).alias("_keys"),
        F.count("*").alias("compared_keys"),
    )
    total_cells = F.aggregate(
        "_cells", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    summary_rows = F.arrays_zip(
        F.lit([*columns, ALL_COLUMNS]),
        F.array_append("_cells", total_cells),
        F.array_append("_cells", F.col("_keys")),
    )
    summary = metrics.select(F.inline(summary_rows), "compared_keys")
    return summary.toDF("column", "changed_cells", "changed_keys", "compared_keys")


def diff_totals(diff_df: DataFrame, key: str) -> DataFrame:
    """Aggregate a ``table_diff`` result into a single row with ``changed_keys`` and ``changed_cells``."""
    return diff_df.agg(
        F.count_distinct(key).alias("changed_keys"), F.count("*").alias("changed_cells")
    )


def frequent_changes(diff_df: DataFrame, places: int) -> DataFrame:
    """Return the most frequent value pairs per ``column`` of a ``table_diff`` result, with their rank in ``place``."""
    counts = diff_df.groupBy("column", "new_value", "old_value").agg(
        F.count("*").alias("changed_cells")
    )
    rank_window = Window.partitionBy("column").orderBy(
        F.desc("changed_cells"), "new_value", "old_value"
    )
    return counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
