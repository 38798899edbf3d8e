"""Bulk column renaming, casting and null handling."""

import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from pledgelake.functions.parsing import parse_as
from pledgelake.functions.text import empty_to_null
from pledgelake.functions.times import to_utc_timestamp_ntz
from pledgelake.rules import UNKNOWN
from pledgelake.schemas import TIMESTAMP, TEXT, TIMESTAMP_NTZ, get_column_types


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Convert all column names to snake case. Raises ``ValueError`` if the resulting names collide."""
    names = ["_".join(re.findall(r"[^\W_]+", name.lower())) for name in rows.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"column names collide in snake case: {', '.join(duplicates)}")
    return rows.toDF(*names)


def cast_columns(
    rows: DataFrame, schema: StructType, nullable_on_overflow: Collection[str] = ()
) -> DataFrame:
    """Select the schema's columns and cast them to its types. Values aren't trimmed, and invalid ones fail the job.

    Fractional values are rounded half away from zero when cast to integers, and ``TIMESTAMP`` is converted to
    ``TIMESTAMP_NTZ`` in UTC.
    """
    source_types = get_column_types(rows.schema)

    def cast_column(name: str, dtype: DataType) -> Column | str:
        if source_types[name] == dtype:
            return name
        if (source_types[name], dtype) == (TIMESTAMP, TIMESTAMP_NTZ):
            return to_utc_timestamp_ntz(name).alias(name)
        needs_rounding = isinstance(source_types[name], FractionalType) and isinstance(
            dtype, IntegralType
        )
        value = F.round(name) if needs_rounding else F.col(name)
        return (
            value.try_cast(dtype) if name in nullable_on_overflow else value.cast(dtype)
        ).alias(name)

    return rows.select(
        *(cast_column(name, dtype) for name, dtype in get_column_types(schema).items())
    )


def coerce_types(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns to the schema's types. Invalid values become null and are counted in ``coerced_fields``."""
    target_types = {
        name: dtype for name, dtype in get_column_types(schema).items() if dtype != TEXT
    }
    non_null_count = sum(
        (F.isnotnull(name).cast("int") for name in target_types), F.lit(0)
    )
    parsed_cols = {
        name: parse_as(F.col(name), dtype) for name, dtype in target_types.items()
    }
    parsed_df = rows.withColumns({**parsed_cols, "coerced_fields": non_null_count})
    return parsed_df.withColumn(
        "coerced_fields", F.col("coerced_fields") - non_null_count
    )


def empty_text_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are left unchanged."""
    return rows.withColumns(
        {
            name: empty_to_null(name)
            for name, dtype in get_column_types(rows.schema).items()
            if dtype == TEXT
        }
    )


def fill_unknown(rows: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in the given string columns with "Unknown"."""
    return rows.fillna(UNKNOWN, list(columns))
