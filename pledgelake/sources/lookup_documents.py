"""Lookup tables stored as two-level JSON dictionaries, such as ``{brand: {color: segment}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pledgelake.functions.text import empty_to_null
from pledgelake.schemas import TEXT
from pledgelake.sources.strict_json import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    is_json,
)

_PARSED_SCHEMA = (
    f"entries map<string, map<string, variant>>, {CORRUPT_RECORD_COLUMN} string"
)


def parse_dictionaries(documents: DataFrame, value_type: DataType) -> DataFrame:
    """Return each ``document_id`` with its parsed ``dictionary``, which is null unless ``body`` is an object of objects
    with only null or ``value_type`` values. Numbers aren't coerced to strings, nor strings or decimals to integers.
    """

    def is_valid_value(value: Column) -> Column:
        has_expected_type = F.schema_of_variant(value) == (
            "STRING" if value_type == TEXT else "BIGINT"
        )
        return (
            value.isNull()
            | F.is_variant_null(value)
            | (has_expected_type & value.try_cast(value_type).isNotNull())
        )

    def is_valid_inner_map(inner_map: Column) -> Column:
        return inner_map.isNotNull() & F.forall(F.map_values(inner_map), is_valid_value)

    wrapped_json = F.when(
        is_json(F.col("body")), F.concat(F.lit('{"entries":'), "body", F.lit("}"))
    )
    parsed_df = documents.select(
        "document_id",
        F.inline(
            F.array(F.from_json(wrapped_json, _PARSED_SCHEMA, STRICT_JSON_OPTIONS))
        ),
    )
    dictionary = F.col("entries")
    is_valid = F.isnull(CORRUPT_RECORD_COLUMN) & F.forall(
        F.map_values(dictionary), is_valid_inner_map
    )
    typed_dictionary = dictionary.cast(
        f"map<string, map<string, {value_type.simpleString()}>>"
    )
    return parsed_df.select(
        "document_id", F.when(is_valid, typed_dictionary).alias("dictionary")
    )


def flatten_latest_dictionary(dictionaries: DataFrame, schema: StructType) -> DataFrame:
    """Flatten the latest valid dictionary into (outer key, inner key, value) rows, with column names from ``schema``.

    Duplicate keys resolve to the last occurrence. Empty string values are converted to null.
    """
    outer_key_col, inner_key_col, value_col = schema.names
    latest_df = (
        dictionaries.filter(F.isnotnull("dictionary"))
        .orderBy(F.desc("document_id"))
        .limit(1)
    )
    inner_maps_df = (
        latest_df.select(
            F.posexplode("dictionary").alias("_place", outer_key_col, "_entries")
        )
        .groupBy(outer_key_col)
        .agg(F.max_by("_entries", "_place").alias("_entries"))
    )
    entries_df = (
        inner_maps_df.select(
            outer_key_col,
            F.posexplode("_entries").alias("_place", inner_key_col, value_col),
        )
        .groupBy(outer_key_col, inner_key_col)
        .agg(F.max_by(value_col, "_place").alias(value_col))
    )
    return (
        entries_df.withColumn(value_col, empty_to_null(value_col))
        if schema[value_col].dataType == TEXT
        else entries_df
    )
