"""Joins to the two manually maintained lookup tables: the colour palette and the year codes.

Neither join forces a broadcast. Spark broadcasts a lookup table while its size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.operators.columns import fill_unknown


def upper_case_palette_keys(rows: DataFrame) -> DataFrame:
    """Upper-case the palette join keys, ``brand`` and ``color``, without trimming them."""
    return rows.withColumns({"brand": F.upper("brand"), "color": F.upper("color")})


def join_color_segment(
    rows: DataFrame, palette: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Look up ``color_segment`` by brand and colour, defaulting to "Unknown". Duplicate lookup keys fan out rows."""
    normalize = F.upper if ignore_case else F.col
    lookup = palette.select(
        normalize("brand").alias("_brand"),
        normalize("color").alias("_color"),
        "color_segment",
    )
    joined = rows.join(
        lookup,
        [normalize("brand") == F.col("_brand"), normalize("color") == F.col("_color")],
        "left",
    )
    return fill_unknown(joined.drop("_brand", "_color"), "color_segment")


def join_year_code(rows: DataFrame, year_codes: DataFrame) -> DataFrame:
    """Look up ``code_year`` by ``shape_type`` and ``letter`` (null if unmatched). Duplicate lookup keys fan out rows."""
    lookup = year_codes.select("shape_type", "letter", F.col("year").alias("code_year"))
    return rows.join(lookup, ["shape_type", "letter"], "left").select(
        *rows.columns, "code_year"
    )


def deduplicate_palette(palette: DataFrame) -> DataFrame:
    """Keep the minimum segment per upper-cased join key to prevent join fan-out."""
    return (
        upper_case_palette_keys(palette)
        .groupBy("brand", "color")
        .agg(F.min("color_segment").alias("color_segment"))
    )


def deduplicate_year_codes(year_codes: DataFrame) -> DataFrame:
    """Keep the earliest year per join key to prevent join fan-out."""
    return year_codes.groupBy("shape_type", "letter").agg(F.min("year").alias("year"))
