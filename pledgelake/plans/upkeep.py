"""Reports on missing or incorrect entries in the manually maintained palette, year codes and grading rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.conditions import keyword_score, keyword_scores
from pledgelake.functions.stamps import extract_year
from pledgelake.functions.text import normalize_name, full_match_pattern
from pledgelake.functions.years import year_number
from pledgelake.operators.dating import classify_stamp
from pledgelake.operators.filters import is_priced
from pledgelake.operators.joins import attach
from pledgelake.operators.lookups import (
    join_color_segment,
    deduplicate_year_codes,
    deduplicate_palette,
    upper_case_palette_keys,
)
from pledgelake.operators.profiles import frequent_values
from pledgelake.rules import LETTER_BRAND


def lookup_conflicts(
    contracts: DataFrame, palette: DataFrame, year_codes: DataFrame
) -> DataFrame:
    """Return duplicate lookup keys and the number of priced contracts each would duplicate in the mart."""
    priced = contracts.filter(is_priced())
    palette_conflicts = _find_key_conflicts(
        "color_palette",
        upper_case_palette_keys(palette),
        upper_case_palette_keys(priced),
    )
    return palette_conflicts.union(
        _find_key_conflicts("year_codes", year_codes, classify_stamp(priced))
    )


def _find_key_conflicts(
    name: str, lookup: DataFrame, contracts: DataFrame
) -> DataFrame:
    *join_keys, value_column = lookup.columns
    duplicate_keys = (
        lookup.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct(F.struct(value_column)).alias("distinct_values"),
        )
        .filter(F.col("lookup_rows") > 1)
    )
    contract_counts = contracts.groupBy(*join_keys).agg(
        F.count("*").alias("contract_rows")
    )
    conflicts = attach(duplicate_keys, contract_counts, join_keys, "left").fillna(
        0, ["contract_rows"]
    )
    return conflicts.withColumnsRenamed(
        dict(zip(join_keys, ("key_a", "key_b")))
    ).select(F.lit(name).alias("lookup"), "*")


def _aggregate_by_brand_and_color(contracts: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``price_total`` of priced contracts per upper-cased brand and colour."""
    grouped = upper_case_palette_keys(contracts.filter(is_priced())).groupBy(
        "brand", "color"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("actual_price").alias("price_total")
    )


def palette_gaps(contracts: DataFrame, palette: DataFrame) -> DataFrame:
    """Return priced brand and colour pairs missing from the palette, flagging those that would match if trimmed."""
    join_keys = ["brand", "color"]
    palette_keys = upper_case_palette_keys(palette).select(*join_keys).dropna()
    trimmed = {"trimmed_brand": F.trim("brand"), "trimmed_color": F.trim("color")}
    trimmed_keys = (
        palette_keys.withColumns(trimmed)
        .select(*trimmed, F.lit(True).alias("trim_would_match"))
        .distinct()
    )
    unmatched = attach(
        _aggregate_by_brand_and_color(contracts).dropna(subset=join_keys),
        palette_keys,
        join_keys,
        "left_anti",
    ).withColumns(trimmed)
    return (
        attach(unmatched, trimmed_keys, list(trimmed), "left")
        .drop(*trimmed)
        .fillna(False, ["trim_would_match"])
    )


def palette_change_impact(
    contracts: DataFrame, old_palette: DataFrame, new_palette: DataFrame
) -> DataFrame:
    """Return the count and value of priced contracts per brand that would change colour segment under a new palette."""
    totals = _aggregate_by_brand_and_color(contracts)
    for column, palette in (("old_segment", old_palette), ("new_segment", new_palette)):
        totals = join_color_segment(
            totals, deduplicate_palette(palette)
        ).withColumnRenamed("color_segment", column)
    return (
        totals.filter(F.col("old_segment") != F.col("new_segment"))
        .groupBy("brand", "old_segment", "new_segment")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("price_total").alias("price_total"),
        )
    )


def audit_year_codes(
    contracts: DataFrame, year_codes: DataFrame, brand: str = LETTER_BRAND
) -> DataFrame:
    """Compare each shape and letter's ``code_year`` with the year appraisers enter most often (``usual_year``).

    The audit uses the brand's forms that have an entered year and no explicit year in the stamp. The mart looks up a
    stamp by its first letter, but a form can validate the code only if that is the stamp's only standalone letter.
    Other forms, such as "SQUARE G" looked up under S, are counted as ``unreadable_forms``.

    For keys with readable forms, ``finding`` is "confirmed", "disputed" or, if there is no code year, "missing".
    Otherwise it is "untested" for a key in the lookup, and "unreadable" for a key produced only by misparsed stamps.
    """
    join_keys = ["shape_type", "letter"]
    entered_year = F.col("entered")
    code_year = F.col("code_year")
    stamp = F.col("normalized_stamp")
    year = year_number(F.trim("product_year"))
    is_readable = stamp.rlike(
        full_match_pattern("[^A-Z]*+[A-Z](?:[^A-Z]++[A-Z]{2,}+)*+[^A-Z]*+")
    )
    year_counts = (
        classify_stamp(contracts.filter(normalize_name("brand") == brand))
        .filter(F.isnotnull("letter") & year.isNotNull() & extract_year(stamp).isNull())
        .groupBy(*join_keys, F.when(is_readable, year).alias("entered"))
        .count()
    )
    lookup = (
        deduplicate_year_codes(year_codes)
        .dropna(subset=join_keys)
        .withColumnRenamed("year", "code_year")
    )

    def count_forms(predicate: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(predicate, F.col("count"))))

    code_stats = (
        year_counts.join(lookup.withColumn("_listed", F.lit(True)), join_keys, "full")
        .groupBy(*join_keys, "code_year", "_listed")
        .agg(
            F.max_by(
                entered_year, F.struct(entered_year.isNotNull(), "count", -entered_year)
            ).alias("usual_year"),
            count_forms(entered_year.isNotNull()).alias("dated_forms"),
            count_forms(entered_year == code_year).alias("agreeing_forms"),
            count_forms(entered_year.isNull()).alias("unreadable_forms"),
        )
    )
    finding = (
        F.when(
            F.isnull("usual_year"),
            F.when(F.col("_listed"), "untested").otherwise("unreadable"),
        )
        .when(code_year.isNull(), "missing")
        .when(code_year == F.col("usual_year"), "confirmed")
    )
    return code_stats.withColumn("finding", finding.otherwise("disputed")).drop(
        "_listed"
    )


def frequent_ungraded_conditions(
    contracts: DataFrame, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Return the condition texts that make up at least ``min_share`` of those not matched by any keyword rule."""
    ungraded_text = F.when(
        keyword_score("condition").isNull(), F.trim(F.lower("condition"))
    )
    frequent = frequent_values(
        contracts.select(ungraded_text.alias("wording")),
        "wording",
        min_share,
        tolerance,
    )
    return frequent.withColumnRenamed("total_rows", "ungraded_rows")


def rule_overlaps(contracts: DataFrame) -> DataFrame:
    """Count the conditions that are assigned a ``score`` but also match a keyword for an ``overruled_score``.

    Rule order alone resolves these overlaps, e.g. "damaged" is graded as "aged". ``example`` is the shortest matching
    condition text.
    """
    scores = F.col("scores")
    return (
        contracts.select("condition", keyword_scores("condition").alias("scores"))
        .withColumn("overruled_score", F.explode(F.slice(scores, 2, F.size(scores))))
        .groupBy(F.get(scores, 0).alias("score"), "overruled_score")
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("condition", F.struct(F.length("condition"), "condition")).alias(
                "example"
            ),
        )
    )
