"""Legacy pipeline that loads bags from the wide forms table into the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.amounts import effective_price
from pledgelake.functions.years import plate_segment
from pledgelake.operators.columns import (
    cast_columns,
    empty_text_to_null,
    fill_unknown,
    snake_case_columns,
)
from pledgelake.operators.dating import (
    audit_stamp_year,
    decode_letter_stamp,
    decode_serial_year,
)
from pledgelake.operators.filters import (
    filter_category,
    filter_unmapped,
    filter_usable_amount,
)
from pledgelake.operators.grading import fill_scores, grade_by_percent, median_score
from pledgelake.operators.joins import attach_scalar
from pledgelake.operators.lookups import join_color_segment
from pledgelake.operators.profiles import amount_profile
from pledgelake.operators.tuning import split_generated_code
from pledgelake.plans.lookups import lookups_from_documents
from pledgelake.rules import LETTER_BRAND
from pledgelake.schemas import LEGACY_GOLD, LEGACY_SILVER, LOAN_FORM, STAMP_COLUMN
from pledgelake.session import run_concurrently
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table, Warehouse

BAG_BULK_LOAD = Table("exports.bag_forms", LOAN_FORM, format="bulk_csv")
BAG_BRONZE = Table("bronze.bag_forms", LOAN_FORM)
BAG_SILVER = Table("silver.bag_forms", LEGACY_SILVER)
BAG_GOLD = Table("gold.bag_prices", LEGACY_GOLD)
BAG_AMOUNTS = Table("reports.bag_amounts")
STAMP_AUDIT = Table("reports.stamp_audit")
UNRESOLVED_STAMPS = Table("reports.unresolved_stamps")


def _write_snapshot(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Write a Parquet snapshot before loading, so that a failed load can be debugged and retried."""
    warehouse.ensure(table)
    return warehouse.replace(
        Table(f"snapshots.{table.name.replace('.', '_')}", table.schema), df
    )


def publish_bronze(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load active bags into bronze via bulk-load CSV files and return the table."""
    bags = _write_snapshot(warehouse, BAG_BRONZE, filter_category(forms))
    return warehouse.replace(BAG_BRONZE, warehouse.replace(BAG_BULK_LOAD, bags))


def build_silver(forms: DataFrame) -> DataFrame:
    """Filter to active bags and cast them to the 14-column legacy silver schema."""
    return cast_columns(filter_category(snake_case_columns(forms)), LEGACY_SILVER)


def publish_silver(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the silver table, converting empty strings to null."""
    return warehouse.replace(
        BAG_SILVER,
        _write_snapshot(warehouse, BAG_SILVER, empty_text_to_null(build_silver(forms))),
    )


def bag_amount_profile(forms: DataFrame) -> DataFrame:
    """Count the active bags that the gold filter keeps and those it drops for a null or zero amount."""
    return amount_profile(build_silver(forms), effective_price())


def _grade_bags(forms: DataFrame) -> DataFrame:
    return grade_by_percent(
        build_silver(forms).withColumn("estimate_amount", effective_price())
    )


def count_bags_by_score_and_sign(forms: DataFrame) -> DataFrame:
    """Count active bags by ``score`` and amount ``sign``, as input to the median score and the amount profile."""
    sign = F.signum("estimate_amount").alias("sign")
    return (
        _grade_bags(forms).groupBy("score", sign).agg(F.count("*").alias("row_count"))
    )


def build_gold(
    forms: DataFrame, documents: DataFrame, bag_counts: DataFrame | None = None
) -> DataFrame:
    """Build pricing features for active bags using the legacy rules, reading both lookups from JSON documents.

    Unlike the mart's rules, these grade by percentage band, match colours case-sensitively, derive the year for only
    two brands, keep negative amounts and have no default score. Pass the result of ``count_bags_by_score_and_sign``
    as ``bag_counts`` to avoid recomputing it.
    """
    palette, codes = lookups_from_documents(documents)
    usable_counts = filter_usable_amount(
        count_bags_by_score_and_sign(forms) if bag_counts is None else bag_counts,
        "sign",
        keep_negative=True,
    )
    features = (
        _grade_bags(forms)
        .transform(filter_usable_amount, "estimate_amount", keep_negative=True)
        .transform(
            attach_scalar, "median_score", median_score(usable_counts, default=None)
        )
        .transform(fill_scores, F.col("median_score"))
        .transform(join_color_segment, palette, ignore_case=False)
        .transform(split_generated_code)
        .transform(decode_serial_year)
        .transform(decode_letter_stamp, codes)
        .transform(fill_unknown, "product_year", "year_letter")
        .withColumn("condition", F.col("label"))
        .withColumn(
            "product_year_segment", plate_segment(F.col("brand"), F.col("product_year"))
        )
    )
    return empty_text_to_null(features.select(*LEGACY_GOLD.names))


def publish_gold(
    forms: DataFrame, documents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the legacy gold table and its amount profile, and return the table.

    A failed load leaves the gold table unchanged.
    """
    bag_counts = count_bags_by_score_and_sign(forms)
    bag_counts = create_local_df(
        warehouse.spark, bag_counts.collect(), bag_counts.schema
    )
    _, snapshot = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            BAG_AMOUNTS, amount_profile(bag_counts, F.col("sign"), F.col("row_count"))
        ),
        lambda: _write_snapshot(
            warehouse, BAG_GOLD, build_gold(forms, documents, bag_counts)
        ),
    )
    return warehouse.replace(BAG_GOLD, snapshot)


def audit_stamps(forms: DataFrame, brand: str = LETTER_BRAND) -> DataFrame:
    """Look up the year and date letter in the era tables for each active bag of the given brand."""
    audited = audit_stamp_year(filter_category(forms, brand=brand))
    return audited.select(
        "form_id", "contract_num", STAMP_COLUMN, "year_mapping", "year_letter"
    )


def unresolved_stamps(audit: DataFrame) -> DataFrame:
    """Return the audited forms whose stamp could not be mapped to a year."""
    return filter_unmapped(audit, "year_mapping").drop("year_mapping")


def publish_stamp_audit(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the stamp audit and its unresolved forms to separate tables, and return the audit."""
    audit = warehouse.replace(STAMP_AUDIT, audit_stamps(forms))
    warehouse.replace(UNRESOLVED_STAMPS, unresolved_stamps(audit))
    return audit


def unresolved_spellings(audit: DataFrame) -> DataFrame:
    """Return each unresolved stamp with its row count and an example form ID."""
    by_stamp = unresolved_stamps(audit).groupBy(STAMP_COLUMN, "year_letter")
    return by_stamp.agg(
        F.count("*").alias("row_count"), F.min("form_id").alias("first_form_id")
    )
