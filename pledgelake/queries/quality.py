"""Data quality checks and profiles for the source and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators import profiles
from pledgelake.operators.filters import filter_category
from pledgelake.plans import legacy, quality, upkeep
from pledgelake.sources.tables import read_input, read_inputs, read_mart_inputs
from pledgelake.sources.warehouse import Warehouse


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_input(spark, data_dir, name)
        for name in ("source_contracts", "loan_forms")
    }


def source_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-empty, uniqueness, not-null and positive-amount checks on both unfiltered source tables."""
    return quality.source_report(**_read_source_tables(spark, data_dir))


def source_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms that fail a not-null or positive-amount check, so they can be corrected at the source."""
    return quality.source_violations(**_read_source_tables(spark, data_dir))


def duplicate_form_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate form IDs, distinguishing exact duplicates from conflicting records."""
    return quality.duplicate_forms(read_input(spark, data_dir, "source_contracts"))


def quarantine_bad_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split active forms into clean and quarantine tables, and return the quarantined forms with failure reasons."""
    quarantined = quality.quarantine_forms(
        read_input(spark, data_dir, "loan_forms"), Warehouse(spark, warehouse_dir)
    )
    return quarantined.select("form_id", "contract_num", "amount", "reasons")


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows extracted to bronze and those dropped by each filter, per month."""
    return quality.extract_funnel(read_input(spark, data_dir, "source_contracts"))


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys in both lookup tables, and count the contracts each would fan out in the mart."""
    return upkeep.lookup_conflicts(*read_mart_inputs(spark, data_dir))


def palette_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand and colour pairs missing from the palette, with the total price of the affected contracts."""
    contracts, palette = read_inputs(
        spark, data_dir, "source_contracts", "color_palette"
    )
    return upkeep.palette_gaps(contracts, palette)


def year_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stamp letter's year in the lookup table with the year that appraisers enter most often."""
    return upkeep.audit_year_codes(
        *read_inputs(spark, data_dir, "source_contracts", "year_codes")
    )


def condition_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of keyword rules that match the same conditions, where rule precedence decides the grade."""
    return upkeep.rule_overlaps(read_input(spark, data_dir, "source_contracts"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null, null and blank counts of each ``loan_forms`` column."""
    return profiles.column_profile(read_input(spark, data_dir, "loan_forms"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each ``loan_forms`` column."""
    return profiles.column_cardinality(read_input(spark, data_dir, "loan_forms"))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, zero and usable amounts among active bags, before the gold filter is applied."""
    return legacy.bag_amount_profile(read_input(spark, data_dir, "loan_forms"))


def condition_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw condition value among active bags, least frequent first."""
    return profiles.value_counts(
        filter_category(read_input(spark, data_dir, "loan_forms")), "condition"
    )


def approx_frequent_ungraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent condition values that match no keyword rule, as candidates for new rules."""
    return upkeep.frequent_ungraded_conditions(
        read_input(spark, data_dir, "source_contracts")
    )
