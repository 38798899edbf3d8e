"""Queries that compare the two gold tables, the two sources, the rule sets and the palettes."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators.diff import (
    common_keys,
    diff_summary,
    frequent_changes,
    table_diff,
)
from pledgelake.plans import legacy, reconciliation, upkeep
from pledgelake.plans.lookups import lookup_from_documents
from pledgelake.plans.mart import MART, build_mart
from pledgelake.session import run_concurrently
from pledgelake.sources.tables import read_input, read_inputs, read_mart_inputs
from pledgelake.sources.warehouse import Warehouse


def _build_legacy_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.build_gold(
        *read_inputs(spark, data_dir, "loan_forms", "mapping_documents")
    )


def _build_mart_from_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(*read_mart_inputs(spark, data_dir))


def gold_table_diff(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the legacy gold table and the mart, then save and return their cell-level diff."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: warehouse.replace(legacy.BAG_GOLD, _build_legacy_gold(spark, data_dir)),
        lambda: warehouse.replace(MART, _build_mart_from_inputs(spark, data_dir)),
    )
    return reconciliation.compare_tables(warehouse, legacy.BAG_GOLD.name, MART.name)


def gold_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms and cells that differ between the two gold tables, per column and overall."""
    summary = diff_summary(
        _build_legacy_gold(spark, data_dir),
        _build_mart_from_inputs(spark, data_dir),
        "form_id",
    )
    return summary.withColumnsRenamed(
        {"changed_keys": "changed_forms", "compared_keys": "compared_forms"}
    )


def gold_diff_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's ten most frequent changes between the two gold tables, to show where the rules differ."""
    return frequent_changes(
        table_diff(
            _build_legacy_gold(spark, data_dir),
            _build_mart_from_inputs(spark, data_dir),
            "form_id",
        ),
        places=10,
    )


def source_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level diff of the wide forms table and the contract source, before any rules are applied."""
    forms, contracts = read_inputs(spark, data_dir, "loan_forms", "source_contracts")
    return reconciliation.source_differences(forms, contracts)


def form_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each form id is in one or both source tables, which the cell-level diff can't show."""
    forms, contracts = read_inputs(spark, data_dir, "loan_forms", "source_contracts")
    return reconciliation.form_coverage(contracts, forms)


def gold_common_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form ids present in both gold tables, to track the migration from the legacy table to the mart."""
    return common_keys(
        _build_legacy_gold(spark, data_dir),
        _build_mart_from_inputs(spark, data_dir),
        "form_id",
    )


def grader_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the keyword and percentage graders' scores over all forms."""
    return reconciliation.grader_agreement(read_input(spark, data_dir, "loan_forms"))


def year_decoder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each of the three brand-specific stamp decoders matches the appraiser-entered year."""
    year_codes = lookup_from_documents(
        read_input(spark, data_dir, "mapping_documents"), "year_codes"
    )
    return reconciliation.decoder_agreement(
        read_input(spark, data_dir, "loan_forms"), year_codes
    )


def palette_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize priced contracts that would change colour segment if the JSON palette replaced the lookup table."""
    contracts, current_palette = read_inputs(
        spark, data_dir, "source_contracts", "color_palette"
    )
    proposed_palette = lookup_from_documents(
        read_input(spark, data_dir, "mapping_documents"), "palette"
    )
    return upkeep.palette_change_impact(contracts, current_palette, proposed_palette)
