"""Queries for cleaning free-text item descriptions and for entity resolution of models and items."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.text import format_word_caps
from pledgelake.plans import identity, loan_tracing, loans
from pledgelake.schemas import ITEM_COLUMNS
from pledgelake.sources.tables import read_input, read_inputs


def word_caps_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and capitalization in each contract's item description, preserving all-caps words."""
    contracts = read_input(spark, data_dir, "source_contracts")
    return contracts.select(
        "form_id",
        *(format_word_caps(contracts[name]).alias(name) for name in ITEM_COLUMNS)
    )


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each brand's model spellings transitively at edit distance 1 and pick a canonical one per cluster."""
    return identity.cluster_model_spellings(
        read_input(spark, data_dir, "source_contracts")
    )


def returning_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each form to a physical item id by transitively linking shared photos and serial numbers."""
    return identity.resolve_item_ids(read_input(spark, data_dir, "source_contracts"))


def double_pledged_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forms that pledge an item before its earlier pledge is due, indicating either a renewal or fraud."""
    return loans.find_double_pledges(read_input(spark, data_dir, "loan_forms"))


def unmatched_loan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link disbursed loans to forms by item description when no form has a matching contract number."""
    return loan_tracing.link_loans_to_forms(
        *read_inputs(spark, data_dir, "feed_target", "source_contracts")
    )
