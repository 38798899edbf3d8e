"""Data quality checks that catch problems in the source tables before a build."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.amounts import effective_price
from pledgelake.functions.times import calendar_month
from pledgelake.operators.checks import repeated_keys, require_row_count
from pledgelake.operators.filters import is_active, is_confirmed, is_priced
from pledgelake.operators.joins import skew_safe_semi_join
from pledgelake.plans.daily_build import POSITIVE_ESTIMATE, STAGING_CHECKS
from pledgelake.schemas import LOAN_FORM, MONEY, TEXT, extend_schema
from pledgelake.sources.scratch import materialize, staged
from pledgelake.sources.warehouse import Table, Warehouse

SOURCE_CHECKS = replace(
    STAGING_CHECKS,
    not_empty=True,
    not_null=("form_id", *STAGING_CHECKS.not_null),
    holds=POSITIVE_ESTIMATE,
)
CLEAN_FORMS = Table("silver.clean_forms", LOAN_FORM)
QUARANTINED_FORMS = Table(
    "quarantine.forms", extend_schema(LOAN_FORM, amount=MONEY, reasons=TEXT)
)


def source_report(**tables: DataFrame) -> DataFrame:
    """Return the result of every source check on each of the named tables."""
    reports = [
        SOURCE_CHECKS.failures(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, reports).withColumn("passed", F.col("failures") == 0)


def source_violations(**tables: DataFrame) -> DataFrame:
    """Return the forms that fail row-level source checks, with one row per form and failed check."""
    violations = [
        SOURCE_CHECKS.violations(df).select(
            F.lit(name).alias("table_name"), "check_name", "form_id", "contract_num"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, violations)


def duplicate_forms(contracts: DataFrame) -> DataFrame:
    """Return the total, distinct and priced row counts for each duplicate form id.

    Duplicate ids are found first, so that only their rows are shuffled with all columns.
    """
    duplicates = skew_safe_semi_join(
        contracts, materialize(repeated_keys(contracts, "form_id")), "form_id"
    )
    row_counts = duplicates.groupBy(*contracts.columns).count()
    return row_counts.groupBy("form_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(is_priced(), F.col("count")).otherwise(0)).alias("priced_rows"),
    )


def quarantine_forms(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the active forms into clean and quarantine tables, and return the quarantine table.

    Each quarantined row lists every rule it violates. Neither table is published unless their combined row count
    matches the number of active forms.
    """
    active_forms = forms.filter(is_active())
    duplicate_keys = materialize(repeated_keys(active_forms, "form_id"))
    rules = {
        "form_id_null": F.isnull("form_id"),
        "form_id_repeated": F.isnotnull("row_count"),
        **{f"{column}_null": F.isnull(column) for column in STAGING_CHECKS.not_null},
        "amount_not_positive": effective_price() <= 0,
    }
    with_reasons = active_forms.join(duplicate_keys, "form_id", "left").select(
        *forms.columns,
        effective_price().cast(MONEY).alias("amount"),
        F.concat_ws(
            ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
        ).alias("reasons"),
    )
    with staged(with_reasons) as staged_forms:
        drafts = [
            warehouse.draft(
                CLEAN_FORMS,
                staged_forms.filter(F.col("reasons") == "").select(*forms.columns),
            ),
            warehouse.draft(
                QUARANTINED_FORMS, staged_forms.filter(F.col("reasons") != "")
            ),
        ]
    require_row_count(
        sum(warehouse.read_version(draft).count() for draft in drafts),
        active_forms.count(),
    )
    for draft in drafts:
        warehouse.publish(draft)
    return warehouse.read(QUARANTINED_FORMS)


def extract_funnel(contracts: DataFrame) -> DataFrame:
    """Return monthly counts of source rows, rows dropped by each extract filter, and rows extracted."""
    outcome = (
        F.when(is_priced(), "extracted")
        .when(is_active() & is_confirmed(), "no_price")
        .when(is_active(), "unconfirmed")
        .otherwise("inactive")
    )
    outcomes = ("inactive", "unconfirmed", "no_price", "extracted")
    return (
        contracts.select(
            calendar_month("transaction_date").alias("month"), outcome.alias("fate")
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("source_rows"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
        )
    )
