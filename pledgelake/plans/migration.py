"""Migrate forms that exist only in the legacy wide table into the contract source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.times import to_utc_timestamp_ntz
from pledgelake.operators.checks import require_row_count
from pledgelake.operators.filters import is_priced
from pledgelake.plans.daily_build import STAGING_CHECKS
from pledgelake.plans.deliveries import SOURCE
from pledgelake.schemas import LOAN_FORM, SOURCE_CONTRACT, TEXT, extend_schema
from pledgelake.sources.scratch import staged
from pledgelake.sources.warehouse import Table, Warehouse

UNMIGRATED_FORMS = Table(
    "quarantine.unmigrated_forms", extend_schema(LOAN_FORM, reasons=TEXT)
)


def migrate_forms(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the latest version of each form missing from the source table, and return that table.

    A form is quarantined if its latest versions conflict, if its estimate overflows the source column, or if it is
    priced but would fail the daily build's checks. Those versions, and rows with a null form id, are stored with their
    failure reasons. Existing contracts are never rewritten, and new rows are published only if row counts reconcile.
    """
    existing = warehouse.read(SOURCE)
    missing = _latest_versions(forms).join(
        existing.select("form_id").distinct(), "form_id", "left_anti"
    )
    with staged(missing.withColumn("reasons", _quarantine_reasons())) as staged_forms:
        invalid = staged_forms.filter(F.col("reasons") != "").select(
            "form_id", F.col("updated_at").alias("_latest"), "reasons"
        )
        invalid_versions = (
            forms.join(invalid, "form_id")
            .filter(F.equal_null("updated_at", "_latest"))
            .drop("_latest")
        )
        null_id_forms = forms.filter(F.isnull("form_id")).withColumn(
            "reasons", F.lit("form_id_null")
        )
        warehouse.replace(UNMIGRATED_FORMS, null_id_forms.unionByName(invalid_versions))

        new_contracts = staged_forms.filter(F.col("reasons") == "").to(SOURCE_CONTRACT)
        expected_count = existing.count() + new_contracts.count()
        warehouse.append(
            SOURCE,
            new_contracts,
            audit=lambda df: require_row_count(df.count(), expected_count),
        )
    return warehouse.read(SOURCE)


def _latest_versions(forms: DataFrame) -> DataFrame:
    """Return the latest version of each form, with the source columns and ``updated_at``.

    ``differs`` flags forms that have conflicting versions at that timestamp.
    """
    conversions = {
        "transaction_date": to_utc_timestamp_ntz("transaction_date"),
        "estimate_amount": F.round("estimate_amount"),
    }
    row = F.struct(*SOURCE_CONTRACT.names)
    versions = (
        forms.filter(F.isnotnull("form_id"))
        .withColumns(conversions)
        .groupBy("form_id", "updated_at")
    )
    versions = versions.agg(
        F.min(row).alias("row"), (F.min(row) != F.max(row)).alias("differs")
    )
    latest = versions.groupBy("form_id").agg(
        F.max(F.struct("updated_at", "differs", "row")).alias("edit")
    )
    return latest.select("edit.row.*", "edit.updated_at", "edit.differs")


def _quarantine_reasons() -> Column:
    rules = {
        "latest_edits_differ": F.col("differs"),
        "estimate_out_of_range": ~F.col("estimate_amount").between(-(2**31), 2**31 - 1),
        **{
            f"{column}_null": is_priced() & F.isnull(column)
            for column in STAGING_CHECKS.not_null
        },
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
