"""The daily pipeline from the contract source to the published mart, with blocking data quality checks."""

from enum import Enum
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.operators.checks import Checks, ChecksFailed
from pledgelake.plans.bronze import BRONZE, EXTRACT_CHECK_NAMES, load_bronze
from pledgelake.plans.lookups import PALETTE, YEAR_CODES
from pledgelake.plans.mart import MART, SilverModels
from pledgelake.schemas import BIGINT, TEXT, schema
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table, Warehouse

POSITIVE_ESTIMATE = {"estimate_amount_positive": "estimate_amount > 0"}
STAGING_CHECKS = Checks(
    unique=("form_id",), not_null=("brand", "model", "sub_model", "condition")
)
FEATURE_CHECKS = Checks(
    not_null=(
        "product_year",
        "estimate_amount",
        "color_segment",
        "year_letter",
        "product_year_segment",
        "condition_score",
        "condition_segment",
    ),
    holds=POSITIVE_ESTIMATE,
)
CHECKS_BY_STAGE = {
    "extract": EXTRACT_CHECK_NAMES,
    "load": ("row_count",),
    "staging": STAGING_CHECKS.names,
    "features": FEATURE_CHECKS.names,
}
CHECK_REPORT = schema(
    stage=TEXT, check_name=TEXT, failures=BIGINT, outcome=TEXT, published_rows=BIGINT
)


class BuildStep(Enum):
    """Steps after which a run can be stopped early."""

    BRONZE_LOADED = "bronze-loaded"
    MART_WRITTEN = "mart-written"


def run_daily_build(
    contracts: DataFrame,
    palette: DataFrame,
    year_codes: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    stop_after: BuildStep | None = None,
) -> None:
    """Load the bronze and lookup tables, validate staging, then write, validate and publish the mart.

    The first stage with a failed check raises ``ChecksFailed``, and readers continue to see the previous mart.
    Rerunning with the same ``run_id`` skips the tables that the run has already published.
    """
    run_metadata = {"run_id": run_id or uuid4().hex}

    def needs_refresh(table: Table) -> bool:
        return warehouse.notes(table) != run_metadata

    if needs_refresh(BRONZE):
        load_bronze(contracts, warehouse, run_metadata)
    if stop_after is BuildStep.BRONZE_LOADED:
        return
    for lookup_table, lookup_df in ((PALETTE, palette), (YEAR_CODES, year_codes)):
        if needs_refresh(lookup_table):
            warehouse.replace(lookup_table, lookup_df, notes=run_metadata)
    models = register_silver_views(warehouse)
    if needs_refresh(MART):
        STAGING_CHECKS.require("staging", models.staging)
        mart_draft = warehouse.draft(
            MART,
            models.features,
            partial(FEATURE_CHECKS.require, "features"),
            run_metadata,
        )
        if stop_after is not BuildStep.MART_WRITTEN:
            warehouse.publish(mart_draft)


def register_silver_views(warehouse: Warehouse) -> SilverModels:
    """Register the mart's intermediate models as silver views over the stored bronze and lookup tables."""
    models = SilverModels(
        warehouse.read(BRONZE), warehouse.read(PALETTE), warehouse.read(YEAR_CODES)
    )
    models.expose(warehouse)
    return models


def check_report(warehouse: Warehouse, error: ChecksFailed | None = None) -> DataFrame:
    """Return one row per check with its outcome and the published mart's row count. Pass ``error`` for a failed run."""
    published_rows = warehouse.read(MART).count()
    report_rows, stage_reached = [], True
    for stage, check_names in CHECKS_BY_STAGE.items():
        failure_counts = error.failures if error and error.stage == stage else {}
        for check_name in check_names:
            failures = failure_counts.get(check_name, 0) if stage_reached else None
            outcome = (
                "skipped" if failures is None else "failed" if failures else "passed"
            )
            report_rows.append((stage, check_name, failures, outcome, published_rows))
        stage_reached = stage_reached and not failure_counts
    return create_local_df(warehouse.spark, report_rows, CHECK_REPORT)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct form count and total amount of each table written by the daily build."""

    def compute_totals(
        table_name: str, table: Table, amount_col: str | None = None
    ) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        return warehouse.read(table).agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.count_distinct("form_id") if amount_col else zero).alias(
                "distinct_forms"
            ),
            (F.coalesce(F.sum(amount_col), zero) if amount_col else zero).alias(
                "amount_total"
            ),
        )

    table_totals = [
        compute_totals("bronze", BRONZE, "actual_price"),
        compute_totals("color_palette", PALETTE),
        compute_totals("year_codes", YEAR_CODES),
        compute_totals("mart", MART, "estimate_amount"),
    ]
    return reduce(DataFrame.union, table_totals)
