"""Ingestion and reporting queries for the feed of disbursed contracts."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators.keyed import merge_upsert
from pledgelake.plans import feed, feed_reports, loans
from pledgelake.session import run_concurrently
from pledgelake.sources.feed_responses import (
    get_invalid_responses,
    land_responses,
    explode_response_rows,
    scan_responses,
    scan_raw_responses,
)
from pledgelake.sources.scratch import create_scratch_dir
from pledgelake.sources.tables import read_input, read_inputs
from pledgelake.sources.warehouse import Warehouse


def _landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = f"{create_scratch_dir(spark, 'landing')}/responses"
    land_responses(read_input(spark, data_dir, "feed_responses"), landing_dir)
    return landing_dir


def _scan_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_responses(spark, _landing_folder(spark, data_dir))


def daily_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the JSON response rows into the date-partitioned feed table by contract number and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    _, responses = run_concurrently(
        spark,
        lambda: feed.bootstrap_feed_table(
            read_input(spark, data_dir, "feed_target"), warehouse
        ),
        lambda: _scan_landed_responses(spark, data_dir),
    )
    feed.ingest_responses(responses, warehouse)
    return warehouse.read(feed.FEED_CONTRACTS)


def feed_first_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the feed table from raw rows and return each daily partition's row count, total amount and key range."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed.ingest_rows(read_input(spark, data_dir, "feed_rows"), warehouse)
    return feed.daily_partition_stats(warehouse.read(feed.FEED_CONTRACTS))


def feed_lookback_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback_days: int = feed.LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert only the feed rows with a transfer date in their pull's lookback window and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed.bootstrap_feed_table(read_input(spark, data_dir, "feed_target"), warehouse)
    feed.ingest_rows(read_input(spark, data_dir, "feed_rows"), warehouse, lookback_days)
    return warehouse.read(feed.FEED_CONTRACTS)


def feed_response_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode valid responses into raw string rows with their positions, and quarantine invalid responses."""
    responses = _scan_landed_responses(spark, data_dir)
    feed.quarantine_invalid_responses(responses, Warehouse(spark, warehouse_dir))
    return explode_response_rows(responses).drop("fetched_at")


def feed_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses without a valid row list, with the failure reason and the date range to refetch."""
    requested_ranges = read_input(spark, data_dir, "feed_responses").select(
        "response_id", "range_start", "range_end"
    )
    return get_invalid_responses(_scan_landed_responses(spark, data_dir)).join(
        requested_ranges, "response_id"
    )


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per day and JSON key to detect schema drift (renamed, dropped or added fields)."""
    return feed_reports.key_drift(
        scan_raw_responses(spark, _landing_folder(spark, data_dir))
    )


def feed_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows that have a contract number, with whitespace trimmed and amounts and dates parsed."""
    return feed.clean_feed_rows(read_input(spark, data_dir, "feed_rows"))


def feed_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source, skipped, upserted and duplicate rows in each pull."""
    return feed_reports.pull_counters(read_input(spark, data_dir, "feed_rows"))


def feed_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge's inserts, updates and unchanged rows, flagging contracts that would change date partition."""
    return feed_reports.merge_changes(
        *read_inputs(spark, data_dir, "feed_rows", "feed_target")
    )


def feed_contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each contract's amount and transfer date, which the upsert does not retain."""
    return feed_reports.contract_history(read_input(spark, data_dir, "feed_rows"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of contracts' first-arrival delays, to help size the lookback window."""
    return feed_reports.arrival_delay_distribution(
        read_input(spark, data_dir, "feed_rows")
    )


def feed_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount and date formats that fail to parse and become null during ingestion."""
    return feed_reports.parse_failures(read_input(spark, data_dir, "feed_rows"))


def borrower_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report borrower retention and loan amounts by weekly cohort and acquisition promo code."""
    raw_rows, target = read_inputs(spark, data_dir, "feed_rows", "feed_target")
    return loans.borrower_cohorts(
        merge_upsert(target, feed.latest_contracts(raw_rows), "contract_no")
    )
