"""Streaming jobs, each backfilled from a stored table in several batches with a restart in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgelake.plans.feed import bootstrap_feed_table
from pledgelake.sources.tables import read_input
from pledgelake.sources.warehouse import Warehouse
from pledgelake.streaming import feed, forms
from pledgelake.streaming.backfill import FILE_LANDING, RESPONSE_LANDING, backfill


def _read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "palette": read_input(spark, data_dir, "color_palette"),
        "codes": read_input(spark, data_dir, "year_codes"),
    }


def stream_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert feed rows into the feed table as they arrive, in any order, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_feed_table(
        read_input(spark, data_dir, "feed_target"), warehouse, feed.LIVE_CONTRACTS.table
    )
    backfill(
        read_input(spark, data_dir, "feed_rows"),
        warehouse,
        "feed_upsert",
        feed.upsert_contracts,
    )
    return feed.LIVE_CONTRACTS.current(warehouse).drop("arrival_id")


def stream_feed_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich incoming feed rows with colour segment and product year, and return all rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = partial(feed.enrich_rows, **_read_lookups(spark, data_dir))
    backfill(read_input(spark, data_dir, "feed_rows"), warehouse, "feed_features", job)
    return warehouse.read(feed.FEED_FEATURES)


def stream_daily_payouts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain and return daily payout totals, handling duplicate contracts, updates and date changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(
        read_input(spark, data_dir, "feed_rows"),
        warehouse,
        "daily_payouts",
        feed.total_payouts,
    )
    return warehouse.read(feed.DAILY_PAYOUTS)


def stream_feed_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count invalid, empty and overlapping feed responses over a sliding two-day window, and return the metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_input(spark, data_dir, "feed_responses")
    backfill(responses, warehouse, "feed_health", feed.monitor_health, RESPONSE_LANDING)
    return warehouse.read(feed.FEED_HEALTH)


def stream_csv_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the priced contracts from each incoming CSV file to bronze exactly once, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_input(spark, data_dir, "contract_files")
    backfill(
        files, warehouse, "delivered_contracts", forms.load_deliveries, FILE_LANDING
    )
    return warehouse.read(forms.DELIVERED_BRONZE)


def stream_pricing_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the pricing mart as contracts arrive, recomputing imputed scores as needed, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = partial(forms.maintain_mart, **_read_lookups(spark, data_dir))
    backfill(
        read_input(spark, data_dir, "source_contracts"), warehouse, "pricing_mart", job
    )
    return warehouse.read(forms.LIVE_MART).drop("imputed")


def stream_latest_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate out-of-order forms to their latest version, and return the ordering columns and occurrence counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(
        read_input(spark, data_dir, "loan_forms"),
        warehouse,
        "latest_forms",
        forms.keep_latest_forms,
    )
    return forms.LATEST_FORMS.current(warehouse).select(
        "form_id", "updated_at", "actual_price", "status", "sightings"
    )
