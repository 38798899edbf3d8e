"""Reports on prices, comparable deals, loans and their collateral."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.plans import loans, mart_reports, prices
from pledgelake.plans.mart import build_mart
from pledgelake.sources.tables import read_input, read_inputs, read_mart_inputs
from pledgelake.sources.warehouse import Warehouse


def segment_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the mart by brand and the three segment columns, computing price totals and exact medians."""
    return mart_reports.price_cube(build_mart(*read_mart_inputs(spark, data_dir)))


def value_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value retention by brand and item age, using the mart's product years."""
    return mart_reports.value_by_age(build_mart(*read_mart_inputs(spark, data_dir)))


def mart_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the mart's brand and segment distributions against all prior months."""
    return mart_reports.segment_drift(build_mart(*read_mart_inputs(spark, data_dir)))


def top_models_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 models by total price, with the month-over-month change in median price."""
    return prices.top_models_by_month(read_input(spark, data_dir, "source_contracts"))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of appraisers' estimates against confirmed prices, per brand and month."""
    return prices.estimate_accuracy(read_input(spark, data_dir, "source_contracts"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed prices that are over three times, or under a third of, their model's median."""
    return prices.price_outliers(read_input(spark, data_dir, "source_contracts"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles per model, as a quick price guide."""
    return prices.price_guide(read_input(spark, data_dir, "source_contracts"))


def trailing_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced contract with its model's price range and exact median over the preceding 90 days."""
    return prices.trailing_comparables(read_input(spark, data_dir, "source_contracts"))


def latest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent prior deals of the same model for each unpriced form."""
    return prices.latest_comparables(read_input(spark, data_dir, "source_contracts"))


def loan_cover_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each disbursed loan against its priced items to find missing or insufficient collateral."""
    return loans.loan_collateral_coverage(
        *read_inputs(spark, data_dir, "feed_target", "source_contracts")
    )


def loan_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disbursed loan with its model's latest market price as of the transfer date."""
    disbursed_loans, contracts = read_inputs(
        spark, data_dir, "feed_target", "source_contracts"
    )
    return loans.loan_market_value(disbursed_loans, contracts)


def contract_running_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of priced collateral per contract, and each item's share of the contract total."""
    return loans.running_exposure(read_input(spark, data_dir, "source_contracts"))


def loan_book_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily disbursed, matured and outstanding loan amounts per item type."""
    return loans.loan_book(read_input(spark, data_dir, "loan_forms"))


def approx_active_contracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct contracts per day and per trailing 30-day window."""
    contracts = read_input(spark, data_dir, "source_contracts")
    return loans.estimate_trailing_contracts(
        loans.store_daily_sketches(contracts, Warehouse(spark, warehouse_dir))
    )
