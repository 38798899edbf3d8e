"""Queries for contract CSV ingestion, exports and completion messages."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.plans import deliveries, exports
from pledgelake.sources.scratch import create_scratch_dir
from pledgelake.sources.tables import read_input, read_inputs
from pledgelake.sources.warehouse import Warehouse
from pledgelake.sources.whole_files import land_files, scan_files


def _scan_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = f"{create_scratch_dir(spark, 'landing')}/contracts"
    land_files(read_input(spark, data_dir, "contract_files"), landing_dir)
    return scan_files(spark, landing_dir)


def source_csv_bootstrap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap a warehouse from CSV files, rejecting any file with an invalid record, and return its source table."""
    return deliveries.bootstrap(
        _scan_landed_files(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def csv_lenient_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV files, setting invalid numbers and timestamps to null and quarantining malformed records."""
    return deliveries.load_leniently(
        _scan_landed_files(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records per delivered CSV file and flag duplicate deliveries."""
    return deliveries.audit_files(read_input(spark, data_dir, "contract_files"))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV header names in snake case, flagging name collisions and schema mismatches."""
    return deliveries.audit_headers(read_input(spark, data_dir, "contract_files"))


def sorted_contract_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all contracts to CSV files with headers, globally sorted by form id, and return them with their rank."""
    return exports.export_sorted(
        read_input(spark, data_dir, "source_contracts"), Warehouse(spark, warehouse_dir)
    )


def requested_form_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full source rows for the forms listed in sync requests."""
    contracts, requests = read_inputs(
        spark, data_dir, "source_contracts", "sync_requests"
    )
    return exports.requested_forms(contracts, requests)


def sync_request_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a completion message for each sync request and report which of its forms qualify for the mart."""
    contracts, requests = read_inputs(
        spark, data_dir, "source_contracts", "sync_requests"
    )
    exports.write_completion_messages(requests, Warehouse(spark, warehouse_dir))
    return exports.request_outcomes(contracts, requests)
