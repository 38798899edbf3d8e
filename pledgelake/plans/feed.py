"""Ingest the feed of disbursed contracts into a table with one row per contract."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pledgelake.functions.parsing import parse_as
from pledgelake.functions.text import blank_to_null
from pledgelake.functions.times import to_utc_date
from pledgelake.operators.filters import filter_lookback, filter_valid_key
from pledgelake.operators.keyed import dedup_keep_last, ingest_counters
from pledgelake.plans.upserts import upsert
from pledgelake.schemas import BIGINT, FEED_CONTRACT, FEED_KEYS, TIMESTAMP, TEXT, schema
from pledgelake.session import run_concurrently
from pledgelake.sources.feed_responses import (
    get_invalid_responses,
    explode_response_rows,
)
from pledgelake.sources.scratch import cached
from pledgelake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

FEED_CONTRACTS = Table(
    "bronze.feed_contracts",
    FEED_CONTRACT,
    partition_by="transfer_date",
    cluster_by="contract_no",
)
INVALID_RESPONSES = Table(
    "quarantine.feed_responses",
    schema(response_id=BIGINT, fetched_at=TIMESTAMP, fault=TEXT),
)
INGEST_COUNTERS = Table("reports.feed_ingest")
LOOKBACK_DAYS = 2

# Ordering columns for deduplication: for already flattened rows, and for rows nested in responses.
ARRIVAL_ORDER = ("arrival_id",)
RESPONSE_ORDER = ("response_id", "position")
_KEY_AND_PARTITION_FIELDS = (FEED_CONTRACTS.cluster_by, FEED_CONTRACTS.partition_by)


def clean_field(name: str) -> Column:
    """Parse a raw feed field to its target type. Strings are trimmed; blank or unparseable values become null."""
    data_type = FEED_CONTRACT[name].dataType
    return (
        blank_to_null(name, all_white_space=True)
        if data_type == TEXT
        else parse_as(F.col(name), data_type)
    )


def _clean_key_and_partition_fields(
    raw: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    timestamp_col: str = "pulled_at",
) -> DataFrame:
    """Drop rows without a contract number and clean only the key and partition columns."""
    fields = [
        clean_field(name).alias(name) if name in _KEY_AND_PARTITION_FIELDS else name
        for name in FEED_KEYS
    ]
    return filter_valid_key(raw, "contract_no").select(
        *order_by, *fields, F.col(timestamp_col).alias("ingested_at")
    )


def _clean_remaining_fields(placed: DataFrame) -> DataFrame:
    """Clean the remaining columns. Pulls overlap, so run this after any deduplication to avoid wasted work."""
    return placed.withColumns(
        {
            name: clean_field(name)
            for name in FEED_KEYS
            if name not in _KEY_AND_PARTITION_FIELDS
        }
    )


def clean_feed_rows(raw: DataFrame) -> DataFrame:
    """Return typed feed rows that have a contract number, including ``arrival_id`` and ``ingested_at``."""
    return _clean_remaining_fields(_clean_key_and_partition_fields(raw))


def latest_contracts(raw: DataFrame) -> DataFrame:
    """Return the latest cleaned row for each contract by arrival order, regardless of its dates."""
    return _clean_remaining_fields(
        dedup_keep_last(
            _clean_key_and_partition_fields(raw), "contract_no", ARRIVAL_ORDER
        )
    ).drop(*ARRIVAL_ORDER)


def bootstrap_feed_table(
    existing_contracts: DataFrame, warehouse: Warehouse, table: Table = FEED_CONTRACTS
) -> None:
    """Initialise a feed table from contracts ingested elsewhere, unless the table already exists.

    Columns missing from ``existing_contracts`` are filled with null.
    """
    if warehouse.current(table) is None:
        warehouse.replace(
            table,
            warehouse.read(table).unionByName(
                existing_contracts, allowMissingColumns=True
            ),
        )


def ingest_rows(
    raw: DataFrame, warehouse: Warehouse, lookback_days: int | None = None
) -> None:
    """Upsert raw feed rows, optionally only those transferred within ``lookback_days`` of their pull date."""
    keyed = _clean_key_and_partition_fields(raw)
    if lookback_days is not None:
        keyed = filter_lookback(
            keyed, "transfer_date", to_utc_date("ingested_at"), lookback_days
        )
    upsert(
        warehouse, FEED_CONTRACTS, keyed, ARRIVAL_ORDER, finish=_clean_remaining_fields
    )


def quarantine_invalid_responses(responses: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch's invalid responses to the quarantine table, skipping those already quarantined."""
    new_invalid = get_invalid_responses(responses).join(
        warehouse.read(INVALID_RESPONSES), "response_id", "left_anti"
    )
    with cached(new_invalid):
        if count := new_invalid.count():
            warehouse.append(INVALID_RESPONSES, new_invalid)
            log.warning(
                "set aside %d invalid feed responses; see %s",
                count,
                INVALID_RESPONSES.name,
            )


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> Row:
    """Upsert rows from scanned responses. Write and return the source, skipped, upserted and duplicate row counts."""
    with cached(responses):
        quarantine_invalid_responses(responses, warehouse)
        raw = explode_response_rows(responses)
        keyed = _clean_key_and_partition_fields(raw, RESPONSE_ORDER, "fetched_at")
        _, counters = run_concurrently(
            warehouse.spark,
            lambda: upsert(
                warehouse,
                FEED_CONTRACTS,
                keyed,
                RESPONSE_ORDER,
                finish=_clean_remaining_fields,
            ),
            lambda: warehouse.replace(
                INGEST_COUNTERS, ingest_counters(raw, clean_field("contract_no"))
            ).first(),
        )
    log.info("ingested the feed: %s", counters.asDict())
    return counters


def daily_partition_stats(contracts: DataFrame) -> DataFrame:
    """Return the row count, total amount and key range of each daily partition of the feed table."""
    return contracts.groupBy("transfer_date").agg(
        F.count("*").alias("contracts"),
        F.sum("approved_amount").alias("approved_total"),
        F.min("contract_no").alias("first_contract"),
        F.max("contract_no").alias("last_contract"),
    )
