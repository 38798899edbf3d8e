"""Streaming jobs for appraisal forms."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pledgelake.operators.filters import extract_priced
from pledgelake.operators.grading import fill_scores, median_score, score_counts
from pledgelake.plans.deliveries import (
    REJECTED_FILES,
    accepted_records,
    parse_contract_records,
    rejected_files,
)
from pledgelake.plans.mart import SilverModels
from pledgelake.plans.upserts import RevisionLog
from pledgelake.rules import EDIT_ORDER_COLUMNS
from pledgelake.schemas import (
    BIGINT,
    BRONZE_CONTRACT,
    BOOLEAN,
    INT,
    LOAN_FORM,
    PRICING_MART,
    extend_schema,
    schema,
    get_column_types,
)
from pledgelake.sources.scratch import cached
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table, Warehouse
from pledgelake.streaming.sinks import MicroBatch, for_each_batch

DELIVERED_BRONZE = Table(
    "bronze.delivered_contracts",
    schema(file_id=BIGINT, **get_column_types(BRONZE_CONTRACT)),
)
REJECTED_DELIVERIES = Table("quarantine.delivered_files", REJECTED_FILES.schema)
LIVE_MART = Table(
    "gold.live_pricing_mart",
    extend_schema(PRICING_MART, imputed=BOOLEAN),
    partition_by="imputed",
)
LATEST_FORMS = RevisionLog(
    Table(
        "silver.latest_forms",
        extend_schema(LOAN_FORM, sightings=BIGINT),
        cluster_by="form_id",
    ),
    EDIT_ORDER_COLUMNS,
    ["sightings"],
)


def load_deliveries(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the priced contracts from each incoming CSV file to bronze exactly once, or quarantine the file."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as records:
            rejected = rejected_files(records)
            batch.append_once(REJECTED_DELIVERIES, rejected)
            batch.append_once(
                DELIVERED_BRONZE,
                extract_priced(accepted_records(records, rejected), "file_id"),
            )

    return for_each_batch(
        parse_contract_records(files), warehouse, "delivered_contracts", process_batch
    )


def maintain_mart(
    contracts: DataFrame, warehouse: Warehouse, palette: DataFrame, codes: DataFrame
) -> DataStreamWriter:
    """Incrementally update the pricing mart after each batch to cover all contracts received so far.

    Graded rows never change, so they are append-only. Imputed rows are stored in a separate partition, which is
    overwritten when the median changes. Per-score counts are committed as table metadata, so the median can be
    computed without scanning the table.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(LIVE_MART):
            return
        scored = SilverModels(batch.rows, palette, codes).scored
        prev_metadata = warehouse.notes(LIVE_MART)
        counts = Counter(dict(prev_metadata.get("score_counts", ()))) + Counter(
            dict(score_counts(scored).collect())
        )
        counts_df = create_local_df(
            warehouse.spark, counts.items(), schema(score=INT, row_count=BIGINT)
        )
        (median,) = median_score(counts_df).first()
        stale_partitions = (
            [True] if median != prev_metadata.get("median", median) else []
        )
        stale_df = warehouse.read(LIVE_MART, stale_partitions)
        mart_df = fill_scores(
            scored.unionByName(stale_df, allowMissingColumns=True), F.lit(median)
        )
        metadata = {
            "batch": batch.mark,
            "median": median,
            "score_counts": list(counts.items()),
        }
        warehouse.append(
            LIVE_MART,
            mart_df.select(*LIVE_MART.schema.names),
            replacing=stale_partitions,
            notes=metadata,
        )

    return for_each_batch(
        extract_priced(contracts), warehouse, "pricing_mart", process_batch
    )


def keep_latest_forms(forms: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest edit and occurrence count of each form, even when edits arrive out of order."""

    def process_batch(batch: MicroBatch) -> None:
        batch.revise_once(LATEST_FORMS)

    edits = forms.filter(F.isnotnull("form_id")).withColumn(
        "sightings", F.lit(1).cast("bigint")
    )
    return for_each_batch(edits, warehouse, "latest_forms", process_batch)
