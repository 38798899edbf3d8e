"""Streaming jobs for the feed of paid-out contracts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pledgelake.functions.times import to_utc_date
from pledgelake.operators.dating import derive_product_year
from pledgelake.operators.keyed import dedup_keep_last
from pledgelake.operators.lookups import (
    join_color_segment,
    deduplicate_year_codes,
    deduplicate_palette,
)
from pledgelake.plans.feed import ARRIVAL_ORDER, clean_feed_rows, clean_field
from pledgelake.plans.upserts import RevisionLog
from pledgelake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEED_CONTRACT,
    INT,
    TEXT,
    extend_schema,
    schema,
)
from pledgelake.sources.scratch import materialize, staged
from pledgelake.sources.warehouse import Table, Warehouse, in_partitions, partition_name
from pledgelake.streaming.sinks import MicroBatch, for_each_batch

LIVE_CONTRACTS = RevisionLog(
    Table(
        "bronze.live_feed_contracts",
        extend_schema(FEED_CONTRACT, arrival_id=BIGINT),
        cluster_by="contract_no",
    ),
    ARRIVAL_ORDER,
)
FEED_FEATURES = Table(
    "silver.feed_features",
    schema(
        arrival_id=BIGINT,
        contract_no=TEXT,
        brand=TEXT,
        color=TEXT,
        color_segment=TEXT,
        product_year=TEXT,
    ),
)
_PAYOUT_SCHEMA = schema(
    arrival_id=BIGINT,
    contract_no=TEXT,
    contract_type=TEXT,
    approved_amount=DOUBLE,
    transfer_date=DATE,
)
PAYOUT_LEDGER = Table(
    "silver.payout_ledger",
    extend_schema(_PAYOUT_SCHEMA, sign=INT, transfer_month=DATE),
    partition_by="transfer_month",
    cluster_by="contract_no",
)
DAILY_PAYOUTS = Table(
    "gold.daily_payouts",
    schema(
        transfer_date=DATE,
        contract_type=TEXT,
        contracts=BIGINT,
        missing_amounts=BIGINT,
        approved_total=DOUBLE,
    ),
)
_HEALTH_COUNTS = dict.fromkeys(
    ("responses", "invalid_responses", "empty_responses", "source_rows"), BIGINT
)
FEED_ACTIVITY = Table(
    "silver.feed_activity",
    schema(day=DATE, contract_no=TEXT, **_HEALTH_COUNTS),
    partition_by="day",
)
FEED_HEALTH = Table(
    "gold.feed_health", schema(window_start=DATE, **_HEALTH_COUNTS, contracts=BIGINT)
)


def upsert_contracts(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest record for each contract, by arrival order, into the live feed table.

    Each row is stored with its ``arrival_id``, so an older record in a later batch cannot supersede a newer one.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.revise_once(LIVE_CONTRACTS)

    return for_each_batch(clean_feed_rows(raw), warehouse, "feed_upsert", process_batch)


def enrich_rows(
    raw: DataFrame, warehouse: Warehouse, palette: DataFrame, codes: DataFrame
) -> DataStreamWriter:
    """Append each feed row exactly once, adding colour segment and product year from lookups snapshotted at startup."""
    with_segment = join_color_segment(
        clean_feed_rows(raw), materialize(deduplicate_palette(palette))
    )
    enriched = derive_product_year(
        with_segment,
        materialize(deduplicate_year_codes(codes)),
        given="year",
        stamp="holodc",
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(FEED_FEATURES, batch.rows)

    return for_each_batch(
        enriched.select(*FEED_FEATURES.schema.names),
        warehouse,
        "feed_features",
        process_batch,
    )


def total_payouts(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain payout totals by transfer date and contract type, counting only each contract's latest record.

    Each batch appends a ledger entry for every new payout and a reversal for any payout it supersedes. The affected
    months are then re-aggregated, netting reversals by count rather than subtracting amounts. This removes a revised
    payout from its previous group, avoids accumulating rounding error, and makes batch replays idempotent.
    """
    month = F.trunc("transfer_date", "month")
    group_keys = ["transfer_date", "contract_type"]

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(PAYOUT_LEDGER):
            with (
                staged(
                    dedup_keep_last(batch.rows, "contract_no", ARRIVAL_ORDER)
                ) as incoming,
                staged(
                    _build_ledger_entries(incoming, warehouse.read(PAYOUT_LEDGER))
                ) as entries,
            ):
                affected_months = [
                    name
                    for (name,) in entries.select(partition_name(month))
                    .distinct()
                    .collect()
                ]
                batch.append_once(
                    PAYOUT_LEDGER,
                    entries.withColumn("transfer_month", month),
                    months=affected_months,
                )
        months = warehouse.notes(PAYOUT_LEDGER)["months"]
        by_amount = warehouse.read(PAYOUT_LEDGER, months).groupBy(
            *group_keys, "approved_amount"
        )
        net_payouts = by_amount.agg(F.sum("sign").alias("payouts")).filter(
            F.col("payouts") > 0
        )
        totals = net_payouts.groupBy(*group_keys).agg(
            F.sum("payouts").alias("contracts"),
            F.sum(
                F.when(F.isnull("approved_amount"), F.col("payouts")).otherwise(0)
            ).alias("missing_amounts"),
            F.coalesce(
                F.sum(F.col("approved_amount") * F.col("payouts")), F.lit(0.0)
            ).alias("approved_total"),
        )
        unchanged_totals = warehouse.read(DAILY_PAYOUTS).filter(
            ~in_partitions(month, months)
        )
        warehouse.replace(DAILY_PAYOUTS, unchanged_totals.unionByName(totals))

    return for_each_batch(
        clean_feed_rows(raw).select(*_PAYOUT_SCHEMA.names),
        warehouse,
        "daily_payouts",
        process_batch,
    )


def _build_ledger_entries(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return incoming payouts that are their contract's latest (``sign`` 1) and those they supersede (``sign`` -1)."""
    prior_payouts = ledger.filter(F.col("sign") > 0).join(
        incoming, "contract_no", "left_semi"
    )
    current_payouts = dedup_keep_last(prior_payouts, "contract_no", ARRIVAL_ORDER)
    new, old = (
        df.select(
            "contract_no",
            F.struct(*_PAYOUT_SCHEMA.names, F.lit(sign).alias("sign")).alias(name),
        )
        for df, name, sign in ((incoming, "new", 1), (current_payouts, "old", -1))
    )
    is_newer = F.isnull("old") | (F.col("new.arrival_id") > F.col("old.arrival_id"))
    return (
        new.join(old, "contract_no", "left")
        .filter(is_newer)
        .select(F.inline(F.array_compact(F.array("new", "old"))))
    )


def monitor_health(
    responses: DataFrame, warehouse: Warehouse, days: int = 2
) -> DataStreamWriter:
    """Maintain response, fault, row and distinct contract counts for each sliding window of ``days`` UTC days.

    Each batch is stored as one row per day and contract, and only the windows it overlaps are recomputed.
    """

    def process_batch(batch: MicroBatch) -> None:
        with staged(_aggregate_daily_activity(batch.rows)) as activity:
            batch.append_once(FEED_ACTIVITY, activity)
            batch_days = [day for (day,) in activity.select("day").distinct().collect()]
        window_starts = {
            day - timedelta(offset) for day in batch_days for offset in range(days)
        }
        window_days = {
            start + timedelta(offset)
            for start in window_starts
            for offset in range(days)
        }
        is_affected = F.col("window_start").isin(list(window_starts))
        recomputed = (
            warehouse.read(FEED_ACTIVITY, window_days)
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", days - 1), "day")),
            )
            .filter(is_affected)
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
                F.count_distinct("contract_no").alias("contracts"),
            )
        )
        warehouse.replace(
            FEED_HEALTH,
            warehouse.read(FEED_HEALTH).filter(~is_affected).unionByName(recomputed),
        )

    return for_each_batch(responses, warehouse, "feed_health", process_batch)


def _aggregate_daily_activity(responses: DataFrame) -> DataFrame:
    """Aggregate counts by day and contract. A response counts under its first row's contract, or null without rows."""
    exploded = responses.select(
        to_utc_date("fetched_at").alias("day"),
        "fault",
        F.posexplode_outer("rows.contract_no").alias("position", "contract_no"),
    )
    return exploded.groupBy("day", clean_field("contract_no").alias("contract_no")).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("responses"),
        F.count("fault").alias("invalid_responses"),
        F.count_if(F.isnull("position") & F.isnull("fault")).alias("empty_responses"),
        F.count("position").alias("source_rows"),
    )
