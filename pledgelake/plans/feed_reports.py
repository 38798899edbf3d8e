"""Diagnostic reports for the feed upsert: skipped rows, overwritten values and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import map_lookup
from pledgelake.functions.text import strip
from pledgelake.functions.times import to_utc_date
from pledgelake.operators.filters import filter_valid_key
from pledgelake.operators.keyed import ingest_counters
from pledgelake.operators.running import collapse_consecutive_values
from pledgelake.plans.feed import clean_feed_rows, clean_field, latest_contracts
from pledgelake.schemas import FEED_KEYS
from pledgelake.sources.scratch import materialize

PARSED_FIELDS = ("approved_amount", "transfer_date")


def pull_counters(raw: DataFrame) -> DataFrame:
    """Count the source, skipped, upserted and duplicate rows of each pull independently."""
    return ingest_counters(raw, clean_field("contract_no"), "pull_id")


def merge_changes(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Preview an upsert into ``target``, classifying each incoming contract as insert, update or unchanged."""
    compare_cols = [name for name in FEED_KEYS if name != "contract_no"]
    existing = target.select("contract_no", F.struct(*compare_cols).alias("old"))
    diff_count = F.expr(
        " + ".join(f"int(not {name} <=> old.{name})" for name in compare_cols)
    )
    joined = latest_contracts(raw).join(existing, "contract_no", "left")
    changed_fields = F.col("changed_fields")
    return joined.withColumn(
        "changed_fields", F.when(F.isnotnull("old"), diff_count)
    ).select(
        "contract_no",
        F.when(changed_fields > 0, "update")
        .when(changed_fields == 0, "unchanged")
        .otherwise("insert")
        .alias("action"),
        changed_fields,
        F.col("old.transfer_date").alias("old_date"),
        F.col("transfer_date").alias("new_date"),
        (
            F.isnotnull("old") & ~F.equal_null("old.transfer_date", "transfer_date")
        ).alias("moved"),
    )


def contract_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contract's amount and transfer date, with validity ranges by arrival ID."""
    observations = clean_feed_rows(raw).select(
        "contract_no", "arrival_id", F.struct(*PARSED_FIELDS).alias("terms")
    )
    return collapse_consecutive_values(
        observations, "contract_no", "arrival_id", "terms"
    ).select(
        "contract_no",
        F.col("run").alias("version"),
        "terms.*",
        F.col("run_start").alias("from_arrival"),
        F.col("next_start").alias("to_arrival"),
        F.col("run_length").alias("sightings"),
    )


def arrival_delay_distribution(raw: DataFrame) -> DataFrame:
    """Count contracts by days between transfer and first arrival, with the cumulative share at each delay.

    The unpartitioned window processes one row per distinct delay, so its size is bounded by the date range.
    """
    days_late = F.date_diff(to_utc_date("ingested_at"), "transfer_date")
    first_delay = F.min_by(
        days_late, F.when(F.isnotnull("transfer_date"), F.col("arrival_id"))
    )
    delays = (
        clean_feed_rows(raw)
        .groupBy("contract_no")
        .agg(first_delay.alias("days_late"))
        .dropna()
        .groupBy("days_late")
        .agg(F.count("*").alias("contracts"))
    )
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "covered_share",
        F.sum("contracts").over(running_window) / F.sum("contracts").over(total_window),
    )


def parse_failures(raw: DataFrame) -> DataFrame:
    """Count non-blank, unparseable amounts and dates by format pattern, with the earliest example of each."""
    parse_results = [
        F.struct(
            F.lit(name).alias("field"),
            strip(name).alias("text"),
            clean_field(name).isNull().alias("failed"),
        )
        for name in PARSED_FIELDS
    ]
    return (
        filter_valid_key(raw, "contract_no")
        .select("arrival_id", F.inline(F.array(*parse_results)))
        .filter(F.col("failed") & (F.col("text") != ""))
        .groupBy("field", F.regexp_replace("text", "[0-9]+", "9").alias("pattern"))
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("text", "arrival_id").alias("example"),
        )
    )


def key_drift(raw_responses: DataFrame) -> DataFrame:
    """Report schema drift: count the rows containing each feed key per UTC day, with its target column, if any.

    Ingestion reads a missing key as null, so a field renamed upstream would otherwise go unnoticed.
    Every expected key is listed for every day that has rows.
    """
    rows = raw_responses.select(
        to_utc_date("fetched_at").alias("day"), F.explode("rows").alias("row")
    )
    # Append a null sentinel key to get the total row count in the same pass.
    keys = F.array_append(
        F.array_distinct(F.map_keys("row")), F.lit(None).cast("string")
    )
    key_counts = materialize(
        rows.select("day", F.explode(keys).alias("feed_key"))
        .groupBy("day", "feed_key")
        .count()
    )
    daily_totals = key_counts.filter(F.isnull("feed_key")).select(
        "day", F.col("count").alias("source_rows")
    )
    expected_keys = daily_totals.select(
        "day", F.explode(F.lit(list(FEED_KEYS.values()))).alias("feed_key")
    )
    all_keys = (
        key_counts.dropna()
        .join(expected_keys, ["day", "feed_key"], "full")
        .join(daily_totals, "day")
    )
    return all_keys.select(
        "day",
        "feed_key",
        map_lookup(
            F.col("feed_key"), {key: name for name, key in FEED_KEYS.items()}
        ).alias("feed_column"),
        F.zeroifnull("count").alias("rows_with_key"),
        "source_rows",
    )
