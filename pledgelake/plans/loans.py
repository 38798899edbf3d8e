"""Loan and collateral analytics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pledgelake.functions.amounts import finite_or_null
from pledgelake.functions.text import blank_to_null, normalize_name
from pledgelake.functions.times import calendar_day, to_utc_date
from pledgelake.operators.filters import is_active, is_priced
from pledgelake.operators.hot_keys import SLICE, is_hot_key, slice_hot_keys
from pledgelake.operators.joins import attach
from pledgelake.operators.keyed import dedup_keep_last
from pledgelake.operators.medians import group_medians
from pledgelake.operators.profiles import HLL_LG_CONFIG_K
from pledgelake.operators.running import with_running_total
from pledgelake.operators.trailing import join_as_of
from pledgelake.operators.tuning import group_by_salted_keys
from pledgelake.plans.identity import resolve_item_ids
from pledgelake.plans.prices import MODEL_KEY, select_dated_deals
from pledgelake.rules import EDIT_ORDER_COLUMNS
from pledgelake.schemas import MONEY_TOTAL, STAMP_COLUMN
from pledgelake.sources.scratch import materialize
from pledgelake.sources.warehouse import Table, Warehouse

DAILY_CONTRACT_SKETCHES = Table("gold.daily_contract_sketches")


def _filter_with_contract_number(forms: DataFrame) -> DataFrame:
    return forms.withColumn("contract_num", F.trim("contract_num")).filter(
        F.col("contract_num") != ""
    )


def loan_collateral_coverage(loans: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each disbursed loan with the value of its priced items, its loan-to-value ratio and coverage status."""
    collateral = (
        contracts.filter(is_priced())
        .groupBy(F.trim("contract_num").alias("contract_no"))
        .agg(F.count("*").alias("item_rows"), F.sum("actual_price").alias("item_value"))
    )
    amount = finite_or_null(F.col("approved_amount"))
    item_value = F.col("item_value")
    status = (
        F.when(item_value.isNull(), "no_items")
        .when(amount.isNull(), "no_amount")
        .when(amount > item_value, "over")
    )
    joined = (
        loans.select("contract_no", "approved_amount")
        .join(collateral, "contract_no", "left")
        .fillna(0, ["item_rows"])
    )
    return joined.withColumns(
        {"loan_to_value": amount / item_value, "finding": status.otherwise("covered")}
    )


def loan_market_value(loans: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join each loan to its model's latest daily median price as of the transfer date and compute the advance rate."""
    medians = group_medians(
        select_dated_deals(contracts),
        [*MODEL_KEY, "deal_day"],
        "actual_price",
        "market_price",
    )
    join_keys = [normalize_name(name).alias(name) for name in MODEL_KEY]
    normalized = loans.select(
        "contract_no", "transfer_date", "approved_amount", *join_keys
    )
    return join_as_of(
        normalized, medians.drop("row_count"), MODEL_KEY, "transfer_date", "deal_day"
    ).select(
        "contract_no",
        "transfer_date",
        F.col("deal_day").alias("price_day"),
        "market_price",
        (finite_or_null(F.col("approved_amount")) / F.col("market_price")).alias(
            "advance_rate"
        ),
    )


def running_exposure(contracts: DataFrame) -> DataFrame:
    """Return each priced item with its contract's running and total collateral value, and its share of the total."""
    items = contracts.filter(is_priced()).select(
        "contract_num", "form_id", "transaction_date", "actual_price"
    )
    with_totals = with_running_total(
        _filter_with_contract_number(items),
        ["contract_num"],
        "transaction_date",
        "actual_price",
    )
    with_share = with_totals.withColumn("share", F.col("actual_price") / F.col("total"))
    return with_share.withColumnRenamed("total", "contract_total")


def current_loans(forms: DataFrame) -> DataFrame:
    """Return the latest version of each form if it is active and has a transaction date and a positive duration.

    Deduplication runs before filtering, so cancelled forms are excluded. Rows with a null ID count as separate forms.
    """
    loan_cols = (
        "transaction_date",
        "duration",
        "received_amount",
        "type",
        "brand",
        "picture_url",
        STAMP_COLUMN,
    )
    versions = forms.select("form_id", *EDIT_ORDER_COLUMNS, *loan_cols)
    latest = dedup_keep_last(
        versions.filter(F.isnotnull("form_id")),
        "form_id",
        (*EDIT_ORDER_COLUMNS, *loan_cols),
    )
    current = latest.union(versions.filter(F.isnull("form_id")))
    return current.filter(
        is_active() & F.isnotnull("transaction_date") & (F.col("duration") > 0)
    )


def loan_book(forms: DataFrame) -> DataFrame:
    """Compute disbursements, maturities and outstanding loans per item type for each day with activity.

    A loan with a positive disbursement is outstanding from its UTC start date until the day before its due date. The
    window processes one row per day, so each type's partition is bounded by the date range.
    """
    amount = F.col("received_amount")
    zero = F.lit(0)
    start_date = to_utc_date("transaction_date")
    loans = current_loans(forms).filter(amount > 0)
    events = loans.select(
        "type",
        amount,
        F.posexplode(F.array(start_date, F.date_add(start_date, "duration"))),
    )
    is_disbursement = F.col("pos") == 0
    running_window = Window.partitionBy("type").orderBy("day")
    daily = events.groupBy("type", F.col("col").alias("day")).agg(
        F.sum(F.when(is_disbursement, amount).otherwise(zero))
        .cast(MONEY_TOTAL)
        .alias("paid_out"),
        F.sum(F.when(is_disbursement, zero).otherwise(amount))
        .cast(MONEY_TOTAL)
        .alias("fell_due"),
        F.sum(F.when(is_disbursement, 1).otherwise(-1)).alias("running_loans"),
    )
    return daily.withColumns(
        {
            "running_loans": F.sum("running_loans").over(running_window),
            "running_amount": F.sum(F.col("paid_out") - F.col("fell_due"))
            .over(running_window)
            .cast(MONEY_TOTAL),
        }
    )


def find_double_pledges(forms: DataFrame) -> DataFrame:
    """Find loans on items still pledged to an earlier loan, along with the earlier form that has the latest due date.

    Items are matched by photo and serial number. Loans are ordered by time, then by form ID. To mitigate skew, hot
    keys are split into time slices, and the latest prior due date is carried forward using one aggregate row per slice.
    """
    loans = materialize(current_loans(forms))
    start_date = to_utc_date("transaction_date")
    loan_periods = loans.select(
        "form_id",
        start_date.alias("opened"),
        F.date_add(start_date, "duration").alias("due"),
        F.unix_micros("transaction_date").alias("_time"),
    )
    repeat_items = (
        resolve_item_ids(loans).filter(F.col("item_forms") > 1).drop("item_forms")
    )
    pledges = slice_hot_keys(
        materialize(loan_periods.join(repeat_items, "form_id")), ["item_id"], "_time"
    )

    def max_over_preceding(column: Column | str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    maturity = F.struct(
        F.col("due").alias("earlier_due"), F.col("form_id").alias("earlier_form_id")
    )
    slice_maxima = (
        pledges.filter(is_hot_key())
        .groupBy("item_id", SLICE)
        .agg(F.max(maturity).alias("_carried"))
    )
    prior_slice_maxima = slice_maxima.withColumn(
        "_carried",
        max_over_preceding("_carried", Window.partitionBy("item_id").orderBy(SLICE)),
    )
    max_within_slice = max_over_preceding(
        maturity, Window.partitionBy("item_id", SLICE).orderBy("_time", "form_id")
    )
    joined = attach(pledges, prior_slice_maxima, ["item_id", SLICE], "left")
    joined = joined.withColumn("_longest", F.greatest(max_within_slice, "_carried"))
    overlapping = joined.filter(F.col("_longest.earlier_due") > F.col("opened"))
    return overlapping.select("form_id", "opened", "due", "item_id", "_longest.*")


def borrower_cohorts(contracts: DataFrame) -> DataFrame:
    """Compute weekly borrower retention and loan volume by cohort (week and promo code of the first contract).

    Borrowers are identified by first and last name. Rows are aggregated by week first, so the partitions of both
    windows are bounded by the date range.
    """
    borrower_key = ["first_name", "last_name"]
    cohort_key = ["cohort_week", "promo_code"]
    normalized_cols = {
        name: F.upper(blank_to_null(name, all_white_space=True))
        for name in (*borrower_key, "promo_code")
    }
    valid_contracts = contracts.withColumns(normalized_cols).dropna(
        subset=[*borrower_key, "transfer_date"]
    )
    weekly = valid_contracts.groupBy(
        *borrower_key,
        F.date_sub("transfer_date", F.weekday("transfer_date")).alias("week")
    ).agg(
        F.min_by("promo_code", F.struct("transfer_date", "contract_no")).alias(
            "promo_code"
        ),
        F.count("*").alias("contracts"),
        F.sum(finite_or_null(F.col("approved_amount"))).alias("approved_total"),
    )
    borrower_window = Window.partitionBy(*borrower_key).orderBy("week")
    with_cohort = weekly.withColumns(
        {
            "cohort_week": F.first("week").over(borrower_window),
            "promo_code": F.first("promo_code").over(borrower_window),
        }
    )
    metrics = with_cohort.groupBy(
        *cohort_key,
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(
        F.count("*").alias("active_borrowers"),
        F.sum("contracts").alias("contracts"),
        F.coalesce(F.sum("approved_total"), F.lit(0.0)).alias("approved_total"),
    )
    cohort_size = F.first("active_borrowers").over(
        Window.partitionBy(*cohort_key).orderBy("weeks_since")
    )
    return metrics.select(
        *cohort_key,
        "weeks_since",
        cohort_size.alias("cohort_borrowers"),
        *metrics.columns[-3:]
    )


def store_daily_sketches(contracts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return daily counts of active forms and mergeable HyperLogLog sketches of their distinct contracts."""
    forms = _filter_with_contract_number(
        contracts.filter(is_active() & F.isnotnull("transaction_date"))
    )
    partial_sketches = group_by_salted_keys(
        forms, calendar_day("transaction_date").alias("deal_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("contract_num", HLL_LG_CONFIG_K).alias("sketch"),
    )
    daily = partial_sketches.groupBy("deal_day").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    return warehouse.replace(DAILY_CONTRACT_SKETCHES, daily)


def estimate_contracts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct contract count for an inclusive date range from the daily sketches."""
    in_range = sketches.filter(F.col("deal_day").between(start_date, end_date))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def estimate_trailing_contracts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct contracts from the sketches, per day and for the ``days``-day window ending on that day."""
    exploded = sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_window_end = F.col("days_later") == 0
    estimates = exploded.groupBy(
        F.date_add("deal_day", "days_later").alias("deal_day")
    ).agg(
        F.max(F.when(is_window_end, F.col("row_count"))).alias("row_count"),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
            "day_contracts"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_contracts"),
    )
    return estimates.filter(F.isnotnull("row_count"))
