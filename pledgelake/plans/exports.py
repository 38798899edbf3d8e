"""Contract source exports for downstream systems: a sorted export, requested forms, and completion messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.operators.filters import is_priced
from pledgelake.operators.joins import attach, skew_safe_semi_join
from pledgelake.operators.ordering import sort_by_key
from pledgelake.operators.running import with_rank
from pledgelake.schemas import SOURCE_CONTRACT
from pledgelake.sources.scratch import materialize
from pledgelake.sources.warehouse import Table, Warehouse

SORTED_CONTRACTS = Table("exports.sorted_contracts", SOURCE_CONTRACT, format="csv")
COMPLETION_MESSAGES = Table("exports.completion_messages", format="json")


def export_sorted(contracts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the CSV export and return its rows with ``sort_rank``.

    The files include headers and are globally sorted by ``form_id`` when read in file name order.
    """
    exported = warehouse.replace(SORTED_CONTRACTS, sort_by_key(contracts, "form_id"))
    ranked = with_rank(exported, "form_id", "sort_rank", same_values=contracts)
    return ranked.select("sort_rank", *SOURCE_CONTRACT.names)


def requested_forms(contracts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the source rows of each requested form, with its distinct request count and latest request time."""
    request_stats = (
        requests.filter(F.isnotnull("form_id"))
        .groupBy("form_id")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return contracts.join(materialize(request_stats), "form_id").select(
        *contracts.columns, "requests", "last_requested_at"
    )


def _requested_ids(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(F.isnotnull("form_id"))
        .select("request_id", "form_id")
        .distinct()
    )


def write_completion_messages(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one JSON success message per request that references a form. The caller is responsible for sending them."""
    messages = (
        _requested_ids(requests)
        .groupBy("request_id")
        .agg(
            F.lit("success").alias("status"),
            F.sort_array(F.collect_list("form_id")).alias("form_ids"),
        )
    )
    return warehouse.replace(COMPLETION_MESSAGES, messages)


def request_outcomes(contracts: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's priced, unpriced (``held_back``) and unmatched forms, and list the ids the mart will omit."""
    form_status = (
        skew_safe_semi_join(contracts, requests, "form_id")
        .groupBy("form_id")
        .agg(F.bool_or(is_priced().eqNullSafe(True)).alias("is_priced"))
    )
    priced = F.col("is_priced")
    return (
        attach(_requested_ids(requests), form_status, ["form_id"], "left")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("requested"),
            F.count_if(priced).alias("priced"),
            F.count_if(~priced).alias("held_back"),
            F.count_if(priced.isNull()).alias("not_found"),
            F.sort_array(
                F.collect_list(F.when(~priced.eqNullSafe(True), F.col("form_id")))
            ).alias("missing_ids"),
        )
    )
