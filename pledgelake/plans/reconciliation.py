"""Reconciliation reports that compare tables and rule sets."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.conditions import keyword_score, percent_score
from pledgelake.functions.times import format_timestamp
from pledgelake.functions.years import year_number
from pledgelake.operators.checks import repeated_keys
from pledgelake.operators.columns import cast_columns
from pledgelake.operators.dating import (
    audit_stamp_year,
    decode_letter_stamp,
    decode_serial_year,
)
from pledgelake.operators.diff import diff_totals, key_counts, table_diff
from pledgelake.operators.ordering import preview
from pledgelake.rules import LETTER_BRAND, SERIAL_BRAND
from pledgelake.schemas import MONEY, SOURCE_CONTRACT, extend_schema
from pledgelake.session import run_concurrently
from pledgelake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

DIFFERENCES = Table("reports.gold_differences")
DIFFERENCES_CSV = Table("exports.gold_differences", format="csv")
DIFFERENCE_TOTALS = Table("reports.gold_difference_totals")
FIRST_DIFFERENCES = Table("reports.first_gold_differences")
UNCOMPARED_FORMS = Table("reports.uncompared_forms")


def compare_tables(
    warehouse: Warehouse, new_name: str, old_name: str, key: str = "form_id"
) -> DataFrame:
    """Compute the cell-level diff of two warehouse tables, save it as a table and as CSV, and return it.

    Duplicate keys can't be compared and are reported separately. The totals and a preview of the differences are also
    saved to their own tables and logged.
    """
    new_df = warehouse.read(new_name)
    old_df = warehouse.read(old_name)
    differences, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DIFFERENCES, table_diff(new_df, old_df, key)),
        lambda: _report_duplicate_keys(
            warehouse, key, {new_name: new_df, old_name: old_df}
        ),
    )
    totals, first_differences, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            DIFFERENCE_TOTALS, diff_totals(differences, key)
        ).first(),
        lambda: warehouse.replace(
            FIRST_DIFFERENCES, preview(differences, key, "column")
        ).collect(),
        lambda: warehouse.replace(DIFFERENCES_CSV, differences),
    )
    log.info("%s and %s differ in %d rows and %d cells", new_name, old_name, *totals)
    for difference in first_differences:
        log.info("%s, %s: %r was %r", *difference)
    return differences


def _report_duplicate_keys(
    warehouse: Warehouse, key: str, tables: Mapping[str, DataFrame]
) -> None:
    duplicate_keys = [
        repeated_keys(df, key).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    if excluded_count := warehouse.replace(
        UNCOMPARED_FORMS, reduce(DataFrame.union, duplicate_keys)
    ).count():
        log.warning(
            "left %d repeated keys out of the comparison; see %s",
            excluded_count,
            UNCOMPARED_FORMS.name,
        )


def source_differences(forms: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the cells that differ between the wide forms table and the contract source.

    Timestamps are compared to the second and amounts to the cent.
    """

    def normalize_types(df: DataFrame) -> DataFrame:
        typed = cast_columns(df, extend_schema(SOURCE_CONTRACT, estimate_amount=MONEY))
        return typed.withColumn(
            "transaction_date", format_timestamp(F.col("transaction_date"))
        )

    return table_diff(normalize_types(forms), normalize_types(contracts), "form_id")


def form_coverage(contracts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each form id's row count per source table, which tables contain it, and whether it can be diffed."""
    source_count = F.col("source_rows")
    wide_count = F.col("wide_rows")
    return key_counts("form_id", source_rows=contracts, wide_rows=forms).withColumns(
        {
            "presence": F.when(wide_count == 0, "source_only")
            .when(source_count == 0, "wide_only")
            .otherwise("both"),
            "comparable": (source_count == 1) & (wide_count == 1),
        }
    )


def grader_agreement(forms: DataFrame) -> DataFrame:
    """Cross-tabulate keyword scores against percentage scores, reporting a missing score as 0."""
    scores = forms.select(
        keyword_score("condition").alias("keyword_score"),
        percent_score("condition", "brand").alias("percent_score"),
    )
    counts = (
        scores.groupBy(*scores.columns).agg(F.count("*").alias("row_count")).fillna(0)
    )
    return counts.withColumn(
        "share",
        F.col("row_count")
        / F.sum("row_count").over(Window.partitionBy("keyword_score")),
    )


def decoder_agreement(forms: DataFrame, year_codes: DataFrame) -> DataFrame:
    """Evaluate each brand's stamp decoder against appraiser-entered years, which are masked during decoding."""
    entered_year = year_number(F.trim("product_year"))
    masked = forms.withColumns(
        {"entered": entered_year, "product_year": F.lit(None).cast("string")}
    )
    decoded = (
        masked.filter(
            F.col("brand").isin(SERIAL_BRAND, LETTER_BRAND) & F.isnotnull("entered")
        )
        .transform(decode_serial_year)
        .transform(decode_letter_stamp, year_codes)
        .transform(audit_stamp_year)
    )
    error_counts = decoded.groupBy(
        "brand",
        F.abs(F.col("product_year").try_cast("bigint") - F.col("entered")).alias(
            "decoder_gap"
        ),
        F.abs(F.col("year_mapping") - F.col("entered")).alias("era_gap"),
    ).count()

    def build_metrics(decoder: str, brand: str, error_column: str) -> Column:
        matches_brand = F.col("brand") == brand
        abs_error = F.when(matches_brand, F.col(error_column))
        filters = {
            "checked": matches_brand,
            "decoded": abs_error.isNotNull(),
            "agreeing": abs_error == 0,
        }
        return F.struct(
            F.lit(decoder).alias("decoder"),
            *(
                F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0)).alias(name)
                for name, cond in filters.items()
            ),
            F.percentile(abs_error, 0.5, F.col("count")).alias("median_gap"),
        )

    decoder_metrics = F.array(
        build_metrics("serial", SERIAL_BRAND, "decoder_gap"),
        build_metrics("letter", LETTER_BRAND, "decoder_gap"),
        build_metrics("era", LETTER_BRAND, "era_gap"),
    )
    return error_counts.agg(decoder_metrics.alias("lines")).select(F.inline("lines"))
