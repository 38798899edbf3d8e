"""Tests for bronze load validation, daily build quality checks, restarts and corrections."""

import pytest
from pyspark.sql import functions as F
from pledgelake.plans import legacy
from pledgelake.plans.daily_build import BuildStep, run_daily_build
from pledgelake.plans.mart import MART
from pledgelake.schemas import COLOR_PALETTE, SOURCE_CONTRACT, YEAR_CODE
from pledgelake.sources.tables import read_input, create_local_df
from tests.odd_inputs import TEXTS, TIMES, make_valid_contract
from tests.support import make_df, collect_sorted

VALID_EDGE_CASE_CONTRACTS = [
    make_valid_contract(
        index // 2,
        material=text,
        transaction_date=TIMES[index % len(TIMES)],
        estimate_amount=None,
    )
    for index, text in enumerate([*TEXTS, "ยาว" * 20000])
]


@pytest.fixture
def contracts(spark):
    return lambda *rows: make_df(spark, SOURCE_CONTRACT, rows)


@pytest.fixture
def lookups(spark):
    return create_local_df(
        spark, [("chanel", "ink", "rare")], COLOR_PALETTE
    ), create_local_df(spark, [], YEAR_CODE)


def test_successful_run_overwrites_mart_and_exposes_silver_views(
    spark, warehouse, contracts, lookups
):
    for form_id in (1, 2):
        run_daily_build(contracts(make_valid_contract(form_id)), *lookups, warehouse)
    assert collect_sorted(warehouse.read("gold.pricing_mart"), "form_id") == [(2,)]
    for view in ("staging", "graded", "colored", "dated", "classed", "features"):
        assert collect_sorted(spark.table(f"silver_{view}"), "form_id") == [(2,)]
        assert collect_sorted(warehouse.read(f"silver.{view}"), "form_id") == [(2,)]


def test_restarted_run_reuses_extract_and_hides_uncommitted_mart(
    warehouse, contracts, lookups
):
    run_daily_build(
        contracts(make_valid_contract(1)),
        *lookups,
        warehouse,
        "monday",
        BuildStep.BRONZE_LOADED,
    )
    updated_source_df = contracts(make_valid_contract(1), make_valid_contract(2))
    run_daily_build(
        updated_source_df, *lookups, warehouse, "monday", BuildStep.MART_WRITTEN
    )
    assert warehouse.read(MART).isEmpty() and len(warehouse.unused_paths(MART)) == 1
    for _ in range(2):
        run_daily_build(updated_source_df, *lookups, warehouse, "monday")
    assert collect_sorted(warehouse.read(MART), "form_id") == [(1,)]
    assert warehouse.current(MART).number == 0


def test_failed_legacy_gold_load_raises_and_preserves_table(spark, warehouse, odd_dir):
    forms = read_input(spark, odd_dir, "loan_forms")
    documents = read_input(spark, odd_dir, "mapping_documents")
    published = collect_sorted(legacy.publish_gold(forms, documents, warehouse))
    with pytest.raises(Exception, match="unreadable"):
        legacy.publish_gold(
            forms.withColumn("size", F.raise_error("unreadable").cast("string")),
            documents,
            warehouse,
        )
    assert (
        collect_sorted(warehouse.read(legacy.BAG_GOLD))
        == collect_sorted(warehouse.read("snapshots.gold_bag_prices"))
        == published
    )
