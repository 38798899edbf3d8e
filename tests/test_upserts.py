"""Test upserting batches into a warehouse table with one row per key."""

from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pledgelake.plans.upserts import RevisionLog, upsert
from pledgelake.schemas import BIGINT, DATE, INT, TEXT, extend_schema, schema
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table
from tests.support import collect_sorted

LOAN_SCHEMA = schema(key=TEXT, day=DATE, amount=BIGINT)
LOAN_UPDATE_SCHEMA = extend_schema(LOAN_SCHEMA, arrival=INT)
DAILY_LOANS_TABLE = Table(
    "silver.loans", LOAN_SCHEMA, partition_by="day", cluster_by="key"
)
MONDAY = date(2025, 12, 1)
TUESDAY = date(2025, 12, 2)
FRIDAY = date(2025, 12, 5)


@pytest.fixture
def merge(spark, warehouse):
    def upsert_and_collect(*rows, table=DAILY_LOANS_TABLE):
        upsert(
            warehouse,
            table,
            create_local_df(spark, rows, LOAN_UPDATE_SCHEMA),
            ["arrival"],
        )
        return collect_sorted(warehouse.read(table))

    return upsert_and_collect


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(warehouse, merge):
    merge(
        ("a", MONDAY, 1, 9), ("b", None, 2, 9), ("c", None, 3, 9), ("d", FRIDAY, 4, 9)
    )
    initial_paths = set(warehouse.paths(DAILY_LOANS_TABLE))
    for _ in range(2):
        previous_paths = set(warehouse.paths(DAILY_LOANS_TABLE))
        assert merge(
            ("a", TUESDAY, None, 2),
            ("a", TUESDAY, 7, 1),
            ("b", TUESDAY, 5, 1),
            ("e", date.min, 6, 1),
        ) == [
            ("a", TUESDAY, None),
            ("b", TUESDAY, 5),
            ("c", None, 3),
            ("d", FRIDAY, 4),
            ("e", date.min, 6),
        ]
    final_paths = set(warehouse.paths(DAILY_LOANS_TABLE))
    assert [Path(path).name for path in initial_paths & final_paths] == [
        f"day={FRIDAY}"
    ]
    assert not any(str(MONDAY) in path for path in final_paths)
    assert {Path(path).name for path in final_paths - previous_paths} == {
        "day=0001-01-01",
        f"day={TUESDAY}",
    }


@pytest.mark.parametrize("kind", ["Bag", "50% off: a/b=c [ก]"])
def test_keys_remain_unique_with_string_partition_column(spark, warehouse, kind):
    table_schema = schema(key=TEXT, kind=TEXT, arrival=INT)
    table = Table("silver.goods", table_schema, partition_by="kind", cluster_by="key")
    for batch in ([("a", kind, 1), ("b", "bag", 1)], [("a", kind, 2)]):
        upsert(
            warehouse, table, create_local_df(spark, batch, table_schema), ["arrival"]
        )
    assert collect_sorted(warehouse.read(table)) == [("a", kind, 2), ("b", "bag", 1)]


def test_revision_log_accepts_out_of_order_batches_and_compacts_to_current_rows(
    spark, warehouse
):
    batches = [
        [("a", FRIDAY, 1, 5), ("b", MONDAY, 10, None)],
        [("a", MONDAY, 2, 4), ("b", None, 20, 0)],
    ]
    for index, permutation in enumerate(permutations(batches)):
        revision_log = RevisionLog(
            Table(f"silver.loans_{index}", LOAN_UPDATE_SCHEMA, cluster_by="key"),
            ["arrival"],
            ["amount"],
        )
        for batch in permutation:
            warehouse.append(
                revision_log.table,
                revision_log.latest(create_local_df(spark, batch, LOAN_UPDATE_SCHEMA)),
            )
        current_rows = collect_sorted(revision_log.current(warehouse))
        warehouse.compact(revision_log.table.name, revision_log.latest)
        assert (
            collect_sorted(warehouse.read(revision_log.table))
            == current_rows
            == [("a", FRIDAY, 3, 5), ("b", None, 30, 0)]
        )


def test_empty_batch_does_not_create_table(warehouse, merge):
    merge()
    assert warehouse.current(DAILY_LOANS_TABLE) is None


def test_failed_upsert_leaves_table_unchanged_and_no_orphan_files(
    spark, warehouse, merge
):
    original_rows = merge(("a", MONDAY, 1, 1))
    batch_df = create_local_df(
        spark, [("a", TUESDAY, 0, 2)], LOAN_UPDATE_SCHEMA
    ).repartition(1)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        upsert(
            warehouse,
            DAILY_LOANS_TABLE,
            batch_df.withColumn("amount", (1 / F.col("amount")).cast("bigint")),
            ["arrival"],
        )
    assert (
        collect_sorted(warehouse.read(DAILY_LOANS_TABLE)) == original_rows
        and warehouse.unused_paths(DAILY_LOANS_TABLE) == []
    )


def test_upsert_logs_layout_mismatch_and_rewrites_table(
    spark, warehouse, merge, caplog
):
    warehouse.replace(
        Table(DAILY_LOANS_TABLE.name),
        create_local_df(spark, [("a", MONDAY, 1), ("b", FRIDAY, 2)], LOAN_SCHEMA),
    )
    merge(("a", TUESDAY, 3, 1))
    assert "should be partitioned by day and clustered by key" in caplog.text
    assert collect_sorted(warehouse.read(DAILY_LOANS_TABLE, [FRIDAY, TUESDAY])) == [
        ("a", TUESDAY, 3),
        ("b", FRIDAY, 2),
    ]
