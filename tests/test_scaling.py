"""Scalability tests: predicate pushdown, minimal shuffles, skew handling and idempotent retries."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pledgelake.operators import trailing
from pledgelake.operators.joins import attach, broadcast_if_small, skew_safe_semi_join
from pledgelake.operators.linking import single_edit_tokens
from pledgelake.operators.ordering import sort_by_key
from pledgelake.plans.legacy import build_gold
from pledgelake.plans.mart import build_mart
from pledgelake.queries import feed, items, prices, quality
from pledgelake.session import LISTING_PARALLELISM_KEY, run_concurrently
from pledgelake.sources.files import listing_in_few_tasks
from pledgelake.sources.tables import read_inputs, read_mart_inputs
from pledgelake.sources.warehouse import Table, in_partitions
from pledgelake.sources.whole_files import land_files, scan_files
from tests.support import fail_first_attempt, plan_of, collect_sorted

# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def test_mart_pushes_down_filters_and_shuffles_only_score_counts(spark, sample_dir):
    plan = plan_of(build_mart(*read_mart_inputs(spark, sample_dir)))
    assert (
        "EqualTo(status,1), EqualTo(actualprice_status,1), GreaterThan(actual_price,0)"
        in plan
    )
    assert set(re.findall(r"(?:hash|range)partitioning\((\w+)", plan)) == {"score"}


def test_mart_is_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, odd_dir, settings
):
    expected = collect_sorted(build_mart(*read_mart_inputs(spark, odd_dir)))
    settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    mart_df = build_mart(*read_mart_inputs(spark, odd_dir))
    assert "Broadcast" not in plan_of(mart_df) and collect_sorted(mart_df) == expected


def test_codegen_for_longest_rule_chains_stays_under_jit_limit(
    spark, sample_dir, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    for df in (
        build_mart(*read_mart_inputs(spark, sample_dir)),
        build_gold(*read_inputs(spark, sample_dir, "loan_forms", "mapping_documents")),
        feed.feed_rows_typed(spark, sample_dir),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_report_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(quality.extract_funnel(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "transaction_date",
        "actual_price",
        "status",
        "actualprice_status",
    ]


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in plan_of(
        prices.top_models_by_month(spark, sample_dir)
    )


def test_partition_filter_prunes_partitions(spark, warehouse):
    partitioned_df = warehouse.replace(
        Table("silver.parts", partition_by="part"),
        spark.range(3).withColumn("part", F.col("id")),
    )
    filtered_df = partitioned_df.filter(in_partitions("part", ["1", None]))
    assert re.search(
        r"PartitionFilters: \[.*part#", plan_of(filtered_df)
    ) and collect_sorted(filtered_df) == [(1, 1)]


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame skewed on one key, with auto-broadcast disabled and low AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(0, 60_000, 1, 12).withColumn(
        "key", F.nullif(F.greatest("id", F.lit(50_000)), F.lit(59_999))
    )


def test_skewed_partition_is_split_when_joining_aggregates_back(hot_rows):
    joined_df = attach(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000 and "skew=true" in plan_of(joined_df)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, hot_rows):
    names_df = spark.range(100).selectExpr("id as key", "repeat('x', 100) as name")
    assert "Broadcast" in plan_of(
        hot_rows.join(broadcast_if_small(names_df, 20_000), "key")
    )
    assert "Broadcast" not in plan_of(
        hot_rows.join(broadcast_if_small(names_df, 5_000), "key")
    )


def test_skewed_partition_is_split_in_semi_join_grouped_by_join_key(hot_rows):
    totals_df = skew_safe_semi_join(hot_rows, hot_rows, "key").groupBy("key").sum("id")
    assert totals_df.toArrow().num_rows == 9_999 and "skew=true" in plan_of(totals_df)


def test_trailing_medians_for_skewed_model_avoid_join_fanout_and_limit_shuffle(
    spark, monkeypatch
):
    join_calls = []
    monkeypatch.setattr(
        trailing, "attach", lambda *args: join_calls.append(args) or attach(*args)
    )
    deals_df = spark.range(100_000).selectExpr(
        "'hot' as model",
        "date_from_unix_date(int(id % 730)) as day",
        "int(exp(11 + randn(1) / 3)) as price",
    )
    assert (
        trailing.find_median_candidates(deals_df, ["model"], "day", "price", 90).count()
        < 35_000
    )

    def max_rows_per_key(df):
        return df.groupBy(*join_keys).count().agg(F.max("count")).first()[0]

    left_df, right_df, join_keys = join_calls[-1]
    assert max_rows_per_key(left_df) < 300 and max_rows_per_key(right_df) == 1


def test_sort_by_key_respects_max_partitions(spark):
    sorted_df = sort_by_key(
        spark.range(0, 1000, 1, 4).withColumn("key", -F.col("id")),
        "key",
        max_partitions=3,
    )
    keys, partition_ids = zip(
        *sorted_df.select("key", F.spark_partition_id()).collect()
    )
    assert list(keys) == sorted(keys) and set(partition_ids) == {0, 1, 2}


def test_single_edit_tokens_scale_linearly_with_name_length(spark):
    names_df = spark.range(2).selectExpr(
        "'brand' as scope",
        "concat(repeat('ab', 50000), id, repeat('c', 50000)) as text",
    )
    tokens_df = single_edit_tokens(names_df, "text", "scope")
    assert tokens_df.groupBy("token").count().filter("count > 1").count() == 1


@pytest.mark.parametrize(
    "query",
    [
        prices.approx_price_quantiles,
        quality.approx_column_cardinality,
        quality.approx_frequent_ungraded,
    ],
)
def test_sketch_queries_do_not_coalesce_scans(spark, sample_dir, query):
    assert "Coalesce" not in plan_of(query(spark, sample_dir))


def test_writes_are_idempotent_under_task_retries(spark, warehouse, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    files_df = spark.range(0, 40, 1, 2).selectExpr(
        "id as file_id", "repeat('ก\r\n', id + 1) as content"
    )
    assert collect_sorted(
        warehouse.replace(Table("bronze.files"), fail_first_attempt(files_df))
    ) == collect_sorted(files_df)

    landing_dir = str(tmp_path / "drop zone")
    for _ in range(2):
        land_files(fail_first_attempt(files_df), landing_dir)
    assert collect_sorted(
        scan_files(spark, landing_dir), "file_id", "content"
    ) == collect_sorted(files_df)
    assert len(list(Path(landing_dir).rglob("*.csv"))) == 40


def test_file_listing_restores_session_config(spark, settings):
    settings({LISTING_PARALLELISM_KEY: "3"})
    with listing_in_few_tasks(spark):
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "3"
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    with listing_in_few_tasks(spark):
        assert spark.conf.get(LISTING_PARALLELISM_KEY, None)
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
