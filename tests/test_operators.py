"""Tests for the generic DataFrame operators, using pure-Python reference implementations where applicable."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, product
from random import Random
from statistics import median

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pledgelake.operators.columns import cast_columns, snake_case_columns
from pledgelake.operators.diff import common_keys, diff_summary, diff_totals, table_diff
from pledgelake.operators.filters import (
    filter_lookback,
    filter_usable_amount,
    lookup_by_key,
)
from pledgelake.operators.hot_keys import SLICE, tied_slice_salt, slice_hot_keys
from pledgelake.operators.keyed import dedup_keep_last, ingest_counters, merge_upsert
from pledgelake.operators.linking import (
    connected_components,
    link_groups,
    single_edit_tokens,
)
from pledgelake.operators.medians import cube_medians, group_medians
from pledgelake.operators.ordering import preview, sort_by_key
from pledgelake.operators.running import (
    collapse_consecutive_values,
    with_latest_preceding_items,
    with_rank,
    with_running_total,
)
from pledgelake.operators.trailing import join_as_of, compute_trailing_stats
from pledgelake.schemas import BIGINT, DATE, DOUBLE, INT, MONEY, TEXT, schema
from pledgelake.sources.tables import create_local_df
from tests.support import sort_rows, collect_sorted

EVENT_SCHEMA = schema(key=TEXT, at=BIGINT, value=BIGINT)
FIRST_DAY = date(1969, 12, 1)


@pytest.fixture(scope="module")
def events():
    """Return skewed event rows: about half share one hot key, and a third of all rows are duplicates of one row."""
    rng = Random(11)
    keys = ["hot"] * 25 + [None, *(f"k{i}" for i in range(70))]
    random_rows = [
        (rng.choice(keys), rng.randrange(-40, 160), rng.randrange(1, 30))
        for _ in range(1200)
    ]
    rows = random_rows + [("hot", 50, 7)] * 600
    rng.shuffle(rows)
    return rows


def make_df_from_tuples(spark, rows, row_schema=EVENT_SCHEMA):
    return create_local_df(spark, rows, row_schema)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("spread", [1e-4, 1.0, 1e9])
def test_group_medians_are_exact_regardless_of_bucketing(spark, spread):
    rng = Random(5)
    rows = [
        (
            rng.choice([None, "a", "a", f"k{rng.randrange(60)}"]),
            round(rng.gauss(0.3, 1), 1) * spread,
        )
        for _ in range(900)
    ]
    df = make_df_from_tuples(
        spark, [*rows, ("a", None), ("no values", None)], schema(key=TEXT, value=DOUBLE)
    )
    result_df = group_medians(
        df, ["key"], "value", "median", positives=(F.col("value") > 0).cast("int")
    )
    expected = [
        (
            key,
            len(values),
            median(value for (value,) in values),
            sum(value > 0 for (value,) in values),
        )
        for key, values in group_by_key(rows).items()
    ]
    assert collect_sorted(
        result_df, "key", "row_count", "median", "positives"
    ) == sort_rows(expected)


def test_cube_medians_distinguish_null_keys_from_totals(spark, events):
    rows = [(key, at // 60, value * value) for key, at, value in events]
    groups = defaultdict(list)
    for key, at, value in rows:
        for group in ((0, key, at), (1, key, None), (2, None, at), (3, None, None)):
            groups[group].append(value)
    expected = [
        (*group, len(values), sum(values), median(values))
        for group, values in groups.items()
    ]
    assert collect_sorted(
        cube_medians(
            make_df_from_tuples(spark, rows), ["key", "at"], "value", "median", "total"
        )
    ) == sort_rows(expected)


def test_slicing_and_salting_distribute_hot_keys_and_duplicates(spark, events):
    sliced_df = slice_hot_keys(
        make_df_from_tuples(spark, events).repartition(8), ["key"], "at"
    ).withColumn("lane", tied_slice_salt())
    group_sizes = collect_sorted(
        sliced_df.groupBy("key", SLICE, "lane").count(), "count"
    )
    assert max(group_sizes)[0] < len(events) / 12
    assert collect_sorted(
        sliced_df.filter(F.col(SLICE) > 0).select("key").distinct()
    ) == [("hot",)]


def test_running_total_includes_ties_and_orders_nulls_last(spark, events):
    rows = [*events, ("hot", None, 3), ("hot", None, 4), ("k1", None, 5)]
    groups = group_by_key(rows)

    def compute_totals(key, cutoff):
        running_total = sum(
            value
            for at, value in groups[key]
            if cutoff is None or (at is not None and at <= cutoff)
        )
        return running_total, sum(value for _, value in groups[key])

    expected = [(key, at, value, *compute_totals(key, at)) for key, at, value in rows]
    assert collect_sorted(
        with_running_total(make_df_from_tuples(spark, rows), ["key"], "at", "value")
    ) == sort_rows(expected)


def test_rank_counts_strictly_preceding_rows(spark):
    values = [*range(2**62, 2**62 + 300), *[5] * 200, -1, None, None]
    ranked_df = with_rank(
        make_df_from_tuples(spark, [(value,) for value in values], schema(id=BIGINT)),
        "id",
        "rank",
    )
    sorted_values = [*sorted(value for value in values if value is not None), None]
    assert collect_sorted(ranked_df) == sort_rows(
        (value, sorted_values.index(value) + 1) for value in values
    )


def test_latest_preceding_items_are_strictly_earlier(spark, events):
    query_rows = [(key, at, None) for key, at, _ in events[:300]] + [
        ("unseen", 0, None)
    ]
    groups = group_by_key(events)
    expected = [
        (
            key,
            query_at,
            [value for at, value in sorted(groups[key], reverse=True) if at < query_at][
                :4
            ],
        )
        for key, query_at, _ in query_rows
    ]
    assert collect_sorted(
        with_latest_preceding_items(
            make_df_from_tuples(spark, events + query_rows), ["key"], "at", "value", 4
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.5])
def test_consecutive_values_collapse_across_hot_key_slices(spark, change_rate):
    rng, value, rows = Random(2), 0, []
    for at in range(1500):
        value = 1 - value if rng.random() < change_rate else value
        rows.append((rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]), at, value))
    expected = []
    for key, key_events in group_by_key(rows).items():
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[1])]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (key, i + 1, run[0][1], *starts[i : i + 2], len(run))
            for i, run in enumerate(runs)
        ]
    rng.shuffle(rows)
    assert collect_sorted(
        collapse_consecutive_values(
            make_df_from_tuples(spark, rows), "key", "at", "value"
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("days", [1, 7, 90])
def test_trailing_stats_exclude_current_day(spark, events, days):
    rows = [
        (key, FIRST_DAY + timedelta(at), value * (at + 50))
        for key, at, value in events
        if key
    ]
    groups, expected = group_by_key(rows), []
    for key, day in {(key, day) for key, day, _ in rows}:
        if window_values := [
            value
            for event_day, value in groups[key]
            if 1 <= (day - event_day).days <= days
        ]:
            expected.append(
                (
                    key,
                    day,
                    len(window_values),
                    min(window_values),
                    median(window_values),
                    max(window_values),
                )
            )
    result_df = compute_trailing_stats(
        make_df_from_tuples(spark, rows, schema(key=TEXT, day=DATE, value=INT)),
        ["key"],
        "day",
        "value",
        days,
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    days = [FIRST_DAY + timedelta(offset) for offset in range(5)]
    prices_df = make_df_from_tuples(
        spark,
        [("a", days[1], 10), ("a", days[3], 30)],
        schema(key=TEXT, known=DATE, price=INT),
    )
    queries_df = make_df_from_tuples(
        spark,
        [("a", None), ("b", days[4]), *(("a", day) for day in days), ("a", days[4])],
        schema(key=TEXT, day=DATE),
    )
    prices = [
        price
        for *_, price in collect_sorted(
            join_as_of(queries_df, prices_df, ["key"], "day", "known")
        )
    ]
    assert prices == [None, None, 10, 10, 30, 30, 30, None]


def collect_group_members(groups_df):
    return sorted(
        sorted(member for (member,) in members)
        for members in group_by_key(
            row[::-1] for row in collect_sorted(groups_df)
        ).values()
    )


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, settings, in_one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    chain = list(range(2000))
    star = list(range(5000, 6000))
    edges = [
        *zip(chain, chain[1:]),
        *((5500, leaf) for leaf in star),
        (7001, 7000),
        (7000, 7001),
        (8000, 8000),
    ]
    components_df = connected_components(
        make_df_from_tuples(spark, edges, schema(node=BIGINT, neighbor=BIGINT))
    )
    assert collect_group_members(components_df) == [chain, star, [7000, 7001]]


def test_members_are_linked_through_shared_tokens(spark):
    member_tokens = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (4, "c"),
        (5, "d"),
        (6, "d"),
    ]
    groups_df = link_groups(
        make_df_from_tuples(spark, member_tokens, schema(id=INT, mark=TEXT)),
        "id",
        "mark",
    )
    assert collect_group_members(groups_df) == [[1, 2, 3], [5, 6]]


def test_strings_share_token_iff_within_edit_distance_one(spark):
    def is_within_one_edit(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("1 👜", repeat=length)
    ]
    scoped_texts = list(product(["B", "B 1"], texts))
    tokens_df = single_edit_tokens(
        make_df_from_tuples(spark, scoped_texts, schema(scope=TEXT, text=TEXT)),
        "text",
        "scope",
    )
    texts_by_token = group_by_key(
        (bytes(token), scope, text) for scope, text, token in tokens_df.collect()
    )
    assert {
        pair for group in texts_by_token.values() for pair in product(group, repeat=2)
    } == {
        (left, right)
        for left, right in product(scoped_texts, repeat=2)
        if left[0] == right[0]
        and is_within_one_edit(*sorted((left[1], right[1]), key=len))
    }


def test_upsert_replaces_entire_row_with_latest_record(spark):
    batch_df = make_df_from_tuples(
        spark, [("a", 1, 10), ("a", 2, None), ("b", None, 1), ("b", 0, 2)]
    )
    target_df = make_df_from_tuples(spark, [("a", 9, 99), ("c", 9, 99)])
    merged_df = merge_upsert(target_df, dedup_keep_last(batch_df, "key", ["at"]), "key")
    assert collect_sorted(merged_df) == [("a", 2, None), ("b", 0, 2), ("c", 9, 99)]


def test_ingest_counters_reconcile_with_source_rows(spark):
    batch_df = make_df_from_tuples(
        spark, [("a",), ("a",), (None,), ("b",)], schema(key=TEXT)
    )
    assert ingest_counters(batch_df, F.col("key")).first().asDict() == {
        "source_rows": 4,
        "skipped_rows": 1,
        "upserted_rows": 2,
        "duplicate_rows": 1,
    }


def test_diff_compares_trimmed_strings_for_unique_keys(spark):
    new_df = make_df_from_tuples(
        spark,
        [
            (1, None, 97),
            (2, "A", 1),
            (3, "x", 1),
            (3, "x", 1),
            (4, "x", 1),
            (None, "x", 1),
        ],
        schema(id=INT, text=TEXT, n=INT),
    )
    old_df = make_df_from_tuples(
        spark,
        [
            (1, " ", "97.0", 0),
            (2, "a\t", "1", 0),
            (3, "y", "1", 0),
            (None, "y", "1", 0),
        ],
        schema(id=INT, text=TEXT, n=TEXT, extra=INT),
    )
    diff_df = table_diff(new_df, old_df, "id")
    assert collect_sorted(diff_df) == [(1, "n", "97", "97.0"), (2, "text", "A", "a")]
    assert collect_sorted(diff_totals(diff_df, "id")) == [(2, 2)]
    assert collect_sorted(diff_summary(new_df, old_df, "id")) == [
        ("(all)", 2, 2, 2),
        ("n", 1, 1, 2),
        ("text", 1, 1, 2),
    ]
    assert collect_sorted(common_keys(new_df, old_df, "id")) == [(1,), (2,), (3,)]
    assert table_diff(new_df, new_df, "id").isEmpty()


def test_sort_handles_hot_key_and_orders_nulls_last(spark):
    ids_df = make_df_from_tuples(
        spark, [(value,) for value in [None, *range(100), *[50] * 900]], schema(id=INT)
    ).repartition(8)
    assert [value for (value,) in sort_by_key(ids_df, "id").collect()] == [
        *sorted([*range(100), *[50] * 900]),
        None,
    ]
    assert collect_sorted(preview(ids_df, "id", count=3)) == [(0,), (1,), (2,)]


def test_amount_key_and_lookback_filters(spark):
    amounts_df = make_df_from_tuples(
        spark, [(None,), (-1,), (0,), (1,)], schema(amount=INT)
    )
    assert collect_sorted(filter_usable_amount(amounts_df, "amount")) == [(1,)]
    assert collect_sorted(
        filter_usable_amount(amounts_df, "amount", keep_negative=True)
    ) == [(-1,), (1,)]
    assert collect_sorted(lookup_by_key(amounts_df, "amount", 0, 7)) == [(0,)]
    days_df = make_df_from_tuples(
        spark,
        [(None,), *((date(2025, 1, day),) for day in (1, 2, 3, 4))],
        schema(day=DATE),
    )
    assert collect_sorted(filter_lookback(days_df, "day", F.lit(date(2025, 1, 3)))) == [
        (date(2025, 1, 2),),
        (date(2025, 1, 3),),
    ]


def test_strict_casts_round_half_away_from_zero_and_raise_on_invalid_input(spark):
    amounts_df = make_df_from_tuples(
        spark,
        [(Decimal(text),) for text in ("2.50", "-2.50", "2.49")],
        schema(amount=MONEY),
    )
    assert collect_sorted(cast_columns(amounts_df, schema(amount=BIGINT))) == [
        (-3,),
        (2,),
        (3,),
    ]
    with pytest.raises(PySparkException):
        cast_columns(
            make_df_from_tuples(spark, [("n/a",)], schema(amount=TEXT)),
            schema(amount=BIGINT),
        ).collect()


def test_snake_case_columns_rejects_name_collisions(spark):
    assert snake_case_columns(spark.range(1).toDF(" Year (Stamp)/DC ")).columns == [
        "year_stamp_dc"
    ]
    with pytest.raises(ValueError, match="status"):
        snake_case_columns(spark.range(1).select("id", "id").toDF("Status", "Status?"))
