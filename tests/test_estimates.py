"""Check that sketch-based queries match the exact results within their error bounds."""

from collections import Counter
from datetime import date, timedelta

import pytest

from pledgelake.operators.profiles import frequent_values
from pledgelake.plans.loans import DAILY_CONTRACT_SKETCHES, estimate_contracts_between
from pledgelake.queries import prices, quality
from pledgelake.queries.build_sql import CONDITION_KEYWORD_GRADES
from pledgelake.queries.prices_sql import DEALS
from pledgelake.schemas import LOAN_FORM
from tests.support import connect_duckdb, collect_sorted


@pytest.fixture
def exact(data_dir):
    return lambda query: connect_duckdb(data_dir).sql(query).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir, exact
):
    prices_by_model = {
        (brand, model): model_prices
        for brand, model, model_prices in exact(
            f"SELECT brand, model, list(actual_price) FROM ({DEALS}) GROUP BY ALL"
        )
    }
    actual = collect_sorted(prices.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*model, len(model_prices)) for model, model_prices in prices_by_model.items()
    )
    for brand, model, row_count, *estimates in actual:
        model_prices = prices_by_model[brand, model]
        assert estimates == sorted(estimates) and set(estimates) <= set(model_prices)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                sum(price < estimate for price in model_prices)
                <= (quantile + 0.01) * row_count
            )
            assert (
                sum(price <= estimate for price in model_prices)
                >= (quantile - 0.01) * row_count
            )


def test_active_contracts_per_day_and_range(spark, data_dir, exact, warehouse):
    contracts_by_day = dict(
        exact(
            """
        SELECT transaction_date::DATE, list(trim(contract_num, ' ')) FROM source_contracts
        WHERE status = 1 AND transaction_date IS NOT NULL AND trim(contract_num, ' ') <> '' GROUP BY ALL"""
        )
    )

    def count_distinct(start_date, end_date):
        return len(
            {
                number
                for day, numbers in contracts_by_day.items()
                if start_date <= day <= end_date
                for number in numbers
            }
        )

    expected = [
        (
            day,
            len(contracts_by_day[day]),
            approx_count(count_distinct(day, day)),
            approx_count(count_distinct(day - timedelta(29), day)),
        )
        for day in sorted(contracts_by_day)
    ]
    assert (
        collect_sorted(prices.approx_active_contracts(spark, data_dir, warehouse.root))
        == expected
    )
    date_range = date(2025, 1, 1), date(2025, 12, 31)
    assert estimate_contracts_between(
        warehouse.read(DAILY_CONTRACT_SKETCHES), *date_range
    ) == approx_count(count_distinct(*date_range))


def test_column_cardinality(spark, data_dir, exact):
    (non_null_counts,) = exact("SELECT count(COLUMNS(*)) FROM loan_forms")
    (distinct_counts,) = exact("SELECT count(DISTINCT COLUMNS(*)) FROM loan_forms")
    expected = [
        (name, non_null_count, approx_count(distinct_count) if distinct_count else 0)
        for name, non_null_count, distinct_count in sorted(
            zip(LOAN_FORM.names, non_null_counts, distinct_counts)
        )
    ]
    assert (
        collect_sorted(quality.approx_column_cardinality(spark, data_dir)) == expected
    )


def test_frequent_ungraded_conditions(spark, data_dir, exact):
    ungraded = exact(
        f"SELECT trim(lower(condition), ' ') FROM ({CONDITION_KEYWORD_GRADES}) WHERE label = 'Unknown'"
    )
    counts = Counter(condition for (condition,) in ungraded)
    total = len(ungraded)
    actual = collect_sorted(quality.approx_frequent_ungraded(spark, data_dir))
    assert {
        condition for condition, count in counts.items() if count >= 0.01 * total
    } <= {condition for condition, *_ in actual}
    for condition, estimate, ungraded_rows in actual:
        assert ungraded_rows == total and counts[condition] >= 0.008 * total
        assert abs(estimate - counts[condition]) <= 0.002 * total


def test_frequent_values_handles_long_tail_distribution(spark):
    value_expr = "case when id % 1000 < 10 then 'in' when id % 1000 < 17 then 'out' else string(id) end"
    df = spark.range(900_000).selectExpr(
        f"if(id < 300000, {value_expr}, null) as value"
    )
    assert collect_sorted(frequent_values(df, "value", 0.01, 0.002)) == [
        ("in", pytest.approx(3000, abs=300), 300_000)
    ]
