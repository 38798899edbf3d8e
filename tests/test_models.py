"""Test regressions against closed-form solutions and predictive models against holdout data."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pledgelake.models import pricing, ridge
from pledgelake.models.condition_bands import fit_condition_bands
from pledgelake.models.palette_proposals import COMPLETED_PALETTE, propose_segments
from pledgelake.models.price_effects import monthly_price_index
from pledgelake.models.price_model import (
    ATTRIBUTES,
    LEVELS,
    PriceModel,
    fit_attribute_effects,
)
from pledgelake.models.ridge import fit_effects
from pledgelake.plans.mart import build_mart
from pledgelake.queries import models
from pledgelake.queries.build_sql import PRICING_MART
from pledgelake.queries.prices_sql import DATED_DEALS
from pledgelake.queries.shared_sql import PRICED_FILTER
from pledgelake.schemas import COLOR_PALETTE, SOURCE_CONTRACT, STAMP_COLUMN
from pledgelake.sources.tables import read_mart_inputs
from tests.odd_inputs import make_valid_contract, write_inputs
from tests.support import connect_duckdb, sort_rows, make_df, collect_sorted

HOLDOUT_START = models.HOLDOUT_FROM
HOLDOUT_SQL = f"FROM ({PRICING_MART}) WHERE transaction_date >= '{HOLDOUT_START}'"
UNPRICED_SQL = (
    f"FROM source_contracts WHERE status = 1 AND ({PRICED_FILTER}) IS NOT TRUE"
)


def fetch_sorted_rows(data_dir, query):
    return sort_rows(connect_duckdb(data_dir).sql(query).fetchall())


def compute_median_baseline_error(data_dir, start, end=date.max):
    """Return the train and test row counts and the mean absolute log error of the per-brand/model training median."""
    (metrics,) = fetch_sorted_rows(
        data_dir,
        f"""
        WITH mart AS MATERIALIZED ({PRICING_MART}), earlier AS (FROM mart WHERE transaction_date < '{start}')
        SELECT (SELECT count(*) FROM earlier), count(*),
            avg(abs(ln(coalesce(listed, (SELECT median(estimate_amount) FROM earlier)) / estimate_amount)))
        FROM mart LEFT JOIN (SELECT brand, model, median(estimate_amount) AS listed FROM earlier GROUP BY ALL)
            USING (brand, model)
        WHERE transaction_date >= '{start}' AND transaction_date < '{end}'""",
    )
    return metrics


def all_positive(values):
    return bool((np.isfinite(values) & (values > 0)).all())


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_price_index_matches_least_squares_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    deals_pdf = (
        connect_duckdb(data_dir)
        .sql(f"SELECT *, brand || '|' || model AS pair FROM ({DATED_DEALS})")
        .df()
    )
    month_dummies = pd.get_dummies(deals_pdf.month)
    design = np.hstack(
        [
            month_dummies.to_numpy(float)[:, 1:],
            pd.get_dummies(deals_pdf.pair).to_numpy(float),
        ]
    )
    month_effects = np.linalg.lstsq(
        design, np.log(deals_pdf.actual_price.astype(float))
    )[0][: month_dummies.shape[1] - 1]
    index_pdf = (
        models.monthly_price_index(spark, data_dir).toPandas().sort_values("month")
    )
    assert list(index_pdf.row_count) == list(month_dummies.sum())
    assert list(index_pdf.price_index) == pytest.approx(
        [100, *(100 * np.exp(month_effects))], rel=1e-9
    )


def test_price_index_links_months_by_shared_models_and_is_null_when_disconnected(spark):
    deals = [
        ("A", 1, 100),
        ("A", 2, 110),
        ("B", 2, 7000),
        ("B", 4, 14000),
        ("C", 3, 5),
        ("C", 5, 6),
    ]
    rows = [
        make_valid_contract(
            1,
            model=model,
            transaction_date=datetime(2025, month, 9),
            actual_price=price,
        )
        for model, month, price in deals
    ]
    index = [
        value
        for *_, value in collect_sorted(
            monthly_price_index(make_df(spark, SOURCE_CONTRACT, rows))
        )
    ]
    assert index == pytest.approx([100, 110, None, 220, None])


def test_price_index_scales_to_more_months_than_a_dense_solver(spark):
    month = F.col("id") % 60_000
    deals_df = spark.range(120_000).withColumns(
        {
            **{name: F.lit(value) for name, value in make_valid_contract(1).items()},
            "model": (F.col("id") < 60_000).cast("string"),
            "transaction_date": F.add_months(
                F.lit(date(2000, 1, 1)), month.cast("int")
            ).cast("timestamp_ntz"),
            "actual_price": (100 + month % 7)
            * F.when(F.col("id") < 60_000, 1).otherwise(9),
        }
    )
    index = [value for *_, value in collect_sorted(monthly_price_index(deals_df))]
    assert index == pytest.approx([100 + month % 7 for month in range(60_000)])


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_feature_effects_match_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mart_pdf = connect_duckdb(data_dir).sql(f"""
        SELECT '' AS intercept, coalesce(upper(trim(brand, ' ')), '') AS brand, color_segment, product_year_segment,
            condition_segment, ln(estimate_amount) AS y FROM ({PRICING_MART})""").df()
    dummies = pd.get_dummies(mart_pdf.drop(columns="y"), prefix_sep="=")
    design = dummies.to_numpy(float)
    penalties = np.diag([0.0] + [0.001] * (design.shape[1] - 1))
    effects = np.linalg.solve(
        design.T @ design / len(mart_pdf) + penalties,
        design.T @ mart_pdf.y / len(mart_pdf),
    )
    expected = sorted(
        (*name.split("=", 1), dummies[name].sum(), math.exp(effect))
        for name, effect in zip(dummies, effects)
    )
    actual = collect_sorted(models.price_feature_effects(spark, data_dir))
    assert actual == [
        (*fields, pytest.approx(factor, rel=1e-8)) for *fields, factor in expected
    ]


def test_attribute_effects_match_ridge_solution_for_all_values(spark):
    rng = np.random.default_rng(1)
    items_pdf = pd.DataFrame(
        {"size": rng.choice(["S", "M", ""], 300), "tag": map(str, range(300))}
    )
    items_pdf["color"] = np.where(
        items_pdf["size"] == "S", "ink", rng.choice(["ink", "ก=1"], 300)
    )
    items_pdf.loc[:2, "color"] = "rare"
    items_pdf["label"] = (
        (items_pdf["size"] == "M")
        - 0.5 * (items_pdf.color == "ink")
        + rng.normal(0, 0.1, 300)
    )
    effects_df = fit_effects(
        spark.createDataFrame(items_pdf).repartition(3),
        ["size", "tag", "color"],
        "label",
        5.0,
        1e-14,
    )

    dummies = pd.get_dummies(items_pdf.drop(columns="label"), prefix_sep="|")
    design = dummies.to_numpy(float)
    effects = np.linalg.solve(
        design.T @ design + 5.0 * np.eye(design.shape[1]), design.T @ items_pdf.label
    )
    expected = {
        name: [pytest.approx(effect, abs=1e-6), dummies[name].sum()]
        for name, effect in zip(dummies, effects)
    }
    assert {
        f"{feature}|{value}": stats for feature, value, *stats in effects_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("counts", "start_values"),
    [
        ((95_000, 5_000, 5_000, 195_000), None),
        ((95_000, 5_000, 5_000, 195_000), 0),
        ((13_500, 1_500, 1_500, 283_500), 3),
    ],
    ids=["hot", "hot_by_steps_alone", "rarer_than_the_start_values"],
)
def test_material_effect_is_not_confounded_by_correlated_sub_model(
    spark, monkeypatch, counts, start_values
):
    if start_values is not None:
        monkeypatch.setattr(ridge, "START_VALUES", start_values)
    features_pdf = pd.DataFrame(
        {
            "sub_model": ["hot", "hot", "plain", "plain"],
            "material": ["silk", "calf"] * 2,
        }
    )
    features_pdf = features_pdf.merge(
        pd.DataFrame({"condition": ["new", "worn"]}), how="cross"
    )
    frequencies = np.repeat(counts, 2) // 2
    labels = math.log(1.35) * (features_pdf.sub_model == "hot") + np.where(
        features_pdf.condition == "new", 0.5, -0.5
    )
    train_df = spark.createDataFrame(
        features_pdf.assign(label=labels, copies=frequencies)
    )
    train_df = train_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    effects_df = fit_effects(train_df, list(features_pdf), "label", 5.0)
    actual = {f"{row.feature}|{row.value}": row.effect for row in effects_df.collect()}

    dummies = pd.get_dummies(features_pdf, prefix_sep="|")
    design = dummies.to_numpy(float)
    expected = np.linalg.solve(
        design.T * frequencies @ design + 5.0 * np.eye(6),
        design.T * frequencies @ labels,
    )
    assert actual == pytest.approx(dict(zip(dummies, expected)), abs=1e-6)
    assert math.exp(actual["material|silk"] - actual["material|calf"]) == pytest.approx(
        1, abs=0.005
    )


def make_examples(spark, row_count, log_price, **input_exprs):
    input_cols = (
        F.expr(input_exprs.get(name, "''")).cast("string").alias(name)
        for name in LEVELS + ATTRIBUTES
    )
    return spark.range(row_count).select(
        F.struct(*input_cols).alias("inputs"), F.exp(F.expr(log_price)).alias("price")
    )


def test_recovers_effects_of_many_equally_frequent_sub_models(spark, warehouse):
    log_price = "8 + id % 3 + id % 1000 / 1000"
    deals_df = make_examples(
        spark, 150_000, log_price, brand="'A'", model="id % 3", sub_model="id % 1000"
    )
    model = PriceModel.train(deals_df, warehouse, "models.sub_models")
    actual = {
        int(value): effect
        for value, effect in collect_sorted(
            model.tables["sub_model"], "value", "log_value"
        )
    }
    assert actual == pytest.approx(
        {value: value / 1000 - 0.4995 for value in range(1000)}, abs=0.02
    )
    assert (
        model.predict(deals_df)
        .agg(F.max(pricing.log_error("predicted_price")))
        .first()[0]
        < 0.02
    )


def test_rows_with_rare_or_missing_model_contribute_to_attribute_effects(spark):
    deals_df = make_examples(
        spark,
        600,
        "8 + id % 2 / 2",
        brand="'A'",
        model="if(id % 3 = 0, string(id), '')",
        color="id % 2",
    )
    cheap, expensive = collect_sorted(
        fit_attribute_effects(deals_df).where("feature = 'color'"),
        "value",
        "log_value",
        "row_count",
    )
    assert (cheap[2], expensive[2]) == (300, 300) and 0.3 < expensive[1] - cheap[
        1
    ] <= 0.5


def test_condition_bands_prefer_smaller_low_band_on_ties_and_require_three_scores(
    spark,
):
    def collect_bands(*conditions):
        contracts_df = make_df(
            spark,
            SOURCE_CONTRACT,
            [make_valid_contract(1, condition=text) for text in conditions],
        )
        return collect_sorted(
            fit_condition_bands(contracts_df), "min_score", "max_score", "upper_cut"
        )

    assert collect_bands("poor", "fair", "good", "premium") == [
        (82, 82, 84.5),
        (87, 87, 90.75),
        (92, 97, None),
    ]
    assert collect_bands("poor", "fair", "?") == []


def test_price_model_outperforms_median_baseline(spark, sample_dir, warehouse):
    predictions_pdf = models.price_model(spark, sample_dir, warehouse.root).toPandas()
    _, test_row_count, baseline_error = compute_median_baseline_error(
        sample_dir, HOLDOUT_START
    )
    assert len(predictions_pdf) == test_row_count
    error = np.log(predictions_pdf.predicted_price / predictions_pdf.price).abs().mean()
    assert error < 0.8 * baseline_error
    assert collect_sorted(warehouse.read(pricing.HOLDOUT_ERROR)) == [
        (HOLDOUT_START, test_row_count, pytest.approx(error))
    ]
    assert pricing.HOLDOUT_MODEL in warehouse.names()


def test_predictions_cover_edge_cases_without_holdout_leakage(
    spark, odd_dir, warehouse
):
    mart_df = build_mart(*read_mart_inputs(spark, odd_dir))
    repriced_df = mart_df.withColumn(
        "estimate_amount",
        F.when(
            F.col("transaction_date") < HOLDOUT_START, F.col("estimate_amount")
        ).otherwise(1),
    )
    predictions_df = pricing.predict_holdout(mart_df, warehouse, HOLDOUT_START)
    assert collect_sorted(predictions_df, "form_id", "price") == fetch_sorted_rows(
        odd_dir, f"SELECT form_id, estimate_amount {HOLDOUT_SQL}"
    )
    assert all_positive(predictions_df.toPandas().predicted_price)
    repriced_predictions_df = pricing.predict_holdout(
        repriced_df, warehouse, HOLDOUT_START
    )
    assert collect_sorted(
        repriced_predictions_df, "form_id", "predicted_price"
    ) == collect_sorted(predictions_df, "form_id", "predicted_price")

    ranges_df = pricing.predict_ranges(mart_df, warehouse, HOLDOUT_START).drop("price")
    assert all(0 < low <= high < math.inf for _, low, high in collect_sorted(ranges_df))
    assert collect_sorted(
        pricing.predict_ranges(repriced_df, warehouse, HOLDOUT_START).drop("price")
    ) == collect_sorted(ranges_df)


def test_backtest_reports_exact_baseline_and_lower_model_error(spark, sample_dir):
    quarter_starts = [
        date(2025, 1, 1),
        date(2025, 4, 1),
        date(2025, 7, 1),
        date(2025, 10, 1),
        date(2026, 1, 1),
    ]
    report = collect_sorted(models.price_model_backtest(spark, sample_dir))
    for (start, *baseline_metrics, model_error), end in zip(
        report, quarter_starts[1:], strict=True
    ):
        assert baseline_metrics == pytest.approx(
            compute_median_baseline_error(sample_dir, start, end), rel=1e-9
        )
        assert model_error < baseline_metrics[-1]


def test_price_ranges_have_about_80_percent_coverage(spark, sample_dir):
    ranges_pdf = models.price_ranges(spark, sample_dir).toPandas()
    assert 0.06 < (ranges_pdf.price < ranges_pdf.low_price).mean() < 0.14
    assert 0.06 < (ranges_pdf.price > ranges_pdf.high_price).mean() < 0.14
    assert (ranges_pdf.high_price / ranges_pdf.low_price).median() < 1.7


def test_suggested_prices_are_close_to_appraiser_estimates(spark, sample_dir):
    suggestions_pdf = (
        models.unpriced_form_scoring(spark, sample_dir)
        .where("estimate_amount > 0")
        .toPandas()
    )
    assert (
        np.log(suggestions_pdf.suggested_price / suggestions_pdf.estimate_amount)
        .abs()
        .median()
        < 0.18
    )


def test_each_unpriced_edge_case_form_gets_one_suggestion_matching_its_explanation(
    spark, odd_dir
):
    suggestions_df = models.unpriced_form_scoring(spark, odd_dir)
    passthrough_cols = ("form_id", "brand", "model", "estimate_amount")
    assert collect_sorted(suggestions_df, *passthrough_cols) == fetch_sorted_rows(
        odd_dir, f"SELECT {', '.join(passthrough_cols)} {UNPRICED_SQL}"
    )
    assert all_positive(suggestions_df.toPandas().suggested_price)

    explanations_df = models.price_explanations(spark, odd_dir)
    price_cols = ("form_id", "suggested_price")
    assert collect_sorted(
        explanations_df.where("place = 1"), *price_cols
    ) == collect_sorted(suggestions_df, *price_cols)
    for (
        _,
        suggested_price,
        base_price,
    ), contributions in explanations_df.toPandas().groupby(
        ["form_id", "suggested_price", "base_price"]
    ):
        contributions = contributions.drop_duplicates("place").sort_values("place")
        assert base_price * contributions.price_factor.prod() == pytest.approx(
            suggested_price
        )
        assert base_price + contributions.price_change.sum() == pytest.approx(
            suggested_price
        )
        assert np.log(contributions.price_factor).abs().round(9).is_monotonic_decreasing


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_year_model_predicts_all_non_training_forms_within_training_range(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    forms_pdf = connect_duckdb(data_dir).sql(rf"""
        SELECT try_cast(regexp_extract(product_year, '^ *((19|20)\d\d) *$', 1) AS INTEGER) AS year,
            coalesce(year IS NOT NULL AND transaction_date < '{HOLDOUT_START}', false) AS trains
        FROM source_contracts""").df()
    train_years = forms_pdf.year[forms_pdf.trains]
    predictions_pdf = models.product_year_model(spark, data_dir).toPandas()
    assert len(predictions_pdf) == (~forms_pdf.trains).sum()
    assert predictions_pdf.predicted_year.between(
        train_years.min(), train_years.max()
    ).all()
    assert (
        predictions_pdf.groupby(
            ["brand", STAMP_COLUMN], dropna=False
        ).predicted_year.nunique()
        == 1
    ).all()
    if data == "sample_dir":
        error = (
            (predictions_pdf.predicted_year - predictions_pdf.known_year).abs().mean()
        )
        assert (
            error
            < 0.8 * (train_years.median() - predictions_pdf.known_year).abs().mean()
        )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    holdout_rows = [
        make_valid_contract(
            1, transaction_date=datetime(2025, 11, 1), product_year="2020"
        )
    ]
    data_dir = write_inputs(tmp_path / "late", source_contracts=holdout_rows)
    assert collect_sorted(models.price_model(spark, data_dir), "predicted_price") == [
        (None,)
    ]
    assert collect_sorted(models.price_ranges(spark, data_dir)) == [
        (1, 1000, None, None)
    ]
    assert collect_sorted(
        models.product_year_model(spark, data_dir), "known_year", "predicted_year"
    ) == [(2020, None)]
    backtest = [
        row[1:] for row in collect_sorted(models.price_model_backtest(spark, data_dir))
    ]
    assert backtest == [(0, 0, None, None)] * 3 + [(0, 1, None, None)]
    unpriced_dir = write_inputs(
        tmp_path / "unpriced",
        source_contracts=[make_valid_contract(1, actual_price=None)],
    )
    assert collect_sorted(
        models.unpriced_form_scoring(spark, unpriced_dir), "suggested_price"
    ) == [(None,)]
    assert models.monthly_price_index(spark, unpriced_dir).isEmpty()
    assert models.price_feature_effects(spark, unpriced_dir).isEmpty()
    assert models.palette_segment_proposals(spark, unpriced_dir).isEmpty()


@pytest.mark.parametrize("copies", [1, 20])
def test_constant_training_price_is_predicted_for_unseen_items(spark, tmp_path, copies):
    unseen_row = make_valid_contract(
        2, brand=None, model=None, transaction_date=datetime(2025, 11, 1)
    )
    data_dir = write_inputs(
        tmp_path, source_contracts=[*[make_valid_contract(1)] * copies, unseen_row]
    )
    price = pytest.approx(1000, rel=1e-3)
    assert collect_sorted(models.price_model(spark, data_dir), "predicted_price") == [
        (price,)
    ]
    assert collect_sorted(
        models.price_ranges(spark, data_dir), "low_price", "high_price"
    ) == [(price, price)]


def test_palette_proposals_mostly_match_listed_segments(spark, large_sample_dir):
    proposals_df = models.palette_segment_proposals(spark, large_sample_dir)
    frequent_pdf = proposals_df.where(
        "row_count >= 100 and listed_segment is not null"
    ).toPandas()
    assert (
        len(frequent_pdf) >= 50
        and (frequent_pdf.proposed_segment == frequent_pdf.listed_segment).mean()
        >= 0.85
    )


def test_palette_proposals_are_leave_one_out_and_fill_missing_entries(spark, warehouse):
    prices = {
        "A": 1000,
        "B": 1010,
        "C": 1020,
        "X": 1500,
        "Y": 1510,
        "Z": 1520,
        "NEW": 1490,
        "ODD": 700,
        " ": 9,
    }
    deals = [
        make_valid_contract(1, color=color.lower(), actual_price=price)
        for color, price in prices.items()
    ] * 20
    segments = {
        **dict.fromkeys("ABC", "usual"),
        **dict.fromkeys("XYZ", "rare"),
        "ODD": "its own",
        "UNSOLD": "rare",
    }
    palette = [
        {"brand": "Chanel ", "color": color, "color_segment": segment}
        for color, segment in segments.items()
    ]
    contracts_df = make_df(spark, SOURCE_CONTRACT, deals)
    assert collect_sorted(
        propose_segments(
            contracts_df, make_df(spark, COLOR_PALETTE, palette), warehouse
        )
    ) == sorted(
        ("CHANEL", color, 20, segments.get(color), "rare" if price > 1200 else "usual")
        for color, price in prices.items()
        if color.strip()
    )
    assert dict(
        collect_sorted(warehouse.read(COMPLETED_PALETTE), "color", "color_segment")
    ) == segments | {"NEW": "rare"}
