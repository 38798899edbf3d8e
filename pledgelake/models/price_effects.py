"""Estimate the effects of month, brand and segment on price, holding other factors constant."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.text import normalize_name
from pledgelake.operators.least_squares import (
    group_effects,
    single_term_effects,
    build_normal_equations,
)
from pledgelake.plans.mart_reports import SEGMENTS
from pledgelake.plans.prices import MODEL_KEY, select_dated_deals
from pledgelake.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, schema
from pledgelake.sources.scratch import materialize
from pledgelake.sources.tables import create_local_df

PRICE_INDEX_SCHEMA = schema(month=DATE, row_count=BIGINT, price_index=DOUBLE)
PRICE_FACTORS_SCHEMA = schema(
    feature=TEXT, value=TEXT, row_count=BIGINT, price_factor=DOUBLE
)
_INTERCEPT = "intercept="


def _aggregate_cells(df: DataFrame, keys: tuple[str, ...], price_col: str) -> DataFrame:
    cells = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum(F.log(price_col)).alias("y_total")
    )
    return materialize(cells)


def monthly_price_index(contracts: DataFrame) -> DataFrame:
    """Compute a monthly price index (first month = 100) by regressing log price on product model and month.

    The index is null for months not connected to the first through shared models, as their level is unidentifiable.
    """
    cells = _aggregate_cells(
        select_dated_deals(contracts), (*MODEL_KEY, "month"), "actual_price"
    )
    months = sorted(cells.groupBy("month").sum("row_count").collect())
    month_ids = create_local_df(
        cells.sparkSession,
        enumerate(month for month, _ in months),
        schema(term=INT, month=DATE),
    )
    levels = single_term_effects(
        cells.join(month_ids, "month"),
        MODEL_KEY,
        np.array([count for _, count in months]),
    )
    rows = [
        (*row, None if math.isnan(level) else 100 * math.exp(level))
        for row, level in zip(months, levels)
    ]
    return create_local_df(contracts.sparkSession, rows, PRICE_INDEX_SCHEMA)


def feature_effects(mart: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Estimate a price factor for each brand and segment value with a joint ridge regression of log price.

    Minimizes the mean squared error plus ``penalty`` times the sum of squared effects. The intercept isn't penalized.
    """
    terms = F.array(
        F.lit(_INTERCEPT),
        *(F.concat(F.lit(f"{segment}="), segment) for segment in SEGMENTS),
    )
    encoded = mart.withColumns(
        {"brand": F.coalesce(normalize_name("brand"), F.lit("")), "terms": terms}
    )
    cells = _aggregate_cells(encoded, ("brand", "terms"), "estimate_amount")
    (row_count,) = cells.agg(F.sum("row_count")).first()
    if not row_count:
        return create_local_df(mart.sparkSession, [], PRICE_FACTORS_SCHEMA)

    ridge_penalty = penalty * row_count
    equations = build_normal_equations(cells, ["brand"], ridge_penalty)
    penalties = np.diag(
        [0.0 if term == _INTERCEPT else ridge_penalty for term in equations.terms]
    )
    effects = dict(
        zip(
            equations.terms,
            np.linalg.solve(equations.matrix + penalties, equations.vector).tolist(),
        )
    )
    term_counts = zip(equations.terms, equations.row_counts)
    rows = [
        (*term.split("=", 1), count, math.exp(effects[term]))
        for term, count in term_counts
    ]
    brand_effects = group_effects(cells, ["brand"], effects, ridge_penalty)
    brand_factors = brand_effects.select(
        F.lit("brand"), "brand", "row_count", F.exp("effect")
    )
    return create_local_df(mart.sparkSession, rows, PRICE_FACTORS_SCHEMA).union(
        brand_factors
    )
