"""Exact least squares with group fixed effects, for any number of groups.

The model is ``y = group effect + sum of the row's term effects``. Groups may have unbounded cardinality, but terms,
such as months or segments, are bounded. Each group effect has a closed form given the term effects, so Spark can absorb
the groups. This leaves a linear system in the terms alone, which is built explicitly when there are few terms and
solved matrix-free when there are many.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.choices import constant_array, map_lookup
from pledgelake.operators.linking import merge_components
from pledgelake.sources.scratch import materialize

_MAX_MEAN_RESIDUAL = 1e-11


@dataclass(frozen=True)
class NormalEquations:
    """The linear system ``matrix @ effects = vector``, with one row and one column per entry in ``terms``."""

    terms: list
    row_counts: list[int]
    matrix: np.ndarray
    vector: np.ndarray


def build_normal_equations(
    cells: DataFrame, group_cols: Sequence[str], group_penalty: float = 0.0
) -> NormalEquations:
    """Build the normal equations for the term effects after absorbing the group effects.

    ``cells`` holds the ``row_count`` and the sum ``y_total`` for each group and array of ``terms``; it is scanned
    several times. ``group_penalty`` is a ridge penalty on the group effects.
    """
    exploded_df = cells.withColumn("term", F.explode("terms"))
    term_counts = sorted(exploded_df.groupBy("term").sum("row_count").collect())
    terms = [term for term, _ in term_counts]
    num_terms = len(term_counts)
    if not terms:
        return NormalEquations([], [], np.zeros((0, 0)), np.zeros(0))
    all_terms = F.lit(terms)

    term_indicators = F.transform(
        all_terms, lambda term: F.array_contains("terms", term).cast("double")
    )
    cell_contributions = exploded_df.select(
        "term",
        F.array_append(term_indicators, F.col("y_total") / F.col("row_count")).alias(
            "line"
        ),
        F.col("row_count").alias("weight"),
    )

    groups = (
        exploded_df.groupBy(*group_cols, "term")
        .agg(
            F.sum("row_count").alias("_term_rows"),
            *(
                F.sum(F.col(column) / F.size("terms")).alias(column)
                for column in ("row_count", "y_total")
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "_term_rows"))).alias(
                "_term_rows"
            ),
            (F.sum("row_count") + group_penalty).alias("_divisor"),
            F.sum("y_total").alias("y_total"),
        )
    )
    group_term_counts = F.transform(
        all_terms,
        lambda term: F.coalesce(F.try_element_at("_term_rows", term), F.lit(0.0)),
    )
    correction = F.transform(
        F.array_append(group_term_counts, F.col("y_total")),
        lambda x: -x / F.col("_divisor"),
    )
    group_corrections = groups.withColumn("line", correction).select(
        F.explode("_term_rows").alias("term", "weight"), "line"
    )

    weighted_sum = Summarizer.sum(
        array_to_vector(F.col("line")), F.col("weight").cast("double")
    )
    equations = dict(
        cell_contributions.unionByName(group_corrections)
        .groupBy("term")
        .agg(weighted_sum)
        .collect()
    )
    system = np.array([equations[term].toArray() for term in terms])
    return NormalEquations(
        terms,
        [count for _, count in term_counts],
        system[:, :num_terms],
        system[:, num_terms],
    )


def group_effects(
    cells: DataFrame,
    group_cols: Sequence[str],
    term_effects: dict,
    group_penalty: float = 0.0,
) -> DataFrame:
    """Compute each group's ``row_count`` and ``effect``, given the term effects."""
    term_effect_sum = F.aggregate(
        "terms", F.lit(0.0), lambda acc, term: acc + map_lookup(term, term_effects)
    )
    residual_sum = F.sum(F.col("y_total") - F.col("row_count") * term_effect_sum)
    return cells.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        (residual_sum / (F.sum("row_count") + group_penalty)).alias("effect"),
    )


def single_term_effects(
    cells: DataFrame, group_cols: Sequence[str], row_counts: np.ndarray
) -> np.ndarray:
    """Estimate each term's effect relative to term 0, or NaN if the two aren't connected through shared groups.

    ``cells`` holds the ``row_count`` and ``y_total`` for each group and ``term``, an index into ``row_counts``.
    Each conjugate gradient iteration is one pass over the cells, so the cost scales with the number of cells.
    """
    cell_struct = F.struct("term", "row_count", "y_total")
    groups = cells.groupBy(*group_cols).agg(
        F.collect_list(cell_struct).alias("cells"),
        F.sum("row_count").alias("group_rows"),
    )
    groups = materialize(groups.filter(F.size("cells") > 1).drop(*group_cols))
    components = _min_connected_term(groups, len(row_counts))

    def sum_demeaned(get_total: Callable[[Column], Column]) -> np.ndarray:
        """Sum ``get_total`` over each term's cells, after subtracting the contribution of the group means."""
        mean = F.aggregate(
            "cells", F.lit(0.0), lambda acc, cell: acc + get_total(cell)
        ) / F.col("group_rows")
        exploded_df = groups.withColumn("mean", mean).select(
            "mean", F.explode("cells").alias("cell")
        )
        demeaned_sum = F.sum(
            get_total(F.col("cell")) - F.col("cell.row_count") * F.col("mean")
        )
        terms, sums = (
            exploded_df.groupBy("cell.term").agg(demeaned_sum).toArrow().columns
        )
        term_sums = np.bincount(terms.to_numpy(), sums.to_numpy(), len(row_counts))
        # Each connected component should sum to zero. Remove the rounding error here, since no iteration can.
        return (
            term_sums
            - row_counts
            * np.bincount(components, term_sums)[components]
            / np.bincount(components, row_counts)[components]
        )

    effects = np.zeros(len(row_counts))
    residual = sum_demeaned(lambda cell: cell["y_total"])
    direction = residual / row_counts
    while np.abs(residual / row_counts).max(initial=0) > _MAX_MEAN_RESIDUAL:
        direction_array = constant_array(direction.tolist(), float)
        product = sum_demeaned(
            lambda cell: cell["row_count"] * direction_array[cell["term"]]
        )
        norm_sq = residual @ (residual / row_counts)
        step = norm_sq / (direction @ product)
        effects = effects + step * direction
        residual = residual - step * product
        direction = (
            residual / row_counts
            + residual @ (residual / row_counts) / norm_sq * direction
        )
    return np.where(components == 0, effects - effects[:1], np.nan)


def _min_connected_term(groups: DataFrame, num_terms: int) -> np.ndarray:
    """Return the lowest term in each term's connected component, where terms sharing a group are connected.

    Each pass collects at most one edge per term to the driver.
    """
    components = np.arange(num_terms)
    while True:
        component_lookup = constant_array(components.tolist(), int)
        group_components = groups.select(
            F.transform("cells.term", lambda term: component_lookup[term]).alias("tied")
        )
        candidate_edges = group_components.withColumn(
            "least", F.array_min("tied")
        ).select(F.explode("tied").alias("term"), "least")
        edges = (
            candidate_edges.filter("term != least")
            .groupBy("term")
            .min("least")
            .toArrow()
        )
        if not edges.num_rows:
            return components
        components = merge_components(components, np.array(edges.columns))
