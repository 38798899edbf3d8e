"""Ridge regression on high-cardinality categorical columns.

A single pass counts pairwise co-occurrences of values. This sparse table is the matrix of the normal equations, which
are solved by conjugate gradients with every vector stored as a DataFrame. A direct solution for the most frequent
values is the warm start, which only saves iterations. Only those equations, and a few aggregates per iteration, are
collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.schemas import BIGINT, DOUBLE, schema
from pledgelake.sources.scratch import materialize
from pledgelake.sources.tables import create_local_df

START_VALUES = 1000


def fit_effects(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    l2_penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Fit a ridge regression and return the ``effect`` and ``row_count`` of each ``feature`` and ``value``.

    Requires two or more non-null string ``columns``. ``label`` is modelled as the sum of a row's effects, with no
    intercept, and ``l2_penalty`` shrinks each effect towards zero like that many pseudo-observations. The fit converges
    once every equation's residual is at most ``tolerance`` per row. Loss improvement is not a reliable criterion:
    separating highly collinear values barely reduces the loss, but changes their effects substantially.
    """
    terms = rows.unpivot([label], list(columns), "feature", "value").groupBy(
        "feature", "value"
    )
    terms = terms.agg(F.count("*").alias("row_count"), F.sum(label).alias("misfit"))
    terms = materialize(terms.withColumn("term", F.xxhash64("feature", "value")))
    cooccurrences = _count_cooccurrences(rows, columns)
    residual = F.col("misfit")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("row_count") + l2_penalty

    def with_matrix_product(state: DataFrame, vector_col: str) -> DataFrame:
        off_diagonal = cooccurrences.join(
            state.select(F.col("term").alias("other"), vector_col), "other"
        )
        off_diagonal = off_diagonal.groupBy("term").agg(
            F.sum(F.col("count") * F.col(vector_col)).alias("product")
        )
        state = state.drop("product").join(off_diagonal, "term", "left")
        return materialize(
            state.withColumn(
                "product", F.zeroifnull(product) + diagonal * F.col(vector_col)
            )
        )

    warm_start = terms.join(
        F.broadcast(_initial_effects(terms, cooccurrences, l2_penalty)), "term", "left"
    )
    state = with_matrix_product(
        warm_start.withColumn("effect", F.zeroifnull("effect")), "effect"
    )
    state = state.withColumn("misfit", residual - product).withColumn(
        "direction", residual / diagonal
    )

    while True:
        state = with_matrix_product(state, "direction")
        exprs = (
            direction * product,
            residual**2 / diagonal,
            residual * product / diagonal,
            product**2 / diagonal,
        )
        curvature, norm_sq, cross_term, product_norm_sq, max_residual = state.agg(
            *map(F.sum, exprs), F.max(F.abs(residual) / diagonal)
        ).first()
        if not curvature or max_residual <= tolerance:
            break
        step = norm_sq / curvature
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "misfit": residual - step * product,
            }
        )
        next_norm_sq = norm_sq - 2 * step * cross_term + step**2 * product_norm_sq
        state = state.withColumn(
            "direction", residual / diagonal + next_norm_sq / norm_sq * direction
        )
    return state.select("feature", "value", "effect", "row_count")


def _initial_effects(
    terms: DataFrame, cooccurrences: DataFrame, l2_penalty: float
) -> DataFrame:
    """Solve directly for the ``effect`` of the most frequent terms, holding all other effects at zero."""
    top_terms = (
        terms.orderBy(F.desc("row_count"), "term")
        .limit(START_VALUES)
        .select("term", "row_count", "misfit")
    )
    hashes, row_counts, label_sums = (
        column.to_numpy() for column in top_terms.toArrow().sort_by("term").columns
    )
    for join_key in ("term", "other"):
        cooccurrences = cooccurrences.join(
            F.broadcast(top_terms.select(F.col("term").alias(join_key))),
            join_key,
            "left_semi",
        )
    *pair_hashes, counts = (
        column.to_numpy()
        for column in cooccurrences.select("term", "other", "count").toArrow().columns
    )
    matrix = np.diag(row_counts + float(l2_penalty))
    np.add.at(matrix, tuple(np.searchsorted(hashes, pair_hashes)), counts)
    effects = zip(
        hashes.tolist(), np.linalg.lstsq(matrix, label_sums, rcond=None)[0].tolist()
    )
    return create_local_df(
        terms.sparkSession, effects, schema(term=BIGINT, effect=DOUBLE)
    )


def _count_cooccurrences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows containing each (``term``, ``other``) pair. A term is the hash of a column name and its value."""
    terms = rows.select(
        *(F.xxhash64(F.lit(column), column).alias(column) for column in columns)
    )
    pairs = ", ".join(
        f"struct(`{left}` as term, `{right}` as other)"
        for left, right in combinations(columns, 2)
    )
    counts = materialize(
        terms.selectExpr(f"inline(array({pairs}))").groupBy("term", "other").count()
    )
    return counts.union(counts.select("other", "term", "count"))
