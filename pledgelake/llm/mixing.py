"""Sample a weighted data mixture over a tree of domains, languages and sources.

The token budget is allocated top-down in proportion to the weights. Budget that exceeds a node's capacity is
redistributed to its siblings, and moves up a level only when the whole subtree is exhausted. Each leaf then samples
its documents in seeded order, one epoch at a time, until it reaches its budget.

No text is shuffled: each leaf's cutoff is computed from token counts alone and then applied as a filter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import first_match, map_lookup
from pledgelake.llm.documents import nest_row, unnest_row, sanitize_text
from pledgelake.operators.joins import attach, broadcast_if_small
from pledgelake.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
# Each radix selection pass resolves more leading bits of the cutoff, among sort keys that match the current prefix.
_DROPPED_BITS = (56, 44, 0)


@dataclass(frozen=True)
class Domain:
    """Weights for one domain. Each is relative to its siblings present in the corpus, and 0 excludes the node."""

    weight: float
    sources: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    unlisted_language: float = 1.0


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is
    sampled more than ``max_epochs`` times. Unlisted and null sources are assigned to the first domain with the weight
    ``unlisted_source``. A null language is treated as unlisted.
    """

    domains: Mapping[str, Domain]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    unlisted_source: float = 1.0
    seed: int = 0

    def __post_init__(self):
        sources = [
            source for domain in self.domains.values() for source in domain.sources
        ]
        if not self.domains or len(sources) != len(set(sources)):
            raise ValueError(
                "a recipe needs a domain, and may list each source only once"
            )
        values = [
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
            self.unlisted_source,
        ]
        for domain in self.domains.values():
            values += [
                domain.weight,
                domain.unlisted_language,
                *domain.sources.values(),
                *domain.languages.values(),
            ]
        if min(values) < 0:
            raise ValueError("weights and sizes can't be negative")


def word_token_count() -> Column:
    """Return the default token count: the number of words plus one end-of-document token."""
    return F.regexp_count(sanitize_text(), F.lit(r"\S+")) + 1


def plan_mixture(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the ``available`` tokens and ``budget`` for each leaf (``domain``, ``lang``, ``source``)."""
    return _compute_leaf_budgets(_assign_leaves(docs, recipe, tokens), recipe)


def sample_mixture(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None, details: bool = False
) -> DataFrame:
    """Return each row of ``docs`` as many times as it is sampled. Also requires ``lang`` and ``source`` columns.

    ``tokens`` is a document's token count, clamped to at least 1. A document is sampled if at least half of it fits,
    so a leaf is within half a document of its budget. Rows with the same leaf, id and text are sampled as one unit. If
    the corpus can't fill the budget, every document with a positive weight is sampled ``max_epochs`` times.

    Each partition is sorted by epoch and then by seeded sort key, to spread out the copies of a document.
    ``details`` adds or replaces ``domain``, ``n_tokens``, the zero-based ``epoch`` and the per-epoch ``sort_key``.
    """
    assigned = _assign_leaves(docs, recipe, tokens)
    doc_sizes = materialize(assigned.drop("row"))
    cutoffs = _compute_cutoffs(
        doc_sizes, _compute_leaf_budgets(doc_sizes, recipe), recipe.seed
    )

    in_last_epoch = _sort_key(recipe.seed, "full_epochs") <= F.col("cutoff")
    n_copies = F.col("full_epochs") + F.when(in_last_epoch, 1).otherwise(0)
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    sampled = attach(assigned, broadcast_if_small(cutoffs), LEVELS).withColumn(
        "epoch", F.explode(epochs)
    )
    sampled = sampled.withColumn(
        "sort_key", _sort_key(recipe.seed, "epoch")
    ).sortWithinPartitions("epoch", "sort_key")
    detail_cols = ("domain", "n_tokens", "epoch", "sort_key") if details else ()
    return unnest_row(sampled, **{name: F.col(name) for name in detail_cols})


def _assign_leaves(docs: DataFrame, recipe: Recipe, tokens: Column | None) -> DataFrame:
    """Return each ``row`` with its leaf, ``n_tokens`` and the ``identity`` hash used to derive its sort keys."""
    source_to_domain = {
        source: name
        for name, domain in recipe.domains.items()
        for source in domain.sources
    }
    return nest_row(
        docs,
        domain=F.coalesce(
            map_lookup(F.col("source"), source_to_domain),
            F.lit(next(iter(recipe.domains))),
        ),
        lang=F.col("lang"),
        source=F.col("source"),
        n_tokens=F.greatest(
            word_token_count() if tokens is None else tokens, F.lit(1)
        ).cast("bigint"),
        identity=F.xxhash64("doc_id", sanitize_text()),
    )


def _sort_key(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_col, "identity")


def _node_weight(recipe: Recipe, level: str) -> Column:
    """Return the weight of a row's node at the given level of the tree."""

    def weight_in_domain(domain: Domain) -> Column:
        configured_weights, default_weight = {
            "domain": ({}, domain.weight),
            "lang": (domain.languages, domain.unlisted_language),
            "source": (domain.sources, recipe.unlisted_source),
        }[level]
        weights = {name: float(weight) for name, weight in configured_weights.items()}
        return F.coalesce(
            map_lookup(F.col(level), weights), F.lit(float(default_weight))
        )

    return first_match(
        (F.col("domain") == name, weight_in_domain(domain))
        for name, domain in recipe.domains.items()
    )


def _compute_leaf_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Sum each subtree's capacity from its leaves, and allocate the budget level by level from the root."""
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    )
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = recipe.corpus_share * (
            leaves.agg(F.sum("available")).first()[0] or 0
        )
    is_included = F.least(*(_node_weight(recipe, level) for level in LEVELS)) > 0
    included = leaves.filter(is_included).withColumn("root", F.isnotnull("domain"))

    budgets = (
        included.select("root")
        .distinct()
        .withColumn("budget", F.lit(float(total_budget)))
    )
    for depth, level in enumerate(LEVELS):
        parent_keys = ["root", *LEVELS[:depth]]
        nodes = included.groupBy(*parent_keys, level).agg(
            (F.sum("available") * recipe.max_epochs).alias("capacity")
        )
        budgets = materialize(
            _allocate_budgets(
                nodes.withColumn("weight", _node_weight(recipe, level)),
                budgets,
                parent_keys,
            )
        )
    rounded_budget = F.zeroifnull(F.round("budget")).cast("bigint")
    return attach(leaves, budgets.drop("root"), LEVELS, "left").withColumn(
        "budget", rounded_budget
    )


def _allocate_budgets(
    nodes: DataFrame, budgets: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each node, at the rate that uses up its parent's budget.

    This is weighted water-filling: siblings saturate in order of capacity per weight. Each split into saturated and
    unsaturated siblings gives a candidate rate, and the maximum is the correct one. Ties are aggregated first.
    """
    tiers = nodes.groupBy(
        *parent_keys, (F.col("capacity") / F.col("weight")).alias("dry_at")
    ).agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"))
    by_parent = Window.partitionBy(*parent_keys)
    saturated_capacity = F.sum("capacity").over(by_parent.orderBy("dry_at")) - F.col(
        "capacity"
    )
    active_weight = F.sum("weight").over(by_parent.orderBy(F.desc("dry_at")))
    rates = attach(tiers, budgets, parent_keys).withColumn(
        "rate", (F.col("budget") - saturated_capacity) / active_weight
    )
    with_rate = attach(
        nodes, rates.groupBy(*parent_keys).agg(F.max("rate").alias("rate")), parent_keys
    )
    allocated = with_rate.withColumn(
        "budget", F.least("capacity", F.col("rate") * F.col("weight"))
    )
    return allocated.drop("capacity", "weight", "rate")


def _compute_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and its ``cutoff``, the largest sort key sampled in the final partial epoch.

    Uses radix selection, so only about a millionth of even the largest leaf is sorted.
    """
    full_epochs = F.expr("budget div available").cast("int").alias("full_epochs")
    leaves = budgets.select(
        *LEVELS, full_epochs, (F.col("budget") % F.col("available")).alias("left")
    )
    key = _sort_key(seed, "full_epochs")
    is_candidate = F.lit(True)
    for shift in _DROPPED_BITS:
        candidates = attach(
            doc_sizes, materialize(leaves.drop("n_tokens")), LEVELS
        ).filter(is_candidate)
        buckets = candidates.groupBy(
            *LEVELS, "full_epochs", "left", F.shiftright(key, shift).alias("bucket")
        )
        cumulative_tokens = F.sum("n_tokens").over(
            Window.partitionBy(*LEVELS).orderBy("bucket")
        )
        leaves = (
            buckets.agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("left", F.col("left") - cumulative_tokens + F.col("n_tokens"))
            .filter(F.col("left").between(0, F.col("n_tokens") - 1))
        )
        is_candidate = F.shiftright(key, shift) == F.col("bucket")
    half_fits = 2 * F.col("left") >= F.col("n_tokens")
    cutoff = F.when(half_fits, F.col("bucket")).otherwise(
        F.try_subtract("bucket", F.lit(1))
    )
    return materialize(leaves.select(*LEVELS, "full_epochs", cutoff.alias("cutoff")))
