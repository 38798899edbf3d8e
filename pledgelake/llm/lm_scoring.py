"""Score documents by how much better a target language model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis ("Intelligent selection of language model training data",
2010). The two n-gram models share the same order, smoothing and subword vocabulary, so there are no out-of-vocabulary
words. Both are trained on all of their documents, without pruning.

Each n-gram is packed into one integer, with its last token in the lowest bits. The models are stored in a table with
one row per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.llm.documents import split_batch
from pledgelake.llm.tokens import tokenize, unpack_ids, vocabulary_size
from pledgelake.sources.scratch import materialize

MODELS = ("target", "background")

_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 2_000_000


@dataclass(frozen=True)
class NGrams:
    """Encoding for n-grams of ``order`` tokens. ``boundary``, the first id after the vocabulary, delimits documents."""

    order: int
    boundary: int

    def __post_init__(self):
        if not 0 < self.order * self.bits < 64:
            raise ValueError(
                f"with this vocabulary the order must be between 1 and {63 // self.bits}"
            )

    @property
    def bits(self) -> int:
        """The number of bits per token."""
        return self.boundary.bit_length()

    def of(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the start offset of each document. Runs on executors."""
        tokens, lengths = unpack_ids(ids)
        starts = np.cumsum(lengths) - lengths
        grams = shifted = tokens.astype(np.int64)
        for lag in range(1, self.order):
            shifted = np.roll(shifted, 1)
            shifted[starts] = self.boundary
            grams = grams | shifted << lag * self.bits
        return grams, starts

    def ending(self, n_tokens: int) -> Column:
        """Return the last ``n_tokens`` tokens of the ``gram`` column."""
        return F.col("gram").bitwiseAND((1 << n_tokens * self.bits) - 1)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer: str,
    background: DataFrame | None = None,
    order: int = 2,
    discount: float = 0.75,
    max_broadcast_grams: int = 1 << 22,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``difference``.

    Entropies are in bits per token; a lower difference means a document is more similar to ``target``. ``background``
    defaults to ``docs``. The end-of-document marker counts as a token, so empty texts are scored too. A model trained
    on an empty corpus has a uniform distribution. ``tokenizer`` is the path of the vocabulary file.

    N-grams with a relative frequency of at least ``1 / max_broadcast_grams`` go into a broadcast lookup table, which
    therefore has at most ``max_broadcast_grams`` entries. The rest are joined, and are too rare to be hot keys. This
    threshold does not affect the scores.
    """
    if not 0 < discount <= 1:
        raise ValueError("the discount must be above 0 and at most 1")
    ngrams = NGrams(order, vocabulary_size(tokenizer))
    corpora = {
        name: materialize(tokenize(df, tokenizer, ngrams.boundary), compression="zstd")
        for name, df in {
            "scored": docs,
            "target": target,
            "background": background,
        }.items()
        if df is not None
    }
    tokenized = corpora["scored"]
    counts = materialize(_count_ngrams(corpora, ngrams))
    if background is None:
        counts = counts.withColumn("background", F.col("scored"))
    probabilities = _estimate_probabilities(counts, ngrams, order, discount).where(
        F.col("scored") > 0
    )
    losses = materialize(
        probabilities.select(
            "gram", "scored", *((-F.log2(model)).alias(model) for model in MODELS)
        )
    )

    total_tokens = tokenized.agg(F.sum("n_tokens")).first()[0] or 0
    is_frequent = F.col("scored") >= total_tokens / max_broadcast_grams
    partial_scores = materialize(
        _score_frequent_ngrams(tokenized, losses.where(is_frequent), ngrams)
    )
    join_keys = ["partition", "position"]
    rare_losses = partial_scores.select(
        *join_keys, F.explode("rare").alias("gram")
    ).join(losses.where(~is_frequent), "gram")
    rare_scores = rare_losses.groupBy(*join_keys).agg(
        *(F.sum(model).alias(f"rare_{model}") for model in MODELS)
    )

    entropies = [
        (F.col(model) + F.zeroifnull(f"rare_{model}")) / F.col("n_tokens")
        for model in MODELS
    ]
    return partial_scores.join(rare_scores, join_keys, "left").select(
        "doc_id",
        "n_tokens",
        *(
            entropy.alias(f"{model}_entropy")
            for model, entropy in zip(MODELS, entropies)
        ),
        (entropies[0] - entropies[1]).alias("difference"),
    )


def _count_ngrams(corpora: dict[str, DataFrame], ngrams: NGrams) -> DataFrame:
    """Count each ``gram`` in every corpus, pre-aggregating within partitions before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = counts = empty = np.empty(0, np.int64)
        for batch in batches:
            for chunk in split_batch(batch, "ids", _SLICE_BYTES):
                grams, counts = _merge_counts(
                    grams,
                    counts,
                    *np.unique(ngrams.of(chunk["ids"])[0], return_counts=True),
                )
                if len(grams) > _MAX_BUFFERED_COUNTS:
                    yield pa.record_batch({"gram": grams, "count": counts})
                    grams = counts = empty
        yield pa.record_batch({"gram": grams, "count": counts})

    partial_counts = (
        corpus.select("ids")
        .mapInArrow(count_partition, "gram bigint, count bigint")
        .withColumnRenamed("count", name)
        for name, corpus in corpora.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in corpora)
    return combined.repartition("gram").groupBy("gram").agg(*totals)


def _merge_counts(
    grams: np.ndarray, counts: np.ndarray, new_grams: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays of distinct n-grams, summing the counts of those present in both."""
    all_grams = np.concatenate([grams, new_grams])
    order = np.argsort(all_grams, kind="stable")
    run_starts = np.flatnonzero(np.diff(all_grams[order], prepend=-1))
    return all_grams[order[run_starts]], np.add.reduceat(
        np.concatenate([counts, new_counts])[order], run_starts
    )


def _estimate_probabilities(
    counts: DataFrame, ngrams: NGrams, order: int, discount: float
) -> DataFrame:
    """Replace each model's count of a ``gram`` with the probability of its last token given its context.

    Uses interpolated absolute discounting: the discounted mass is redistributed according to the next lower order, or
    uniformly for unigrams. Each context or suffix has at most one row per vocabulary token, which bounds group sizes.
    """
    if order == 1:
        backoff = dict.fromkeys(MODELS, F.lit(1 / (ngrams.boundary + 1)))
    else:
        suffix = ngrams.ending(order - 1)
        lower_order = counts.groupBy(suffix.alias("gram")).agg(
            *(F.sum(model).alias(model) for model in MODELS)
        )
        lower_order = _estimate_probabilities(lower_order, ngrams, order - 1, discount)
        lower_order = lower_order.select(
            F.col("gram").alias("ending"), F.struct(*MODELS).alias("lower")
        )
        counts = counts.join(materialize(lower_order), suffix == F.col("ending"))
        backoff = {model: F.col("lower")[model] for model in MODELS}

    by_context = Window.partitionBy("context")

    def smoothed_probability(model: str) -> Column:
        context_count = F.sum(model).over(by_context)
        n_continuations = F.count_if(F.col(model) > 0).over(by_context)
        mass = (
            F.greatest(F.col(model) - discount, F.lit(0.0))
            + discount * n_continuations * backoff[model]
        )
        return F.coalesce(F.try_divide(mass, context_count), backoff[model])

    with_context = counts.withColumn("context", F.shiftright("gram", ngrams.bits))
    return with_context.withColumns(
        {model: smoothed_probability(model) for model in MODELS}
    )


def _score_frequent_ngrams(
    docs: DataFrame, frequent_losses: DataFrame, ngrams: NGrams
) -> DataFrame:
    """Replace each document's ``ids`` with its per-model loss on frequent n-grams and an array of its ``rare`` ones."""
    table = frequent_losses.select("gram", *MODELS).toArrow()
    lookup = docs.sparkSession.sparkContext.broadcast(
        {name: table[name].to_numpy() for name in table.column_names}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_index = pd.Index(lookup.value["gram"])
        # A lookup miss returns index -1, which selects the appended loss of 0.
        losses = {model: np.append(lookup.value[model], 0.0) for model in MODELS}
        for batch in batches:
            for chunk in split_batch(batch, "ids", _SLICE_BYTES):
                grams, starts = ngrams.of(chunk["ids"])
                indices = gram_index.get_indexer(grams)
                misses = np.flatnonzero(indices < 0)
                scored = chunk.drop_columns("ids")
                for model in MODELS:
                    scored = scored.append_column(
                        model, pa.array(np.add.reduceat(losses[model][indices], starts))
                    )
                offsets = np.searchsorted(misses, [*starts, len(grams)]).astype(
                    np.int32
                )
                yield scored.append_column(
                    "rare", pa.ListArray.from_arrays(offsets, grams[misses])
                )

    base_schema = docs.drop("ids").schema.toNullable().toDDL()
    return docs.mapInArrow(
        score_partition,
        f"{base_schema}, target double, background double, rare array<bigint>",
    )
