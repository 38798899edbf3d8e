import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from tokenizers import Tokenizer

from pledgelake.llm.lm_scoring import cross_entropy_difference
from pledgelake.llm.queries import language_model_scores
from pledgelake.llm.settings import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose
from tests.support import sort_rows, collect_sorted

BOUNDARY_TOKEN_ID = 49408
TARGET = [prose(seed, 150) for seed in range(20, 30)] + [None]


def reference_scores(vocabulary, rows, target, background, order):
    tokenizer = Tokenizer.from_file(vocabulary)

    @cache
    def get_ngrams(text):
        ids = (
            [BOUNDARY_TOKEN_ID] * (order - 1)
            + tokenizer.encode(text or "", add_special_tokens=False).ids
            + [BOUNDARY_TOKEN_ID]
        )
        return [
            tuple(ids[start : start + order]) for start in range(len(ids) - order + 1)
        ]

    def fit_model(texts):
        next_token_counts = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in get_ngrams(text)):
            for context_start in range(order):
                next_token_counts[ngram[context_start:-1]][ngram[-1]] += 1

        @cache
        def get_probability(ngram):
            if not ngram:
                return 1 / (BOUNDARY_TOKEN_ID + 1)
            counts = next_token_counts[ngram[:-1]]
            lower_order_prob = get_probability(ngram[1:])
            return (
                (
                    max(counts[ngram[-1]] - 0.75, 0)
                    + 0.75 * len(counts) * lower_order_prob
                )
                / counts.total()
                if counts
                else lower_order_prob
            )

        return lambda text: -sum(
            math.log2(get_probability(ngram)) for ngram in get_ngrams(text)
        ) / len(get_ngrams(text))

    target_entropy = fit_model(target)
    background_entropy = fit_model(background)
    return sort_rows(
        (
            doc_id,
            len(get_ngrams(text)),
            target_entropy(text),
            background_entropy(text),
            target_entropy(text) - background_entropy(text),
        )
        for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize(("order", "broadcast"), [(1, 1 << 22), (2, 1000), (3, 1)])
def test_edge_cases_match_reference(spark, odd_docs, vocabulary, order, broadcast):
    target = make_documents(spark, enumerate(TARGET))
    scores = cross_entropy_difference(
        odd_docs, target, vocabulary, order=order, max_broadcast_grams=broadcast
    )
    expected = reference_scores(
        vocabulary, EDGE_CASE_ROWS, TARGET, [row[1] for row in EDGE_CASE_ROWS], order
    )
    assert collect_sorted(scores) == [pytest.approx(row) for row in expected]


def test_scores_unseen_documents_with_empty_target_and_explicit_background(
    spark, no_docs, vocabulary
):
    rows = [(1, prose(1, 40)), (2, "Words that neither model knows: 42!"), (3, None)]
    scores = cross_entropy_difference(
        make_documents(spark, rows),
        no_docs,
        vocabulary,
        make_documents(spark, enumerate(TARGET)),
    )
    assert collect_sorted(scores) == [
        pytest.approx(row) for row in reference_scores(vocabulary, rows, [], TARGET, 2)
    ]
    assert scores.first().target_entropy == pytest.approx(
        math.log2(BOUNDARY_TOKEN_ID + 1)
    )


def test_empty_input(no_docs, vocabulary):
    assert cross_entropy_difference(no_docs, no_docs, vocabulary).isEmpty()


def test_rejects_ngram_order_that_overflows_integer(no_docs, vocabulary):
    with pytest.raises(ValueError, match="between 1 and 3"):
        cross_entropy_difference(no_docs, no_docs, vocabulary, order=4)


def test_query_ranks_low_quality_documents_last(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir)
    assert scores.count() == read_table(spark, sample_dir, "documents").count()
    labelled = collect_sorted(
        scores.join(read_table(spark, sample_dir, "labels"), "doc_id"),
        "difference",
        "quality",
    )
    low_quality_count = sum(quality == 0 for _, quality in labelled)
    assert (
        sum(quality == 0 for _, quality in labelled[-low_quality_count:])
        > 0.9 * low_quality_count
    )
