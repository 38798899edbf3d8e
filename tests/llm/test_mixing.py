from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pledgelake.llm.mixing import LEVELS, Domain, Recipe, sample_mixture, plan_mixture
from pledgelake.llm.queries import source_mixture
from pledgelake.llm.settings import RECIPE, read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    make_documents,
)
from tests.support import sort_rows, plan_of, collect_sorted

DOMAIN_TREE = {
    "web": Domain(3, {"blogs": 1, "forums": 3, "spam": 0}, {"en": 2}),
    "books": Domain(1, {"novels": 1}),
}


def make_corpus(spark, tokens_per_leaf):
    """Create 10-token documents that add up to the given token count for each ``(lang, source)`` leaf."""
    leaves = [
        leaf for leaf, tokens in tokens_per_leaf.items() for _ in range(tokens // 10)
    ]
    return make_documents(
        spark, [(doc_id, "w " * 9, *leaf) for doc_id, leaf in enumerate(leaves)]
    )


def compute_budgets(spark, available_tokens, **recipe_kwargs):
    plan = plan_mixture(
        make_corpus(spark, available_tokens), Recipe(DOMAIN_TREE, **recipe_kwargs)
    )
    budgets = {(row.lang, row.source): row.budget for row in plan.collect()}
    return [budgets[leaf] for leaf in available_tokens]


@pytest.mark.parametrize(
    ("blogs", "forums", "french", "expected"),
    [
        pytest.param(
            2000, 2000, 2000, [150, 450, 300, 300], id="weights multiply down the tree"
        ),
        pytest.param(
            2000,
            50,
            2000,
            [500, 100, 300, 300],
            id="a source's shortage goes to its sibling only",
        ),
        pytest.param(
            100,
            50,
            2000,
            [200, 100, 600, 300],
            id="a language's shortage stays in its domain",
        ),
        pytest.param(
            100,
            50,
            100,
            [200, 100, 200, 700],
            id="a domain's shortage goes to the other domain",
        ),
    ],
)
def test_allocates_token_budgets(spark, blogs, forums, french, expected):
    available_tokens = {
        ("en", "blogs"): blogs,
        ("en", "forums"): forums,
        ("fr", "blogs"): french,
        ("en", "novels"): 2000,
    }
    assert compute_budgets(
        spark,
        {**available_tokens, ("de", "spam"): 500},
        total_tokens=1200,
        max_epochs=2,
    ) == [*expected, 0]


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spark):
    leaves = (
        [("en", "blogs")] * 12
        + [("en", "forums")] * 4
        + [(None, None)] * 3
        + [("en", "novels")] * 2
    )
    docs = make_documents(
        spark, [(n, "w " * (n * 7 % 40), *leaves[n % len(leaves)]) for n in range(3000)]
    )
    recipe = Recipe(DOMAIN_TREE, max_epochs=3, seed=5)
    remaining_budget = {
        tuple(leaf): budget
        for *leaf, budget in collect_sorted(
            plan_mixture(docs, recipe), *LEVELS, "budget"
        )
    }
    all_epochs = sample_mixture(docs, replace(recipe, corpus_share=3), details=True)

    expected = []
    for epoch, _, doc_id, tokens, *leaf in collect_sorted(
        all_epochs, "epoch", "sort_key", "doc_id", "n_tokens", *LEVELS
    ):
        if 2 * remaining_budget[tuple(leaf)] >= tokens:
            expected.append((doc_id, epoch))
        remaining_budget[tuple(leaf)] -= tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_sorted(
        sample_mixture(docs.repartition(5), recipe, details=True), "doc_id", "epoch"
    ) == sorted(expected)
    assert collect_sorted(
        sample_mixture(docs, replace(recipe, seed=6), details=True), "doc_id", "epoch"
    ) != sorted(expected)


def test_samples_all_edge_case_rows_when_budget_exceeds_available_tokens(odd_docs):
    sampled = sample_mixture(
        odd_docs,
        Recipe(DOMAIN_TREE, total_tokens=10**15, max_epochs=2),
        tokens=F.length("text"),
    )
    assert sampled.columns == odd_docs.columns
    assert sort_rows(map(tuple, sampled.collect())) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS * 2
    )


def test_duplicate_rows_are_sampled_together(spark):
    sampled = sample_mixture(
        make_documents(spark, [(n % 10, "a b c") for n in range(40)]),
        Recipe({"all": Domain(1)}, corpus_share=0.5),
    )
    assert list(Counter(collect_sorted(sampled)).values()) == [4] * 5


def test_partition_emits_epochs_sequentially_with_different_permutations(spark):
    docs = make_documents(spark, [(n, "text") for n in range(30)], partitions=1)
    sampled_ids = [
        row.doc_id
        for row in sample_mixture(
            docs, Recipe({"all": Domain(1)}, corpus_share=2, max_epochs=2)
        ).collect()
    ]
    assert (
        sorted(sampled_ids[:30]) == sorted(sampled_ids[30:]) == list(range(30))
        and sampled_ids[:30] != sampled_ids[30:]
    )


def test_empty_input(no_docs):
    assert sample_mixture(no_docs, RECIPE).isEmpty()


@pytest.mark.parametrize(
    "domains",
    [{}, {"a": Domain(-1)}, {"a": Domain(1, {"s": 1}), "b": Domain(1, {"s": 1})}],
)
def test_rejects_invalid_recipe(domains):
    with pytest.raises(ValueError):
        Recipe(domains)


def test_query_meets_all_budgets_without_python_udfs(spark, sample_dir, written_plans):
    docs = read_table(spark, sample_dir, "documents")
    result = source_mixture(spark, sample_dir)
    sampled_tokens = defaultdict(int)
    for *leaf, tokens in collect_sorted(result, *LEVELS, "n_tokens"):
        sampled_tokens[tuple(leaf)] += tokens
    max_doc_tokens = docs.groupBy("lang", "source").agg(
        F.max(F.size(F.split("text", r"\s+")) + 1).alias("longest")
    )
    for leaf in (
        plan_mixture(docs, RECIPE).join(max_doc_tokens, ["lang", "source"]).collect()
    ):
        assert (
            abs(sampled_tokens[leaf.domain, leaf.lang, leaf.source] - leaf.budget)
            <= leaf.longest / 2
        )
    assert not PYTHON_OPERATOR_PATTERN.search(
        "".join([*written_plans, plan_of(result)])
    )
    assert "hashpartitioning" not in plan_of(result)
