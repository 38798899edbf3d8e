"""Tests for loan tracing on a hot brand/model key: shuffle volume stays low and results match brute force."""

import re
from random import Random

import pytest

from pledgelake.plans import loan_tracing
from pledgelake.plans.loan_tracing import MATCH_FIELDS, link_loans_to_forms
from pledgelake.schemas import FEED_CONTRACT, SOURCE_CONTRACT, STAMP_COLUMN
from pledgelake.session import get_parallelism
from pledgelake.sources.scratch import materialize
from tests.support import sort_rows, plan_of, shuffled_rows, make_df, collect_sorted

HOT_KEY = {"brand": "CHANEL", "model": "TOTE"}
FORM_FIELDS = (
    "size",
    "color",
    "hardware",
    "material",
    "product_year",
    STAMP_COLUMN,
    "picture_url",
)


def run_trace_loans(spark, loans, forms):
    loan_rows = [
        HOT_KEY | dict(zip(MATCH_FIELDS, values), contract_no=contract_no)
        for contract_no, values in loans
    ]
    form_rows = [
        HOT_KEY | dict(zip(FORM_FIELDS, values), form_id=form_id)
        for form_id, values in forms
    ]
    return link_loans_to_forms(
        make_df(spark, FEED_CONTRACT, loan_rows),
        make_df(spark, SOURCE_CONTRACT, form_rows),
    )


def brute_force_match(contract_no, loan_values, forms):
    scores = [
        (sum(a == b for a, b in zip(loan_values, form_values) if a), form_id)
        for form_id, form_values in forms
    ]
    max_score = max(scores)[0]
    if max_score < 4:
        return contract_no, None, None, 0
    best_form_ids = {form_id for score, form_id in scores if score == max_score}
    return (
        contract_no,
        min(best_form_ids) if len(best_form_ids) == 1 else None,
        max_score,
        len(best_form_ids),
    )


@pytest.fixture
def steps(monkeypatch, settings):
    """Capture materialized intermediate DataFrames, with auto-broadcast disabled to get large-table query plans."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_dfs = []
    monkeypatch.setattr(
        loan_tracing,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    return captured_dfs


def test_forms_are_not_shuffled_once_per_field_combination(spark, steps):
    forms = [
        (n, [str(n % cardinality) for cardinality in (3, 5, 7, 11, 13, 2000, 2000)])
        for n in range(2000)
    ]
    result_df = run_trace_loans(
        spark, [(f"L{n}", values) for n, values in forms[:50]], forms
    )
    assert collect_sorted(result_df) == sort_rows((f"L{n}", n, 7, 1) for n in range(50))
    assert len(forms) < sum(map(shuffled_rows, [*steps, result_df])) < 10 * len(forms)


def test_similar_loans_are_not_cross_joined_with_edited_forms(spark, steps):
    shared_values = ["M", "INK", "GOLD", "CALF", None]
    forms = [(n // 2, [*shared_values, f"F{n}"]) for n in range(1000)]
    result_df = run_trace_loans(
        spark, [(f"L{n}", [*shared_values, f"L{n}"]) for n in range(200)], forms
    )
    assert collect_sorted(result_df) == sort_rows(
        (f"L{n}", None, 4, 500) for n in range(200)
    )
    assert len(forms) < sum(map(shuffled_rows, [*steps, result_df])) < 25 * len(forms)


def test_key_generation_partition_count_scales_with_row_count(
    spark, steps, monkeypatch
):
    monkeypatch.setattr(loan_tracing, "BLOCK_ROWS_PER_TASK", 4)
    row_count = 2 * get_parallelism(spark)
    forms = [(n, [str(n)] * len(MATCH_FIELDS)) for n in range(row_count - 1)]
    run_trace_loans(spark, [("L0", forms[0][1])], forms)
    (plan,) = (plan for plan in map(plan_of, steps) if "Window" in plan)
    assert set(
        re.findall(r"hashpartitioning\(block#\w+, (\d+)\), REPARTITION", plan)
    ) == {str(row_count)}


def test_matches_brute_force_with_skewed_blocks_edits_and_duplicates(
    spark, monkeypatch
):
    rng = Random(0)

    def generate_field_values():
        values = [
            str(rng.randrange(cardinality)) for cardinality in (6, 30, 1, 1, 8, 30, 300)
        ]
        return [value if rng.random() < 0.9 else None for value in values]

    forms = [(rng.randrange(2000), generate_field_values()) for _ in range(1200)]
    loans = [(f"L{n}", generate_field_values()) for n in range(300)] + [
        (f"same {n}", forms[n][1]) for n in range(20)
    ]
    forms, loans = forms + forms[:200], loans + loans[:50]
    skewed_blocks = []
    find_skewed_blocks = loan_tracing._crowded_blocks
    monkeypatch.setattr(
        loan_tracing,
        "_crowded_blocks",
        lambda *args: skewed_blocks.extend(find_skewed_blocks(*args)) or skewed_blocks,
    )

    expected = sort_rows(brute_force_match(*loan, forms) for loan in loans)
    assert collect_sorted(run_trace_loans(spark, loans, forms)) == expected
    assert len(skewed_blocks) == 1 and {score for _, _, score, _ in expected} == {
        None,
        4,
        5,
        6,
        7,
    }
