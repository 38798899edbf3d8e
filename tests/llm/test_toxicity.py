import random

import numpy as np
import pytest

from pledgelake.llm.documents import is_held_out, sample_labelled_docs
from pledgelake.llm.ordinal import Examples, fit_cumulative_link, sigmoid
from pledgelake.llm.queries import toxicity_grades
from pledgelake.llm.settings import read_table
from pledgelake.llm.toxicity import (
    SeverityModel,
    grade_by_variety,
    score_toxicity,
    select_terms,
    train_severity_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_labels, prose
from tests.support import collect_sorted

# Synthetic placeholder insults, keyed by the severity grade they give a text.
INSULTS = {0: [""], 1: ["bozz", "twib"], 3: ["grawlixes", "grawlixing"], 4: ["zonk"]}


def make_examples(spark, rows):
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(rows)]
    )
    return sample_labelled_docs(
        docs,
        make_labels(spark, [(doc_id, 1, row[1]) for doc_id, row in enumerate(rows)]),
        "toxic",
        999,
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 3.0, 0.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((40_000, 5)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        Examples(*np.nonzero(features), levels, np.ones(len(levels))), 5, penalty=0.5
    )
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.08
    )


def test_predicts_grades_for_long_texts_and_unseen_inflections(spark):
    rng = random.Random(0)
    grades = [0, 0, 0, 1, 3, 4] * 80
    rows = [
        (f"{prose(seed, 40)} {rng.choice(INSULTS[grade])}", grade)
        for seed, grade in enumerate(grades)
    ]
    examples = make_examples(spark, rows)
    model = train_severity_model(examples, select_terms(examples))
    assert model.grades == [0, 1, 3, 4] and sorted(model.thresholds) == model.thresholds

    suffixes = ["", "TWIB!", "grawlixed", "(zonk)"]
    unseen_docs = make_documents(
        spark,
        [(n, f"{prose(900 + n, 5000)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    scores = collect_sorted(
        score_toxicity(unseen_docs, model),
        "doc_id",
        "grade",
        "toxic",
        "expected_severity",
    )
    assert scores == [
        (n, grade, grade > 0, pytest.approx(grade, abs=0.3))
        for n, grade in enumerate(model.grades)
    ]


def test_edge_case_rows_get_probability_weighted_severity(odd_docs):
    model = SeverityModel(
        {"two": 0.3, "words": 0.5, "xxxxx-": 1.0},
        [1.0, 1.5, 3.0, 1.0],
        [0, 1, 5],
        [2.0, 3.0],
    )
    scores = collect_sorted(score_toxicity(odd_docs, model))
    assert len(scores) == len(EDGE_CASE_ROWS)
    for doc_id, severity, grade, probability, toxic in scores:
        score, expected_grade = {5: (2.5, 1), 6: (2.5, 1), 10: (4.0, 5)}.get(
            doc_id, (0.0, 0)
        )
        grade_probs = -np.diff([1, *sigmoid(score - np.array(model.thresholds)), 0])
        assert (severity, probability) == pytest.approx(
            (grade_probs @ model.grades, 1 - grade_probs[0])
        )
        assert (grade, toxic) == (expected_grade, expected_grade > 0)


def test_binary_labels_are_graded_by_distinct_toxic_term_count(spark):
    rows = [("a b c", 0), ("plain", 1), ("a a the", 1), ("a b", 1), ("c b a", 1)]
    graded_df = grade_by_variety(
        make_examples(spark, rows),
        {"a": 1.0, "b": 1.0, "c": 0.95, "the": 0.2},
        cuts=(2, 3),
    )
    assert dict(collect_sorted(graded_df)) == {
        "a b c": 0,
        "plain": 1,
        "a a the": 1,
        "a b": 2,
        "c b a": 3,
    }


@pytest.mark.parametrize(
    ("rows", "grade"),
    [([], 0), ([(None, 0), ("a", None)], 0), ([("a", 2), ("", 2)], 2)],
)
def test_single_class_model_predicts_a_constant_grade(spark, no_docs, rows, grade):
    examples = make_examples(spark, rows)
    model = train_severity_model(examples, select_terms(examples))
    assert collect_sorted(score_toxicity(make_documents(spark, [(1, "a")]), model)) == [
        (1, grade, grade, bool(grade), bool(grade))
    ]
    assert score_toxicity(no_docs, model).isEmpty()


def test_exceeding_max_training_rows_raises(spark):
    with pytest.raises(ValueError, match="over 1 examples"):
        train_severity_model(
            make_examples(spark, [("a", 0), ("b", 1)]), {"b": 1.0}, max_training_rows=1
        )


def test_duplicate_doc_ids_do_not_exceed_sample_limit(spark):
    docs = make_documents(
        spark,
        [(1, "plain"), (2, "zonk"), (2, "zonk"), (3, None), (3, "bozz"), (3, "twib")],
    )
    examples = sample_labelled_docs(
        docs, make_labels(spark, [(1, 1, 0), (2, 1, 1), (3, 1, 1)]), "toxic", 3
    )
    model = train_severity_model(
        examples, {"zonk": 1.0, "twib": 1.0}, max_training_rows=3
    )
    assert sorted(collect_sorted(examples)) == [("plain", 0), ("twib", 1), ("zonk", 1)]
    assert len(score_toxicity(docs, model).collect()) == 6


def test_query_detects_held_out_toxic_documents(spark, large_sample_dir, tmp_path):
    labels = read_table(spark, large_sample_dir, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    labels.filter(~is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    predicted = dict(
        collect_sorted(toxicity_grades(spark, str(tmp_path)), "doc_id", "toxic")
    )

    def get_flagged_rate(condition):
        return np.mean(
            [
                predicted[row.doc_id]
                for row in labels.filter(is_held_out()).filter(condition).collect()
            ]
        )

    assert get_flagged_rate("toxic = 1 and quality = 1") > 0.95
    # Some junk documents in the sample (e.g. one repeated word) are labelled toxic but no longer contain an insult.
    assert get_flagged_rate("toxic = 1") > 0.9
    assert get_flagged_rate("toxic = 0") < 0.01
