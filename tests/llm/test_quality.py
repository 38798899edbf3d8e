import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgelake.llm.documents import _prefilter_by_hash, sample_labelled_docs
from pledgelake.llm.quality import (
    drop_low_quality,
    score_quality,
    text_statistics,
    train_quality_model,
)
from pledgelake.llm.queries import quality_scores
from pledgelake.llm.settings import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_labels,
    prose,
)
from tests.support import collect_sorted

EXAMPLES = [
    (n, junk(n, 30 + n) if n % 4 == 0 else prose(n, 30 + n), int(n % 4 != 0))
    for n in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels(
        spark, [(doc_id, quality, 0) for doc_id, _, quality in EXAMPLES]
    )
    return train_quality_model(
        make_documents(spark, [row[:2] for row in EXAMPLES]),
        labels,
        pooling=0.2,
        shrinkage=0.1,
    )


def test_log_densities_use_regularized_covariances(model):
    features = np.array([text_statistics(row[1]) for row in EXAMPLES])
    quality = np.array([row[2] for row in EXAMPLES])
    class_covs = [np.cov(features[quality == label].T, bias=True) for label in (0, 1)]
    priors = (np.bincount(quality) + 1) / (len(features) + 2)
    for label, fitted in enumerate([model.junk, model.prose]):
        pooled_cov = 0.8 * class_covs[label] + 0.2 * (
            priors[0] * class_covs[0] + priors[1] * class_covs[1]
        )
        covariance = 0.9 * pooled_cov + 0.1 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - features[quality == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log(priors[label]) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert fitted.log_density(features) == pytest.approx(expected, abs=1e-6)


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    docs = make_documents(
        spark, [(n, (prose if n % 2 else junk)(n, n // 5)) for n in range(1000, 1100)]
    )
    assert collect_sorted(drop_low_quality(docs, model), "doc_id") == [
        (n,) for n in range(1001, 1100, 2)
    ]


def test_scores_all_edge_case_rows(odd_docs, model):
    scores = collect_sorted(score_quality(odd_docs, model))
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert len({score for doc_id, score, _ in scores if doc_id in (1, 2)}) == 1

    filtered_df = drop_low_quality(odd_docs, model)
    assert collect_sorted(filtered_df, "doc_id") == [
        row[:1] for row in scores if row[2]
    ]
    assert tuple(filtered_df.first())[4:] == CONFLICTING_COLUMNS


@pytest.mark.parametrize(
    ("given", "score"),
    [([], 1 / 2), ([(4, 1, 0), (5, 1, 0), (6, None, 0), (None, 0, 0)], 3 / 4)],
)
def test_falls_back_to_priors_when_a_class_is_missing(spark, odd_docs, given, score):
    model = train_quality_model(odd_docs, make_labels(spark, given))
    assert [
        row.score for row in score_quality(odd_docs, model).collect()
    ] == pytest.approx([score] * len(EDGE_CASE_ROWS))


def test_training_sample_fills_its_limit_with_existing_documents(spark):
    docs = make_documents(spark, [(n, "text") for n in range(0, 1000, 10)])
    assert (
        sample_labelled_docs(
            docs,
            make_labels(spark, [(n, 1, 0) for n in range(1000)] * 2),
            "quality",
            30,
        ).count()
        == 30
    )


def test_sample_selects_labelled_ids_with_lowest_hashes(spark):
    df = spark.range(20_000).selectExpr(
        "id as doc_id", "string(id) as text", "1 as quality"
    )
    by_signed_hash = sorted(
        range(20_000),
        key=lambda n: xxh64_intdigest(n.to_bytes(8, "little"), 42) ^ 1 << 63,
    )
    assert {
        int(row.text) for row in sample_labelled_docs(df, df, "quality", 40).collect()
    } == set(by_signed_hash[:40])


@pytest.mark.parametrize("labelled", [2_000, 2_000_000])
def test_hash_prefilter_output_stays_bounded_as_labels_grow(spark, labelled):
    assert (
        500
        <= _prefilter_by_hash(spark.range(labelled), F.xxhash64("id"), 500).count()
        < 1300
    )


def test_empty_input(spark, no_docs):
    assert score_quality(
        no_docs, train_quality_model(no_docs, make_labels(spark, [(1, 1, 0)]))
    ).isEmpty()


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(
        collect_sorted(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out), 0)
        for doc_id, quality in true_labels.items()
    ]
    make_labels(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")

    scores = collect_sorted(quality_scores(spark, str(tmp_path)))
    assert scores == [
        pytest.approx(row) for row in collect_sorted(quality_scores(spark, sample_dir))
    ]
    assert {
        doc_id
        for doc_id, is_held_out, *_ in scores
        if is_held_out and doc_id in true_labels
    } == held_out
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, _, _, predicted in scores
                if doc_id in held_out
            ]
        )
        > 0.97
    )
