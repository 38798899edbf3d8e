import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgelake.llm import fingerprints
from pledgelake.llm.fingerprints import (
    containment_in_corpus,
    decode,
    encode,
    merge,
    downsample_sketch,
    compute_sketch,
)
from pledgelake.llm.queries import document_fingerprints
from pledgelake.llm.settings import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    make_documents,
    prose,
)
from tests.support import apply_column_function, sort_rows, plan_of, collect_sorted


def reference_sketch(text, fraction=1 / 8):
    words = (text or "").lower().encode().split()
    shingles = (
        {b" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else ()
    )
    return sorted(
        value
        for shingle in shingles
        if (value := xxh64_intdigest(shingle, 42) >> 1) < fraction * 2**63
    )


def compare_sketches(spark, operation, left_text, right_text):
    return apply_column_function(
        spark,
        lambda text: operation(compute_sketch(text), compute_sketch(F.lit(right_text))),
        [left_text],
    )[0]


@pytest.mark.parametrize("fraction", [1, 1 / 8])
def test_sketch_contains_all_hashes_below_threshold(spark, fraction):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    expected = [reference_sketch(text, fraction) for text in texts]
    assert (
        apply_column_function(spark, lambda text: compute_sketch(text, fraction), texts)
        == expected
    )
    assert (
        apply_column_function(
            spark, lambda text: decode(encode(compute_sketch(text, fraction))), texts
        )
        == expected
    )


def test_merges_and_downsamples_sketches(spark):
    left_text = prose(1, 900)
    right_text = prose(2, 500)
    assert compare_sketches(spark, merge, left_text, right_text) == sorted(
        {*reference_sketch(left_text), *reference_sketch(right_text)}
    )
    assert apply_column_function(
        spark, lambda text: downsample_sketch(compute_sketch(text), 0.02), [left_text]
    ) == [reference_sketch(left_text, 0.02)]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    shared_text = prose(1, 1200)
    unique_text = prose(2, 800)
    short_text = f"{shared_text} {unique_text}"
    long_text = f"{prose(3, 50_000)} {shared_text} {prose(4, 50_000)}"
    assert (
        compare_sketches(spark, fingerprints.containment, shared_text, long_text) == 1
    )
    assert compare_sketches(
        spark, fingerprints.containment, short_text, long_text
    ) == pytest.approx(0.6, abs=0.08)
    assert compare_sketches(
        spark, fingerprints.resemblance, short_text, long_text
    ) == pytest.approx(0.012, abs=0.003)


def test_sketches_million_word_text_in_linear_time(spark):
    long_doc = spark.range(1).selectExpr(
        "array_join(sequence(id, 999999), ' ') as text"
    )
    assert long_doc.select(F.size(compute_sketch(F.col("text")))).first()[
        0
    ] == pytest.approx(1_000_000 / 8, rel=0.02)


def test_empty_sketch_gives_null_estimate(spark):
    assert compare_sketches(spark, fingerprints.containment, None, prose(1, 99)) is None
    assert compare_sketches(spark, fingerprints.resemblance, " ", "") is None


def test_corpus_containment_uses_all_texts_without_python_udfs(
    spark, odd_docs, written_plans
):
    texts = [prose(1, 20_000), prose(2, 80), prose(2, 80), None]
    corpus_hashes = {value for text in texts for value in reference_sketch(text)}
    sketches = [(doc_id, reference_sketch(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    result = containment_in_corpus(odd_docs, make_documents(spark, enumerate(texts)))
    assert collect_sorted(result) == sort_rows(
        (
            doc_id,
            len(sketch),
            len(corpus_hashes.intersection(sketch)) / len(sketch) if sketch else None,
        )
        for doc_id, sketch in sketches
    )
    assert not PYTHON_OPERATOR_PATTERN.search(
        "".join([*written_plans, plan_of(result)])
    )


def test_empty_input(odd_docs, no_docs):
    assert containment_in_corpus(no_docs, odd_docs).isEmpty()
    assert set(
        collect_sorted(containment_in_corpus(odd_docs, no_docs), "containment")
    ) == {(None,), (0.0,)}


def test_query_fingerprints_all_documents_without_shuffle(spark, sample_dir):
    result = document_fingerprints(spark, sample_dir)
    docs = read_table(spark, sample_dir, "documents")
    assert "Exchange" not in plan_of(result) and collect_sorted(result) == [
        (doc_id, "".join(f"{value:016x}" for value in reference_sketch(text)))
        for doc_id, text in collect_sorted(docs, "doc_id", "text")
    ]
