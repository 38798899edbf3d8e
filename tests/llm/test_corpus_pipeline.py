from collections import Counter

import pytest

import corpus_pipeline
from pledgelake.llm.settings import read_table
from pledgelake.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

PROSE = {100 + n: prose(100 + n, 60 + 40 * n) for n in range(60)}
JUNK = {200 + n: junk(n, 50 + 20 * n) for n in range(40)}
NEAR_DUPLICATES = {
    300: PROSE[110].replace("the", "The", 1),
    301: PROSE[159] + " Indeed.",
}


def write_corpus_inputs(spark, input_dir, doc_rows, label_rows):
    with_conflicting_columns(make_documents(spark, doc_rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_labels(spark, label_rows).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_each_stage_outputs_expected_docs_and_preserves_schema(spark, tmp_path):
    rows = [
        (n, text, "en" if n % 9 else "fr", f"src{n % 8}")
        for n, text in (PROSE | JUNK | NEAR_DUPLICATES).items()
    ]
    input_dir = write_corpus_inputs(
        spark, tmp_path, rows, [(n, int(n in PROSE), 0) for n in PROSE | JUNK]
    )
    docs = read_table(spark, input_dir, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, input_dir))
        assert result.dtypes == docs.dtypes
        docs, id_counts[name] = result, Counter(
            doc_id for (doc_id,) in collect_sorted(result, "doc_id")
        )

    assert id_counts["quality"] == Counter([*PROSE, *NEAR_DUPLICATES])
    assert id_counts["exact_dedup"] == id_counts["quality"] - Counter([110])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([301])
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert (
        Counter(piece.doc_id for piece in pieces.filter("start = 0").collect())
        == id_counts["mixing"]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_unlabelled_edge_cases_and_empty_input(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(
        spark, write_corpus_inputs(spark, tmp_path, rows, [])
    ).collect()
    assert bool(pieces) == bool(rows) and {1, 5, -(2**63)}.isdisjoint(
        piece.doc_id for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
