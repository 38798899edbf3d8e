import random

import pyarrow.parquet as pq
import pytest

from pledgelake.llm.line_dedup import remove_repeated_lines
from pledgelake.llm.queries import texts_without_repeated_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    make_documents,
    id_sort_key,
)
from tests.support import sort_rows, plan_of, collect_sorted

COLUMNS = ("doc_id", "text", "n_lines", "removed_lines")


def reference_line_dedup(rows, window=3):
    rows = [(doc_id, text or "") for doc_id, text, *_ in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_sort_key(row[0])):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_text = "\n".join(lines[start : start + window])
            if window_text in seen and window_text.encode().strip():
                duplicate_indices.update(range(start, start + window))
            seen.add(window_text)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(duplicate_indices),
        )
    return sort_rows(results[row] for row in rows)


def test_duplicate_windows_are_merged_into_spans_and_removed(spark):
    texts = {1: "abcdef", 2: "xabcdyydefz", 3: "abzcd", 4: "abcdef", 5: "ab", 6: "qqqq"}
    result = remove_repeated_lines(
        make_documents(
            spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
        )
    )
    assert [
        (row.text.replace("\n", ""), row.removed_spans)
        for row in result.orderBy("doc_id").collect()
    ] == [
        ("abcdef", []),
        ("xyyz", [(1, 5), (7, 10)]),
        ("abzcd", []),
        ("", [(0, 6)]),
        ("ab", []),
        ("q", [(1, 4)]),
    ]


@pytest.mark.parametrize("window", [1, 3, 4])
def test_random_texts_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["menu", "Menu", "", " ", "footer\r", "footer", "été"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(300)
    ]
    assert collect_sorted(
        remove_repeated_lines(make_documents(spark, rows), window), *COLUMNS
    ) == reference_line_dedup(rows, window)


def test_edge_cases_match_reference(odd_docs):
    cleaned = remove_repeated_lines(odd_docs.withColumn("n_lines", odd_docs.lang))
    assert collect_sorted(cleaned, *COLUMNS) == reference_line_dedup(EDGE_CASE_ROWS)
    assert (
        cleaned.columns[:-3] == odd_docs.columns
        and tuple(cleaned.first())[4:-3] == CONFLICTING_COLUMNS
    )


def test_deduplicates_text_with_many_lines_and_spans_in_linear_time(spark):
    rows = [(1, "\n".join(f"{n}\nsame\nthree\nlines" for n in range(75_000)))]
    assert collect_sorted(
        remove_repeated_lines(make_documents(spark, rows)), *COLUMNS
    ) == reference_line_dedup(rows)


def test_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).isEmpty()


def test_query_matches_reference_without_python_udfs(spark, sample_dir, written_plans):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    result = texts_without_repeated_lines(spark, sample_dir)
    assert collect_sorted(result, *COLUMNS) == reference_line_dedup(rows)
    assert not PYTHON_OPERATOR_PATTERN.search(
        "".join([*written_plans, plan_of(result)])
    )
