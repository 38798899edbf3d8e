import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pledgelake.llm import exact_dedup
from pledgelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from pledgelake.llm.queries import exact_duplicate_groups
from pledgelake.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    make_documents,
    prose,
)
from tests.support import assert_same_rows, sort_rows, plan_of, collect_sorted

HEADER = "The same long header stands on top of every page. "
SKEWED_ROWS = [
    (n, HEADER + ("Hot", "hOT")[n % 2] if n % 3 == 0 else f"{HEADER}{n % 1400}")
    for n in range(4500)
]


def reference_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest, keep_index = hashlib.sha256(text).hexdigest(), ids.index(keep_id)
        result += [
            (doc_id, keep_id, len(ids), index == keep_index, digest)
            for index, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_reference(odd_docs, keep, choose):
    expected = reference_dedup(EDGE_CASE_ROWS, choose)
    assert collect_sorted(exact_duplicates(odd_docs, keep=keep)) == expected

    deduped = collect_sorted(
        drop_exact_duplicates(odd_docs, keep=keep).toDF(
            *map(str, range(len(odd_docs.columns)))
        )
    )
    assert [row[0] for row in deduped] == [row[0] for row in expected if row[3]]
    assert all(
        row[:4] in EDGE_CASE_ROWS and row[4:] == CONFLICTING_COLUMNS for row in deduped
    )


def test_deduplicates_group_spanning_multiple_ranges(spark):
    docs = make_documents(spark, SKEWED_ROWS)
    expected = reference_dedup(SKEWED_ROWS, min)
    assert collect_sorted(exact_duplicates(docs)) == expected
    assert collect_sorted(drop_exact_duplicates(docs), "doc_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_duplicates_and_shared_prefix_do_not_skew_ranges(spark):
    flagged = exact_dedup._flag_duplicates(
        make_documents(spark, SKEWED_ROWS), exact_dedup.fold_ascii_case, "smallest"
    )
    assert (
        flagged.groupBy("range").count().agg(F.max("count")).first()[0]
        < len(SKEWED_ROWS) / 30
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: original_xxhash64(*columns) if len(columns) > 1 else F.lit(7),
    )
    assert collect_sorted(
        exact_duplicates(make_documents(spark, SKEWED_ROWS))
    ) == reference_dedup(SKEWED_ROWS, min)


def test_supports_custom_normalizer(spark):
    docs = make_documents(
        spark, [(1, "a  b"), (2, "a b"), (3, "A b"), (4, prose(0, 9))]
    )
    deduped = drop_exact_duplicates(
        docs, lambda text: F.regexp_replace(text, " +", " ")
    )
    assert collect_sorted(deduped, "doc_id") == [(1,), (3,), (4,)]


def test_empty_input(no_docs):
    assert (
        exact_duplicates(no_docs).isEmpty() and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_query_matches_sql_without_python_udfs(spark, sample_dir, written_plans):
    result = exact_duplicate_groups(spark, sample_dir)
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        result.toArrow(), conn.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table()
    )
    assert written_plans and not PYTHON_OPERATOR_PATTERN.search(
        "".join([*written_plans, plan_of(result)])
    )
