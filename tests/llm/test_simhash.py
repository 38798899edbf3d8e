import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from pledgelake.llm import bit_slices, simhash
from pledgelake.llm.queries import near_duplicate_groups
from pledgelake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from pledgelake.schemas import schema
from pledgelake.sources.tables import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    id_sort_key,
    prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = find_components(values, reference_near_pairs(values, 4))
    min_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(
            fingerprints, key=lambda row: id_sort_key(row[0]), reverse=True
        )
    }
    canonical_ids = sort_rows(zip(min_ids.values()))
    return (
        sort_rows(
            (doc_id, value, min_ids[components[value]])
            for doc_id, value in fingerprints
        ),
        canonical_ids,
    )


def make_clustered_fingerprints(count, seed=0):
    """Generate distinct fingerprints by flipping up to seven bits of a few cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(count)
    )
    return np.array(
        list({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 64])
def test_bit_sliced_comparison_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bit_slices, "_BLOCKS_AT_ONCE", 100)
    fingerprints = np.random.default_rng(0).choice(
        make_clustered_fingerprints(300), 400
    )
    bucket_sizes = [1, 2, 61, 64, 1, 200, 71]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = sorted(
        pair
        for batch in bit_slices.find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch.tolist())
    )
    pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    )
    assert actual == [
        (i, j)
        for i, j in pairs
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_non_matching_blocks_are_pruned_before_later_bit_planes():
    fingerprints = np.random.default_rng(0).integers(2**64, size=128, dtype=np.uint64)
    early_planes = bit_slices.to_bit_planes(fingerprints[:64])[:40]
    lanes = np.full(64, 2**64 - 1, np.uint64)
    matched, _ = bit_slices.match_lanes_within_radius(
        early_planes, fingerprints[64:], np.zeros(64, int), lanes, 4
    )
    assert not matched.size


@pytest.mark.parametrize(
    "search",
    [
        SimHash(),
        SimHash(part_size=16),
        SimHash(radius=3, key_chunks=1, part_size=50),
        SimHash().sized_for(10**11),
    ],
)
def test_connected_components_match_brute_force(spark, settings, search):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    values = make_clustered_fingerprints(700).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, zip(values), schema(fingerprint=LongType())
    )
    edges = collect_sorted(link_fingerprints(fingerprints_df, search))
    assert find_components(values, edges) == find_components(
        values, reference_near_pairs(values, search.radius)
    )


@pytest.mark.parametrize(
    ("count", "copies"), [(0, 15), (10**9, 15), (5 * 10**10, 35), (10**12, 70)]
)
def test_key_length_scales_with_corpus_to_bound_bucket_size(count, copies):
    search = SimHash().sized_for(count)
    assert len(search.key_masks()) == copies
    assert (
        count >> min((mask % 2**64).bit_count() for mask in search.key_masks())
        < search.part_size
    )
    assert (search.shingle_words, search.radius) == (4, 4)
    assert SimHash(radius=0).sized_for(count) == SimHash(radius=0)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    skewed_df = spark.range(1024).select(F.col("id").alias("fingerprint"))
    tile_counts = (
        simhash._assign_tiles(skewed_df, SimHash(part_size=16)).groupBy("tile").count()
    )
    assert tile_counts.agg(F.max("count")).first()[0] < 4 * 16


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    long_text = prose(7, 4000)
    rows = [
        *EDGE_CASE_ROWS,
        (23, long_text),
        (21, f"{long_text} more"),
        (22, f"Also {long_text}"),
    ]
    docs, (expected, canonical_ids) = with_conflicting_columns(
        make_documents(spark, rows)
    ), reference_dedup(rows)
    assert [row[2] for row in expected if row[0] in (21, 22, 23)] == [21, 21, 21]
    actual = near_duplicates(docs).collect()
    assert (
        sort_rows((doc_id, value % 2**64, group) for doc_id, value, group in actual)
        == expected
    )

    deduplicated = sort_rows(map(tuple, drop_near_duplicates(docs).collect()))
    assert [row[:1] for row in deduplicated] == canonical_ids
    assert all(row[:4] in rows or row[:2] in rows for row in deduplicated) and {
        row[4:] for row in deduplicated
    } == {CONFLICTING_COLUMNS}


def test_empty_input(no_docs):
    assert (
        near_duplicates(no_docs).isEmpty() and drop_near_duplicates(no_docs).isEmpty()
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_dedup(rows)[0]
    ]
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == expected
