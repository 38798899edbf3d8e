"""Group records that are linked by shared tokens, directly or transitively, using connected components."""

from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import accumulate, batched, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.sources.scratch import materialize
from pledgelake.sources.task_files import ship_library

_EDGE_COLUMNS = ("node", "neighbor")
# Number of Arrow batches a task processes at a time (two million edges at the default batch size).
_MAX_BUFFERED_BATCHES = 200


def single_edit_tokens(df: DataFrame, text_col: str, scope: str) -> DataFrame:
    """Explode each row into one row per ``token`` of its text. Two strings in the same scope share a token if and
    only if their edit distance is at most one (a single code point inserted, deleted or substituted).

    A token is a hash of the prefix and suffix around a gap of zero or one code points. Prefix and suffix hashes are
    computed incrementally, so the cost is linear in the length of the string.
    """

    def prefix_hashes(characters: Iterable[str], seed: str) -> list[bytes]:
        seed_hash = _digest(seed.encode())
        return list(
            accumulate(
                characters,
                lambda acc, char: _digest(acc + char.encode()),
                initial=seed_hash,
            )
        )

    def tokenize(scope_name: str, text: str) -> list[bytes]:
        prefixes = prefix_hashes(text, scope_name)
        suffixes = prefix_hashes(reversed(text), "")[::-1]
        return [
            _digest(prefix + suffix)
            for prefix, suffix in chain(
                zip(prefixes, suffixes), zip(prefixes, suffixes[1:])
            )
        ]

    @F.arrow_udf("array<binary>")
    def tokenize_udf(scopes: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenize, scopes.to_pylist(), texts.to_pylist()), pa.list_(pa.binary())
        )

    ship_library(df.sparkSession)
    return df.withColumn(
        "token",
        F.explode(tokenize_udf(F.make_valid_utf8(scope), F.make_valid_utf8(text_col))),
    )


def _digest(content: bytes) -> bytes:
    return sha1(content).digest()


def link_groups(member_tokens: DataFrame, member_col: str, token_col: str) -> DataFrame:
    """Return each member that shares a token with another, with its component's representative as ``group``.

    Unlinked members are excluded. Members must be integers, and neither column may be null. Members that share a token
    are linked to the smallest of them instead of pairwise, so each token produces fewer edges than it has members.
    """
    member_tokens = member_tokens.select(
        F.col(member_col).alias("node"), F.col(token_col).alias("token")
    )
    shared_tokens = (
        member_tokens.groupBy("token")
        .agg(F.min("node").alias("neighbor"), F.max("node").alias("_greatest"))
        .filter(F.col("neighbor") != F.col("_greatest"))
    )
    edges = member_tokens.join(materialize(shared_tokens.drop("_greatest")), "token")
    return connected_components(edges).withColumnRenamed("node", member_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its component as ``group``, given integer (``node``, ``neighbor``) edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each iteration merges every node into the lowest-hash node reachable through a single task's edges. This is at
    least as effective as checking direct neighbours, which removes a constant fraction of the nodes, so even a long
    path converges in a logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    for seed in count():
        mapping = materialize(_local_components(edges, seed))
        mappings.append(mapping)
        for endpoint in _EDGE_COLUMNS:
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("group", endpoint)
        edges = _deduplicate_edges(edges)
        if edges.isEmpty():
            break

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        resolved = previous_mapping.join(
            components.toDF("group", "_final"), "group", "left"
        )
        components = resolved.select(
            "node", F.coalesce("_final", "group").alias("group")
        )
    return materialize(components) if mappings else components


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` into a task-local union-find array and return the smallest index in each node's component.

    ``roots`` holds the current root of each node and may be modified in place. ``edges`` has shape (2, n), with one
    row of node indices per endpoint.
    """
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [
        F.least(*_EDGE_COLUMNS).cast("bigint").alias("node"),
        F.greatest(*_EDGE_COLUMNS).cast("bigint").alias("neighbor"),
    ]
    return materialize(
        edges.filter(F.col("node") != F.col("neighbor")).select(*endpoints).distinct()
    )


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``group``: the lowest-hash node reachable through the edges of any single task."""

    def node_hash(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            endpoints, hashes = np.array(pa.Table.from_batches(chunk).columns).reshape(
                2, -1
            )
            # Distinct integers have distinct hashes, so this gives each node a unique index in hash order.
            _, first_indices, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = merge_components(
                np.arange(len(first_indices)), node_indices.reshape(2, -1)
            )
            yield pa.record_batch({"node": nodes, "group": nodes[roots]})

    ship_library(edges.sparkSession)
    # The rebalance hint co-locates a node's edges, but splits skewed partitions that are too large for one task.
    rebalanced = edges.hint("rebalance", "node").select(
        *_EDGE_COLUMNS,
        *(node_hash(endpoint).alias(f"{endpoint}_hash") for endpoint in _EDGE_COLUMNS),
    )
    candidates = rebalanced.mapInArrow(find_local_roots, "node bigint, group bigint")
    return candidates.groupBy("node").agg(
        F.min_by("group", node_hash("group")).alias("group")
    )
