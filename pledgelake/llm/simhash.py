"""SimHash near-duplicate detection: documents match if their 64-bit fingerprints are within a small Hamming distance.

The search is exact. The bits are split into ``radius + key_chunks`` chunks, so two matching fingerprints agree on at
least ``key_chunks`` whole chunks and share the bucket keyed by that combination (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). Comparisons within a bucket are bit-sliced.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Oversized buckets are split into tiles of
bounded size, and each task emits a spanning forest of its matches instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgelake.llm.bit_slices import BITS, unpack_bits, find_close_pairs
from pledgelake.llm.documents import nest_row, document_key, sanitize_text
from pledgelake.operators.joins import attach
from pledgelake.operators.linking import connected_components, merge_components
from pledgelake.session import get_parallelism
from pledgelake.sources.scratch import materialize
from pledgelake.sources.task_files import ship_library

HASH_SEED = 42
_HASH_BATCH_SIZE = (1 << 16) - 1
# Estimated bucket size at which comparing a fingerprint costs as much as shuffling it.
_BALANCED_BUCKET = 1024


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle, and a maximum Hamming distance of ``radius`` for a match.

    The other two settings only affect performance. ``key_chunks`` trades fingerprint replication against bucket size:
    at radius 4, a value of 2 gives 15 copies with 21-bit keys, and 3 gives 35 copies with 27-bit keys, which is cheaper
    beyond a few billion fingerprints. The document-level operators increase it automatically via ``sized_for``.
    Buckets with more than ``part_size`` fingerprints are split into parts of roughly that size.
    """

    shingle_words: int = 4
    radius: int = 4
    key_chunks: int = 2
    part_size: int = 4096

    def __post_init__(self):
        if (
            min(self.shingle_words, self.radius + 1, self.key_chunks, self.part_size)
            < 1
        ):
            raise ValueError(
                "the radius can't be negative, and the other settings must be positive"
            )

    def sized_for(self, n_docs: int) -> "SimHash":
        """Return a copy with ``key_chunks`` raised to minimise cost. Fixed-length keys make the search quadratic."""

        def estimate_cost(key_chunks: int) -> float:
            n_chunks = self.radius + key_chunks
            bucket_size = n_docs / 2 ** (BITS * key_chunks / n_chunks)
            return comb(n_chunks, key_chunks) * (1 + bucket_size / _BALANCED_BUCKET)

        key_chunks = self.key_chunks
        while estimate_cost(key_chunks + 1) < estimate_cost(key_chunks):
            key_chunks += 1
        return replace(self, key_chunks=key_chunks)

    def key_masks(self) -> list[int]:
        """Return the bitmask for each combination of ``key_chunks`` chunks, as a signed 64-bit integer."""
        n_chunks = self.radius + self.key_chunks
        chunk_masks = [
            sum(1 << bit for bit in range(chunk, BITS, n_chunks))
            for chunk in range(n_chunks)
        ]
        return (
            np.array(
                list(map(sum, combinations(chunk_masks, self.key_chunks))), np.uint64
            )
            .view(np.int64)
            .tolist()
        )


def near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than one shingle is treated
    as a single shingle. A text with no words has fingerprint 0, which is matched like any other. A fingerprint bit is
    set if it is set in the XXH64 hashes of more than half of the shingles. ``component_id`` is null if every id in the
    component is null.
    """
    ship_library(docs.sparkSession)
    hashed = materialize(
        docs.select("doc_id", _fingerprint(settings).alias("fingerprint"))
    )
    grouped = materialize(_with_component(hashed, settings.sized_for(hashed.count())))
    components = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return attach(grouped, materialize(components), ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, choosing the smallest non-null id if there is one."""
    ship_library(docs.sparkSession)
    hashed = materialize(
        docs.select(
            document_key().alias("document"),
            _fingerprint(settings).alias("fingerprint"),
        )
    )
    doc_counts = hashed.groupBy("document", "fingerprint").count()
    grouped = materialize(
        _with_component(doc_counts, settings.sized_for(hashed.count()))
    )
    canonical_keys = materialize(
        grouped.groupBy("group").agg(F.min("document").alias("winner"))
    )
    flagged = attach(grouped, canonical_keys, ["group"]).withColumn(
        "wins", F.col("document") == F.col("winner")
    )
    duplicates = materialize(
        flagged.filter(~F.col("wins") | (F.col("count") > 1)).select("document", "wins")
    )

    keyed_docs = nest_row(docs, document=document_key())
    # Force a sort-merge join: the duplicates grow with the corpus, so they must not be broadcast. This also means a
    # trial run on a sample uses the production plan.
    deduplicated = keyed_docs.join(duplicates.hint("merge"), "document", "left_anti")
    repeated_canonical_keys = duplicates.filter("wins")
    if not repeated_canonical_keys.isEmpty():
        canonical_docs = keyed_docs.join(
            repeated_canonical_keys, "document", "left_semi"
        ).dropDuplicates(["document"])
        deduplicated = deduplicated.unionByName(canonical_docs)
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``(node, neighbor)`` edges with the same connected components as all matching ``fingerprint`` pairs."""

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            roots = np.arange(len(values))
            for pairs in find_close_pairs(
                values.view(np.uint64),
                np.searchsorted(tiles, tiles, "right"),
                settings.radius,
            ):
                roots = merge_components(roots, pairs)
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"node": values[non_roots], "neighbor": values[roots[non_roots]]}
            )

    ship_library(fingerprints.sparkSession)
    tiled = _assign_tiles(fingerprints.select("fingerprint").distinct(), settings)
    sorted_by_tile = tiled.repartition(
        get_parallelism(fingerprints.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return sorted_by_tile.mapInArrow(
        build_spanning_forest, "node bigint, neighbor bigint"
    )


def _fingerprint(settings: SimHash) -> Column:
    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(settings.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
            "little",
            signed=True,
        )

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array([compute_simhash(text.as_py()) for text in texts], pa.int64())

    return simhash_udf(sanitize_text().cast("binary"))


def _with_component(df: DataFrame, settings: SimHash) -> DataFrame:
    """Add a ``group`` column holding the representative fingerprint of each row's connected component."""
    components = connected_components(
        link_fingerprints(df, settings)
    ).withColumnRenamed("node", "fingerprint")
    return df.join(components, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _assign_tiles(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Pair each ``fingerprint`` with every ``tile`` it is compared in: a bucket, or two parts of an oversized bucket.

    Bucket and tile ids are hashes. A collision causes extra comparisons but never a missed match.
    """
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in settings.key_masks()
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / settings.part_size).alias("parts")
    )
    salted = bucketed.join(
        materialize(part_counts.filter("parts > 1")), "bucket", "left"
    )
    salted = salted.withColumn(
        "part", F.pmod(F.xxhash64("bucket", "fingerprint"), "parts")
    )
    other_parts = F.array_remove(
        F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")
    )
    tile = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return salted.withColumn("other", F.explode_outer(other_parts)).select(
        tile.alias("tile"), "fingerprint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans two batches. Yield ``[tiles, fingerprints]`` arrays."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.concatenate(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        complete, pending = np.split(
            pending, np.searchsorted(pending[0], pending[0, -1:]), axis=1
        )
        yield complete
    yield pending
