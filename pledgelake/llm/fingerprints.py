"""FracMinHash sketches: fingerprint a text by its shingle hashes in the lowest fixed fraction of the hash space.

Each shingle is sampled based only on its own hash. A sketch therefore grows with its text, sketches can be merged by
union, and their overlap estimates containment even when the two texts differ greatly in size (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.choices import evaluate_once
from pledgelake.llm.documents import positions, concat_slice, sanitize_text
from pledgelake.operators.joins import attach
from pledgelake.sources.scratch import materialize

FRACTION = 1 / 8
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's distinct shingle hashes in the lowest ``fraction`` of the hash space, in ascending order.

    A shingle is ``shingle_words`` lower-cased words joined by spaces, or all words of a shorter text, and its hash is
    the upper 63 bits of its XXH64. The sketch is empty for null or blank text, and may be empty for short text.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(concat_slice(words, start, shingle_words, " ")), 1
            )

        n_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(positions(F.lit(0), n_shingles), hash_shingle_at)

    hashes = evaluate_once(
        F.regexp_extract_all(F.lower(F.ifnull(text, F.lit(""))), F.lit(r"\S+"), 0),
        hash_shingles,
    )
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, fraction)))


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction``. Sketches are only comparable at the same fraction."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return F.filter(hashes, lambda value: value <= int(fraction * 2**63) - 1)


def merge(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles that are also in ``whole``. Null if ``part`` is an empty sketch."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Null if both sketches are empty."""
    return F.try_divide(
        F.size(F.array_intersect(first, second)), F.size(F.array_union(first, second))
    )


def encode(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def decode(text: Column) -> Column:
    """Parse a sketch from a string produced by ``encode``."""
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def containment_in_corpus(
    docs: DataFrame,
    corpus: DataFrame,
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_hashes`` and the ``containment`` of its text in the entire ``corpus``.

    The merged corpus sketch is a DataFrame with one row per hash, so its size is not limited.
    """
    hashes = compute_sketch(sanitize_text(), fraction, shingle_words)
    corpus_hashes = (
        corpus.select(F.explode(hashes).alias("hash"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    sketches = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            hashes.alias("hashes"),
        )
    )
    matches = attach(
        sketches.select("row", F.explode("hashes").alias("hash")),
        corpus_hashes,
        ["hash"],
    )
    with_counts = sketches.join(
        matches.groupBy("row").agg(F.count("found").alias("found")), "row", "left"
    )
    match_ratio = F.try_divide(F.zeroifnull("found"), F.size("hashes"))
    return with_counts.select(
        "doc_id", F.size("hashes").alias("n_hashes"), match_ratio.alias("containment")
    )
