"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelake.llm import (
    exact_dedup,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from pledgelake.llm.documents import is_held_out, sample_labelled_docs, sanitize_text
from pledgelake.llm.fingerprints import encode, compute_sketch
from pledgelake.llm.settings import (
    END_OF_DOCUMENT,
    DEDUP_KEEP,
    RECIPE,
    SIMHASH,
    TOKENIZER_FILE,
    read_table,
)
from pledgelake.llm.tokens import tokenizer_path
from pledgelake.llm.warc_records import sha1_base32
from pledgelake.operators.joins import broadcast_if_small
from pledgelake.sources.scratch import materialize, create_scratch_dir


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, comparing documents labelled high quality to the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    target_ids = materialize(
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    target_docs = docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi")
    return lm_scoring.cross_entropy_difference(
        docs, target_docs, tokenizer_path(TOKENIZER_FILE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents, up to twice each, to match the target domain, language and source weights."""
    return mixing.sample_mixture(
        read_table(spark, data_dir, "documents"), RECIPE, details=True
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity severity model on the labelled documents and grade every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = materialize(
        sample_labelled_docs(docs, labels, "toxic", toxicity.MAX_TRAINING_ROWS)
    )
    terms = toxicity.select_terms(examples)
    model = toxicity.train_severity_model(
        toxicity.grade_by_variety(examples, terms), terms
    )
    return toxicity.score_toxicity(docs, model)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata.

    ``archive_dir`` defaults to a scratch directory. The archives are newly written, so any gap raises ``OSError``.
    """

    @F.arrow_udf("string")
    def digest_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [sha1_base32(payload.as_py() or b"") for payload in payloads], pa.string()
        )

    path = archive_dir or create_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    metadata_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": digest_udf("payload"),
    }
    entries = materialize(
        warc.read_archives(spark, path)
        .drop("fields")
        .withColumns(metadata_cols)
        .drop("payload")
    )
    if gap := warc.quarantined_gaps(entries).first():
        raise OSError(f"{gap.file} is damaged at offset {gap.offset}: {gap.fault}")
    return warc.resolve_revisits(entries, "page_id", *metadata_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, excluding the labels of a 20% holdout set, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_dedup.exact_duplicates(
        read_table(spark, data_dir, "documents"), keep=DEDUP_KEEP
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of three or more consecutive lines that already appeared earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document's shingles for estimating its overlap with other texts."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", encode(compute_sketch(sanitize_text())).alias("fingerprint")
    )
