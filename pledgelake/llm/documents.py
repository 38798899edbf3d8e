"""Document helpers shared by the corpus operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.sources.scratch import materialize

# Margin added to twice the sample size, so that even the smallest sample almost certainly gets enough rows.
_OVERSAMPLE_ROWS = 100


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text cleaned by ``sanitize_text``."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given columns."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unnest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct back into top-level columns, adding or replacing the given ones."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def positions(start: Column, end: Column) -> Column:
    """Return an array of the integers in ``[start, end)``, which is empty if ``start >= end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def concat_slice(parts: Column, start: Column, length: int, separator: str) -> Column:
    """Concatenate up to ``length`` words or lines, starting at index ``start``.

    Within a lambda, ``slice`` would copy the whole array each time, which is quadratic in the text length.
    """
    return F.concat_ws(
        separator, *(F.get(parts, start + offset) for offset in range(length))
    )


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row is in the fold held out for classifier evaluation. Null ids are never held out."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def document_key() -> Column:
    """Build a composite key from the id and text hash that sorts by id, with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash, and return one row of ``text`` and ``label`` per id.

    Null labels and labels of unknown ids are ignored. If an id has several labels or texts, the maximum is used. The
    row limit allows the labels to be broadcast, so only the texts of duplicate ids are shuffled.
    """
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .dropna()
    )
    matched_labels = materialize(
        deduped_labels.join(docs.groupBy("doc_id").count(), "doc_id")
    )
    id_hash = F.xxhash64("doc_id")
    sample = materialize(
        _prefilter_by_hash(matched_labels, id_hash, max_rows)
        .orderBy(id_hash)
        .limit(max_rows)
    )
    texts = select_id_and_text(docs)
    is_unique = F.col("count") == 1
    unique, duplicates = (
        texts.join(F.broadcast(sample.filter(cond)), "doc_id")
        for cond in (is_unique, ~is_unique)
    )
    deduped_docs = duplicates.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return unique.select("text", "label").union(deduped_docs.select("text", "label"))


def _prefilter_by_hash(
    rows: DataFrame, hash_col: Column, sample_size: int
) -> DataFrame:
    """Keep the rows whose uniform 64-bit hash could plausibly be among the ``sample_size`` smallest.

    Using ``orderBy().limit()`` alone would send up to ``sample_size`` rows from every partition to a single task.
    """
    fraction = (2 * sample_size + _OVERSAMPLE_ROWS) / max(rows.count(), 1)
    return rows.filter(hash_col / 2.0**64 + 0.5 <= fraction)


def split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``target_bytes`` of ``column``, to bound task memory."""
    lengths = pc.binary_length(batch[column]).to_numpy()
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
