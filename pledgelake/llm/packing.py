"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass stores documents with their partition-local offsets. Prefix sums over the partition totals convert these
to global offsets, and the second pass splits each document at sequence boundaries. No tokens are shuffled, and since
the first pass is materialised, task retries can't change the offsets.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import evaluate_once
from pledgelake.llm.tokens import ID_BYTES, ID_TYPE, tokenize
from pledgelake.operators.joins import broadcast_if_small
from pledgelake.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents and return one row per piece, the part of a document that falls in one sequence.

    Each text is tokenised with the vocabulary file ``tokenizer`` and terminated with ``end_id``; a null or empty text
    yields only ``end_id``. Documents are concatenated in input partition and row order, so only the last sequence can
    be short. Duplicate rows are packed separately.

    Each piece has its ``doc_id``, its ``start`` in the document, its ``length``, the document's ``doc_tokens``, its
    ``sequence_id``, its ``offset`` in the sequence, and its ``ids``.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenized = materialize(tokenize(docs, tokenizer, end_id), compression="zstd")
    # There is only one total per partition, so the unpartitioned window can safely run in a single task.
    totals = tokenized.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    offsets = materialize(totals.select("partition", base_offset.alias("base")))
    with_offsets = tokenized.join(broadcast_if_small(offsets), "partition").withColumn(
        "first", F.col("base") + F.col("position")
    )
    pieces = evaluate_once(
        F.col("ids"),
        lambda ids: _split_into_pieces(
            ids, F.col("first"), F.col("n_tokens"), sequence_length
        ),
    )
    return with_offsets.select("doc_id", F.inline(pieces))


def _split_into_pieces(
    ids: Column, doc_start: Column, n_tokens: Column, sequence_length: int
) -> Column:
    """Split a document at sequence boundaries. ``doc_start`` is the global offset of its first token."""
    doc_end = doc_start + n_tokens

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, sequence_start)
        offset_in_doc = piece_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - piece_start
        return F.struct(
            offset_in_doc.alias("start"),
            length.alias("length"),
            n_tokens.alias("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            F.substring(
                ids,
                (offset_in_doc * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )

    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    return F.transform(sequence_ids, build_piece)


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids``, with ``n_tokens`` counting non-padding tokens.

    A short sequence is padded with ``pad_id``, unless its length is a power of two. ``boundaries`` lists the
    ``offset``, ``length``, ``doc_id`` and ``start`` of each piece, for building an attention mask.
    """
    piece = F.struct(
        "offset",
        F.struct("offset", "length", "doc_id", "start").alias("boundary"),
        "ids",
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
            sequence_length
        )
        * ID_BYTES
    )
    padded = F.rpad(
        ids, n_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    boundaries = F.col("pieces.boundary").alias("boundaries")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", boundaries)
