import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgelake.llm import tokens
from pledgelake.llm.packing import assemble_sequences, pack_documents
from pledgelake.llm.queries import packed_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose
from tests.support import fail_first_attempt, sort_rows, plan_of, collect_sorted

FRAGMENTS = [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    "Σ",
    "İ",
    "'s",
    "<|endoftext|>",
    "1",
    "a",
    "!",
]
FRAGMENTS += ["Word", "É", "ß", "ÿ", "×", ".", ","]


def ids_of(value):
    return np.frombuffer(value, "<u4").tolist()


def reference_tokenize(vocabulary, texts):
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@limits(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(vocabulary, texts):
    encoder = tokens._get_encoder(vocabulary)
    expected = [
        encoder._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        list(map(ids_of, encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist()))
        == expected
    )


def test_full_cache_evicts_words_without_changing_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder = tokens._Encoder(vocabulary)
    texts = [prose(seed, 300) for seed in range(6)]
    encoded = [
        [*ids_of(encoder.encode(pa.array([text]))[0].as_py()), 1] for text in texts
    ]
    assert encoded == reference_tokenize(vocabulary, texts)
    assert len(encoder._words) < 400


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_packing(odd_docs, name):
    vocabulary = tokens.tokenizer_path(name)
    pieces = pack_documents(odd_docs, vocabulary, end_id=1, sequence_length=500)
    sequences = (
        assemble_sequences(pieces, pad_id=7, sequence_length=500)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {500}
    assert ids_of(sequences[-1].ids)[sequences[-1].n_tokens :] == [7] * (
        500 - sequences[-1].n_tokens
    )

    unpacked = []
    for sequence in sequences:
        for piece in sequence.boundaries:
            if piece.start == 0:
                unpacked.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(
                ids_of(sequence.ids)[piece.offset : piece.offset + piece.length]
            )
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    assert sort_rows(unpacked) == sort_rows(
        zip(doc_ids, reference_tokenize(vocabulary, texts))
    )


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, vocabulary):
    (sequence,) = assemble_sequences(
        pack_documents(make_documents(spark, [(1, "a b"), (2, None)]), vocabulary, 1)
    ).collect()
    assert (sequence.n_tokens, ids_of(sequence.ids)[2:]) == (4, [1, 1])


def test_task_retries_leave_no_gaps_or_overlaps(spark, vocabulary):
    docs = spark.range(0, 90, 1, 3).selectExpr(
        "id as doc_id", "repeat('a ', id % 7) as text"
    )
    pieces = collect_sorted(
        pack_documents(fail_first_attempt(docs), vocabulary, 1, sequence_length=16),
        "sequence_id",
        "offset",
        "length",
    )
    positions = [
        16 * sequence_id + offset + i
        for sequence_id, offset, length in pieces
        for i in range(length)
    ]
    assert positions == list(range(sum(doc_id % 7 + 1 for doc_id in range(90))))


def test_empty_input(no_docs, vocabulary):
    assert assemble_sequences(pack_documents(no_docs, vocabulary, 1)).isEmpty()


def test_query_packs_each_token_once_without_shuffling_tokens(
    spark, sample_dir, vocabulary
):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = dict(zip(table["doc_id"], reference_tokenize(vocabulary, table["text"])))
    pieces = packed_pieces(spark, sample_dir)
    doc_offsets = dict.fromkeys(expected, 0)
    global_offset = 0
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids_crc32",
    )
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        doc_tokens,
        checksum,
    ) in collect_sorted(pieces, *columns):
        assert (sequence_id, offset) == divmod(
            global_offset, 2048
        ) and 0 < length <= 2048 - offset
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id], global_offset = start + length, global_offset + length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert "hashpartitioning" not in plan_of(pieces)
