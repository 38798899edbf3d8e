"""Tokenize documents using a pretrained vocabulary file from the ``tokenizers`` library.

Each sequence of token ids is stored as one binary value of little-endian unsigned 32-bit integers. Spark transfers and
slices this much faster than an array, and it is the format that training jobs memory-map.
"""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgelake.llm.documents import select_id_and_text, split_batch
from pledgelake.sources.task_files import ship_library

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION}]?)")
_SPACING_PROBE = " One two\tthree\nfour\x0b5\x0c6\r(seven)  eight's ? "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the largest token id in a vocabulary file plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, with ``end_id`` appended and no other special tokens added.

    ``n_tokens`` is the row's token count, and ``position`` is its starting token offset within its ``partition``.
    The vocabulary file must exist at ``path`` on every executor. Its truncation and padding settings are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(path)
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        offset = 0
        for batch in batches:
            for part in split_batch(batch, "text", _SLICE_BYTES):
                ids = pc.binary_join_element_wise(
                    encoder.encode(part["text"]), end_bytes, b""
                )
                counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
                positions = offset + np.cumsum(counts) - counts
                offset += counts.sum()
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "ids": ids,
                        "n_tokens": counts,
                        "position": positions,
                    }
                )

    ship_library(docs.sparkSession)
    encoded = select_id_and_text(docs).mapInArrow(
        encode_partition, "doc_id bigint, ids binary, n_tokens bigint, position bigint"
    )
    return encoded.withColumn("partition", F.spark_partition_id())


def unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and a token count per value. For use inside a task."""
    return (
        np.frombuffer(b"".join(ids.to_pylist()), ID_TYPE),
        pc.binary_length(ids).to_numpy() // ID_BYTES,
    )


class _Encoder:
    """A tokenizer wrapper with two fast paths, each enabled only if probe inputs show that it gives the same ids.

    If whitespace between words doesn't affect the output, token ids are cached per word, since most words recur. If
    preprocessing also just maps plain words character by character, uncached ones go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._spelling = {
            ord(character): self._respelt(character)
            for character in _LATIN_LETTERS + _PUNCTUATION
        }

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " ".join([*added_tokens, _SPACING_PROBE])
        self._ignores_spacing = self._text_ids(probe_text) == sum(
            map(self._text_ids, probe_text.split()), []
        )
        stems = [
            _LATIN_LETTERS,
            *(f"{affix}a{affix}" for affix in [*added_tokens, *_LATIN_LETTERS]),
        ]
        probe_words = [
            stem + suffix for stem in stems for suffix in ["", *_PUNCTUATION]
        ]
        self._only_respells = all(
            self._word_ids(word) == self._text_ids(word) for word in probe_words
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if not self._ignores_spacing:
            return _pack_ids(map(self._text_ids, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return ids for distinct words. A full cache evicts its newer half, as frequent words tend to appear early."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        new_ids = _pack_ids(
            map(
                self._word_ids if self._only_respells else self._text_ids,
                cache_misses.to_pylist(),
            )
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._text_ids(word)
        parts = (part.translate(self._spelling) for part in match.groups() if part)
        return [token.id for part in parts for token in self._model.tokenize(part)]

    def _respelt(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )


def _pack_ids(sequences: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for sequence in sequences:
        ids.extend(sequence)
        offsets.append(len(ids) * ID_BYTES)
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int32)),
        pa.py_buffer(np.asarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@cache
def _get_encoder(path: str) -> _Encoder:
    """Return this Python worker's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(path)
