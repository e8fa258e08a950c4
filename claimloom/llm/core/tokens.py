"""Tokenization using a ``tokenizers`` file, with a per-worker cache of encoded words."""

from __future__ import annotations

import os
import unicodedata
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.core.arrays import slice_by_size
from claimloom.llm.core.texts import binary_array, utf8_bytes

# Texts are encoded in chunks of this size, large enough for most words to repeat.
ENCODE_BYTES = 4 << 20

_MEMO_BYTES = 48 << 20
_CALL_BYTES = 1 << 14
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SPACES, _STOPS = b" \n", b".,;:!?"

# Synthetic text with every kind of split boundary, to detect tokenizers that use context across them.
_PROBE_TEXT = "It's 3.50,  isn't it?!\nÉté; ça: va.\n\n  Rio (U.S.), x.y \t z... \"Да\".\n'tis done. "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors; relative paths resolve against ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder for a tokenizer, reusing its cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers that pre-tokenize into words never merge across word boundaries, so texts are split
    there and each segment's token ids are cached, which is several times faster. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        segment_token_ids = self._ask(_split_at_word_boundaries(probe)[0])
        self._cuts_words = segment_token_ids.flatten().equals(
            self._ask(probe).flatten()
        )

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        row_offsets = np.arange(len(texts) + 1)
        segments, segment_offsets = (
            _split_at_word_boundaries(texts)
            if self._cuts_words
            else (texts, row_offsets)
        )
        dict_encoded = segments.cast(pa.large_binary()).dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = token_ids.offsets.to_numpy()[segment_offsets]
        return (
            np.insert(token_ids.flatten().to_numpy(), offsets[1:], end_id),
            offsets + row_offsets,
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, tokenizing only cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._pieces, value_set=segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        uncached_segments = segments.take(miss_indices)
        self._ids, self._pieces = (
            pa.concat_arrays([self._ids, self._ask(uncached_segments)]),
            pa.concat_arrays([self._pieces, uncached_segments]),
        )
        return self._ids.take(cache_indices)

    def _ask(self, segments: pa.Array) -> pa.Array:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in slice_by_size(
            pc.binary_length(segments).to_numpy(), _CALL_BYTES
        ):
            strings = (
                segments[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the segments and per-text offsets into them.

    Splits before punctuation or whitespace that follows a letter, and before whitespace that
    follows a visible ASCII character.
    """
    data, offsets = utf8_bytes(texts)
    delimiter_table = bytes(byte in _SPACES + _STOPS for byte in range(256))
    positions = (
        np.flatnonzero(
            np.frombuffer(data.tobytes().translate(delimiter_table), bool)[2:]
        )
        + 2
    )
    prev_bytes = data[positions - 1]
    after_letter = _letter_suffix_table()[
        data[positions - 2].astype(np.intp) << 8 | prev_bytes
    ]
    after_visible = (
        (data[positions] <= ord(" "))
        & (prev_bytes > ord(" "))
        & (prev_bytes <= ord("~"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | after_visible
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


@cache
def _letter_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that end in a letter, both before and after normalization."""
    table = np.zeros((256, 256), bool)
    for char in map(chr, range(0x500)):
        if char.isalpha() and unicodedata.normalize("NFKC", char).lower().isalpha():
            table[(slice(None), *char.encode())[-2:]] = True
    return table.ravel()
