"""Convert Arrow strings to flat NumPy arrays of bytes, code points and word spans."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.core.arrays import lengths_to_offsets, span_hashes


class CharKind(IntEnum):
    """Character class used for word segmentation. Each ideograph is a separate word."""

    GAP = 0
    LETTER = 1
    DIGIT = 2
    IDEOGRAPH = 3


class WordSpans(NamedTuple):
    """Word spans in a flat array; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the ``values`` buffer as an Arrow binary array, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of valid, non-null strings."""
    utf32_bytes = str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32)


def classify_chars(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``CharKind`` and the lowercase code point of each character."""
    kinds, lowercase_masks = _character_tables()
    indices = chars.astype(np.intp)
    return kinds.take(indices, mode="clip"), chars ^ lowercase_masks.take(
        indices, mode="clip"
    )


def find_words(chars: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text into maximal runs of the same character kind, skipping separators."""
    is_boundary = np.ones(len(chars) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (
        kinds[1:] == CharKind.IDEOGRAPH.value
    )
    is_boundary[offsets] = True
    in_word = kinds != CharKind.GAP.value
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(
        starts, ends, span_hashes(chars, starts, ends), np.searchsorted(starts, offsets)
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of character kinds and lowercase XOR masks.

    The tables cover the Basic Multilingual Plane; the last entry is used for all other planes.
    """
    kinds = np.zeros(1 << 16, np.uint8)
    lowercase_masks = np.zeros(1 << 16, np.uint32)
    for code_point in range(len(kinds)):
        char = chr(code_point)
        if unicodedata.category(char)[0] in "LM":
            is_wide = unicodedata.east_asian_width(char) == "W"
            kinds[code_point] = CharKind.IDEOGRAPH if is_wide else CharKind.LETTER
            lowercase_masks[code_point] = code_point ^ ord(char.lower()[0])
        elif char.isdigit():
            kinds[code_point] = CharKind.DIGIT
    kinds[-1] = CharKind.IDEOGRAPH
    return kinds, lowercase_masks
