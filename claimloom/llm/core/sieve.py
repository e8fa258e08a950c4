"""A size-bounded Bloom filter that prefilters rows to reduce the shuffle in selective joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, shiftrightunsigned

from claimloom.llm.core.batches import numbers

# Cap the filter at 67 million bits (about 40 MB as a broadcast table), regardless of key count.
MAX_WORDS = 1 << 20

# A key's lowest 18 bits select the three bits to set; its higher bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
_MAX_KEYS_PER_WORD = 32


class BloomFilter:
    """Membership filter over 64-bit hash keys, with no false negatives and few false positives.

    It is only applied before an exact join, so results do not depend on its size.
    """

    def __init__(
        self, keys: DataFrame, column: str, count: int, keys_per_word: float = 4
    ):
        self.column = column
        self.size = min(1 << int(count / keys_per_word).bit_length(), MAX_WORDS)
        self.is_full = count > _MAX_KEYS_PER_WORD * self.size
        self._words = keys.groupBy(self._word().alias("sieve_word")).agg(
            bit_or(self._bits()).alias("sieve_bits")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return df if self.is_full else self._join(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, the complement of ``passing``."""
        return df.filter(lit(False)) if self.is_full else self._join(df, "left_anti")

    def to_numpy(self) -> np.ndarray:
        """Return the bit array as 64-bit words, for use with ``probe_bloom_filter`` in tasks."""
        word_indices, bits = numbers(self._words.toArrow(), "sieve_word", "sieve_bits")
        words = np.zeros(self.size, np.uint64)
        words[word_indices] = bits.view(np.uint64)
        return words

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        bits_match = col("sieve_bits").bitwiseAND(self._bits()) == self._bits()
        word_matches = self._word() == col("sieve_word")
        return df.join(broadcast(self._words), word_matches & bits_match, how)

    def _word(self) -> Column:
        return shiftrightunsigned(self.column, _WORD_SHIFT).bitwiseAND(self.size - 1)

    def _bits(self) -> Column:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({self.column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        return expr(" | ".join(bit_exprs))


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that pass the Bloom filter stored in ``words``."""
    probed_words = words.take(
        ((hashes >> _WORD_SHIFT) & np.uint64(len(words) - 1)).view(np.int64)
    )
    indices = np.flatnonzero(probed_words != 0)
    for shift in _BIT_SHIFTS:
        indices = indices[
            probed_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
