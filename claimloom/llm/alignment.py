"""Approximate template matching over word sequences, using bit-parallel alignment."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple


class TemplateMatch(NamedTuple):
    """A span of ``length`` words at ``start``, with its similarity score against the template."""

    start: int
    length: int
    score: float


class Aligner:
    """Aligns word sequences to a template. Bit ``n`` of each bit vector is template word ``n``."""

    def __init__(self, template: Sequence[Hashable]):
        self.template = list(template)
        self._everything = (1 << len(template)) - 1

    def copies(self, words: list[Hashable], min_score: float) -> list[TemplateMatch]:
        """Find spans with locally minimal edit distance that score at least ``min_score``.

        The score is the length of the longest common subsequence of the span and the template,
        divided by the length of the longer of the two.
        """
        template_len = len(self.template)
        if words == self.template:
            return [TemplateMatch(0, template_len, 1.0)]
        min_length = max(math.ceil(template_len * min_score - 1e-9), 1)
        max_distance = 2 * (template_len - min_length + 1)
        candidates = [
            (n, end) for end, n in enumerate(self.edits(words), 1) if n <= max_distance
        ]
        matches, suppressed_ends = [], set()
        for distance, end in sorted(candidates):
            if end in suppressed_ends:
                continue
            suppressed_ends.update(range(end - min_length + 1, end + min_length))
            window = words[max(end - template_len - distance, 0) : end]
            length = 1 + list(self._reversed.edits(window[::-1], anchored=True)).index(
                distance
            )
            score = self.common_words(window[-length:]) / max(template_len, length)
            if score >= min_score:
                matches.append(TemplateMatch(end - length, length, score))
        return sorted(matches)

    def edits(self, words: Iterable[Hashable], anchored: bool = False) -> Iterator[int]:
        """Yield the minimum edit distance between the template and a span ending at each word.

        The span may start anywhere, or only at the first word if ``anchored`` (Myers, 1999).
        """
        vert_pos = self._everything
        vert_neg = 0
        distance = len(self.template)
        last_bit = distance - 1
        for word in words:
            matches = self._positions.get(word, 0) | vert_neg
            diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
            horiz_pos = horiz_pos << 1 | anchored
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & self._everything
            vert_neg = horiz_pos & diag_zero & self._everything
            yield distance

    def common_words(self, words: Iterable[Hashable]) -> int:
        """Return the length of the longest common subsequence with the template (Hyyrö, 2004)."""
        unmatched = self._everything
        for word in words:
            matches = unmatched & self._positions.get(word, 0)
            unmatched = (unmatched + matches | unmatched - matches) & self._everything
        return len(self.template) - unmatched.bit_count()

    @cached_property
    def _positions(self) -> dict[Hashable, int]:
        position_masks: dict[Hashable, int] = {}
        for position, word in enumerate(self.template):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks

    @cached_property
    def _reversed(self) -> Aligner:
        return Aligner(self.template[::-1])
