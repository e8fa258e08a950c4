"""Text canonicalization that replaces numbers, units and names with typed placeholders."""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.core.arrays import mix_hash
from claimloom.llm.core.texts import CharKind, classify_chars, code_points, find_words

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and ratio. Each also matches with a plural "s" suffix.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile mm cm m km ft mph kph acre hectare
    milligram gram kilogram tonne ton ounce pound mg g kg oz lb
    milliliter millilitre liter litre cup pint quart gallon ml l
    second minute hour day week month year decade sec min hr
    dollar cent euro rupee yen peso percent degree
""".split()

# Stop words that are capitalised at the start of a sentence and are never treated as names.
COMMON_WORDS = """
    a after all also an and answer any are as assume at be before both but by calculate can choose
    compute consider determine did do does during each every explain find first for from given he
    her his how however i if in is it its last let my next no not now of on or our question select
    she since so solve some suppose that the their then there these they this those to today was we
    were what when where which while who why will with write yes yesterday you your
""".split()


class Slot(IntEnum):
    """Placeholder type of a token. ``COMMON`` and ``OTHER`` words are not replaced."""

    OTHER = 0
    COMMON = 1
    NUMBER = 2
    UNIT = 3
    NAME = 4


class Template(NamedTuple):
    """A batch of tokenized texts, where text ``i`` has tokens ``offsets[i]`` to ``offsets[i + 1]``.

    ``values`` holds the original token hashes and ``symbols`` the hashes after substitution.
    """

    symbols: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def canonical_forms(texts: pa.Array) -> tuple[Template, Template]:
    """Return two templates: one replacing numbers and units, and one also replacing names.

    Case and punctuation are discarded. Names are detected by capitalisation, so the first
    template is needed to match duplicates that differ in case.
    """
    chars, offsets = code_points(texts)
    char_kinds, lower_chars = classify_chars(chars)
    words = find_words(lower_chars, char_kinds, offsets)
    vocab_hashes, vocab_slots = _word_slot_lookup()
    slots = vocab_slots[
        pc.index_in(words.hashes, vocab_hashes).fill_null(-1).to_numpy()
    ]
    slots[char_kinds[words.starts] == CharKind.DIGIT] = Slot.NUMBER
    is_upper = chars != lower_chars
    is_name = is_upper[words.starts] & ~is_upper[words.ends - 1] & (slots == Slot.OTHER)
    slots_with_names = np.where(is_name, np.uint8(Slot.NAME), slots)
    return tuple(
        _build_template(words.hashes, variant, words.offsets)
        for variant in (slots, slots_with_names)
    )


def _build_template(
    hashes: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> Template:
    """Merge adjacent placeholders of one type, e.g. ``1,250.50``, ``twenty five`` or a full name."""
    is_boundary = np.ones(len(slots) + 1, bool)
    is_boundary[1:-1] = (slots[1:] != slots[:-1]) | (slots[1:] < Slot.NUMBER.value)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    continuations = np.flatnonzero(~is_boundary)
    values, slots = hashes[starts], slots[starts]
    np.add.at(
        values,
        np.searchsorted(starts, continuations) - 1,
        mix_hash(hashes[continuations]),
    )
    symbols = np.where(
        slots < Slot.NUMBER.value, values, mix_hash(np.arange(len(Slot))).take(slots)
    )
    return Template(symbols, slots, values, np.searchsorted(starts, offsets))


@cache
def _word_slot_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary's hashes and slots, with a trailing default slot for unknown words."""
    word_to_slot = (
        dict.fromkeys(COMMON_WORDS, Slot.COMMON)
        | {unit + suffix: Slot.UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
        | dict.fromkeys(NUMBER_WORDS, Slot.NUMBER)
    )
    chars, offsets = code_points(pa.array(list(word_to_slot)))
    hashes = find_words(chars, classify_chars(chars)[0], offsets).hashes
    return pa.array(hashes), np.array([*word_to_slot.values(), Slot.OTHER], np.uint8)
