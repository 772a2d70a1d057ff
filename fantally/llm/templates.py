"""Tokenization of texts into templates, with typed placeholders for numbers, names and units."""

import unicodedata
from typing import NamedTuple

import numpy as np

from fantally.llm.batches import build_alphabet, code_points, parent_row_indices
from fantally.llm.hashing import SpanHashes

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and proportion that add an "s" for the plural.
REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint quart
    gallon second minute hour day week month year cent dollar euro degree
""".split()
# Irregular and abbreviated units. Currency signs and "%" are units as well.
OTHER_UNITS = """
    inch inches foot feet mm cm km ft mg kg oz lb lbs ml sec min hr hrs mph kph yen percent
""".split()
# Function words and question openers that are never treated as names, even when capitalized.
NAME_STOPWORDS = """
    a after all an and are as at before both but by calculate can compute did do does during each
    every find for from given he her his how i if in is it its let many my no not now of on or our
    she since so solve some suppose that the their then there these they this those to was we were
    what when where which while who why will with you your
""".split()

_BREAK, _LETTER, _DIGIT, _IDEOGRAPH, _UNIT_SIGN, _SEPARATOR = range(6)
_HAN_AND_KANA = range(0x3040, 0xA000)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: each token's row index, lowercase hash and type."""

    rows: np.ndarray
    values: np.ndarray
    types: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, with each slot (number, name or unit) replaced by its type."""
        return np.where(self.types == WORD, self.values, self.types)

    def with_whole_slots(self) -> "Tokens":
        """Merge consecutive slots of the same type, such as ``Mary Jane`` or ``twenty-five``."""
        is_run_start = np.ones(len(self.types), bool)
        is_run_start[1:] = (self.types[1:] == WORD) | (
            np.diff(self.types) | np.diff(self.rows) != 0
        )
        starts = np.flatnonzero(is_run_start)
        return Tokens(
            self.rows[starts], np.add.reduceat(self.values, starts), self.types[starts]
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _IDEOGRAPH if ord(character) in _HAN_AND_KANA else _LETTER
    if category[0] == "N":
        return _DIGIT
    if category == "Sc" or character == "%":
        return _UNIT_SIGN
    return _SEPARATOR if character in ".,/" else _BREAK


def _split_tokens(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row index, hash and character class, and whether it is capitalized."""
    codepoints, offsets = code_points(
        [unicodedata.normalize("NFKC", text) for text in texts]
    )
    alphabet, alphabet_indices = build_alphabet(codepoints)
    classes = np.array(list(map(_classify_character, alphabet)), np.uint8)[
        alphabet_indices
    ]
    separators = np.flatnonzero(classes == _SEPARATOR)
    in_number = (classes[separators - 1] == _DIGIT) & (
        classes[separators + 1] == _DIGIT
    )
    classes[separators] = np.where(in_number, _DIGIT, _BREAK)

    boundaries = np.r_[
        True, (classes[1:] != classes[:-1]) | (classes[1:] >= _IDEOGRAPH)
    ]
    boundaries = np.flatnonzero(boundaries)
    token_indices = np.flatnonzero(classes[boundaries] != _BREAK)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    lowercased = np.array(
        [ord(character.lower()[0]) for character in alphabet], np.uint32
    )[alphabet_indices]
    is_capitalized = np.array(list(map(str.isupper, alphabet)))[
        alphabet_indices[starts]
    ]
    return (
        parent_row_indices(offsets, starts),
        SpanHashes(lowercased).of(starts, ends),
        classes[starts],
        is_capitalized,
    )


def _build_word_type_lookup() -> tuple[np.ndarray, np.ndarray]:
    units = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]
    words_by_type = {WORD: NAME_STOPWORDS, NUMBER: NUMBER_WORDS, UNIT: units}
    type_by_word = {
        word: token_type
        for token_type, words in words_by_type.items()
        for word in words
    }
    _, hashes, _, _ = _split_tokens(list(type_by_word))
    return (
        np.sort(hashes),
        np.array(list(type_by_word.values()), np.uint8)[np.argsort(hashes)],
    )


_LISTED_HASHES, _LISTED_TYPES = _build_word_type_lookup()


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into runs of letters, numbers such as ``1,200.5``, ideographs and unit signs.

    Punctuation and whitespace are skipped. Capitalized words not in the word lists are names.
    """
    rows, hashes, classes, is_capitalized = _split_tokens(texts)
    types = is_capitalized * np.uint8(NAME)
    types[classes == _DIGIT] = NUMBER
    types[classes == _UNIT_SIGN] = UNIT
    lookup_indices = np.searchsorted(_LISTED_HASHES[:-1], hashes)
    in_lookup = _LISTED_HASHES[lookup_indices] == hashes
    types[in_lookup] = _LISTED_TYPES[lookup_indices[in_lookup]]
    return Tokens(rows, hashes, types)
