"""Normalize obfuscated text by folding case, homoglyphs and leetspeak."""

import sys
import unicodedata
from functools import cache

import numpy as np

from fantally.llm.batches import build_alphabet, code_points, find_true_runs

# Maps Cyrillic, Greek and phonetic letters to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ıɑɡ", "iag")),
}
# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = dict(zip("0134578!$@", "oieastbisa"))
# Placeholder in normalized text for a character that could be either "i" or "l".
I_OR_L = "|"

_HIDDEN, _BREAK, _SIGN, _DIGIT, _LETTER = range(5)
_ACCENTED_LATIN = [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _HIDDEN
    if category[0] in "LM":
        return _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SIGN if character in LEET_SUBSTITUTIONS else _BREAK


def _normalize_character(character: str) -> str:
    return (
        HOMOGLYPHS.get(character)
        or LEET_SUBSTITUTIONS.get(character)
        or character.lower()[0]
    )


def normalize_texts(
    texts: list[str], digit_one_replacement: str = LEET_SUBSTITUTIONS["1"]
) -> list[str]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces.

    Full-width and other compatibility forms are normalized, and invisible characters and leftover
    combining accents are removed. Digits are replaced only in words that contain letters, and
    symbols only directly before a letter or digit, so ``1d10t!`` becomes ``idiot`` but ``1337`` is
    unchanged. The digit 1 maps to ``digit_one_replacement``; pass ``I_OR_L`` to keep it ambiguous.
    """
    points, offsets = code_points(
        [unicodedata.normalize("NFKC", " " + text) for text in texts]
    )
    if not len(points):
        return []
    alphabet, indices = build_alphabet(points)
    char_classes = np.array(list(map(_classify_character, alphabet)), np.uint8)[indices]
    if len(hidden := np.flatnonzero(char_classes == _HIDDEN)):
        points, indices, char_classes = (
            np.delete(values, hidden) for values in (points, indices, char_classes)
        )
        offsets = offsets - np.searchsorted(hidden, offsets)

    in_word = char_classes >= _DIGIT
    in_word[:-1] |= (char_classes[:-1] == _SIGN) & (char_classes[1:] >= _DIGIT)
    replacements = [
        digit_one_replacement if character == "1" else _normalize_character(character)
        for character in alphabet
    ]
    normalized = np.array(list(map(ord, replacements)), np.uint32)[indices]
    word_starts, _ = find_true_runs(in_word)
    leet_positions = np.flatnonzero(in_word & (char_classes != _LETTER))
    has_letter = np.maximum.reduceat(char_classes, word_starts) == _LETTER
    numeric_positions = leet_positions[
        ~has_letter[np.searchsorted(word_starts, leet_positions, "right") - 1]
    ]
    normalized[numeric_positions] = points[numeric_positions]
    normalized[~in_word] = ord(" ")

    is_extra_space = np.r_[False, ~in_word[1:] & ~in_word[:-1]]
    is_extra_space[offsets[:-1]] = False
    bounds = (
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    ).tolist()
    joined = normalized[~is_extra_space].tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in zip(bounds, bounds[1:])]


def _strip_accents(letter: str) -> str:
    return unicodedata.normalize("NFD", letter)[0]


@cache
def _build_skeleton_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[_ACCENTED_LATIN] = [
        ord(_strip_accents(chr(point))) for point in _ACCENTED_LATIN
    ]
    table[(table == ord("l")) | (table == ord(I_OR_L))] = ord("i")
    return table


def skeleton(normalized_text: str) -> str:
    """Return a same-length matching key with Latin accents stripped and "i" and "l" unified."""
    points = np.frombuffer(normalized_text.encode("utf-32-le"), np.uint32)
    return _build_skeleton_table().take(points).tobytes().decode("utf-32-le")


def matches_term(candidate: str, term: str) -> bool:
    """Return whether a normalized candidate matches a term that has the same ``skeleton``.

    Extra accents are allowed because they may be obfuscation. Accents in the term are required
    because they distinguish words.
    """
    return candidate == term or all(
        actual == I_OR_L or expected in (actual, _strip_accents(actual))
        for actual, expected in zip(candidate, term)
    )
