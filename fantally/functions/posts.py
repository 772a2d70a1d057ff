"""Column expressions for a post's hashtags, user and country.

A hashtag is ``#`` plus a maximal run of ASCII letters, digits and underscores, not preceded by any
such character. ``(#Peru)`` contains the hashtag ``peru``; ``#perufans`` and ``go#peru`` do not.
"""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
)

from fantally.functions.text import WORD_PATTERN, find_all, fold_case

UNKNOWN = "--"

# Matching '#' before the lookbehind is several times faster than a lookbehind at every position.
_HASH_PREFIX_PATTERN = r"#(?<!\w#)"
_HASHTAG_PATTERN = _HASH_PREFIX_PATTERN + r"(\w+)"


def extract_raw_hashtags(text: Column | str) -> Column:
    """Extract hashtags in order of appearance, without ``#`` and preserving case."""
    return find_all(text, _HASHTAG_PATTERN, 1)


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags in order of appearance, without ``#``."""
    return array_distinct(extract_raw_hashtags(fold_case(text)))


def extract_attached_hashtags(text: Column | str) -> Column:
    """Like ``hashtags``, but for tags attached to the preceding word, as in ``go#peru``."""
    return array_distinct(find_all(fold_case(text), r"#(?<=\w#)(\w+)", 1))


def extract_words_and_hashtags(text: Column | str) -> Column:
    """Extract lowercase words and hashtags in order. Hashtags keep their ``#`` prefix."""
    return find_all(fold_case(text), f"{_HASHTAG_PATTERN}|{WORD_PATTERN}")


def replace_hashtags(text: Column | str, replacement: str = " ") -> Column:
    """Replace every hashtag, including its ``#``, with ``replacement``."""
    return regexp_replace(text, _HASHTAG_PATTERN, replacement)


def hashtag_pattern(tags: Iterable[str]) -> str:
    """Build a case-insensitive regex for ``tags``. Group 1 captures the tag without ``#``."""
    valid_tags = sorted({tag for tag in tags if re.fullmatch("[a-z0-9_]+", tag)})
    alternation = _build_trie_pattern(valid_tags) if valid_tags else "(?!)"
    return rf"{_HASH_PREFIX_PATTERN}((?i:{alternation}))(?!\w)"


def _build_trie_pattern(words: list[str]) -> str:
    """Build an alternation from sorted words, factoring out prefixes to limit backtracking."""
    if len(words) == 1:
        return words[0]
    branches = [
        prefix + _build_trie_pattern([word[1:] for word in group])
        for prefix, group in groupby(words, key=lambda word: word[:1])
    ]
    return f"(?:{'|'.join(branches)})"


def user_name_or_null(user_name: Column | str) -> Column:
    """Return the user name, or null if it is empty."""
    return nullif(user_name, lit(""))


def country_or_default(
    country: Column | str, default: Column | str = UNKNOWN
) -> Column:
    """Return the country unchanged, or ``default`` if it is null or empty."""
    return coalesce(nullif(country, lit("")), lit(default))


def render_template(
    template: Column | str, team: Column | str, tag: Column | str
) -> Column:
    """Render a post template, substituting ``{team}`` placeholders first and then ``{tag}``."""
    return replace(replace(template, lit("{team}"), team), lit("{tag}"), tag)
