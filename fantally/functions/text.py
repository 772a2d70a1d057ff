"""Column expressions for splitting text into lines, tokens and words.

There are two tokenization rules. A *token* is a case-preserved run of either Latin characters or
Han ideographs, used for total word counts. A *word* is a lowercased run that may mix both scripts,
used for frequency tables. All other characters are delimiters.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    translate,
    when,
)

# Enumerated because JVM regexes use a lookup table for single characters but test ranges in turn.
_LATIN = string.ascii_letters + string.digits + "'"
_HAN = "\u4e00-\u9fff"

_TOKEN_PATTERN = f"[{_LATIN}]+|[{_HAN}]+"
WORD_PATTERN = f"[{_LATIN}{_HAN}]+"
_PUNCTUATION_PATTERN = rf"[^{_LATIN} \t\x0B\f{_HAN}]"
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)\r?\n?"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_NON_ASCII_WITH_ASCII_LOWERCASE = (
    "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
)


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)


def _replace_with_spaces(text: Column | str, characters: str) -> Column:
    """Replace ``characters`` with spaces. Much faster than ``translate`` for a small set."""
    for character in characters:
        text = replace(text, lit(character), lit(" "))
    return text


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and each LF with a space."""
    return _replace_with_spaces(text, "\r\n")


def fold_case(text: Column | str) -> Column:
    """Lowercase text for ASCII matching without turning non-ASCII characters into ASCII letters."""
    return lower(_replace_with_spaces(text, _NON_ASCII_WITH_ASCII_LOWERCASE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return find_all(text, _LINE_PATTERN, 1)


def tokens(text: Column | str) -> Column:
    """Extract tokens, preserving case."""
    return find_all(text, _TOKEN_PATTERN)


def words(text: Column | str) -> Column:
    """Extract words, converted to lowercase."""
    return find_all(fold_case(text), WORD_PATTERN)


def pieces(text: Column | str) -> Column:
    """Split text on ASCII whitespace, omitting empty strings."""
    return find_all(text, r"\S+")


def clean_line(line: Column | str) -> Column:
    """Lowercase a line and replace punctuation with spaces, preserving its length."""
    return lower(regexp_replace(line, _PUNCTUATION_PATTERN, " "))


def adjacent_pairs(items: Column | str) -> Column:
    """Return consecutive pairs of array elements as structs of ``first`` and ``second``."""
    num_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, num_pairs).alias("first"),
        F.slice(items, 2, num_pairs).alias("second"),
    )


def normalize_token(raw_token: Column | str) -> Column:
    """NFKC-normalize and lowercase a token, then strip non-``[a-z0-9]`` characters from both ends.

    Returns an empty string if nothing remains. Spark has no Unicode normalization, so that step
    uses a pandas UDF: apply this to distinct values rather than to every occurrence.
    """

    def normalize_nfkc(values):
        return values.str.normalize("NFKC").str.lower()

    normalized = pandas_udf(normalize_nfkc, "string")(coalesce(raw_token, lit("")))
    return regexp_extract(normalized, r"(?s)[a-z0-9](?:.*[a-z0-9])?", 0)
