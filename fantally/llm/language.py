"""Identify languages using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. The out-of-place
distance between a document and a language sums, over the document's profile, the difference in each
n-gram's rank. N-grams missing from the language's profile get the maximum penalty.
"""

import unicodedata
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from fantally.llm.batches import (
    Batches,
    build_alphabet,
    iter_chunks,
    code_points,
    decode_utf8,
    group_starts,
    split_long_text,
    map_texts,
    encode_utf8,
)
from fantally.operators.ordering import top

UNDETERMINED = "und"

# Bounds the broadcast size. Larger than the number of languages with an ISO 639 code.
_MAX_LANGUAGES = 10_000
# In a chunk's character codes, 0 means no character, 1 is the space, and letters start at 2.
_SPACE = 1
_CODE_POINT_BITS = 21
_CHUNKS_PER_AGGREGATION = 32


@dataclass(frozen=True)
class LanguageProfiles:
    """The sorted ``languages`` and the top ``size`` n-grams of each, in rank order."""

    languages: list[str]
    size: int
    grams: Broadcast


def fit_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit a profile of the ``size`` most frequent n-grams for each ``lang``.

    Ties are broken by code point. Duplicate rows are counted each time, and rows with a null
    ``lang`` or no letters are ignored. Empty input produces no languages.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        "lang", encode_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top(totals, size, [desc("count"), "gram"], ["lang"])
    sorted_ngrams = sort_array(collect_list(struct("rank", "gram")))["gram"].alias(
        "grams"
    )
    profiles = (
        ranked.groupBy("lang").agg(sorted_ngrams).limit(_MAX_LANGUAGES + 1).toArrow()
    )
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError("lang has more values than there are languages")
    languages, ngrams = profiles.sort_by("lang").columns
    broadcast_ngrams = documents.sparkSession.sparkContext.broadcast(
        list(ngrams.to_numpy())
    )
    return LanguageProfiles(languages.to_pylist(), size, broadcast_ngrams)


def identify_language(
    profiles: LanguageProfiles, text: Column | str, doc_profile_size: int = 300
) -> Column:
    """Return a ``(lang, score)`` struct: the nearest language and ``1 - distance / max_distance``.

    Only the ``doc_profile_size`` most frequent n-grams of the full text are compared. Ties are
    broken by language name. Texts that are null or have no letters return ``und`` with score 0, as
    do all texts if ``profiles`` has no languages.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    max_penalty = max(profiles.size, doc_profile_size)

    def predict_languages(texts: pa.Array) -> pa.Array:
        rows, ngrams, ranks = _document_profiles(texts, doc_profile_size)
        unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
        max_distance = max_penalty * np.bincount(rows, minlength=len(texts))
        nearest = np.full(len(texts), len(labels) - 1)
        min_distance = np.full(len(texts), np.inf)
        for lang_index, profile in enumerate(profiles.grams.value):
            lang_ranks = np.full(len(unique_ngrams), 2 * max_penalty)
            _, matched_indices, matched_ranks = np.intersect1d(
                unique_ngrams, profile, True, return_indices=True
            )
            lang_ranks[matched_indices] = matched_ranks
            out_of_place = np.minimum(
                np.abs(lang_ranks[ngram_indices] - ranks), max_penalty
            )
            distance = np.bincount(rows, out_of_place, len(texts))
            is_closer = (distance < min_distance) & (max_distance > 0)
            nearest[is_closer], min_distance[is_closer] = (
                lang_index,
                distance[is_closer],
            )
        score = np.maximum(1 - min_distance / np.maximum(max_distance, 1), 0)
        return pa.StructArray.from_arrays(
            [labels.take(nearest), score], ["lang", "score"]
        )

    return map_texts(predict_languages, text, "lang string, score double")


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and counts, sorted by group and n-gram.

    Each n-gram's code points are packed into one integer. ``groups`` assigns each text a zero-based
    group id, and texts in the same group are counted together.
    """
    partial_counts = [
        _count_part_ngrams(part, groups) for part in split_long_text(texts)
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    _, ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    return (
        np.zeros_like(ngrams),
        ngrams,
        np.bincount(ngram_indices, counts).astype(np.int64),
    )


def _count_part_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams of all lengths with a single sort, since each is a prefix of a window."""
    windows, letters = _sorted_windows(texts, groups)
    starts, base = group_starts(windows), len(letters)
    group_ids, *prefixes = (
        windows[starts] // base**dropped_digits for dropped_digits in (3, 2, 1, 0)
    )

    # One row per distinct window and one column per n-gram length, so row-major order is sorted.
    counts = np.zeros((len(starts), 3), np.int64)
    for column, prefix in enumerate(prefixes):
        prefix_starts = group_starts(prefix)
        counts[prefix_starts, column] = np.diff(
            starts[prefix_starts], append=len(windows)
        )
    ngrams, in_word = _decode_ngram_prefixes([group_ids, *prefixes], letters)
    valid_indices = np.flatnonzero(in_word & (counts > 0))
    return (
        group_ids[valid_indices // 3].astype(np.int64),
        ngrams.take(valid_indices),
        counts.take(valid_indices),
    )


def _sorted_windows(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all three-character windows as sorted integers, and each character code's code point.

    Each integer's digits are the group id and three character codes, with the number of codes as
    the base. Texts are lowercased and NFC-normalized, and characters other than letters and marks
    are replaced with spaces.
    """
    strings = [
        unicodedata.normalize("NFC", " " + text.lower()) for text in decode_utf8(texts)
    ]
    strings = [string if any(map(str.isalpha, string)) else " " for string in strings]
    # Pad with an extra string to complete the final windows of the last text.
    points, offsets = code_points([*strings, " "])
    alphabet, indices = build_alphabet(points)
    is_letter = np.array(
        [unicodedata.category(character)[0] in "LM" for character in alphabet]
    )
    letters = np.array(
        [0, ord(" "), *np.extract(is_letter, list(map(ord, alphabet)))], np.int64
    )

    # Always fits in 64 bits: Unicode has under 2^18 letters and marks, and a chunk up to 2^10 rows.
    dtype = np.min_scalar_type((int(groups.max()) + 1) * len(letters) ** 3)
    codes = np.where(is_letter, np.cumsum(is_letter) + _SPACE, _SPACE).astype(dtype)[
        indices
    ]
    windows = np.repeat(groups.astype(dtype), np.diff(offsets[:-1]))
    for digit in codes[:-2], codes[1:-1], codes[2:]:
        windows *= len(letters)
        windows += digit
    windows.sort()
    return windows, letters


def _decode_ngram_prefixes(
    prefixes: list[np.ndarray], letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode prefixes of 0 to 3 codes into 1- to 3-grams, with a mask of those within one word."""
    first, second, third = (
        letters[longer - shorter * len(letters)]
        for shorter, longer in pairwise(prefixes)
    )
    first_is_letter = first != ord(" ")
    second_is_letter = second != ord(" ")
    unigrams = first << 2 * _CODE_POINT_BITS
    bigrams = unigrams | second << _CODE_POINT_BITS
    ngrams = np.column_stack([unigrams, bigrams, bigrams | third])
    return ngrams, np.column_stack(
        [first_is_letter, first_is_letter | second_is_letter, second_is_letter]
    )


def _document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-grams and zero-based ranks for each text's top ``size`` n-grams."""
    rows, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    # Downcast the sort keys, because NumPy sorts keys of up to 16 bits in linear time.
    sort_keys = counts.max(initial=0) - counts, rows
    order = np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in sort_keys]
    )
    ranks = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(texts)))[rows]
    return rows[ranks < size], ngrams[order[ranks < size]], ranks[ranks < size]


def _count_ngrams_by_language(batches: Batches) -> Batches:
    """Yield counts by language and n-gram, partially aggregated before the shuffle."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        chunk_iter = iter_chunks(batch["text"])
        while chunks := list(islice(chunk_iter, _CHUNKS_PER_AGGREGATION)):
            partial_counts = []
            for row_offset, texts in chunks:
                chunk_languages = languages.indices.slice(
                    row_offset, len(texts)
                ).dictionary_encode()
                group_ids, ngrams, counts = _count_ngrams(
                    texts, chunk_languages.indices.to_numpy()
                )
                lang_indices = chunk_languages.dictionary.take(group_ids)
                partial_counts.append(
                    pa.table({"number": lang_indices, "gram": ngrams, "count": counts})
                )
            grouped = pa.concat_tables(partial_counts).group_by(
                ["number", "gram"], use_threads=False
            )
            lang_indices, ngrams, counts = grouped.aggregate([("count", "sum")]).columns
            totals = {
                "lang": languages.dictionary.take(lang_indices),
                "gram": ngrams,
                "count": counts,
            }
            yield from pa.table(totals).to_batches()
