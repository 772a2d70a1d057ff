"""A size-bounded Bloom filter for pruning rows with no possible join match before a shuffle."""

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

MOST_WORDS = 1 << 22

_WORD_SHIFT = 16
_BIT_SHIFTS = (46, 52, 58)


class BloomFilter:
    """Blocked Bloom filter over the 64-bit hashes in the first column of a materialized DataFrame.

    Each hash sets three bits in one word. The size is capped at ``MOST_WORDS`` words; exceeding
    the capacity only raises the false positive rate.
    """

    def __init__(self, hashes: DataFrame, bits_per_hash: int):
        self._size = min(
            1 << (hashes.count() * bits_per_hash // 64).bit_length(), MOST_WORDS
        )
        word_index, mask = self._word_and_bits(hashes[0])
        self._words = hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )

    def split(self, rows: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by ``row_hash`` into possible matches and definite non-matches."""
        word_index, mask = self._word_and_bits(row_hash)
        probed = rows.join(broadcast(self._words), word_index == col("_word"), "left")
        may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
        return tuple(
            probed.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )

    def for_tasks(self) -> Broadcast:
        """Broadcast the filter's words as an array, for use with ``bloom_candidate_indices``."""
        words = np.zeros(self._size, np.uint64)
        word_indices, bits = self._words.toArrow().columns
        words[word_indices.to_numpy()] = bits.to_numpy().view(np.uint64)
        return self._words.sparkSession.sparkContext.broadcast(words)

    def _word_and_bits(self, hash_col: Column) -> tuple[Column, Column]:
        one = lit(1).cast("bigint")
        offsets = (
            shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        masks = (call_function("shiftleft", one, offset) for offset in offsets)
        word_index = shiftright(hash_col, _WORD_SHIFT).bitwiseAND(self._size - 1)
        return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def bloom_candidate_indices(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter stored in ``words``."""
    word = words[(hashes >> _WORD_SHIFT).view(np.int64) & len(words) - 1]
    may_match = np.ones(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        may_match &= word >> (hashes >> shift & 63)
    return np.flatnonzero(may_match)
