"""Suffix array and longest previous factors for a block of bytes that fits in a single task."""

import numpy as np

_RANK_BITS = 32


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.uint32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint32)
    return ranks


def _prefix_ranks(data: np.ndarray, max_length: int) -> dict[int, np.ndarray]:
    """Rank the substrings of each power-of-two width up to ``max_length``, using prefix doubling.

    Substrings of up to four bytes use their packed value as the rank, so they need no sorting.
    """
    ranks, width = {1: data.astype(np.uint32)}, 1
    while 2 * width <= max_length:
        half_ranks = ranks[width].astype(np.uint64)
        bits = min(8 * width, _RANK_BITS)
        pairs = half_ranks[:-width] << bits | half_ranks[width:]
        width *= 2
        ranks[width] = (
            pairs.astype(np.uint32) if bits < _RANK_BITS else _dense_ranks(pairs)
        )
    return ranks


def _common_prefix_lengths(
    ranks: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, up to ``max_length``."""
    lengths = np.zeros(len(left), np.int64)
    for width, rank in reversed(ranks.items()):
        is_equal = rank.take(left + lengths, mode="clip") == rank.take(
            right + lengths, mode="clip"
        )
        lengths += width * (is_equal & (lengths + width <= max_length))
    return lengths


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the nearest smaller value to the left of each value, or -1. Values must be distinct."""
    sparse_table = [values]
    while (width := 1 << len(sparse_table) - 1) * 2 < len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(
            next_level[width:], sparse_table[-1][:-width], out=next_level[width:]
        )
        sparse_table.append(next_level)
    indices = np.arange(len(values)) - 1
    for level in reversed(range(len(sparse_table))):
        indices -= (sparse_table[level].take(indices, mode="clip") > values) << level
    return np.where(indices >= 0, values.take(indices, mode="clip"), -1)


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array and the length and position of each suffix's longest earlier match.

    Only suffixes at ``positions`` are considered. Comparisons stop at ``max_length`` bytes, and
    every suffix must be at least that long. The longest earlier match is at the previous or next
    smaller position in suffix order (Crochemore and Ilie, 2008).
    """
    ranks = _prefix_ranks(data, max_length)
    max_width = max(ranks)
    head = ranks[max_width][positions]
    tail = ranks[max_width][positions + max_length - max_width]
    suffixes = positions[
        np.argsort(head.astype(np.uint64) << _RANK_BITS | tail)
    ].astype(np.int32)

    prev_smaller = _previous_smaller(suffixes)
    next_smaller = _previous_smaller(suffixes[::-1])[::-1]
    prev_lcp, next_lcp = (
        np.where(
            candidates >= 0,
            _common_prefix_lengths(ranks, suffixes, candidates, max_length),
            0,
        )
        for candidates in (prev_smaller, next_smaller)
    )
    match_positions = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return suffixes, np.maximum(prev_lcp, next_lcp), match_positions
