"""Suffix array construction by prefix doubling (Manber and Myers, 1993) and repeat detection."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next."""
    n = len(symbols)
    suffix_array, tied = np.arange(n), np.arange(n)
    rank = np.full(n + 1, -1, np.int32)
    keys, rank_levels = symbols, []
    # Level k ranks suffixes by their first 2**k symbols. Only those still tied are sorted again.
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[tied[sort_order]]
        suffix_array[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        prefix_length = 1 << len(rank_levels)
        rank_levels.append(rank.copy())
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (n + 1) + rank[suffixes + prefix_length]
        )
    return suffix_array, _compute_lcp_array(symbols, suffix_array, rank_levels)


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated substring not contained in a longer repeat.

    Occurrences may overlap. Both start and end positions are in ascending order.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    # The innermost LCP interval around a suffix includes one of its two neighbours. Its depth is
    # the length of the longest repeat starting at that suffix, which is right-maximal.
    depth = np.zeros(len(symbols), np.int64)
    depth[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    is_left_maximal = np.diff(depth, prepend=0) >= 0
    starts = np.flatnonzero((depth > 0) & is_left_maximal)
    return starts, depth[starts]


def _compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP array by binary lifting over the ranks from each doubling level."""
    pair_idx = np.flatnonzero(np.diff(symbols[suffix_array]) == 0)
    left = suffix_array[pair_idx]
    right = suffix_array[pair_idx + 1]
    length = np.zeros(len(pair_idx), np.int64)
    for level, rank in reversed(list(enumerate(rank_levels))):
        length[rank[left + length] == rank[right + length]] += 1 << level
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[pair_idx] = length
    return lcp
