"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

PositionPair = tuple[int, int]


def patience_align(text: Sequence[str], template: Sequence[str]) -> list[PositionPair]:
    """Return the (text, template) positions of matched words, ascending in both.

    Words that occur exactly once in each sequence are anchors. The longest common subsequence of
    anchors is matched, then the process repeats in each gap, where more words become unique.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        start, end = gaps.pop()
        text_index = _index_word_positions(text, range(start[0] + 1, end[0]))
        template_index = _index_word_positions(template, range(start[1] + 1, end[1]))
        if anchors := longest_increasing_subsequence(
            _find_anchors(text_index, template_index)
        ):
            matches += anchors
            gap_bounds = pairwise([start, *anchors, end])
            gaps += [
                (a, b) for a, b in gap_bounds if b[0] - a[0] > 1 and b[1] - a[1] > 1
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[PositionPair]) -> list[PositionPair]:
    """Find a longest subsequence with strictly increasing second elements, by patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[str], positions: range
) -> dict[str, list[int]]:
    positions_by_word = defaultdict(list)
    for position in positions:
        positions_by_word[words[position]].append(position)
    return positions_by_word


def _find_anchors(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[PositionPair]:
    """Pair the positions of words unique in both sequences, or else of repeated words in order."""
    common = [
        (text_index[word], template_index[word])
        for word in text_index
        if word in template_index
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    return sorted(pair for left, right in unique or common for pair in zip(left, right))
