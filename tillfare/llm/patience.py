"""Patience diff: align two sequences of lines using the lines that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def find_common_blocks(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    source_anchors: Sequence[Hashable | None],
    target_anchors: Sequence[Hashable | None],
) -> Iterator[range]:
    """Yield the index ranges of the blocks in ``target`` that align with blocks in ``source``.

    Lines are matched by their anchors; equal anchors imply equal lines, and None never matches. The longest common
    subsequence of the anchors unique on both sides is aligned first, and each match is extended over adjacent equal
    lines. The process repeats on the unmatched anchors, so moved and repeated blocks are found too.
    """
    source_counts = Counter(anchor for anchor in source_anchors if anchor is not None)
    first_source_pos = {
        anchor: pos for pos, anchor in reversed(list(enumerate(source_anchors)))
    }
    unmatched = {
        pos: anchor
        for pos, anchor in enumerate(target_anchors)
        if anchor in source_counts
    }
    while unmatched:
        target_counts = Counter(unmatched.values())
        unique_positions = [
            pos
            for pos, anchor in unmatched.items()
            if source_counts[anchor] == target_counts[anchor] == 1
        ]
        for pos, source_pos in longest_increasing_subsequence(
            [
                (pos, first_source_pos[unmatched[pos]])
                for pos in unique_positions or unmatched
            ]
        ):
            if pos not in unmatched:
                continue
            offset = source_pos - pos
            start = pos
            end = pos + 1
            while (
                min(start, start + offset) > 0
                and target[start - 1] == source[start - 1 + offset]
            ):
                start -= 1
            while (
                end < min(len(target), len(source) - offset)
                and target[end] == source[end + offset]
            ):
                end += 1
            for i in range(start, end):
                if target_anchors[i] == source_anchors[i + offset]:
                    unmatched.pop(i, None)
            yield range(start, end)
