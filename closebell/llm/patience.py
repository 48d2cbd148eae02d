"""Patience diff: align two sequences on the items that occur once in each, then align the gaps between them."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise
from typing import NamedTuple


class Block(NamedTuple):
    """A run of ``length`` matching items, starting at index ``later`` in the target and ``earlier`` in the source."""

    later: int
    earlier: int
    length: int


def find_common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[Block]:
    """Return the blocks of ``target`` that also occur in ``source``, ordered and non-overlapping in ``target``.

    A diff preserves the order of both sequences, so it reports a moved or repeated block as an insertion. Such items
    are then matched to their first occurrence in ``source``, and each match is extended in both directions.
    """
    alignment = dict(patience_matches(source, target))
    first_index = {item: index for index, item in reversed(list(enumerate(source)))}
    counts = Counter(source)
    moved = [
        index
        for index, item in enumerate(target)
        if item in first_index and index not in alignment
    ]
    for anchor in sorted(moved, key=lambda index: counts[target[index]]):
        if anchor in alignment:
            continue
        alignment[anchor] = first_index[target[anchor]]
        for step in (-1, 1):
            target_idx = anchor + step
            source_idx = alignment[anchor] + step
            while 0 <= target_idx < len(target) and 0 <= source_idx < len(source):
                if target_idx in alignment or target[target_idx] != source[source_idx]:
                    break
                alignment[target_idx] = source_idx
                target_idx = target_idx + step
                source_idx = source_idx + step

    blocks: list[Block] = []
    for target_idx, source_idx in sorted(alignment.items()):
        if alignment.get(target_idx - 1) == source_idx - 1:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(Block(target_idx, source_idx, 1))
    return blocks


def patience_matches(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the matching ``(target index, source index)`` pairs, ascending in both indices."""
    matches = []
    gaps = [(0, len(target), 0, len(source))]
    while gaps:
        start, end, source_start, source_end = gaps.pop()
        while (
            start < end
            and source_start < source_end
            and target[start] == source[source_start]
        ):
            matches.append((start, source_start))
            start, source_start = start + 1, source_start + 1
        while (
            start < end
            and source_start < source_end
            and target[end - 1] == source[source_end - 1]
        ):
            end, source_end = end - 1, source_end - 1
            matches.append((end, source_end))
        if start == end or source_start == source_end:
            continue
        target_pos, source_pos = _index_unique_items(
            target, start, end
        ), _index_unique_items(source, source_start, source_end)
        anchors = _longest_increasing_subsequence(
            [
                (index, source_pos[item])
                for item, index in target_pos.items()
                if item in source_pos
            ]
        )
        if anchors:
            matches += anchors
            bounds = pairwise(
                [(start - 1, source_start - 1), *anchors, (end, source_end)]
            )
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in bounds
            ]
    return sorted(matches)


def _index_unique_items(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:end])
    return {
        items[index]: index for index in range(start, end) if counts[items[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` that increases in the second element, using patience sorting."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
