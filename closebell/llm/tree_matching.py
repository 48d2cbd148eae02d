"""Page layout trees and their alignment using simple tree matching (Yang, 1991).

A layout is a page's DOM tree with the text removed and consecutive siblings of the same shape, such as paragraphs,
collapsed into one block. Matching is exact at any width and depth: it is iterative and memoized per pair of shapes.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice, takewhile

import numpy as np

from closebell.llm.dom import BoilerplateSignal, Node


@dataclass(slots=True, eq=False)
class Block:
    """A layout tree node. ``shape`` hashes the subtree's structure and labels, and ``size`` counts its nodes."""

    number: int
    label: str
    mark: BoilerplateSignal
    children: list["Block"] = field(default_factory=list)
    shape: int = 0
    size: int = 1

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]


def layout_of(nodes: Sequence[Node]) -> tuple[str, list[int]]:
    """Return a parsed page's layout as breadth-first JSON, and the block number of each text node in order."""
    shape_ids, shape_by_node = {}, {}
    for node in reversed(nodes):
        runs = (shape for shape, _ in groupby(node.children, shape_by_node.get))
        shape_by_node[node] = shape_ids.setdefault(
            (node.label, node.mark, *runs), len(shape_ids)
        )
    blocks = []
    number_by_node = {}
    node_groups = [[nodes[0]]]
    for number, members in enumerate(node_groups):
        child_runs = [
            [list(run) for _, run in groupby(node.children, shape_by_node.get)]
            for node in members
        ]
        node_groups += [
            [node for run in runs for node in run] for runs in zip(*child_runs)
        ]
        blocks.append((members[0].label, members[0].mark, len(child_runs[0])))
        number_by_node.update(dict.fromkeys(members, number))
    return json.dumps(blocks, separators=",:"), [
        number_by_node[node] for node in nodes if node.text
    ]


def parse_layout(layout: str) -> list[Block]:
    """Parse a layout into blocks indexed by number, with the root first and every parent before its children."""
    entries = json.loads(layout)
    blocks = [
        Block(number, label, BoilerplateSignal(mark))
        for number, (label, mark, _) in enumerate(entries)
    ]
    remaining = iter(blocks[1:])
    for block, (*_, child_count) in zip(blocks, entries):
        block.children = list(islice(remaining, child_count))
    for block in reversed(blocks):
        block.shape = hash((block.label, *(child.shape for child in block.children)))
        block.size += sum(child.size for child in block.children)
    return blocks


def simple_tree_matching(left: Block, right: Block) -> dict[Block, Block]:
    """Return a maximum order-preserving matching of blocks with equal labels and matched parents."""
    if left.label != right.label:
        return {}
    # Solve each candidate pair of shapes once, smallest subtree first.
    queue = [(left, right)]
    matchers = {}
    match_sizes = {}
    for left_block, right_block in queue:
        if (left_block.shape, right_block.shape) not in matchers:
            matchers[left_block.shape, right_block.shape] = matcher = _ChildMatcher(
                left_block, right_block
            )
            queue += [
                (matcher.left_kinds[row], matcher.right_kinds[column])
                for row, column in matcher.candidates()
            ]
    for shapes, matcher in sorted(
        matchers.items(), key=lambda item: item[1].parent_size
    ):
        match_sizes[shapes] = 1 + matcher.best_size(match_sizes)

    matches = [(left, right)]
    for left_block, right_block in matches:
        matches += _ChildMatcher(left_block, right_block).best_pairs(match_sizes)
    return dict(matches)


class _ChildMatcher:
    """Aligns the children of two blocks. Matching the common prefix and suffix of shapes first is always optimal."""

    def __init__(self, left: Block, right: Block):
        self.parent_size = left.size
        prefix = _match_common_prefix(left.children, right.children)
        suffix = _match_common_prefix(
            left.children[len(prefix) :][::-1], right.children[len(prefix) :][::-1]
        )
        self._ends = prefix + suffix
        self._left, self._right = (
            side[len(prefix) : len(side) - len(suffix)]
            for side in (left.children, right.children)
        )
        (self.left_kinds, self._rows), (self.right_kinds, self._columns) = (
            _factorize_shapes(self._left),
            _factorize_shapes(self._right),
        )

    def candidates(self) -> list[tuple[int, int]]:
        """Return the index pairs of distinct left and right child shapes that have the same label."""
        columns_by_label = defaultdict(list)
        for column, block in enumerate(self.right_kinds):
            columns_by_label[block.label].append(column)
        return [
            (row, column)
            for row, block in enumerate(self.left_kinds)
            for column in columns_by_label[block.label]
        ]

    def best_size(self, match_sizes: Mapping[tuple[int, int], int]) -> int:
        return (
            sum(block.size for block, _ in self._ends)
            + _best_alignment_scores(
                self._gains(match_sizes), self._rows, self._columns
            )[-1]
        )

    def best_pairs(
        self, match_sizes: Mapping[tuple[int, int], int]
    ) -> Iterator[tuple[Block, Block]]:
        """Yield the optimal child pairs using Hirschberg's algorithm: halve the left, split the right by best score."""
        yield from self._ends
        scores = self._gains(match_sizes)
        spans = [(0, len(self._left), 0, len(self._right))]
        for top, bottom, start, end in spans:
            rows = self._rows[top:bottom]
            columns = self._columns[start:end]
            half = (bottom - top) // 2
            if half and end > start:
                suffix_scores = _best_alignment_scores(
                    scores, rows[half:][::-1], columns[::-1]
                )[::-1]
                split = start + int(
                    np.argmax(
                        _best_alignment_scores(scores, rows[:half], columns)
                        + suffix_scores
                    )
                )
                spans += [
                    (top, top + half, start, split),
                    (top + half, bottom, split, end),
                ]
            elif len(rows) and scores[rows[0], columns].any():
                yield self._left[top], self._right[
                    start + np.argmax(scores[rows[0], columns])
                ]

    def _gains(self, match_sizes: Mapping[tuple[int, int], int]) -> np.ndarray:
        scores = np.zeros((len(self.left_kinds), len(self.right_kinds)), np.int32)
        for row, column in self.candidates():
            scores[row, column] = match_sizes[
                self.left_kinds[row].shape, self.right_kinds[column].shape
            ]
        return scores


def _match_common_prefix(
    left: Sequence[Block], right: Sequence[Block]
) -> list[tuple[Block, Block]]:
    return list(
        takewhile(lambda pair: pair[0].shape == pair[1].shape, zip(left, right))
    )


def _factorize_shapes(blocks: Sequence[Block]) -> tuple[list[Block], np.ndarray]:
    """Return one representative block per distinct shape, and each input block's index into that list."""
    block_by_shape = {block.shape: block for block in blocks}
    index_by_shape = {shape: index for index, shape in enumerate(block_by_shape)}
    return list(block_by_shape.values()), np.array(
        [index_by_shape[block.shape] for block in blocks], np.intp
    )


def _best_alignment_scores(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the best score for aligning ``rows`` with each prefix of ``columns``, preserving order."""
    best = np.zeros(len(columns) + 1, np.int32)
    for row in rows:
        np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + scores[row, columns]), out=best[1:]
        )
    return best
