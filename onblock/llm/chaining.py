"""Collinear chaining of seed matches between two texts, and word alignment along a chain."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

from onblock.llm.edit_distance import edit_distance

Anchor = tuple[int, int]

_NO_PREDECESSOR = (float("-inf"), -1)
# When extending a chain, skip up to three words in each text if three matching words follow.
_SKIPS = sorted(
    product(range(4), repeat=2), key=lambda skip: (max(skip), abs(skip[0] - skip[1]))
)
MIN_RESYNC_WORDS = 3


class _MaxFenwickTree:
    """Fenwick tree for O(log n) prefix-maximum queries over the entries below a rank."""

    def __init__(self, size: int) -> None:
        self._nodes = [_NO_PREDECESSOR] * (size + 1)

    def store(self, rank: int, entry: tuple) -> None:
        nodes, index = self._nodes, rank + 1
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def below(self, rank: int) -> tuple:
        best = _NO_PREDECESSOR
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def chain_anchors(
    anchors: Sequence[Anchor], match_score: int
) -> Iterator[list[Anchor]]:
    """Group (x, y) anchors into collinear chains, yielding the highest-scoring chain first.

    Each anchor adds `match_score`, and each gap is penalized by its length in both texts. The
    penalty separates into one term per anchor, so the best predecessor is a prefix maximum over y.
    If all anchors are collinear and every penalty is below `match_score`, as in most duplicates,
    they form a single chain.
    """
    sorted_anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    pairs = pairwise(sorted_anchors)
    if sorted_anchors and all(
        a < x and b < y and x - a + y - b < match_score for (a, b), (x, y) in pairs
    ):
        yield sorted_anchors
        return
    y_positions = sorted({y for _, y in sorted_anchors})
    tree = _MaxFenwickTree(len(y_positions))
    scores = []
    predecessors = []
    for index, (x, y) in enumerate(sorted_anchors):
        rank = bisect_left(y_positions, y)
        prefix_max, predecessor = tree.below(rank)
        extension_score = prefix_max - x - y
        scores.append(match_score + max(extension_score, 0))
        predecessors.append(predecessor if extension_score > 0 else -1)
        tree.store(rank, (scores[-1] + x + y, index))

    visited = {-1}
    for index in sorted(
        range(len(sorted_anchors)), key=scores.__getitem__, reverse=True
    ):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(sorted_anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


class Alignment(NamedTuple):
    """Aligned word ranges in a text and its source, with the edit count between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


def _extend_anchors(
    text: list, source: list, anchors: Sequence[Anchor]
) -> Iterator[Alignment]:
    """Extend anchors in both directions into non-overlapping exact matches."""
    x_end = y_end = 0
    for x, y in anchors:
        if x_end <= x < len(text) and y_end <= y < len(source) and text[x] == source[y]:
            while x > x_end and y > y_end and text[x - 1] == source[y - 1]:
                x, y = x - 1, y - 1
            match = exact_match_from(text, source, x, y)
            x_end, y_end = match.end, match.source_end
            yield match


def exact_match_from(text: list, source: list, x: int, y: int) -> Alignment:
    length = 0
    max_length = min(len(text) - x, len(source) - y)
    while length < max_length and text[x + length] == source[y + length]:
        length += 1
    return Alignment(x, x + length, y, y + length)


def _extend_forward(text: list, source: list, x: int, y: int) -> Iterator[Alignment]:
    while True:
        candidates = (
            exact_match_from(text, source, x + dx, y + dy) for dx, dy in _SKIPS
        )
        match = next(
            (
                match
                for match in candidates
                if match.end - match.start >= MIN_RESYNC_WORDS
            ),
            None,
        )
        if match is None:
            return
        yield match
        x, y = match.end, match.source_end


def _extend_backward(text: list, source: list, x: int, y: int) -> list[Alignment]:
    reversed_matches = _extend_forward(text[:x][::-1], source[:y][::-1], 0, 0)
    return [
        Alignment(
            x - match.end, x - match.start, y - match.source_end, y - match.source_start
        )
        for match in reversed(list(reversed_matches))
    ]


def align_chain(
    text: list,
    source: list,
    anchors: Sequence[Anchor],
    min_identity: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Align two word sequences along a chain of anchors, given as word indices.

    The alignment is split at the gap with the most edits until every segment meets `min_identity`
    and no gap exceeds `max_gap_edits`. Exact matches are never split, so they are retained even
    when the surrounding text aligns poorly.
    """
    matches = list(_extend_anchors(text, source, anchors))
    if not matches:
        return
    leading_matches = _extend_backward(
        text, source, matches[0].start, matches[0].source_start
    )
    matches = [
        *leading_matches,
        *matches,
        *_extend_forward(text, source, matches[-1].end, matches[-1].source_end),
    ]
    gap_edits = [
        edit_distance(
            text[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(matches)
    ]
    segments = [(0, len(matches) - 1)]
    while segments:
        low, high = segments.pop()
        first = matches[low]
        last = matches[high]
        segment_edits = gap_edits[low:high]
        worst_gap_edits = max(segment_edits, default=0)
        if worst_gap_edits <= max_gap_edits and sum(segment_edits) <= (
            1 - min_identity
        ) * (last.end - first.start):
            yield Alignment(
                first.start,
                last.end,
                first.source_start,
                last.source_end,
                sum(segment_edits),
            )
        else:
            split_index = low + segment_edits.index(worst_gap_edits)
            segments += [(split_index + 1, high), (low, split_index)]
