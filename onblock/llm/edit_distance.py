"""Edit distance over sequences of hashable symbols, using Myers's bit-parallel algorithm.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming", 1999. Each column of the distance matrix is encoded as two bit vectors that mark its
positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns of any
length.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence


def distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable], anchored: bool
) -> list[int]:
    """Return the pattern's minimum edit distance to each text prefix, starting with the empty one.

    Unless `anchored` is set, the match may start anywhere in the prefix at no cost.
    """
    match_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    last_row_bit = 1 << len(pattern)
    all_rows_mask = last_row_bit - 1
    vert_plus = all_rows_mask
    vert_minus = 0
    scores = [len(pattern)]
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | anchored
        horiz_minus = (vert_plus & diag_zero) << 1
        scores.append(
            scores[-1]
            + bool(horiz_plus & last_row_bit)
            - bool(horiz_minus & last_row_bit)
        )
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & all_rows_mask
        vert_minus = horiz_plus & diag_zero & all_rows_mask
    return scores


def edit_distance(one: Sequence[Hashable], other: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    return distances(one, other, anchored=True)[-1]


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return (distance, start, end) of the first span with minimum edit distance to the pattern."""
    scores = distances(pattern, text, anchored=False)
    edits = min(scores)
    end = scores.index(edits)
    window = text[max(end - len(pattern) - edits, 0) : end]
    return (
        edits,
        end - distances(pattern[::-1], window[::-1], anchored=True).index(edits),
        end,
    )
