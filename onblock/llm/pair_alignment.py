"""Find all passages shared by two word sequences, and the candidate ranges that may contain them.

A *run* is a maximal exact match of at least `run_words` words. A passage is a path of runs that
advances in both sequences and stays within the configured edit tolerance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from math import ceil, inf

import numpy as np

from onblock.llm.chaining import Alignment
from onblock.llm.edit_distance import edit_distance
from onblock.llm.hashing import find_sorted_indices

# Absorbs floating-point error, e.g. 1 - 0.8 is slightly less than 0.2.
_EPSILON = 1e-6
# These only affect speed and memory.
_WORD_BUCKETS = 16
_RUNS_PER_BLOCK = 512
_MOST_PACKED_STEPS = 2_000_000
_MOST_UNPACKED_RUNS = 2048
_CHEAP_EFFORT = 2000
_WORD_PAIRS_PER_WORK_UNIT = 4096
_gap_edits = lru_cache(maxsize=8192)(edit_distance)


@dataclass(frozen=True)
class Tolerance:
    """Passage thresholds: minimum length, minimum overall identity and maximum edits per gap."""

    min_words: int
    min_identity: float
    max_gap_edits: int
    run_words: int

    @cached_property
    def for_sources(self) -> "Tolerance":
        """The source-side tolerance, with `min_words` lowered to allow for inserted words."""
        return replace(self, min_words=int(self.min_words * self.min_identity))

    @cached_property
    def least_seeds(self) -> int:
        """The minimum number of seeds that a passage shares with its source."""
        intact = ceil(self.min_words * self.intact_share(self.run_words) - _EPSILON)
        return max(intact - self.run_words + 1, 1)

    def intact_share(self, length: int) -> float:
        """Return the minimum fraction of unchanged `length`-grams. An edit affects <= `length`."""
        return 1.0 - length * (1 - self.min_identity)

    def accepts(self, words: int, edits: int) -> bool:
        """Return whether the word and edit counts meet the length and identity thresholds."""
        return (
            words >= self.min_words
            and edits <= (1 - self.min_identity) * words + _EPSILON
        )


def _dense_ranges_for_length(
    length: int, places: np.ndarray, tolerance: Tolerance
) -> list[slice]:
    """Find ranges that may have enough intact n-grams of `length` (the seed length or one more)."""
    width = tolerance.run_words
    density = tolerance.intact_share(length)
    span = int(places[-1] - places[0])
    if span + width < tolerance.min_words:
        return []
    if span == len(places) - 1:
        return [slice(0, len(places))]
    gaps = places[1:] - places[:-1]
    scores = -density * places
    scores[1:] += np.arange(1, len(places)) if length == width else (gaps == 1).cumsum()
    segment_ids = (gaps > width * tolerance.max_gap_edits + 1).cumsum()
    slack = width * (1 - density) + _EPSILON
    if segment_ids[-1]:
        scores[1:] -= segment_ids * (scores.max() - scores.min() + slack + 1)
    elif scores[-1] >= scores[0] - slack:
        return [slice(0, len(places))]
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    ends = (-suffix_max).searchsorted(slack - scores, "right")
    (valid,) = (places[ends - 1] - places >= tolerance.min_words - width).nonzero()
    if not len(valid):
        return []
    ends = np.maximum.accumulate(ends[valid])
    (splits,) = (valid[1:] >= ends[:-1]).nonzero()
    starts = [valid[0], *valid[splits + 1].tolist()]
    stops = [*ends[splits].tolist(), ends[-1]]
    return list(map(slice, starts, stops))


def dense_ranges(places: np.ndarray, tolerance: Tolerance) -> list[slice]:
    """Return slices of the sorted seed positions dense enough to support a passage on their own."""
    if len(places) < tolerance.least_seeds:
        return []
    return [
        slice(outer.start + inner.start, outer.start + inner.stop)
        for outer in _dense_ranges_for_length(tolerance.run_words, places, tolerance)
        for inner in _dense_ranges_for_length(
            tolerance.run_words + 1, places[outer], tolerance
        )
    ]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    counts = np.maximum(stops - starts, 0)
    range_ids = np.arange(len(counts)).repeat(counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - counts.cumsum())[range_ids],
    )


def _last_digit_mismatches(own: np.ndarray, other: np.ndarray, base: int) -> np.ndarray:
    """Return diagonal-major cell ids, sorted, of key pairs that differ only in the last digit."""
    order = own.argsort()
    min_keys = other - other % base
    bounds = own[order].searchsorted(
        np.concatenate([min_keys, other + 1, other, min_keys + base])
    )
    range_ids, indices = _expand_ranges(*bounds.reshape(2, -1))
    x, y = order[indices], range_ids % len(other)
    return np.sort((x - y) * len(own) + x)


def _bucket_prefix_counts(words: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Count the shared words in each bucket before every position."""
    word_ids = find_sorted_indices(shared, words)
    positions = np.flatnonzero(word_ids >= 0)
    counts = np.zeros((len(words) + 1, min(len(shared), _WORD_BUCKETS)), np.int32)
    counts[positions + 1, word_ids[positions] % _WORD_BUCKETS] = 1
    return np.cumsum(counts, axis=0, out=counts)


class _MatchRunGraph:
    """Graph of the runs of two word sequences, indexed by diagonal (shift) and linked by edges.

    Repetitive texts produce a quadratic number of runs, but a passage visits few of them. Edges
    (steps) are therefore computed lazily, only near the runs a search visits, and stored in
    bounded caches.
    """

    def __init__(
        self, text: list[int], source: list[int], tolerance: Tolerance
    ) -> None:
        self._text = text
        self._source = source
        self._tolerance = tolerance
        self._blocks = {}
        self._steps = {}
        self._n_packed = 0
        width, split = tolerance.run_words, len(text)
        vocab, words = np.unique(
            np.array(text + source, np.uint64), return_inverse=True
        )
        self._words = (words[:split], words[split:])
        seeds = words
        base = len(vocab) + 2
        for shift in range(1, width):
            _, seeds = np.unique(seeds[:-1] * base + words[shift:], return_inverse=True)

        # Matching seeds start a run if the previous words differ, and end one if the next words do.
        parts = zip(
            (seeds[: split - width + 1], seeds[split:]),
            self._words,
            (base - 1, base - 2),
        )
        before, after = [], []
        for seq_seeds, seq_words, sentinel in parts:
            before.append(
                seq_seeds * base + np.concatenate([[sentinel], seq_words[:-width]])
            )
            after.append(
                seq_seeds * base + np.concatenate([seq_words[width:], [sentinel]])
            )
        self._openings = before[0]
        self.shifts, self.starts = np.divmod(
            _last_digit_mismatches(*before, base), len(before[0])
        )
        self.ends = _last_digit_mismatches(*after, base) % len(after[0]) + width

    def run(self, run_id: int) -> Alignment:
        start, end, shift = (
            array.item(run_id) for array in (self.starts, self.ends, self.shifts)
        )
        return Alignment(start, end, start - shift, end - shift)

    def rank(self, run_id: int) -> tuple[int, int, int]:
        """Break ties on run end by source start, first occurrence of the start key, then start."""
        run = self.run(run_id)
        return (
            run.source_start,
            (self._openings == self._openings[run.start]).argmax(),
            run.start,
        )

    @cached_property
    def _layout(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The stride and flattened starts and ends, sorted as runs on a diagonal don't overlap."""
        stride = (
            len(self._text)
            + self._tolerance.max_gap_edits * self._tolerance.run_words
            + 1
        )
        return (
            stride,
            self.shifts * stride + self.starts,
            self.shifts * stride + self.ends,
        )

    @cached_property
    def _classes(self) -> list[np.ndarray]:
        shared = np.intersect1d(*self._words)
        return [_bucket_prefix_counts(words, shared) for words in self._words]

    def _block(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute the outgoing edges of a block of runs, and each run's offsets into those edges.

        Each word with no possible match on the other side of a gap costs an edit. This lower bound
        is exact when no words match.
        """
        max_edits, (stride, starts, ends) = self._tolerance.max_gap_edits, self._layout
        max_gap = max_edits * self._tolerance.run_words
        deltas = np.arange(-max_edits, max_edits + 1)
        shifted_ends = ends[first : first + _RUNS_PER_BLOCK, None] + deltas * stride
        cells, to_runs = _expand_ranges(
            ends.searchsorted((shifted_ends + np.maximum(deltas, 0)).ravel(), "right"),
            starts.searchsorted((shifted_ends + max_gap).ravel(), "right"),
        )
        from_runs = first + cells // len(deltas)
        x = self.ends[from_runs]
        x_next = self.starts[to_runs]
        y = x - self.shifts[from_runs]
        y_next = x_next - self.shifts[to_runs]
        overlaps = np.maximum(np.maximum(x - x_next, y - y_next), 0)
        x_next, y_next, (x_counts, y_counts) = (
            x_next + overlaps,
            y_next + overlaps,
            self._classes,
        )
        matches = np.minimum(
            x_counts[x_next] - x_counts[x], y_counts[y_next] - y_counts[y]
        ).sum(1)
        min_edits = np.maximum(x_next - x, y_next - y) - matches
        within_limit = min_edits <= max_edits
        edges = np.column_stack([to_runs, min_edits, matches, x_next, y_next])[
            within_limit
        ]
        bounds = from_runs[within_limit].searchsorted(
            np.arange(first, first + len(shifted_ends) + 1)
        )
        return edges.astype(np.int32), bounds

    def steps(self, run_id: int) -> list[list[int]]:
        """Return outgoing edges as [next run, min edits, max matches, gap end x, gap end y]."""
        if run_id not in self._steps:
            block_start = run_id - run_id % _RUNS_PER_BLOCK
            if block_start not in self._blocks:
                if self._n_packed > _MOST_PACKED_STEPS:
                    self._blocks, self._n_packed = {}, 0
                self._blocks[block_start] = self._block(block_start)
                self._n_packed += len(self._blocks[block_start][0])
            if len(self._steps) >= _MOST_UNPACKED_RUNS:
                self._steps = {}
            (edges, bounds), row = self._blocks[block_start], run_id - block_start
            self._steps[run_id] = edges[bounds[row] : bounds[row + 1]].tolist()
        return self._steps[run_id]

    def settle(self, run_id: int, edge: list[int]) -> int:
        """Return an outgoing edge's exact edit distance, replacing its lower bound in place."""
        _, edits, matches, x_next, y_next = edge
        if matches:
            x = self.ends.item(run_id)
            y = x - self.shifts.item(run_id)
            edits = _gap_edits(
                tuple(self._text[x:x_next]), tuple(self._source[y:y_next])
            )
            edge[1:3] = edits, 0
        return edits


class _ExtensionBound:
    """Upper bound on how far a passage can extend from a position, using full word-level alignment.

    Every path of runs is such an alignment, so no valid passage is pruned. An alignment's *cost* is
    its edit count minus the edits allowed for its length. Costs are held one row at a time, and are
    computed only once the graph search's `effort` exceeds the estimated work of computing them.
    """

    def __init__(
        self, text: list[int], source: list[int], tolerance: Tolerance
    ) -> None:
        self.effort = 0
        self._words = (text, source)
        self._allowed = 1 - tolerance.min_identity
        self._price = (
            _CHEAP_EFFORT + len(text) * len(source) // _WORD_PAIRS_PER_WORK_UNIT
        )
        self._debts_ahead = self._start = self._limit = None

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        return [np.array(words, np.uint64) for words in self._words]

    def _after_word(self, costs: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
        next_costs = costs + 1
        positions = np.arange(len(costs), dtype=float)
        np.minimum(next_costs[1:], costs[:-1] + mismatches, out=next_costs[1:])
        return np.minimum.accumulate(next_costs - positions) + positions - self._allowed

    def _least_debts(self, min_end: int) -> np.ndarray:
        """Return the minimum alignment cost from each position to `min_end` or beyond."""
        text, source = self._arrays
        min_costs = np.zeros(len(text) + 1)
        costs = np.zeros(len(source) + 1)
        for x in reversed(range(len(text))):
            costs = self._after_word(costs, source[::-1] != text[x])
            if x >= min_end:
                np.minimum(costs, 0, out=costs)
            min_costs[x] = costs.min()
        return min_costs

    def limit(self, start: int, min_end: int, ends: np.ndarray) -> float:
        """Return an upper bound on passage `ends` from `start`. `min_end` must never decrease."""
        if self.effort > self._price:
            self._debts_ahead, self._start, self.effort = (
                self._least_debts(min_end),
                None,
                0,
            )
        if self._debts_ahead is None:
            return inf
        if start != self._start:
            text, source = self._arrays
            costs = np.zeros(len(source) + 1)
            is_feasible = np.zeros(len(text) + 1, bool)
            for end in range(start + 1, len(text) + 1):
                costs = self._after_word(costs, source != text[end - 1])
                cost = costs.min() - 2 * _EPSILON
                is_feasible[end] = cost <= 0
                self.effort += 1
                if cost + self._debts_ahead[end] > 0:
                    break
            self._start, self._limit = start, int(
                ends[is_feasible[ends]].max(initial=0)
            )
            if self._limit == ends.max():
                # The bound prunes nothing, so disable it until effort exceeds the threshold again.
                self._debts_ahead = None
        return self._limit


def _reachable(
    runs: _MatchRunGraph,
    start: int,
    leads_on: Callable[[int], bool],
    tolerance: Tolerance,
) -> Iterator[tuple[int, int]]:
    """Yield (run id, minimum edits) for runs reachable from `start`, cheapest first (Dijkstra).

    A gap's exact edit distance is computed only if its target run is still unvisited when popped.
    """
    best_edits = {}
    visited = set()
    heap = [(0, 0, start, 0, start, None)]
    while heap:
        edits, matches, run_id, prev_edits, prev_run, edge = heappop(heap)
        if run_id in visited:
            continue
        if matches:
            if (edge_edits := runs.settle(prev_run, edge)) <= tolerance.max_gap_edits:
                heappush(
                    heap,
                    (prev_edits + edge_edits, 0, run_id, prev_edits, prev_run, edge),
                )
            continue
        visited.add(run_id)
        yield run_id, edits
        for edge in runs.steps(run_id):
            next_run, edge_edits, matches, _, _ = edge
            if next_run in visited or edits + edge_edits >= best_edits.get(
                next_run, inf
            ):
                continue
            if edge_edits <= tolerance.max_gap_edits and leads_on(next_run):
                heappush(
                    heap, (edits + edge_edits, matches, next_run, edits, run_id, edge)
                )
                if not matches:
                    best_edits[next_run] = edits + edge_edits


def align_pair(
    text: list[int], source: list[int], tolerance: Tolerance
) -> Iterator[Alignment]:
    """Yield alignments that together cover every passage shared by two lists of word hashes."""
    if min(len(text), len(source)) < tolerance.run_words:
        return
    runs = _MatchRunGraph(text, source, tolerance)
    bound = _ExtensionBound(text, source, tolerance)
    # `max_ends` bounds where a path from each run can end, defaulting to `last_end` if unknown.
    max_ends = {}
    last_end = int(runs.ends.max(initial=0))
    covered_to = 0

    def can_reach_min_end(run_id: int) -> bool:
        return max_ends.get(run_id, last_end) >= min_end

    def is_candidate(run_id: int) -> bool:
        return can_reach_min_end(run_id) and (
            limit >= last_end or runs.ends.item(run_id) <= limit
        )

    def can_traverse(run_id: int, edge: list[int]) -> bool:
        needs_exact = edge[0] not in ends and can_reach_min_end(edge[0])
        return (
            runs.settle(run_id, edge) if needs_exact else edge[1]
        ) <= tolerance.max_gap_edits

    for start in map(
        int, np.lexsort((-runs.shifts, runs.starts * last_end - runs.ends))
    ):
        first = runs.run(start)
        min_end = max(covered_to + 1, first.start + tolerance.min_words)
        if min_end > last_end:
            return
        n_words = min_end - first.start
        unmatched = n_words - (len(source) - first.source_start)
        if not can_reach_min_end(start) or not tolerance.accepts(n_words, unmatched):
            continue
        if (limit := bound.limit(first.start, min_end, runs.ends)) < min_end:
            continue
        ends, best_score, best_runs = {}, (0, 0), []
        for run_id, edits in _reachable(runs, start, is_candidate, tolerance):
            if (last_end, -edits) < best_score:
                break
            ends[run_id] = end = runs.ends.item(run_id)
            if end >= min_end and tolerance.accepts(end - first.start, edits):
                if (end, -edits) > best_score:
                    best_score, best_runs = (end, -edits), []
                if (end, -edits) == best_score:
                    best_runs.append(run_id)
        if best_runs:
            last = runs.run(min(best_runs, key=runs.rank))
            yield first._replace(
                end=last.end, source_end=last.source_end, edits=-best_score[1]
            )
            if (covered_to := last.end) == last_end:
                return
        bound.effort += len(ends)
        for run_id in sorted(
            set(ends).difference(max_ends), key=ends.get, reverse=True
        ):
            successors = (
                edge[0] for edge in runs.steps(run_id) if can_traverse(run_id, edge)
            )
            max_ends[run_id] = max(
                [ends[run_id], *(max_ends.get(i, last_end) for i in successors)]
            )
