"""Test that pairwise alignment computes few edit distances, even with many matching runs.

Words are represented as integers.
"""

import random
import tracemalloc

import pytest

from onblock.llm import edit_distance, pair_alignment
from onblock.llm.chaining import Alignment
from onblock.llm.pair_alignment import align_pair
from onblock.llm.passages import PassageRules

TOLERANCE = PassageRules().tolerance


@pytest.fixture
def compared(monkeypatch) -> list:
    """Record the gaps for which an edit distance is computed."""
    gaps, distances = [], edit_distance.distances

    def distances_spy(pattern, text, anchored):
        gaps.append((pattern, text))
        return distances(pattern, text, anchored)

    monkeypatch.setattr(edit_distance, "distances", distances_spy)
    return gaps


def test_aligns_single_repeated_word_with_few_comparisons(compared):
    text = [1] * 30 + [2] * 4 + [1] * 30
    source = [1] * 30 + [3] * 4 + [1] * 30
    assert list(align_pair(text, source, TOLERANCE)) == [Alignment(0, 64, 0, 64, 4)]
    assert len(compared) < 500


def test_skips_gaps_resolved_by_intermediate_run(compared):
    source = list(range(1003))
    text = [word + 5000 if word % 5 == 4 else word for word in source]
    assert list(align_pair(text, source, TOLERANCE)) == [
        Alignment(0, 1003, 0, 1003, 200)
    ]
    assert not compared


def test_aligns_repeated_lines_with_bounded_memory():
    source = [5000 + n if n % 30 in (3, 13, 23) else n % 30 for n in range(3003)]
    text = [n % 30 for n in range(3003)]
    tracemalloc.start()
    try:
        alignments = list(align_pair(text, source, TOLERANCE))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert alignments == [Alignment(0, 3003, 0, 3003, 300)]
    assert peak_bytes < 10_000_000


def test_skips_gaps_outside_optimal_path(compared):
    text = [n % 7 for n in range(703)]
    source = [(word + 3) % 7 if n == 350 else word for n, word in enumerate(text)]
    assert list(align_pair(text, source, TOLERANCE)) == [Alignment(0, 703, 0, 703, 1)]
    assert not compared


def test_terminates_early_on_repeated_lines_just_outside_tolerance(monkeypatch):
    visits, reachable = [], pair_alignment._reachable

    def reachable_spy(*args):
        for candidate in reachable(*args):
            visits.append(candidate)
            assert len(visits) < 20_000
            yield candidate

    monkeypatch.setattr(pair_alignment, "_reachable", reachable_spy)
    text = [n % 30 for n in range(1500)]
    source = [word + 5000 if word % 6 > 3 else word for word in text]
    assert not list(align_pair(text, source, TOLERANCE))


def test_search_pruning_and_step_eviction_preserve_alignments(monkeypatch):
    rng, pairs = random.Random(3), []
    for _ in range(60):
        line = [rng.randrange(25) for _ in range(rng.randint(15, 70))]
        mutated = list(line)
        for _ in range(len(line) * rng.randint(15, 35) // 100):
            pos, (n_old, n_new) = rng.randrange(len(mutated)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            mutated[pos : pos + n_old] = [rng.randrange(50)] * n_new
        pairs.append((line * 4 + [99] * rng.randrange(20) + line, mutated * 5))
    monkeypatch.setattr(pair_alignment, "_CHEAP_EFFORT", 10**9)
    expected = [list(align_pair(*pair, TOLERANCE)) for pair in pairs]
    assert 10 < sum(map(bool, expected)) < 60
    monkeypatch.setattr(pair_alignment, "_CHEAP_EFFORT", 0)
    for name in ("_RUNS_PER_BLOCK", "_MOST_PACKED_STEPS", "_MOST_UNPACKED_RUNS"):
        monkeypatch.setattr(pair_alignment, name, 16)
    assert [list(align_pair(*pair, TOLERANCE)) for pair in pairs] == expected
