"""Test that shared-seed marks are packed into few rows and that optimizations preserve results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from onblock.llm import shared_seeds
from onblock.llm.batches import map_groups, plain
from onblock.llm.documents import select_id_and_text
from onblock.llm.pair_alignment import dense_ranges
from onblock.llm.passages import PassageRules
from onblock.llm.shared_seeds import Marks, mark_shared_seeds
from tests.llm.corpus import collect_by_id, documents, random_words

TOLERANCE = PassageRules().tolerance


def test_rows_per_bucket_are_bounded_regardless_of_document_count(spark, monkeypatch):
    texts = {
        n: random_words(1000 + n, n % 7) + random_words(n % 100, 60)
        for n in range(-100, 100)
    }
    total_bytes = sum(len(" ".join(words)) for words in texts.values())
    row_counts = []

    def spy_map_groups(*args):
        df = map_groups(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(shared_seeds, "map_groups", spy_map_groups)
    monkeypatch.setattr(shared_seeds, "_TEXT_BYTES_PER_BUCKET", total_bytes // 10 + 1)
    monkeypatch.setattr(shared_seeds, "_FAN_OUT", 3)
    results = collect_by_id(
        mark_shared_seeds(
            select_id_and_text(documents(spark, texts.items())), TOLERANCE
        )
    )
    assert row_counts[0] <= 10 * 3 and results.keys() == texts.keys()
    for n, row in results.items():
        marks = Marks.unpacked(np.array(row.marks))
        assert marks.places.tolist() == list(range(n % 7, n % 7 + 58))
        assert (marks.held_earlier == (n >= 0)).all() and (
            marks.held_later == (n < 0)
        ).all()


def _brute_force_dense_ranges(ngram_size, positions):
    width = TOLERANCE.run_words
    density = TOLERANCE.intact_share(ngram_size)
    ranges = []
    for first in range(len(positions)):
        num_intact = 0
        for last in range(first + 1, len(positions)):
            step = positions[last] - positions[last - 1]
            num_words = positions[last] - positions[first] + width
            if step - 1 > width * TOLERANCE.max_gap_edits:
                break
            num_intact += step == 1 or ngram_size == width
            if (
                num_words >= TOLERANCE.min_words
                and num_intact + width >= density * num_words - 1e-6
            ):
                if ranges and first <= ranges[-1][1]:
                    ranges[-1][1] = max(ranges[-1][1], last)
                else:
                    ranges.append([first, last])
    return [positions[first : last + 1] for first, last in ranges]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 35), st.integers(0, 50)), min_size=1, max_size=6)
)
def test_dense_ranges_match_brute_force(runs):
    positions = np.cumsum(
        [step for gap, length in runs for step in [gap] + [1] * length]
    )
    outer = _brute_force_dense_ranges(TOLERANCE.run_words, positions.tolist())
    expected = [
        inner
        for part in outer
        for inner in _brute_force_dense_ranges(TOLERANCE.run_words + 1, part)
    ]
    assert [
        positions[dense].tolist() for dense in dense_ranges(positions, TOLERANCE)
    ] == expected


def test_nested_column_conversion_handles_nulls_and_slices():
    structs = [
        {"id": 2**62 + 1, "raw": b"a", "flags": [True, None]},
        None,
        {"flags": []},
    ]
    values = pa.array([structs, None, [], structs[::-1]])
    for offset in range(5):
        assert plain(values[offset:]) == values[offset:].to_pylist()
