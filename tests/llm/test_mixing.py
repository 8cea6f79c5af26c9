"""Test temperature-based source mixing: exponent selection, token budgets and sampling."""

import math
from collections import Counter

import pytest

from onblock.llm.mixing import MixTarget, sample_mixture, mix_sources, source_weights
from tests.llm.corpus import documents, uses_python_workers, table
from tests.rows import values

TOKENS = [1_000_000, 50_000, 50_000, 300]


def _entropy(weights: list[float]) -> float:
    return -sum(
        weight / sum(weights) * math.log(weight / sum(weights)) for weight in weights
    )


def _collect_source_weights(spark, target: MixTarget) -> list:
    sources_df = table(spark, [(tokens,) for tokens in TOKENS], "source_tokens long")
    return source_weights(sources_df, target).collect()


@pytest.mark.parametrize("evenness", [0.0, 0.6, 1.0])
def test_exponent_achieves_target_entropy(spark, evenness):
    rows = _collect_source_weights(spark, MixTarget(evenness, max_epochs=1e6))
    expected = (1 - evenness) * _entropy(TOKENS) + evenness * math.log(len(TOKENS))
    powers = [row.source_tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [power / sum(powers) for power in powers]
    )
    assert _entropy(powers) == pytest.approx(expected, abs=1e-6)


def test_max_epochs_constrains_exponent(spark):
    rows = _collect_source_weights(
        spark, MixTarget(1.0, max_epochs=3, budget_share=0.5)
    )
    assert max(row.budget / row.source_tokens for row in rows) == 3
    assert sum(row.budget for row in rows) == pytest.approx(sum(TOKENS) / 2, abs=2)


def test_sampling_fills_budgets_evenly_regardless_of_row_order(spark):
    sizes = {"large": 600, "small": 40, None: 15}
    sources = [source for source, count in sizes.items() for _ in range(count)]
    rows = [(n, "w " * (1 + n % 20), source) for n, source in enumerate(sources)]
    rows += [(900, None, "large"), (901, " ", "blank")]
    target = MixTarget(block_tokens=200)
    mixed_df = mix_sources(documents(spark, rows), target)
    assert not uses_python_workers(mixed_df)
    samples = mixed_df.collect()
    total = sum(1 + n % 20 for n in range(len(sources)))
    for source in sizes:
        group = [row for row in samples if row.source == source]
        assert sum(row.n_tokens for row in group) == pytest.approx(
            group[0].weight * total, abs=11
        )
        samples_per_doc = Counter(row.doc_id for row in group)
        counts = [
            samples_per_doc[n] for n, name in enumerate(sources) if name == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= target.max_epochs
        assert (max(counts) > 1, min(counts) > 0) == (source != "large",) * 2
    assert all(0 < row.position < 1 and row.doc_id < 900 for row in samples)
    rerun_df = mix_sources(documents(spark, rows[::-1]).repartition(3), target)
    assert values(rerun_df, "doc_id", "position") == sorted(
        (s.doc_id, s.position) for s in samples
    )


def test_single_source_is_sampled_once_preserving_duplicates_and_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c")] * 50 + [(None, "d"), (2, "long " * 100_000)]
    )
    sampled_df = sample_mixture(docs_df, MixTarget(block_tokens=30))
    assert sampled_df.columns == docs_df.columns
    assert values(sampled_df, "doc_id") == [None] + [1] * 50 + [2]
