"""Test quality signals against a brute-force reference, and host-level filtering."""

import random

import pytest

from onblock.llm.quality import drop_low_quality, fit_prior, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    uses_python_workers,
    table,
)
from tests.rows import values


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "\U0001f6eb",
        "\xa0",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [
        None,
        "",
        "x x x",
        "x x x x",
        " ".join(random_words(1, 49)),
        " ".join(random_words(1, 50)),
    ]
    texts += [
        " ".join(random_words(2, n) + random_words(3, 100 - 2 * n) + random_words(2, n))
        for n in (25, 26)
    ]
    texts += [" ".join(random_words(4, 50_000) * 2), "x " * 100_000]
    # These two n-grams collide on the 32 hash bits used for the initial sort.
    texts += ["a w88630 b a w121897 b", "a w88630 b a w121897 b a w88630 b"]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)))
    assert not uses_python_workers(quality_df)
    rows = collect_by_id(quality_df)
    for doc_id, text in enumerate(texts):
        expected = brute_force.quality_signals(text)
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id].kept and expected["base_failed"])


def test_drops_valid_documents_from_low_quality_host_unless_sample_is_too_small(spark):
    def make_host_rows(host: str | None, num_valid: int, num_short: int) -> list[tuple]:
        return [(random_words(1, 60), host)] * num_valid + [("short", host)] * num_short

    rows = make_host_rows("https://WWW.Spam.example/a?b", 3, 30) + make_host_rows(
        "spam.example", 1, 30
    )
    rows += make_host_rows("tiny.example", 1, 2) + make_host_rows(None, 1, 9)
    for i in range(20):
        rows += make_host_rows(f"good{i}.example", 18, 2)
    quality_df = evaluate_quality(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    valid_by_host = collect_by_id(
        quality_df.filter("NOT base_failed").select("host", "kept", "host_failure_rate")
    )
    assert [host for host, row in valid_by_host.items() if not row.kept] == [
        "spam.example"
    ]
    assert 0.1 < valid_by_host["tiny.example"].host_failure_rate < 0.5
    assert valid_by_host[None].host_failure_rate is None


def test_fit_prior_recovers_beta_parameters_from_host_counts(spark):
    rng = random.Random(2)
    samples = [
        (rng.choice([1, 5, 50, 400]), rng.betavariate(2, 8)) for _ in range(4000)
    ]
    host_counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in samples
    ]
    prior = fit_prior(table(spark, host_counts, "documents long, failures long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.25)


def test_filter_preserves_columns_and_duplicates_and_does_not_reject_only_host(spark):
    text = random_words(1, 60)
    noisy_text = [f"{word}###" for word in text]
    rows = [(1, text), (1, text), (1, noisy_text), (None, text), *[(2, None)] * 9]
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
