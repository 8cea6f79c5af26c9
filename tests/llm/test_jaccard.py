"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain

import pytest

from onblock.llm import jaccard
from onblock.llm.hashing import ascii_alphabet, split_words
from onblock.llm.jaccard import drop_near_duplicates, similarity_components
from tests.llm import brute_force
from tests.llm.corpus import documents, edited, random_words
from tests.rows import values


def _make_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate near-threshold duplicates, transitive chains, shared boilerplate and edge cases."""
    rng, texts = random.Random(3), []
    for seed in range(8):
        base = random_words(seed, rng.choice([12, 40, 90, 200]))
        for _ in range(25):
            positions = rng.sample(
                range(len(base)), rng.randint(0, 1 + len(base) // 45)
            )
            texts.append(
                edited(base, positions, rng.randint(0, 2))[rng.randint(0, 3) :]
            )
    chain_words = random_words(20, 400)
    boilerplate = random_words(21, 100)
    texts += [chain_words[start : start + 104] for start in range(0, 290, 10)]
    texts += [
        boilerplate + random_words(100 + length, length) for length in range(8, 30)
    ]
    texts += [
        random_words(22, 14),
        random_words(22, 12),
        random_words(23, 14),
        random_words(23, 11),
    ]
    texts += [
        random_words(24, 60_000),
        edited(random_words(24, 60_000), range(0, 60_000, 100)),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\vB ",
        "a  b c",
        "É",
        "é",
        "a\xa0b",
        "a\0b",
        "x " * 99,
    ]
    all_texts = [" ".join(words) for words in texts] + edge_cases + ["x x x x x"]
    ids = rng.sample(range(-50, 2000), len(all_texts) - 2) + [2**63 - 1, -(2**63)]
    return dict(zip(rng.sample(ids, len(ids)), all_texts, strict=True))


@pytest.mark.parametrize("shape", [{}, {"tile_members": 4, "hot_frequency": 5}])
def test_components_match_brute_force_regardless_of_tiling(spark, shape):
    texts = _make_near_duplicate_corpus()
    actual = similarity_components(documents(spark, texts.items()), **shape)
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force.connected_components(texts).values()
    )


def test_counts_each_link_once_across_tiles(spark):
    texts = _make_near_duplicate_corpus()
    docs_df = documents(spark, texts.items())
    actual = similarity_components(
        docs_df, tile_members=7, hot_frequency=20, count_links=True
    )
    degrees = Counter(
        chain.from_iterable(brute_force.links(brute_force.shingle_sets(texts)))
    )
    expected = [
        (*row, degrees[doc_id])
        for doc_id, row in brute_force.connected_components(texts).items()
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each pass of the join."""
    counts, link_tiles = [], jaccard._link_tiles

    def link_tiles_spy(tiles, percent):
        counts.append(tiles.count())
        return link_tiles(tiles, percent)

    monkeypatch.setattr(jaccard, "_link_tiles", link_tiles_spy)
    return counts


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(
    spark, tile_rows
):
    base = random_words(1, 150)
    copies = [
        (n, edited(base, random.Random(n).sample(range(150), 3), n)) for n in range(600)
    ]
    actual = similarity_components(
        documents(spark, [*copies, (600, base)]), tile_members=20
    )
    assert set(values(actual, "component_id")) == {0}
    assert sum(tile_rows) < 700


def test_near_duplicates_scale_linearly_when_hub_has_no_links(spark, tile_rows):
    base = random_words(1, 400)
    copies = [
        (n, edited(base, random.Random(n).sample(range(300), 3), n)) for n in range(600)
    ]
    actual = similarity_components(
        documents(spark, [*copies, (600, base[:305])]), tile_members=20
    )
    assert values(actual, "component_id") == [0] * 600 + [600]
    assert sum(tile_rows) < 4 * 600


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_words(1, 80)
    other = random_words(2, 80)
    rows = [
        (5, text),
        (5, text),
        (7, edited(text, [0])),
        (8, other),
        (8, None),
        (None, text),
    ]
    docs_df = documents(spark, [*rows, (9, None), (10, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [None, 5, 8, 9, 10]


def test_word_hashes_are_independent_of_position():
    words = split_words(["ab  \U0001f6ebé", "", "ba AB\n"], ascii_alphabet())
    assert words.bounds.tolist() == [0, 2, 2, 4]
    assert list(zip(words.starts, words.ends)) == [(0, 2), (4, 6), (0, 2), (3, 5)]
    assert words.hashes[0] == words.hashes[3] != words.hashes[2]
