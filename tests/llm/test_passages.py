"""Test anchor chaining against a quadratic DP and passage deduplication against brute force."""

import random
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onblock.llm import passages as passage_removal
from onblock.llm.chaining import Alignment, align_chain, chain_anchors
from onblock.llm.passages import PassageRules, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, edited, random_words

REWARD = 12


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_first_chain_is_optimal_and_chains_partition_anchors(anchors):
    scores = {}
    for x, y in sorted(anchors):
        gains = [
            score - (x - a) - (y - b)
            for (a, b), score in scores.items()
            if a < x and b < y
        ]
        scores[x, y] = REWARD + max([0, *gains])
    chains = list(chain_anchors(list(anchors), REWARD))
    assert REWARD * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


def test_alignment_spans_small_edits_and_splits_at_large_gap():
    source = random_words(1, 100)
    text = source[:10] + source[11:50] + random_words(2, 30) + source[50:]
    alignments = list(align_chain(text, source, [(20, 21), (90, 61)], 0.8, 10))
    assert alignments == [Alignment(0, 49, 0, 50, 1), Alignment(79, 129, 50, 100, 0)]


def test_removes_only_later_occurrences(spark):
    passage = random_words(1, 120)
    long_text = random_words(2, 80_000)
    unique = {i: random_words(100 + i, 70) for i in range(12)}
    texts = {
        1: unique[0] + passage + unique[1],
        2: unique[2] + ["\U0001f6eb"] + passage + unique[3],
        3: unique[4] + edited(passage[:60] + passage[61:], [8, 30, 95]) + unique[5],
        4: unique[6] + passage[5:54] + unique[7],
        5: [word.upper() for word in passage[5:55]] + unique[8],
        6: passage + unique[9] + passage,
        7: unique[10] * 2,
        8: long_text,
        9: long_text + unique[11],
        10: ["la"] * 300,
        11: ["la"] * 200,
        12: random_words(3, 30) * 40,
        13: random_words(3, 30) * 40,
    }
    rows = [*texts.items(), (2, texts[2]), (20, None), (21, ""), (None, passage)]
    results = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    remaining = {
        2: unique[2] + ["\U0001f6eb"] + unique[3],
        3: unique[4] + unique[5],
        5: unique[8],
        6: unique[9],
        9: unique[11],
        11: [],
        13: [],
        20: [],
        21: [],
    }
    assert {n: row.text.split() for n, row in results.items()} == texts | remaining
    for doc_id, words in texts.items():
        assert results[doc_id].removed_words == len(words) - len(
            results[doc_id].text.split()
        )

    (exact,), (fuzzy,) = results[2].passages, results[3].passages
    assert " ".join(texts[2])[exact.start : exact.end].split() == passage
    assert " ".join(texts[1])[exact.source_start : exact.source_end].split() == passage
    assert (fuzzy.source_doc_id, fuzzy.words, fuzzy.edits) == (1, 119, 4)


def test_detects_passage_when_earlier_documents_contain_all_fragments(spark):
    licence = random_words(1, 150)
    notice = random_words(2, 50)
    excerpts = [licence[start : start + 40] for start in range(0, 120, 10)]
    texts = dict(enumerate([*excerpts, notice[:49], notice[1:], ["la"] * 45]))
    for doc_id in (100, 101, 102):
        texts[doc_id] = [f"a{doc_id}", *licence, f"b{doc_id}", *notice, f"c{doc_id}"]
    texts |= {200: ["la"] * 55, 201: ["la"] * 5000}
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    remaining = {n: [f"a{n}", f"b{n}", f"c{n}"] for n in (101, 102)} | {201: []}
    assert {n: row.text.split() for n, row in results.items()} == texts | remaining
    source = " ".join(texts[100])
    for passage, words in zip(results[102].passages, (licence, notice), strict=True):
        assert (passage.source_doc_id, passage.words, passage.edits) == (
            100,
            len(words),
            0,
        )
        assert source[passage.source_start : passage.source_end].split() == words
    assert len(results[201].passages) <= 2 * 5000 / 50


def test_removes_passage_ends_when_earlier_document_contains_only_the_middle(spark):
    texts, remaining = {}, {}
    for overhang in range(1, 20):
        passage = random_words(overhang, 150)
        base_id = 3 * overhang
        texts[base_id], texts[base_id + 1] = passage[overhang:-overhang], passage
        texts[base_id + 2] = [f"a{base_id}", *passage, f"b{base_id}"]
        remaining[base_id + 1] = passage[:overhang] + passage[-overhang:]
        remaining[base_id + 2] = [f"a{base_id}", f"b{base_id}"]
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    assert {n: row.text.split() for n, row in results.items()} == texts | remaining


def test_removes_all_exact_duplicates_from_overlapping_excerpts(spark):
    rng, texts = random.Random(5), {}
    sources = [random_words(1, 1500), random_words(2, 7) * 40, ["la"] * 280]
    for doc_id in range(400):
        source = rng.choices(sources, [8, 1, 1])[0]
        length = rng.randint(20, 40 + doc_id // 4)
        start = rng.randrange(len(source) - length)
        texts[doc_id] = " ".join(
            random_words(100 + doc_id, doc_id % 9) + source[start : start + length]
        )
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    duplicates = brute_force.find_exact_duplicate_words(texts, 50)
    assert len(duplicates) > 100
    for doc_id, offsets in duplicates.items():
        removed = set().union(
            *(range(span.start, span.end) for span in results[doc_id].passages)
        )
        assert results[doc_id].removed_words >= 50 and offsets <= removed
    assert not brute_force.find_exact_duplicate_words(
        {n: row.text for n, row in results.items()}, 50
    )


def test_removes_near_duplicates_with_evenly_spaced_edits(spark):
    texts, remaining = {}, {}
    for doc_id, (length, step) in enumerate(
        product((50, 60, 100, 400), (5, 6, 8, 10, 20))
    ):
        texts[doc_id] = passage = random_words(doc_id, length)
        texts[100 + doc_id] = ["a", *edited(passage, range(3, length - 3, step)), "b"]
        remaining[100 + doc_id] = ["a", "b"]
    texts[200], texts[201] = random_words(200, 50), edited(
        random_words(200, 50), range(3, 43, 4)
    )
    texts[202], texts[203] = random_words(202, 50), edited(
        random_words(202, 50), range(3, 47, 4)
    )
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    assert {n: row.text.split() for n, row in results.items()} == texts | remaining | {
        201: []
    }


def _apply_random_edits(rng, words, suffix):
    """Return a copy of the words with random substitutions, deletions and insertions (5-20%)."""
    words = list(words)
    for i in range(len(words) * rng.randint(5, 20) // 100):
        pos, (deletions, insertions) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + deletions] = [f"new{i}x{suffix}"] * insertions
    return words


def _removed_word_indices(words, passages):
    starts = [" ".join(words)[: passage.start].count(" ") for passage in passages]
    return {
        start + n
        for start, passage in zip(starts, passages)
        for n in range(passage.words)
    }


def test_near_duplicate_removal_matches_brute_force_for_random_edits(spark):
    rng, texts = random.Random(7), {}
    for doc_id in range(150):
        texts[doc_id] = random_words(doc_id, rng.randint(50, 100))
        texts[1000 + doc_id] = _apply_random_edits(rng, texts[doc_id], doc_id)
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    copy_ids = range(1000, 1150)
    expected = {
        n: brute_force.find_near_duplicate_words(texts[n], texts[n - 1000])
        for n in copy_ids
    }
    removed = {
        n: _removed_word_indices(texts[n], results[n].passages) for n in copy_ids
    }
    assert sum(map(len, removed.values())) == sum(map(len, expected.values())) > 5000
    assert removed == expected


@pytest.mark.parametrize("times_quoted", [1, 40])
def test_removes_near_duplicate_when_earlier_documents_contain_all_fragments(
    spark, times_quoted
):
    licence = random_words(1, 150)
    excerpts = [licence[start : start + 40] for start in range(0, 120, 10)]
    texts = dict(enumerate(excerpts * times_quoted)) | {1000: licence}
    for doc_id, step in ((1001, 40), (1002, 5)):
        near_duplicate = edited(licence, range(step - 1, 147, step), doc_id)
        texts[doc_id] = [f"a{doc_id}", *near_duplicate, f"b{doc_id}"]
    results = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    remaining = {n: [f"a{n}", f"b{n}"] for n in (1001, 1002)}
    assert {n: row.text.split() for n, row in results.items()} == texts | remaining
    for doc_id, edits in ((1001, 3), (1002, 29)):
        (passage,) = results[doc_id].passages
        assert (passage.source_doc_id, passage.words, passage.edits) == (
            1000,
            150,
            edits,
        )


def test_removal_processes_only_matched_documents_in_small_batches(spark, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    calls = []
    map_slices = passage_removal.map_slices

    def spy_map_slices(df, func, *args, **kwargs):
        if func is passage_removal._remove_passages:
            calls.append(
                (list(collect_by_id(df)), int(spark.conf.get(conf_key).rstrip("b")))
            )
        return map_slices(df, func, *args, **kwargs)

    monkeypatch.setattr(passage_removal, "map_slices", spy_map_slices)
    docs = documents(
        spark,
        [(1, random_words(1, 60)), (2, random_words(1, 60)), (3, random_words(3, 60))],
    )
    # Synthetic byte sequence that is not valid UTF-8.
    malformed_df = spark.sql(
        "SELECT 4L AS doc_id, CAST(X'61FFE28220EDA080' AS STRING) AS text"
    )
    results = collect_by_id(
        remove_repeated_passages(docs.select("doc_id", "text").union(malformed_df))
    )
    assert calls == [([2], 2 << 20)] and spark.conf.get(conf_key) == original_value
    assert {n: row.removed_words for n, row in results.items()} == {
        1: 0,
        2: 60,
        3: 0,
        4: 0,
    }
    assert results[4].text == bytes.fromhex("61FFE28220EDA080").decode(errors="replace")


def test_rejects_rules_that_do_not_guarantee_a_seed_per_passage():
    with pytest.raises(ValueError, match="min_words"):
        PassageRules(min_words=20)
