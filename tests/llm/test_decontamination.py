"""Test fuzzy benchmark matching against the full edit distance matrix."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onblock.llm import decontamination
from onblock.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from onblock.llm.edit_distance import best_match, distances, edit_distance
from onblock.llm.hashing import letter_alphabet, split_words
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, random_words, table
from tests.rows import values

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=80)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES, st.booleans())
def test_bit_parallel_distances_match_brute_force(pattern, text, anchored):
    assert distances(pattern, text, anchored) == brute_force.distances(
        pattern, text, anchored
    )
    edits, start, end = best_match(pattern, text)
    assert edit_distance(pattern, text[start:end]) == edits


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(1)
    vocabulary = random_words(1, 6)
    items = [rng.choices(vocabulary, k=size) for size in (4, 5, 9, 10, 16, 31, 70)]
    texts = []
    for _ in range(150):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.randint(0, 20)) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    benchmark = table(spark, enumerate(items), ITEM_SCHEMA)
    rules = MatchRules(block_bytes=block_bytes)
    actual = collect_by_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark, rules)
    )
    for doc_id, text in enumerate(texts):
        min_distances = [
            min(brute_force.distances(item, text, False)) for item in items
        ]
        expected = [
            (n, d) for n, d in enumerate(min_distances) if n and d <= len(items[n]) // 5
        ]
        assert [
            (match.item_id, match.edits) for match in actual[doc_id].matches
        ] == expected
        assert actual[doc_id].contaminated == bool(expected)


def test_handles_case_punctuation_nulls_duplicates_and_long_texts(spark):
    question = "Which river, then, flows through Zürich?"
    variant = "WHICH\nriver — then flows “through” ZÜRICH"
    long_text = f"{' '.join(random_words(1, 100_000))} \U0001f6eb {variant}"
    benchmark = table(
        spark, [(1, question), (1, question), (2, None), (None, "")], ITEM_SCHEMA
    )
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, question),
        (4, "clean"),
        (None, question),
    ]
    docs_df = documents(
        spark, [*rows, (5, "Which river then"), (6, "flows through Zürich")]
    )
    (match,) = collect_by_id(find_contamination(docs_df, benchmark))[1].matches
    assert long_text[match.start : match.end] == variant
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [2, 3, 4, 5, 6]


def test_items_with_few_words_but_many_letters_require_exact_match(spark, caplog):
    # The questions and the modified copy are synthetic.
    chinese = "哪条河流经苏黎世，它又流向哪里"
    english = "Define electroencephalography briefly"
    benchmark = table(
        spark, enumerate([f"{chinese}？", english, "Who is it?", "你好"]), ITEM_SCHEMA
    )
    texts = [
        f"{chinese}？",
        f"老师问{chinese}我不知道。{chinese}",
        f"Task: {english.upper()}.",
        chinese.replace("河", "路"),
        "Who is it? 你好",
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = {
        n: [(m.item_id, m.edits, texts[n][m.start : m.end]) for m in row.matches]
        for n, row in collect_by_id(find_contamination(docs_df, benchmark)).items()
        if row.contaminated
    }
    assert actual == {
        0: [(0, 0, chinese)],
        1: [(0, 0, chinese)],
        2: [(1, 0, english.upper())],
    }
    assert "Skipped 2 benchmark items" in caplog.text
    assert values(drop_contaminated(docs_df, benchmark), "doc_id") == [3, 4]


def test_shared_instruction_prefix_does_not_generate_false_candidates():
    instruction = random_words(0, 8)
    items = [" ".join(instruction + random_words(seed, 25)) for seed in range(1, 3001)]
    benchmark = pa.table({"item_id": range(3000), "text": items})
    index = decontamination._SegmentIndex(benchmark, MatchRules())
    texts = [
        " ".join(random_words(5000 + seed, 100) + instruction) for seed in range(50)
    ]
    words = split_words([*texts, items[7]], letter_alphabet())
    assert [(text, item) for text, item, _ in index.candidates(words)] == [(50, 7)]
