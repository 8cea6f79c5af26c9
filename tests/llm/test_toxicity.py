"""Test text normalization, lexicon matching and lexicon fitting. All toxic terms are made up."""

import math
import random

import pytest

from onblock.llm.folding import fold
from onblock.llm.lexicon_fit import fit_lexicon
from onblock.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import collect_by_id, documents, random_words, table
from tests.rows import values

LEXICON = Lexicon(
    {"slimoat": 2.0, "grub*": 1.0, "wet sock": 0.5}, ["grub screw*"], 0.01
)


@pytest.mark.parametrize(
    "disguise",
    [
        "SLIMOAT!!",
        "5l1m047",
        "s1imoat",
        "$l!mo@t$$$",
        "ѕlіmоаt",
        "ｓｌｉｍｏａｔ",
        "𝐬li​mo̶at",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert LEXICON.hits(fold(f"a {disguise}, b")) == {0: 1}


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("slimoats unslimoat slímoat", {}),
        ("slimoat slimoat", {0: 2}),
        ("grubby, WET\n sock", {1: 1, 2: 1}),
        ("two grub screws", {}),
        ("grub screw grub", {1: 1}),
        ("", {}),
    ],
)
def test_matches_words_stems_and_phrases_and_skips_exceptions(text, hits):
    assert LEXICON.hits(fold(text)) == hits


def test_scores_are_length_normalized_and_handle_edge_cases(spark):
    rows = [(1, ["slimoat"] + ["a"] * 99), (2, ["a"] * 199_999 + ["slimoat"])]
    rows += [(3, None), (3, ""), (None, "!@$")]
    scored_df = score_toxicity(documents(spark, rows), LEXICON)
    ids, scores = zip(*values(scored_df, "doc_id", "score"))
    normalized_weights = [0, 2 / 2, 2 / 2001, 0, 0]
    assert ids == (None, 1, 2, 3, 3)
    assert scores == pytest.approx(
        [1 - math.exp(-0.01 - weight) for weight in normalized_weights]
    )


def test_fitted_lexicon_detects_unseen_variants_in_held_out_documents(spark):
    rng = random.Random(1)
    vocabulary = random_words(1, 500)
    rows = []
    for doc_id in range(500):
        words = rng.choices(vocabulary, k=rng.randint(20, 300))
        toxic_terms = ["slimoat", f"grub{rng.choice(vocabulary)}"]
        rows.append((doc_id, words + [rng.choice(toxic_terms)] * 3 * (doc_id % 7 == 0)))
    labels = [(n, int(n % 7 == 0)) for n in range(350)] + [
        (400, None),
        (None, 1),
        (0, 1),
    ]
    docs = documents(spark, rows)
    lexicon = fit_lexicon(
        docs, table(spark, labels, "doc_id long, toxic int"), max_documents=300
    )
    results = collect_by_id(score_toxicity(docs, lexicon))
    assert [n for n in range(350, 500) if results[n].score >= 0.3] == list(
        range(350, 500, 7)
    )
    assert [term for term in lexicon.terms if term.startswith("slim")] == ["slimoat"]


def test_learns_stem_from_two_documents_with_many_variants(spark):
    clean_words = random_words(1, 60)
    toxic_terms = [["slimoat"] * 3] * 8 + [
        [f"grub{suffix}" for suffix in suffixes] for suffixes in ("abcd", "efgh")
    ]
    rows = list(
        enumerate(
            [*(clean_words + terms for terms in toxic_terms), *[clean_words] * 70]
        )
    )
    labels = table(
        spark,
        [(n, int(n < len(toxic_terms))) for n, _ in rows],
        "doc_id long, toxic int",
    )
    assert set(fit_lexicon(documents(spark, rows), labels).terms) == {
        "slimoat",
        "grub*",
    }


@pytest.mark.parametrize("labels", [[(1, 1)], [(1, 1), (2, 0)]])
def test_returns_empty_lexicon_with_too_few_labels(spark, labels):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert (
        fit_lexicon(docs, table(spark, labels, "doc_id long, toxic int")).weights == {}
    )
