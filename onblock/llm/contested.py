"""Find exact duplicates that seed chaining misses because their seeds first occur in different docs.

For example, a licence may be preceded by documents that each quote one sentence of it. Its seeds
then point to those documents, and every chain is too short. These *contested* spans are matched
again, using *phrases* (n-grams of the minimum passage length) as seeds. The first document that
contains a phrase is therefore guaranteed to contain a full passage.

Identical phrases select identical seeds, so a phrase is hashed only if all its seeds are shared, no
chain already covers it, and it starts with the same seed as a contested phrase.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)

from onblock.llm.batches import Columns, Records, map_slices, to_strings
from onblock.llm.hashing import Words, ascii_alphabet, ngram_hashes, split_words
from onblock.operators.skew import lookup_join

PHRASE_CANDIDATE_FIELDS = "seed long, starts array<int>, contested boolean"


class SharedSeed(NamedTuple):
    """A seed found in multiple texts, with its offset, first occurrence and selecting windows."""

    seed: int
    offset: int
    source_doc_id: int
    source_offset: int
    first_window: int
    n_windows: int


def covered_window_ranges(
    seeds: Iterable[SharedSeed], min_windows: int
) -> list[list[int]]:
    """Merge the seeds' window ranges and return those spanning at least `min_windows` windows."""
    merged = []
    for start, count in sorted((seed.first_window, seed.n_windows) for seed in seeds):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = start + count
        else:
            merged.append([start, start + count])
    return [[start, end] for start, end in merged if end - start >= min_windows]


def find_phrase_candidates(
    doc_id: int,
    seeds: list[SharedSeed],
    resolved_ranges: list[list[int]],
    phrase_windows: int,
) -> Records:
    """Return the starts of a text's unresolved candidate phrases, grouped by their first seed.

    A candidate is `contested` if every seed of one of its phrases occurs in earlier texts. Other
    candidates can only act as sources.
    """
    shared_ranges = covered_window_ranges(seeds, phrase_windows)
    if not shared_ranges:
        return []

    def get_phrase_starts(ranges: list[list[int]]) -> set[int]:
        return set().union(
            *(range(start, end - phrase_windows + 1) for start, end in ranges)
        )

    unresolved = get_phrase_starts(shared_ranges) - get_phrase_starts(resolved_ranges)
    earlier_seeds = (seed for seed in seeds if seed.source_doc_id != doc_id)
    contested = get_phrase_starts(covered_window_ranges(earlier_seeds, phrase_windows))
    return [
        {
            "seed": seed,
            "starts": sorted(starts),
            "contested": not contested.isdisjoint(starts),
        }
        for seed, *_, first_window, n_windows in seeds
        if (
            starts := unresolved.intersection(
                range(first_window, first_window + n_windows)
            )
        )
    ]


def _hash_phrases(length: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(to_strings(batch["text"]), ascii_alphabet())
    phrase_counts = batch["starts"].value_lengths().to_numpy()
    word_offsets = batch["starts"].flatten().to_numpy()
    positions = np.repeat(words.bounds[:-1], phrase_counts) + word_offsets
    return {
        "phrase": ngram_hashes(words.hashes, length)[positions].view(np.int64),
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), phrase_counts),
        "word": word_offsets,
        "start": words.starts[positions].astype(np.int32),
        "end": words.ends[positions + length - 1].astype(np.int32),
    }


def match_phrases(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Return, per `doc_id`, the candidate `phrases` found in an earlier text and their sources."""
    contested_seeds = candidates.filter("contested").select("seed").distinct()
    phrase_starts = (
        lookup_join(candidates, contested_seeds, "seed", "left_semi")
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list("starts"))).alias("starts"))
    )
    # Use a shuffle hash join to avoid sorting the texts.
    phrases = map_slices(
        texts.join(phrase_starts.hint("shuffle_hash"), "doc_id"),
        partial(_hash_phrases, length),
        "phrase long, doc_id long, word int, start int, end int",
    )
    source = F.min(struct("doc_id", "word", "start", "end")).alias("source")
    first_occurrences = (
        phrases.groupBy("phrase")
        .agg(source, F.count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        lookup_join(phrases, first_occurrences, "phrase")
        .filter(col("doc_id") != col("source.doc_id"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("word", "source"))).alias("phrases"))
    )


def merge_phrases_into_passages(
    words: Words, phrases: Records, length: int
) -> Iterator[dict]:
    """Merge overlapping or adjacent phrases with the same source and alignment into passages."""
    runs = []
    for phrase in phrases:
        source = phrase["source"]
        last = runs[-1][1] if runs else None
        if (
            last
            and source["doc_id"] == last["source"]["doc_id"]
            and phrase["word"] - last["word"]
            == source["word"] - last["source"]["word"]
            <= length
        ):
            runs[-1][1] = phrase
            continue
        # In repetitive text, each phrase starts its own run. Drop runs that cover no extra words.
        while len(runs) > 1 and phrase["word"] <= runs[-2][1]["word"] + length:
            runs.pop()
        runs.append([phrase, phrase])
    for first, last in runs:
        yield {
            "start": words.starts[first["word"]],
            "end": words.ends[last["word"] + length - 1],
            "source_doc_id": first["source"]["doc_id"],
            "source_start": first["source"]["start"],
            "source_end": last["source"]["end"],
            "words": last["word"] + length - first["word"],
            "edits": 0,
        }
