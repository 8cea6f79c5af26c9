"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce each text to *seeds* (minimizers): the word k-gram with the smallest hash in each sliding
   window. Identical passages therefore produce identical seeds.
2. Join each seed to its first occurrence in the corpus only. The match count is then linear rather
   than quadratic in the number of copies, and finding the first allows partial aggregation.
3. Chain the matches for each document pair.
4. Fetch the source text around each chain and align it word by word.
5. Match the ranges that no chain resolves again, using whole phrases.
6. Search the remaining words exhaustively, with a short seed at every word. The earlier steps have
   already handled exact and lightly edited copies cheaply, regardless of their number.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    substring,
)

from onblock.llm.batches import (
    Columns,
    Records,
    to_list_array,
    map_slices,
    plain,
    small_batches,
    to_strings,
)
from onblock.llm.chaining import MIN_RESYNC_WORDS, align_chain, chain_anchors
from onblock.llm.contested import (
    PHRASE_CANDIDATE_FIELDS,
    SharedSeed,
    find_phrase_candidates,
    match_phrases,
    merge_phrases_into_passages,
    covered_window_ranges,
)
from onblock.llm.documents import select_id_and_text, deduplicate_by_id
from onblock.llm.edited import match_edited
from onblock.llm.hashing import (
    Words,
    ascii_alphabet,
    splitmix64,
    ngram_hashes,
    split_words,
)
from onblock.llm.pair_alignment import Tolerance
from onblock.operators.screening import bloom_anti_join
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize, materialize_last, short_lived_shuffles

_PASSAGE_FIELDS = "start int, end int, source_doc_id long, source_start int, source_end int, words int, edits int"
_PASSAGES = f"array<struct<{_PASSAGE_FIELDS}>>"
_RESULT_FIELDS = f"doc_id long, text string, removed_words long, passages {_PASSAGES}"
_CHAIN_FIELDS = "source_doc_id long, offsets array<int>, source_offsets array<int>"
_SEED_TYPES = {
    "seed": "long",
    "offset": "int",
    "is_first": "boolean",
    "first_window": "int",
    "n_windows": "int",
}


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and search settings for passage deduplication.

    A passage must meet `min_words` and `min_identity`. It starts and ends with a run of matching
    words (three by default) and has at most `max_gap_edits` edits between consecutive runs.

    The remaining settings control the sparse search, which runs before the exhaustive search.
    Any exact match of `seed_words + window - 1` words contains a seed, so by default a 50-word
    match contains at least three. Each seed extends a chain by `reach` characters, and alignment
    searches the same distance past both ends of a chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap_edits: int = 10
    seed_words: int = 8
    window: int = 14
    min_seeds: int = 2
    reach: int = 1000

    def __post_init__(self) -> None:
        if min(self.seed_words, self.window, self.phrase_windows) < 1:
            raise ValueError(
                "seed_words and window must be positive and fit into min_words."
            )

    @property
    def phrase_windows(self) -> int:
        """The number of windows in a minimum-length passage."""
        return self.min_words - self.seed_words - self.window + 2

    @property
    def tolerance(self) -> Tolerance:
        """The match thresholds, with a run length guaranteed for any distribution of edits."""
        intact = self.min_words * self.min_identity
        run_words = max(
            min(ceil(intact / (self.min_words - intact + 1)), MIN_RESYNC_WORDS), 1
        )
        return Tolerance(
            self.min_words, self.min_identity, self.max_gap_edits, run_words
        )


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's leftmost minimum index, comparing the top 32 bits after rehashing."""
    minima = splitmix64(hashes) >> np.uint64(32) << np.uint64(32)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        shift = min(width, window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    return minima.astype(np.uint32).astype(np.int64)


def _count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return counts


def _extract_seeds(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    words = split_words(to_strings(batch["text"]), ascii_alphabet())
    hashes = ngram_hashes(words.hashes, rules.seed_words)
    windows = np.flatnonzero(words.words_left() >= rules.seed_words + rules.window - 1)
    minimizers = _minimizers(hashes, rules.window)[windows]
    word_indices = words.numbers()
    changes = np.flatnonzero(np.diff(minimizers, prepend=-1))
    positions = minimizers[changes]
    seeds = hashes[positions].view(np.int64)
    text_ids = words.text_numbers()[positions]
    # In highly repetitive text every position is a minimizer, so keep only one per window.
    dedup_keys = [seeds, text_ids, word_indices[positions] // rules.window]
    is_new = np.diff(dedup_keys, prepend=-1).any(axis=0)
    positions = positions[is_new]
    seeds = seeds[is_new]
    text_ids = text_ids[is_new]
    changes = changes[is_new]

    # Emit a seed that repeats within a text twice: unchanged, to match first occurrences, and
    # salted with its occurrence index, so that repetitive texts match at a consistent offset.
    repeats = _count_prior_occurrences(seeds + text_ids)
    rows = np.repeat(np.arange(len(seeds)), 1 + (repeats > 0))
    is_first = np.diff(rows, prepend=-1) > 0
    positions = positions[rows]
    seeds = seeds[rows] + is_first * repeats[rows]
    bounds = np.searchsorted(positions, words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "seed": to_list_array(bounds, seeds),
        "offset": to_list_array(bounds, words.starts[positions].astype(np.int32)),
        "is_first": to_list_array(bounds, is_first),
        "first_window": to_list_array(
            bounds, word_indices[windows[changes]][rows].astype(np.int32)
        ),
        "n_windows": to_list_array(
            bounds, np.diff(changes, append=len(minimizers))[rows].astype(np.int32)
        ),
    }


def _build_chains(
    doc_id: int, seeds: list[SharedSeed], rules: PassageRules
) -> list[list[SharedSeed]]:
    by_source = defaultdict(dict)
    for seed in seeds:
        by_source[seed.source_doc_id][seed.offset, seed.source_offset] = seed
    return [
        [anchors[anchor] for anchor in chain]
        for source, anchors in by_source.items()
        if source != doc_id and len(anchors) >= rules.min_seeds
        for chain in chain_anchors(list(anchors), 2 * rules.reach)
        if len(chain) >= rules.min_seeds
    ]


def _resolved_window_ranges(
    chains: list[list[SharedSeed]], rules: PassageRules
) -> list[list[int]]:
    """Return the window ranges fully enclosed by chained seeds on the same alignment diagonal.

    The outermost windows are excluded: they extend to words that may only match another source.
    """
    margin = rules.window - 1
    return [
        [start + margin, end - margin]
        for chain in chains
        for _, diagonal_seeds in groupby(
            chain, lambda seed: seed.offset - seed.source_offset
        )
        for start, end in covered_window_ranges(
            diagonal_seeds, rules.phrase_windows + 2 * margin
        )
    ]


def _find_chains_and_candidates(rules: PassageRules, batch: pa.RecordBatch) -> Records:
    matches = batch["matches"]
    columns = (field.to_numpy().tolist() for field in matches.flatten().flatten())
    all_seeds, results = map(SharedSeed, *columns), []
    for doc_id, count in zip(
        batch["doc_id"].to_pylist(), matches.value_lengths().to_pylist()
    ):
        seeds = list(islice(all_seeds, count))
        chains = _build_chains(doc_id, seeds, rules)
        candidates = find_phrase_candidates(
            doc_id, seeds, _resolved_window_ranges(chains, rules), rules.phrase_windows
        )
        chain_records = [
            {
                "source_doc_id": chain[0].source_doc_id,
                "offsets": [seed.offset for seed in chain],
                "source_offsets": [seed.source_offset for seed in chain],
            }
            for chain in chains
        ]
        if chains or candidates:
            results.append(
                {"doc_id": doc_id, "chains": chain_records, "leads": candidates}
            )
    return results


def _match_seeds(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the seed `chains` and unresolved phrase candidates (`leads`) for each `doc_id`."""
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SEED_TYPES.items()
    )
    doc_seeds = materialize(
        map_slices(
            texts, partial(_extract_seeds, rules), f"doc_id long, {array_fields}"
        )
    )
    seeds = doc_seeds.select("doc_id", inline(arrays_zip(*_SEED_TYPES)))
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_doc_id"),
            min_by("offset", "doc_id").alias("source_offset"),
            F.count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    matches = (
        lookup_join(seeds, first_occurrences, "seed")
        .groupBy("doc_id")
        .agg(collect_list(struct(*SharedSeed._fields)).alias("matches"))
    )
    return map_slices(
        matches,
        partial(_find_chains_and_candidates, rules),
        f"doc_id long, chains array<struct<{_CHAIN_FIELDS}>>, leads array<struct<{PHRASE_CANDIDATE_FIELDS}>>",
        sized_by="matches",
    )


def _chain_to_passages(
    words: Words, source: Words, chain: dict, rules: PassageRules
) -> Iterator[dict]:
    excerpt_start = chain["origin"]
    anchors = zip(
        np.searchsorted(words.starts, chain["offsets"]).tolist(),
        np.searchsorted(
            source.starts + excerpt_start, chain["source_offsets"]
        ).tolist(),
    )
    sequences = words.hash_list, source.hash_list
    for match in align_chain(
        *sequences, list(anchors), rules.min_identity, rules.max_gap_edits
    ):
        if match.end - match.start >= rules.min_words:
            yield {
                "start": words.starts[match.start],
                "end": words.ends[match.end - 1],
                "source_doc_id": chain["source_doc_id"],
                "source_start": excerpt_start + source.starts[match.source_start],
                "source_end": excerpt_start + source.ends[match.source_end - 1],
                "words": match.end - match.start,
                "edits": match.edits,
            }


def _cut(text: str, words: Words, passages: Records) -> tuple[str, int]:
    """Remove passages and their trailing whitespace. Return the text and the removed word count."""
    segments = []
    cursor = 0
    next_word = 0
    n_removed = 0
    for passage in passages:
        start, end = np.searchsorted(words.starts, [passage["start"], passage["end"]])
        if end > next_word:
            segments.append(text[cursor : passage["start"]])
            n_removed += end - max(start, next_word)
            cursor = words.starts[end] if end < len(words.starts) else len(text)
            next_word = end
    return "".join([*segments, text[cursor:]]), n_removed


def _merge_additional_passages(
    aligned: Records, extra: Iterator[dict], text_length: int
) -> Records:
    """Deduplicate and sort passages, dropping `extra` ones that `aligned` already fully covers."""
    covered = np.zeros(text_length, bool)
    for passage in aligned:
        covered[passage["start"] : passage["end"]] = True
    added = [
        passage
        for passage in extra
        if not covered[passage["start"] : passage["end"]].all()
    ]
    distinct = {tuple(passage.values()): passage for passage in aligned + added}
    return [distinct[key] for key in sorted(distinct)]


def _align(rules: PassageRules, batch: pa.RecordBatch) -> Records:
    ids = batch["doc_id"].to_pylist()
    texts = to_strings(batch["text"])
    results = []
    for doc_id, text, *matches in zip(
        ids, texts, plain(batch["chains"]), plain(batch["phrases"])
    ):
        chains, phrases = (records or [] for records in matches)
        excerpts = [chain["excerpt"].decode(errors="replace") for chain in chains]
        words, *sources = split_words([text, *excerpts], ascii_alphabet()).by_text()
        aligned = [
            passage
            for source, chain in zip(sources, chains)
            for passage in _chain_to_passages(words, source, chain, rules)
        ]
        extra = merge_phrases_into_passages(words, phrases, rules.min_words)
        results.append(
            {
                "doc_id": doc_id,
                "passages": _merge_additional_passages(aligned, extra, len(text)),
            }
        )
    return results


def _match_sparse_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the `passages` found by sparse seed chaining and phrase matching for each `doc_id`."""
    matched = materialize_last(partial(_match_seeds, texts, rules))
    chains = matched.select("doc_id", inline("chains"))
    phrases = match_phrases(
        texts, matched.select("doc_id", inline("leads")), rules.min_words
    )
    start = greatest(col("source_offsets")[0] - rules.reach, lit(0))
    length = element_at("source_offsets", -1) + rules.reach - start
    excerpt = substring("text", start + 1, length).cast("binary").alias("excerpt")
    chain = struct(
        "source_doc_id", "offsets", "source_offsets", start.alias("origin"), excerpt
    )
    with_excerpts = (
        chains.join(texts.alias("source"), col("source_doc_id") == col("source.doc_id"))
        .groupBy(chains["doc_id"])
        .agg(collect_list(chain).alias("chains"))
    )
    return map_slices(
        texts.join(with_excerpts.join(phrases, "doc_id", "full"), "doc_id"),
        partial(_align, rules),
        f"doc_id long, passages {_PASSAGES}",
    )


def _merge_edited_passages(known: Records, edited: Records, words: Words) -> Records:
    """Add edited passages that cover new words, drop passages they contain, and sort by span."""
    passages, covered = known, np.zeros(words.ends[-1], bool)
    for passage in known:
        covered[passage["start"] : passage["end"]] = True
    for passage in edited:
        word_range = slice(passage["word"], passage["word"] + passage["words"])
        if not covered[words.starts[word_range]].all():
            start, end = words.starts[word_range][0], words.ends[word_range][-1]
            covered[start:end] = True
            passages = [
                other
                for other in passages
                if other["start"] < start or other["end"] > end
            ]
            passages.append(passage | {"start": start, "end": end})
    return sorted(passages, key=itemgetter("start", "end"))


def _remove_passages(batch: pa.RecordBatch) -> Records:
    ids = batch["doc_id"].to_pylist()
    texts = to_strings(batch["text"])
    results = []
    for doc_id, text, *matches in zip(
        ids, texts, plain(batch["passages"]), plain(batch["edited"])
    ):
        known, edited = (records or [] for records in matches)
        passages, n_removed = [], 0
        if known or edited:
            words = split_words([text], ascii_alphabet())
            passages = _merge_edited_passages(known, edited, words)
            text, n_removed = _cut(text, words, passages)
        results.append(
            {
                "doc_id": doc_id,
                "text": text,
                "removed_words": n_removed,
                "passages": passages,
            }
        )
    return results


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `removed_words` and removed `passages` per document.

    A passage is kept in the document with the smallest id. Other documents report its span and its
    source span as end-exclusive code point offsets; spans may overlap. Words are split on ASCII
    whitespace and compared with ASCII case folding. Repeats confined to one document are kept.

    Null text is treated as empty. Rows with a null id are dropped, and rows with the same id are
    deduplicated, keeping the lexicographically greatest text.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        known = materialize_last(partial(_match_sparse_passages, texts, rules))
        edited = materialize_last(partial(match_edited, texts, known, rules.tolerance))
        matched_docs = texts.join(known.join(edited, "doc_id", "full"), "doc_id")
        cleaned_docs = materialize(
            map_slices(matched_docs, _remove_passages, _RESULT_FIELDS)
        )
    unmatched_docs = bloom_anti_join(texts, cleaned_docs.select("doc_id")).select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        lit(0).cast("long").alias("removed_words"),
        array().cast(_PASSAGES).alias("passages"),
    )
    return cleaned_docs.unionByName(unmatched_docs)
