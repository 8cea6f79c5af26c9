"""Find benchmark items in documents, allowing a few word substitutions, insertions or deletions.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment unchanged. Exact segment hits are found by hash, and the surrounding
words are verified with Myers's edit distance. No match within the edit budget is missed.

Thousands of items may share a segment, such as a common instruction, so the items for each hit are
prefiltered in bulk: every item word that doesn't occur near the hit costs at least one edit.

An item with few words but many letters, as in scripts without spaces, is a single segment that must
match exactly. It is matched at character level, since a text may join it to the adjacent words.

The search never shuffles documents. The benchmark is broadcast in size-controlled blocks, and the
corpus is scanned once per block.
"""

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from onblock.llm.batches import Records, map_slices, to_strings
from onblock.llm.documents import pack_row, text_or_empty
from onblock.llm.edit_distance import best_match
from onblock.llm.hashing import (
    SPACE,
    Words,
    code_points,
    letter_alphabet,
    find_sorted_indices,
    ngram_hashes,
    split_words,
)
from onblock.sources.scratch import materialize

log = logging.getLogger(__name__)

_MATCH_FIELDS = "item_id long, edits int, start int, end int"
_PREFILTER_BITS = 24
_PREFILTER_SHIFT = np.uint64(64 - _PREFILTER_BITS)
_SIGNATURE_BYTES = 64
_LETTERS_PER_WIDE_CHAR = 4
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching benchmark items.

    An item of n words allows n * `error_percent` // 100 word-level edits. Items with fewer than
    `min_words` words must match exactly. If they also have fewer than `min_letters` letters, they
    are too generic to indicate contamination, so they are skipped and their count is logged. A wide
    character, such as a Chinese one, counts as four letters. `block_bytes` is the target size of
    benchmark text per broadcast and does not affect results.
    """

    error_percent: int = 20
    min_words: int = 5
    block_bytes: int = 16 << 20
    min_letters: int = 25

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words positive."
            )

    def budget(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `n_words` words."""
        return n_words * self.error_percent // 100


def _bit_signatures(
    hashes: np.ndarray, row_indices: np.ndarray | int, n_rows: int
) -> np.ndarray:
    """Build a bitset for each row by setting one bit per word hash."""
    byte_indices, bit_indices = np.divmod(
        hashes.view(np.int64) % (8 * _SIGNATURE_BYTES), 8
    )
    signatures = np.zeros((n_rows, _SIGNATURE_BYTES), np.uint8)
    np.bitwise_or.at(
        signatures, (row_indices, byte_indices), (1 << bit_indices).astype(np.uint8)
    )
    return signatures


def _letters_with_offsets(text: str) -> tuple[str, np.ndarray]:
    """Return the lowercased text without separators, and the original offset of each letter."""
    letters = letter_alphabet().take(code_points(text))
    offsets = np.flatnonzero(letters != SPACE)
    return letters[offsets].tobytes().decode("utf-32-le"), offsets


class _ExactIndex:
    """Exact-match index of items with few words but enough letters, keyed by prefix hash."""

    def __init__(self, items: list[tuple[int, str]], min_letters: int) -> None:
        self._item_ids = defaultdict(list)
        self.skipped = 0
        for item_id, text in items:
            letters, _ = _letters_with_offsets(text)
            widths = map(unicodedata.east_asian_width, letters)
            weighted_length = sum(
                _LETTERS_PER_WIDE_CHAR if width == "W" else 1 for width in widths
            )
            if letters and weighted_length >= min_letters:
                self._item_ids[letters].append(item_id)
            else:
                self.skipped += 1
        self._head_length = min(map(len, self._item_ids), default=0)
        self._lengths = defaultdict(set)
        for letters in self._item_ids:
            self._lengths[self._heads_in(letters)[0]].add(len(letters))
        self._heads = np.array(sorted(self._lengths), np.uint64)

    def _heads_in(self, letters: str) -> np.ndarray:
        return ngram_hashes(code_points(letters).astype(np.uint64), self._head_length)

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item ID, start, end) for each item's first occurrence in each text."""
        for text_idx, text in enumerate(texts if self._item_ids else []):
            (letters, offsets), first_positions = _letters_with_offsets(text), {}
            prefix_hashes = self._heads_in(letters)
            for pos in np.flatnonzero(
                find_sorted_indices(self._heads, prefix_hashes) >= 0
            ):
                for length in self._lengths[prefix_hashes[pos]]:
                    if (substring := letters[pos : pos + length]) in self._item_ids:
                        first_positions.setdefault(substring, pos)
            for substring, pos in first_positions.items():
                for item_id in self._item_ids[substring]:
                    yield text_idx, item_id, offsets[pos], offsets[
                        pos + len(substring) - 1
                    ] + 1


class _SegmentIndex:
    """Index of the segments in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, rules: MatchRules) -> None:
        texts = to_strings(items["text"])
        words = split_words(texts, letter_alphabet())
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        short = np.flatnonzero(np.diff(words.bounds) < rules.min_words)
        self.exact = _ExactIndex(
            [(self.item_ids[i], texts[i]) for i in short], rules.min_letters
        )
        self._words = words.hashes
        self._bounds = words.bounds
        segments = np.fromiter(self._cut(), np.dtype((np.int64, 3)))
        item_indices, offsets, lengths = segments.T
        self._lengths = np.unique(lengths).tolist()
        hashes = np.empty(len(segments), np.uint64)
        for length in self._lengths:
            starts = (words.bounds[item_indices] + offsets)[lengths == length]
            hashes[lengths == length] = ngram_hashes(words.hashes, length)[starts]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = segments[order, :2]

    def _cut(self) -> Iterator[tuple[int, int, int]]:
        for item_idx, n_words in enumerate(np.diff(self._bounds).tolist()):
            if n_words >= self.rules.min_words:
                n_segments = self.rules.budget(n_words) + 1
                for start, end in pairwise(
                    n_words * i // n_segments for i in range(n_segments + 1)
                ):
                    yield item_idx, start, end - start

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the leading bits of segment hashes; one lookup rejects most positions."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._hashes >> _PREFILTER_SHIFT] = True
        return prefilter

    @cached_property
    def _item_signatures(self) -> np.ndarray:
        sizes = np.diff(self._bounds)
        return _bit_signatures(
            self._words, np.repeat(np.arange(len(sizes)), sizes), len(sizes)
        )

    def _screen(self, postings: np.ndarray, hashes: np.ndarray, pos: int) -> np.ndarray:
        """Filter a segment's postings to the items that may have enough words near the hit."""
        item_indices = postings[:, 0]
        sizes = self._bounds[item_indices + 1] - self._bounds[item_indices]
        budgets = self.rules.budget(sizes)
        radius = (sizes + budgets).max()
        window_bits = _bit_signatures(hashes[max(pos - radius, 0) : pos + radius], 0, 1)
        n_missing = _POPCOUNT_TABLE[
            self._item_signatures[item_indices] & ~window_bits
        ].sum(axis=1)
        return postings[n_missing <= budgets]

    def item(self, item_idx: int) -> list[int]:
        """Return the word hashes of an item."""
        return self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]].tolist()

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, item start) for each prefiltered segment hit, in order."""
        raw_hits = []
        for length in self._lengths:
            ngrams = ngram_hashes(words.hashes, length)
            positions = np.flatnonzero(
                self._sieve.take((ngrams >> _PREFILTER_SHIFT).view(np.int64))
            )
            starts = np.searchsorted(self._hashes, ngrams[positions], "left")
            ends = np.searchsorted(self._hashes, ngrams[positions], "right")
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            raw_hits += np.column_stack([text_indices, positions, starts, ends])[
                starts < ends
            ].tolist()
        for text_idx, pos, start, end in sorted(raw_hits):
            low, high = words.bounds[text_idx : text_idx + 2]
            postings = self._screen(
                self._owners[start:end], words.hashes[low:high], pos - low
            )
            for item_idx, offset in postings.tolist():
                yield text_idx, item_idx, pos - offset

    def candidates(self, words: Words) -> Iterator[tuple[int, int, set[int]]]:
        """Yield candidate starts grouped by text and item, processing one text at a time."""
        for text_idx, hits in groupby(self.hits(words), itemgetter(0)):
            starts_by_item = defaultdict(set)
            for _, item_idx, start in hits:
                starts_by_item[item_idx].add(start)
            yield from (
                (text_idx, item_idx, starts)
                for item_idx, starts in starts_by_item.items()
            )


def _merge_search_ranges(
    starts: set[int], length: int, padding: int
) -> list[list[int]]:
    """Build a padded search range for each candidate start and merge overlapping ranges."""
    merged = []
    for start in sorted(starts):
        if merged and start - padding <= merged[-1][1]:
            merged[-1][1] = start + length + padding
        else:
            merged.append([start - padding, start + length + padding])
    return merged


def _find_batch_matches(shared: Broadcast, batch: pa.RecordBatch) -> Records:
    index = shared.value
    texts = to_strings(batch["text"])
    words = split_words(texts, letter_alphabet())
    keys = batch["text_key"]
    matches = [
        {
            "text_key": keys[i].as_py(),
            "item_id": item_id,
            "edits": 0,
            "start": start,
            "end": end,
        }
        for i, item_id, start, end in index.exact.matches(texts)
    ]
    for text_idx, item_idx, starts in index.candidates(words):
        pattern, range_matches = index.item(item_idx), []
        budget = index.rules.budget(len(pattern))
        for low, high in _merge_search_ranges(starts, len(pattern), budget):
            low = max(low, words.bounds[text_idx])
            high = min(high, words.bounds[text_idx + 1])
            edits, start, end = best_match(pattern, words.hashes[low:high].tolist())
            range_matches.append((edits, low + start, low + end))
        edits, start, end = min(range_matches)
        if edits <= budget:
            matches.append(
                {
                    "text_key": keys[text_idx].as_py(),
                    "item_id": index.item_ids[item_idx],
                    "edits": edits,
                    "start": words.starts[start],
                    "end": words.ends[end - 1],
                }
            )
    return matches


def _broadcast_index_blocks(
    benchmark: DataFrame, rules: MatchRules
) -> Iterator[Broadcast]:
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / rules.block_bytes)
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = _SegmentIndex(block_items.toArrow(), rules)
        if index.exact.skipped:
            log.warning("Skipped %d benchmark items as too short.", index.exact.skipped)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("text_key")


def _matches_by_text(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return matches keyed by text digest, so null and duplicate IDs need no special handling."""
    texts = docs.select(_text_key(), text_or_empty().alias("text"))
    block_dfs = [
        map_slices(
            texts,
            partial(_find_batch_matches, index),
            f"text_key binary, {_MATCH_FIELDS}",
        )
        for index in _broadcast_index_blocks(benchmark, rules)
    ]
    matches = sort_array(collect_set(struct("item_id", "edits", "start", "end")))
    result = (
        reduce(DataFrame.union, block_dfs)
        .groupBy("text_key")
        .agg(matches.alias("matches"))
    )
    return materialize(result)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `matches` for each input row.

    The benchmark must have `item_id` and `text` columns. Words are runs of letters and digits;
    case, punctuation and spacing are ignored. For each item found in a text, `matches` contains the
    minimum `edits` and the first span with that distance, in code points with an exclusive end.

    Null and empty texts on either side never match. Duplicate items count once. Duplicate
    documents each get their own output row.
    """
    matches = _matches_by_text(docs, benchmark, rules)
    empty_matches = array().cast(f"array<struct<{_MATCH_FIELDS}>>")
    return (
        docs.select("doc_id", _text_key())
        .join(matches, "text_key", "left")
        .select(
            "doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce("matches", empty_matches).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    contaminated_keys = _matches_by_text(docs, benchmark, rules).select("text_key")
    keyed_docs = docs.select(pack_row(docs.columns), _text_key())
    return keyed_docs.join(contaminated_keys, "text_key", "left_anti").select("row.*")
