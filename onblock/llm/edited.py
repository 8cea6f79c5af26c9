"""Exhaustive search for passages that sparse seeding missed in whole or in part.

Every n-gram of `run_words` words is used as a seed, so every passage contains one. A seed is *open*
if any of its words is not yet covered by a matched passage. A pair of texts is pruned only if it
cannot share a passage that contains an open seed:

1. Passages lie within *spans* (the `stretches` column) that have a high enough density of seeds
   from earlier texts.
2. A passage's source must contain its rarest seed. A common seed is therefore looked up only if it
   is open and could be the rarest, and only in texts where such common seeds are also dense enough.
   This avoids pairing texts that merely share a line.
3. A candidate source must contain enough of the seeds that were looked up.
4. The earliest candidate source of each open seed is aligned first. The rest are aligned only where
   a seed is still open afterwards.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    sort_array,
    struct,
)

from onblock.llm.batches import Records, map_records, map_slices, plain, to_strings
from onblock.llm.hashing import (
    Words,
    ascii_alphabet,
    find_sorted_indices,
    ngram_hashes,
    split_words,
)
from onblock.llm.pair_alignment import Tolerance, align_pair, dense_ranges
from onblock.llm.shared_seeds import Marks, mark_shared_seeds
from onblock.sources.scratch import materialize

# Seeds below this magnitude are always looked up. The threshold only affects performance.
_COMMON_MAGNITUDE = 5
_UNREACHABLE_MAGNITUDE = 64
_QUERY_SPAN_FIELDS = (
    "origin int, hashes binary, uncut binary, common binary, hits_needed int, open_common boolean, "
    "seed array<long>, least_magnitude array<int>, hits array<int>, is_open array<boolean>"
)
_SEEDS_AND_SPANS_FIELDS = (
    "doc_id long, seed array<long>, magnitude array<int>, "
    f"stretches array<struct<{_QUERY_SPAN_FIELDS}>>"
)
_PAIR_FIELDS = (
    "doc_id long, sources array<long>, origin int, hashes binary, open_seeds binary"
)
_ALIGNMENT_FIELDS = (
    "doc_id long, word int, words int, source_doc_id long, edits int, source_start int, "
    "source_end int"
)


def _source_seeds(
    words: Words,
    seeds: np.ndarray,
    marks: Marks,
    passages: Records,
    tolerance: Tolerance,
) -> dict:
    """Return each `seed` that could be part of a source passage, with a `magnitude` bound.

    The bound is the highest magnitude that the passage's rarest seed could have. Ranges copied
    verbatim from an earlier text are skipped, since that text serves as their source.
    """
    exact_copies = [passage for passage in passages if not passage["edits"]]

    def is_original(dense: slice) -> bool:
        first, last = marks.places[remaining[dense][[0, -1]]]
        start = words.starts[first]
        end = words.ends[last + tolerance.run_words - 1]
        return not any(
            copy["start"] <= start and end <= copy["end"] for copy in exact_copies
        )

    bounds, remaining = np.full(len(marks.places), -1, np.int32), np.flatnonzero(
        marks.held_later
    )
    while ranges := list(
        filter(is_original, dense_ranges(marks.places[remaining], tolerance))
    ):
        remaining = np.concatenate([remaining[dense] for dense in ranges])
        bounds[remaining] = magnitude = max(
            marks.magnitudes[remaining].min(), _COMMON_MAGNITUDE - 1
        )
        remaining = remaining[marks.magnitudes[remaining] > magnitude]
    order = np.argsort(-bounds)[: np.count_nonzero(bounds >= 0)]
    unique_seeds, first_idx = np.unique(seeds[marks.places[order]], return_index=True)
    return {"seed": unique_seeds, "magnitude": bounds[order[first_idx]]}


def _min_lookup_magnitudes(
    positions: np.ndarray,
    magnitudes: np.ndarray,
    is_open: np.ndarray,
    tolerance: Tolerance,
) -> np.ndarray:
    """Return, for each seed in a span, the minimum magnitude a source needs to be looked up."""
    thresholds = np.where(
        magnitudes < _COMMON_MAGNITUDE, 0, _UNREACHABLE_MAGNITUDE
    ).astype(np.int32)
    # Seeds that are never looked up can't serve as a passage's rarest seed, so they rank last.
    ranks = np.where(is_open, magnitudes, thresholds)
    for rank in np.unique(ranks[is_open & (ranks >= _COMMON_MAGNITUDE)]):
        eligible = np.flatnonzero(ranks >= rank)
        for dense in dense_ranges(positions[eligible], tolerance):
            indices = eligible[dense]
            thresholds[indices[ranks[indices] == rank]] = magnitudes[indices].min()
    return thresholds


def _query_spans(
    words: Words,
    seeds: np.ndarray,
    marks: Marks,
    passages: Records,
    tolerance: Tolerance,
) -> Iterator[dict]:
    ngram_size = tolerance.run_words
    uncovered = np.ones(len(words.hashes), bool)
    for passage in passages:
        uncovered[
            slice(*np.searchsorted(words.starts, [passage["start"], passage["end"]]))
        ] = False
    is_open = np.convolve(uncovered, np.ones(ngram_size, bool), "valid")
    seen = np.flatnonzero(marks.held_earlier)
    for dense in dense_ranges(marks.places[seen], tolerance):
        positions = marks.places[seen[dense]]
        magnitudes = marks.magnitudes[seen[dense]]
        if not is_open[positions].any():
            continue
        thresholds = _min_lookup_magnitudes(
            positions, magnitudes, is_open[positions], tolerance
        )
        order = np.argsort(thresholds)[
            : np.count_nonzero(thresholds < _UNREACHABLE_MAGNITUDE)
        ]
        query_pos = positions[order]
        common_pos = positions[magnitudes >= _COMMON_MAGNITUDE]
        unique_seeds, first_idx, hits = np.unique(
            seeds[query_pos], return_index=True, return_counts=True
        )
        yield {
            "origin": positions[0],
            "hashes": words.hashes[positions[0] : positions[-1] + ngram_size].tobytes(),
            "uncut": uncovered[positions[0] : positions[-1] + ngram_size].tobytes(),
            "common": (common_pos - positions[0]).tobytes(),
            "hits_needed": tolerance.least_seeds - len(common_pos),
            "open_common": bool(is_open[common_pos].any()),
            "seed": unique_seeds,
            "least_magnitude": thresholds[order[first_idx]],
            "hits": hits.astype(np.int32),
            "is_open": np.isin(unique_seeds, seeds[query_pos[is_open[query_pos]]]),
        }


def _extract_seeds_and_spans(tolerance: Tolerance, batch: pa.RecordBatch) -> Records:
    """Extract each text's source seeds (for later texts) and query spans (against earlier ones)."""
    doc_words = split_words(to_strings(batch["text"]), ascii_alphabet()).by_text()
    results = []
    rows = zip(
        batch["doc_id"].to_pylist(), doc_words, batch["marks"], plain(batch["passages"])
    )
    for doc_id, words, packed_marks, passages in rows:
        marks = Marks.unpacked(packed_marks.values.to_numpy())
        seeds = ngram_hashes(words.hashes, tolerance.run_words).view(np.int64)
        spans = list(_query_spans(words, seeds, marks, passages or [], tolerance))
        source_seeds = _source_seeds(
            words, seeds, marks, passages or [], tolerance.for_sources
        )
        results.append({"doc_id": doc_id, "stretches": spans, **source_seeds})
    return results


def _find_candidate_sources(stretches: DataFrame, doc_seeds: DataFrame) -> DataFrame:
    """Join each query span to the earlier documents (`holders`) that contain enough of its seeds.

    Documents that match the same seeds form one entry. Entries are sorted by earliest document.
    """
    keys = ["doc_id", "origin", "hits_needed", "open_common"]
    query_seeds = posexplode(arrays_zip("seed", "least_magnitude", "hits", "is_open"))
    source_seeds = inline(arrays_zip("seed", "magnitude"))
    return (
        stretches.select(*keys, query_seeds.alias("number", "sought"))
        .select(*keys, "number", "sought.*")
        .join(
            doc_seeds.select(col("doc_id").alias("source_doc_id"), source_seeds), "seed"
        )
        .filter("source_doc_id < doc_id AND magnitude >= least_magnitude")
        .groupBy(*keys, "source_doc_id")
        .agg(
            F.sum("hits").alias("hits"),
            bool_or("is_open").alias("is_open"),
            sort_array(collect_list("number")).alias("numbers"),
        )
        .filter("hits >= hits_needed AND (is_open OR open_common)")
        .repartition("doc_id", "origin")
        .groupBy("doc_id", "origin", "numbers")
        .agg(sort_array(collect_list("source_doc_id")).alias("sources"))
        .groupBy("doc_id", "origin")
        .agg(sort_array(collect_list(struct("sources", "numbers"))).alias("holders"))
        .join(stretches, ["doc_id", "origin"])
        .select("doc_id", "origin", "hashes", "uncut", "common", "seed", "holders")
    )


def _candidate_pairs(
    tolerance: Tolerance, earliest: bool, stretches: Iterator[dict]
) -> Iterator[dict]:
    """Pair parts of each span with the candidate sources that may share them.

    If `earliest` is set, only the earliest source of each open seed is included.
    """
    ngram_size = tolerance.run_words
    for span in stretches:
        origin = span["origin"]
        hashes = np.frombuffer(span["hashes"], np.uint64)
        uncovered = np.frombuffer(span["uncut"], bool).copy()
        for passage in span.get("edited") or []:
            start = passage["word"] - origin
            uncovered[max(start, 0) : max(start + passage["words"], 0)] = False
        is_open = np.convolve(uncovered, np.ones(ngram_size, bool), "valid")
        common_pos = np.frombuffer(span["common"], np.int64)
        seeds = ngram_hashes(hashes, ngram_size).view(np.int64)
        seed_indices = find_sorted_indices(np.array(span["seed"], np.int64), seeds)
        for candidate in span["holders"]:
            # The last entry is a sentinel for seeds that weren't looked up (index -1).
            in_source = np.zeros(len(span["seed"]) + 1, bool)
            in_source[candidate["numbers"]] = True
            may_share = in_source[seed_indices]
            may_share[common_pos] = True
            positions = np.flatnonzero(may_share)
            for dense in _unresolved_ranges(positions, is_open, tolerance):
                yield {
                    "doc_id": span["doc_id"],
                    "sources": (
                        candidate["sources"][:1] if earliest else candidate["sources"]
                    ),
                    "origin": origin + dense.start,
                    "hashes": hashes[
                        dense.start : dense.stop + ngram_size - 1
                    ].tobytes(),
                    "open_seeds": is_open[dense].tobytes(),
                }
                if earliest:
                    is_open[dense] = False


def _unresolved_ranges(
    positions: np.ndarray, is_open: np.ndarray, tolerance: Tolerance
) -> Iterator[slice]:
    """Yield a slice from first to last position for each dense range that has an open seed."""
    if is_open[positions].any():
        for dense in dense_ranges(positions, tolerance):
            if is_open[positions[dense]].any():
                yield slice(positions[dense][0], positions[dense][-1] + 1)


def _align(tolerance: Tolerance, batch: pa.RecordBatch) -> Records:
    ngram_size = tolerance.run_words
    source_ids = batch["source_doc_id"].to_numpy()
    _, first_idx, inverse = np.unique(
        source_ids, return_index=True, return_inverse=True
    )
    sources = list(
        split_words(
            to_strings(batch["text"].take(first_idx)), ascii_alphabet()
        ).by_text()
    )
    source_seeds = [ngram_hashes(source.hashes, ngram_size) for source in sources]
    sorted_seeds = [np.sort(seeds) for seeds in source_seeds]

    # Memoize: in repetitive texts, many pairs have the same seeds or even the same words.
    @cache
    def find_dense_positions(
        seed_mask: bytes, range_tolerance: Tolerance
    ) -> list[np.ndarray]:
        positions = np.flatnonzero(np.frombuffer(seed_mask, bool))
        return [positions[dense] for dense in dense_ranges(positions, range_tolerance)]

    @cache
    def align_to_source(word_hashes: bytes, source_idx: int) -> Records:
        query = np.frombuffer(word_hashes, np.uint64)
        source = sources[source_idx]
        in_query = (
            find_sorted_indices(
                np.sort(ngram_hashes(query, ngram_size)), source_seeds[source_idx]
            )
            >= 0
        )
        if not (
            ranges := find_dense_positions(in_query.tobytes(), tolerance.for_sources)
        ):
            return []
        offset = ranges[0][0]
        excerpt = source.hashes[offset : ranges[-1][-1] + ngram_size]
        return [
            {
                "word": alignment.start,
                "words": alignment.end - alignment.start,
                "edits": alignment.edits,
                "source_start": source.starts[offset + alignment.source_start],
                "source_end": source.ends[offset + alignment.source_end - 1],
            }
            for alignment in align_pair(query.tolist(), excerpt.tolist(), tolerance)
        ]

    results = []
    for row, source_idx in zip(
        plain(batch.drop_columns("text").to_struct_array()), inverse.tolist()
    ):
        hashes = np.frombuffer(row["hashes"], np.uint64)
        is_open = np.frombuffer(row["open_seeds"], bool)
        in_source = (
            find_sorted_indices(
                sorted_seeds[source_idx], ngram_hashes(hashes, ngram_size)
            )
            >= 0
        )
        pair = {"doc_id": row["doc_id"], "source_doc_id": row["source_doc_id"]}
        results += [
            passage | pair | {"word": row["origin"] + positions[0] + passage["word"]}
            for positions in find_dense_positions(in_source.tobytes(), tolerance)
            if is_open[positions].any()
            for passage in align_to_source(
                hashes[positions[0] : positions[-1] + ngram_size].tobytes(), source_idx
            )
        ]
    return results


def _group_passages_by_doc(alignments: DataFrame) -> DataFrame:
    passage = struct(
        "source_doc_id", "word", "words", "edits", "source_start", "source_end"
    )
    return (
        alignments.groupBy("doc_id", "word", "words")
        .agg(F.min(passage).alias("passage"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("passage")).alias("edited"))
    )


def match_edited(texts: DataFrame, known: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return, per `doc_id`, `edited` passages that may add to its known ones, sorted by source."""
    marks = materialize(mark_shared_seeds(texts, tolerance))
    marked = texts.join(marks, "doc_id").join(known, "doc_id", "left")
    doc_seeds = materialize(
        map_slices(
            marked,
            partial(_extract_seeds_and_spans, tolerance),
            _SEEDS_AND_SPANS_FIELDS,
        )
    )
    spans = doc_seeds.select("doc_id", inline("stretches"))
    candidates = materialize(_find_candidate_sources(spans, doc_seeds))
    sources = texts.withColumnRenamed("doc_id", "source_doc_id")

    def align(df: DataFrame, earliest: bool) -> DataFrame:
        pairs = map_records(
            df, partial(_candidate_pairs, tolerance, earliest), _PAIR_FIELDS
        )
        pairs = pairs.withColumn("source_doc_id", explode("sources")).drop("sources")
        pairs_with_text = pairs.join(sources, "source_doc_id")
        return map_slices(
            pairs_with_text, partial(_align, tolerance), _ALIGNMENT_FIELDS
        )

    first_pass = materialize(align(candidates, earliest=True))
    second_pass = align(
        candidates.join(_group_passages_by_doc(first_pass), "doc_id", "left"),
        earliest=False,
    )
    return _group_passages_by_doc(first_pass.union(second_pass))
