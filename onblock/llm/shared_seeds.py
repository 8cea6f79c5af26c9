"""Mark the start positions of seeds (word n-grams) that also occur in another document.

There is one seed per word, so seeds are shuffled as bucketed arrays of fingerprints. A fingerprint
collision only causes a false-positive mark. Marks are also packed for the shuffle back, by
document group.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from onblock.llm.batches import (
    Columns,
    Records,
    to_list_array,
    map_groups,
    map_slices,
    to_strings,
)
from onblock.llm.hashing import ascii_alphabet, splitmix64, ngram_hashes, split_words
from onblock.llm.pair_alignment import Tolerance, dense_ranges

_TEXT_BYTES_PER_BUCKET = 8 << 20
# Maximum fan-out per shuffle, which keeps the marks packed in a small number of large rows.
_FAN_OUT = 256
_GROUP_FIELDS = "group long, marks array<long>, doc_ids array<long>, sizes array<int>"


class Marks(NamedTuple):
    """Shared seeds: word position, log2 count, and whether earlier or later documents have them."""

    places: np.ndarray
    magnitudes: np.ndarray
    held_earlier: np.ndarray
    held_later: np.ndarray

    def packed(self) -> np.ndarray:
        """Bit-pack each mark into one integer that sorts by position."""
        return (
            self.places << 8
            | self.magnitudes << 2
            | self.held_earlier << 1
            | self.held_later
        )

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> "Marks":
        """Decode the integers produced by `packed`."""
        return cls(packed >> 8, packed >> 2 & 63, packed & 2 > 0, packed & 1 > 0)


def _bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _bucket_seeds(width: int, n_buckets: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(to_strings(batch["text"]), ascii_alphabet())
    positions = np.flatnonzero(words.words_left() >= width)
    seeds = ngram_hashes(words.hashes, width)[positions]
    buckets = ((seeds >> np.uint64(32)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    positions = positions[order]
    buckets = buckets[order].astype(np.int64)
    doc_indices = words.text_numbers()[positions]
    bucket_offsets = _bounds(buckets)
    doc_offsets = _bounds(buckets << 32 | doc_indices)
    doc_list_offsets = np.searchsorted(doc_offsets, bucket_offsets)
    return {
        "bucket": buckets[bucket_offsets[:-1]],
        "fingerprints": to_list_array(bucket_offsets, seeds[order].astype(np.int32)),
        "places": to_list_array(
            bucket_offsets, words.numbers()[positions].astype(np.int32)
        ),
        "doc_ids": to_list_array(
            doc_list_offsets, batch["doc_id"].to_numpy()[doc_indices[doc_offsets[:-1]]]
        ),
        "sizes": to_list_array(doc_list_offsets, np.diff(doc_offsets).astype(np.int32)),
    }


def _flatten_columns(rows: pa.Table | pa.RecordBatch, key: str) -> list[np.ndarray]:
    return [
        pc.list_flatten(column).to_numpy() for column in rows.drop_columns(key).columns
    ]


def _partition_into_groups(
    n_groups: int, ids: np.ndarray, marks: np.ndarray
) -> Columns:
    """Pack marks into one row per document group. A multiple of `n_groups` subdivides each group."""
    groups = (splitmix64(ids) % n_groups).astype(np.min_scalar_type(n_groups))
    order = np.argsort(groups, kind="stable")
    groups = groups[order].astype(np.int64)
    ids = ids[order]
    group_offsets = _bounds(groups)
    doc_offsets = _bounds(ids)
    doc_list_offsets = np.searchsorted(doc_offsets, group_offsets)
    return {
        "group": groups[group_offsets[:-1]],
        "marks": to_list_array(group_offsets, marks[order]),
        "doc_ids": to_list_array(doc_list_offsets, ids[doc_offsets[:-1]]),
        "sizes": to_list_array(doc_list_offsets, np.diff(doc_offsets).astype(np.int32)),
    }


def _mark_bucket_seeds(n_groups: int, bucket: pa.Table) -> Columns:
    fingerprints, positions, ids, sizes = _flatten_columns(bucket, "bucket")
    ids, order = np.repeat(ids, sizes), np.argsort(fingerprints)
    offsets = _bounds(fingerprints[order])
    counts = np.diff(offsets)
    seed_ids = np.empty(len(ids), np.int64)
    seed_ids[order] = np.repeat(np.arange(len(counts)), counts)
    min_ids, max_ids = (
        ufunc.reduceat(ids[order], offsets[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_shared = (min_ids < max_ids)[seed_ids]
    ids, seed_ids, positions = (
        ids[is_shared],
        seed_ids[is_shared],
        positions[is_shared].astype(np.int64),
    )
    log_counts = np.log2(counts[seed_ids]).astype(np.int64)
    marks = Marks(
        positions, log_counts, min_ids[seed_ids] < ids, max_ids[seed_ids] > ids
    )
    return _partition_into_groups(n_groups, ids, marks.packed())


def _split_marks_by_group(n_groups: int, batch: pa.RecordBatch) -> Columns:
    marks, ids, sizes = _flatten_columns(batch, "group")
    return _partition_into_groups(n_groups, np.repeat(ids, sizes), marks)


def _filter_dense_marks(tolerance: Tolerance, group: pa.Table) -> Records:
    all_marks, ids, sizes = _flatten_columns(group, "group")
    ids, results = np.repeat(ids, sizes), []
    order = np.argsort(ids)
    for start, end in pairwise(_bounds(ids[order]).tolist()):
        marks = np.sort(all_marks[order[start:end]])
        if dense_marks := [
            marks[span]
            for span in dense_ranges(Marks.unpacked(marks).places, tolerance)
        ]:
            results.append(
                {"doc_id": ids[order[start]], "marks": np.concatenate(dense_marks)}
            )
    return results


def mark_shared_seeds(docs: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the sorted, packed `marks` per `doc_id` that are dense enough for a passage or source."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    bucketed = map_slices(
        docs,
        partial(_bucket_seeds, tolerance.run_words, n_buckets),
        "bucket long, fingerprints array<int>, places array<int>, doc_ids array<long>, "
        "sizes array<int>",
    )
    n_groups = min(n_buckets, _FAN_OUT)
    marks = map_groups(
        bucketed, ["bucket"], partial(_mark_bucket_seeds, n_groups), _GROUP_FIELDS
    )
    while n_groups < n_buckets:
        n_groups *= min(math.ceil(n_buckets / n_groups), _FAN_OUT)
        rebalanced = marks.hint("rebalance", "group").sortWithinPartitions("group")
        marks = map_slices(
            rebalanced,
            partial(_split_marks_by_group, n_groups),
            _GROUP_FIELDS,
            sized_by="marks",
        )
    filter_dense = partial(_filter_dense_marks, tolerance.for_sources)
    return map_groups(marks, ["group"], filter_dense, "doc_id long, marks array<long>")
