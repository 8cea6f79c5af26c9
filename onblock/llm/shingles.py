"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Sets are stored compactly. Shingles unique to one document are only counted. Shingles that occur in
exactly the same documents are interchangeable in every comparison, so they are merged into one
*run*, identified by a hash of those documents' IDs and weighted by its shingle count. Two
near-duplicates therefore need only a run or two, regardless of length.

Shingles are shuffled to their buckets in packed blocks, at about nine bytes per shingle. The most
frequent (hot) shingles would skew the buckets, so a first pass detects them and they are
partitioned by document instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline

from onblock.llm.batches import (
    Columns,
    Records,
    to_list_array,
    map_groups,
    map_slices,
    to_strings,
)
from onblock.llm.hashing import (
    ascii_alphabet,
    find_sorted_indices,
    splitmix64,
    ngram_hashes,
    split_words,
)
from onblock.sources.scratch import materialize

_SHINGLES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 256
_MIN_BATCH_FREQUENCY = 3
_MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as `sizes` (doc_id, size) and `runs` (doc_id, frequency, run, weight)."""

    sizes: DataFrame
    runs: DataFrame


def _iter_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words = split_words(to_strings(batch["text"]), ascii_alphabet())
    ngrams = ngram_hashes(words.hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield ngram_hashes(words.hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(ngrams[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _flatten_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, list[int]]:
    """Return the documents' concatenated shingle sets and the size of each set."""
    sets = list(_iter_shingle_sets(batch, width))
    return np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]


def _compute_shingle_stats(width: int, batch: pa.RecordBatch) -> Columns:
    """Compute each document's set size. The last row also lists the batch's frequent shingles."""
    shingles, sizes = _flatten_shingle_sets(batch, width)
    distinct, counts = np.unique(shingles, return_counts=True)
    is_frequent = counts >= _MIN_BATCH_FREQUENCY
    offsets = np.append(np.zeros(len(sizes), int), is_frequent.sum())
    return {
        "doc_id": batch["doc_id"],
        "size": sizes,
        "shingle": to_list_array(offsets, distinct[is_frequent]),
        "sightings": to_list_array(offsets, counts[is_frequent]),
    }


def _broadcast_hot_shingles(stats: DataFrame, hot_frequency: int) -> Broadcast:
    """Broadcast up to 16 MB of sorted hot shingles and counts. The choice never affects results."""
    hot_shingles = (
        stats.select(inline(arrays_zip("shingle", "sightings")))
        .groupBy("shingle")
        .agg(F.sum("sightings").alias("frequency"))
        .filter(col("frequency") >= hot_frequency)
        .orderBy(desc("frequency"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return stats.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in hot_shingles.columns]
    )


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode and compress IDs. Deltas are small, so their high bytes form long zero runs."""
    byte_planes = np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack_ids(packed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), np.int64).cumsum()


def _blocks(width: int, buckets: int, hot: Broadcast, batch: pa.RecordBatch) -> Records:
    shingles, sizes = _flatten_shingle_sets(batch, width)
    ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
    keys = np.where(find_sorted_indices(hot.value[0], shingles) >= 0, ids, shingles)
    target_buckets = (splitmix64(keys) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(target_buckets, kind="stable")
    bucket_ids, starts = np.unique(target_buckets[order], return_index=True)
    return [
        {
            "bucket": bucket_id,
            "shingles": shingles[indices].tobytes(),
            "ids": _pack_ids(ids[indices]),
        }
        for bucket_id, indices in zip(bucket_ids.tolist(), np.split(order, starts[1:]))
    ]


def _count_bucket_runs(hot: Broadcast, blocks: pa.Table) -> Columns:
    packed = blocks["shingles"].to_pylist()
    shingles = np.frombuffer(b"".join(packed), np.int64)
    ids = np.concatenate(
        list(map(_unpack_ids, blocks["ids"].to_pylist(), map(len, packed)))
    )
    order = np.argsort(shingles)
    shingles, ids = shingles[order], ids[order]

    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    doc_counts = np.diff(starts, append=len(shingles))
    runs = np.add.reduceat(splitmix64(ids), starts).view(np.int64)
    frequencies = doc_counts.copy()
    hot_shingles, hot_frequencies = hot.value
    hot_indices = find_sorted_indices(hot_shingles, shingles[starts])
    is_hot = hot_indices >= 0
    runs[is_hot] = hot_shingles[hot_indices[is_hot]]
    frequencies[is_hot] = hot_frequencies[hot_indices[is_hot]]

    is_shared = frequencies > 1
    entries = pa.table(
        {
            "doc_id": ids[np.repeat(is_shared, doc_counts)],
            "frequency": np.repeat(frequencies[is_shared], doc_counts[is_shared]),
            "run": np.repeat(runs[is_shared], doc_counts[is_shared]),
        }
    )
    run_counts = entries.group_by(entries.column_names, use_threads=False)
    run_counts = run_counts.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
    return {name: run_counts[name].combine_chunks() for name in run_counts.column_names}


def build_shingle_sets(docs: DataFrame, width: int, hot_frequency: int) -> ShingleSets:
    """Build each document's shingle set. Requires a unique, non-null `doc_id` and non-null `text`."""
    schema = "doc_id long, size long, shingle array<long>, sightings array<long>"
    stats = materialize(
        map_slices(docs, partial(_compute_shingle_stats, width), schema)
    )
    hot = _broadcast_hot_shingles(stats, hot_frequency)
    total_shingles = stats.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))

    schema = "bucket int, shingles binary, ids binary"
    blocks = map_slices(docs, partial(_blocks, width, n_buckets, hot), schema)
    schema = "doc_id long, frequency long, run long, weight long"
    partial_runs = map_groups(
        blocks, ["bucket"], partial(_count_bucket_runs, hot), schema
    )
    runs = partial_runs.groupBy("doc_id", "frequency", "run").agg(
        F.sum("weight").alias("weight")
    )
    return ShingleSets(stats.select("doc_id", "size"), runs)
