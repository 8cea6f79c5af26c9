"""Test extendible hashing against a reference that splits buckets recursively."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, octet_length, xxhash64

from onblock.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents
from tests.rows import values

LIMIT = 1000


def _split(rows: list[tuple[str, int, int]], prefix: str = "") -> dict[int, str]:
    """Map each document ID to its bucket's hash prefix, given (hash bits, ID, size) rows."""
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= LIMIT:
        return {doc_id: prefix for _, doc_id, _ in rows}
    buckets = [[row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"]
    return _split(buckets[0], prefix + "0") | _split(buckets[1], prefix + "1")


def test_splits_only_oversized_buckets(spark):
    sizes = [n % 40 for n in range(300)] + [450] * 60 + [LIMIT // 2, 100_000]
    docs = documents(spark, [(n, "é" * size) for n, size in enumerate(sizes)])
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    expected = _split(docs.select(hash_bits, "doc_id", octet_length("text")).collect())
    assert dict(values(assign_shards(docs, LIMIT), "doc_id", "hash_prefix")) == expected


def test_write_shards_preserves_rows_and_respects_size_limit_with_duplicates(
    spark, tmp_path
):
    rows = [(1, "x" * 100)] * 60 + [(None, "y" * 100)] * 30 + [(2, None), (3, "")]
    docs = documents(spark, rows).withColumn("shard", lit("theirs"))
    written_rows = write_shards(docs, f"{tmp_path}/shards", LIMIT).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {row["row"] for row in written_rows} == {"extra"}
    shard_sizes = Counter()
    for row in written_rows:
        shard_sizes[row.shard] += len(row.text or "")
    assert all(
        row.shard_bytes == shard_sizes[row.shard] <= LIMIT for row in written_rows
    )
    assert len(list(Path(tmp_path).glob("shards/shard=*/*.parquet"))) == len(
        shard_sizes
    )
