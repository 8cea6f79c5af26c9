"""Indexed web archives that support reading any subset of pages without a full scan.

An archive is a folder with WARC files under `records` and a Parquet table under `index`, which has
each record's file, offset, length, URL and digest. Readers filter the index like any table. The
selected byte ranges are sorted, and nearby ranges are coalesced into a single read.

Every task attempt writes its own files, and the index is committed last. A lost executor may
therefore leave an orphan file, but never causes missing or duplicate records.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    make_valid_utf8,
    octet_length,
    sha1,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from onblock.llm.batches import Records, map_records
from onblock.llm.documents import text_or_empty
from onblock.llm.warc_format import (
    CorruptRecordError,
    format_digest,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    scan_pages,
)
from onblock.sources import files
from onblock.sources.scratch import local_rows, materialize

_PAGE_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_INDEX_SCHEMA = f"{_PAGE_FIELDS}, url string, file string, offset long, length long"
_BYTES_PER_READ = 8 << 20


def _open_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_files(
    folder: str, file_bytes: int, date: str, pages: Iterator[dict]
) -> Iterator[dict]:
    fs, path = _open_filesystem(folder)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as file:
            offset = file.write(build_warcinfo_record(file_name, date))
            for page in chain([first_page], pages):
                entry = page | {"payload_digest": format_digest(page["sha1"])}
                length = file.write(
                    build_page_record(entry, entry.pop("payload"), date)
                )
                yield entry | {"file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= file_bytes:
                    break


def _index_files(folder: str, listed: Iterator[dict]) -> Iterator[dict]:
    fs, path = _open_filesystem(folder)
    for entry in listed:
        with fs.open_input_stream(f"{path}/{entry['file']}", None, 1 << 20) as file:
            for page in scan_pages(file):
                # WARC 1.0 wraps URIs in angle brackets.
                yield page | entry | {
                    "url": page["target_uri"].strip("<>"),
                    "payload": None,
                }


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[Records]:
    """Group a file's index entries into one batch per read. Entries must be sorted by offset."""
    batch = []
    for entry in entries:
        if batch and (
            entry["offset"] - batch[-1]["offset"] - batch[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - batch[0]["offset"] > max_bytes
        ):
            yield batch
            batch = []
        batch.append(entry)
    if batch:
        yield batch


def _read_range(file: pa.NativeFile, batch: Records) -> Iterator[dict]:
    start = batch[0]["offset"]
    content = file.read_at(batch[-1]["offset"] + batch[-1]["length"] - start, start)
    for entry in batch:
        relative_offset = entry["offset"] - start
        record = parse_record(
            content[relative_offset : relative_offset + entry["length"]]
        )
        if record["payload_digest"] != entry["payload_digest"]:
            raise CorruptRecordError(
                f"{entry['file']} holds another page at {entry['offset']}."
            )
        yield entry | record


def _read_files(folder: str, max_gap: int, entries: Iterator[dict]) -> Iterator[dict]:
    fs, path = _open_filesystem(folder)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for batch in coalesce_ranges(file_entries, max_gap, _BYTES_PER_READ):
                yield from _read_range(file, batch)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark pages with duplicate payloads as revisits. Aggregates digests only, never payloads."""
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        unhex(sha1(payload)).alias("sha1"),
    )
    originals_df = materialize(
        hashed_df.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original_id = col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    return hashed_df.join(originals_df, "sha1", "left").select(
        "page_id",
        "url",
        "sha1",
        "payload_bytes",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, original_id).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


@dataclass(frozen=True)
class WebArchive:
    """An archive whose folder must be accessible to both Spark and PyArrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per row, with UTF-8 `html` as the payload. The archive must be new.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
        a response and the rest are revisits. Null `html` is stored as an empty payload. A null URL
        is `about:blank` in the record and null in the index. Null IDs sort last, and duplicate
        rows each produce an identical record.
        """
        self._require_no_index()
        files.make_folder(self.spark, self._records)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(_write_files, self._records, file_bytes, date)
        index_df = map_records(
            _plan_records(pages, min_revisit_bytes), write_files, _INDEX_SCHEMA
        )
        self._commit(index_df)

    def build_index(self) -> None:
        """Index the `.warc.gz` files that another program, such as a crawler, put under `records`.

        Each file is streamed once, by one task. Responses and revisits are indexed; their `page_id`
        is null unless the record names one. A damaged or cut file fails the job.
        """
        self._require_no_index()
        rows = [
            [n]
            for n in files.list_folder(self.spark, self._records)
            if n.endswith(".warc.gz")
        ]
        files_df = local_rows(self.spark, rows, StructType.fromDDL("file string"))
        index_files = partial(_index_files, self._records)
        self._commit(
            map_records(files_df.repartition(self._tasks), index_files, _INDEX_SCHEMA)
        )

    def index(self) -> DataFrame:
        """Return the index table, with one row per record."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read_records(self, index_df: DataFrame, max_gap: int = 64 << 10) -> DataFrame:
        """Read and parse the records for the given index rows, including response payloads.

        Reads through gaps of up to `max_gap` bytes to avoid an extra request.
        """
        entries_df = (
            index_df.select("file", "offset", "length", "url", "payload_digest")
            .repartition(self._tasks, "file", floor(col("offset") / _BYTES_PER_READ))
            .sortWithinPartitions("file", "offset")
        )
        schema = f"{_INDEX_SCHEMA}, target_uri string, payload binary"
        return map_records(
            entries_df, partial(_read_files, self._records, max_gap), schema
        )

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` for the given index rows, fetching each payload once.

        `html` is null for a revisit whose response is in another archive.
        """
        responses_df = self.index().filter(col("record_type") == "response")
        matched_df = responses_df.join(
            index_df.select("payload_digest").distinct(), "payload_digest"
        )
        records_df = self.read_records(matched_df.dropDuplicates(["payload_digest"]))
        html_df = records_df.select(
            "payload_digest", col("payload").cast("string").alias("html")
        )
        return index_df.join(html_df, "payload_digest", "left").select(
            "page_id", "url", "html"
        )

    def _require_no_index(self) -> None:
        if files.exists(self.spark, f"{self.folder}/index"):
            raise FileExistsError(f"{self.folder} holds an archive already.")

    def _commit(self, index_df: DataFrame) -> None:
        """Stage the index and publish it only when complete, so a failed job is safe to rerun."""
        staging_path = f"{self.folder}/staged-index-{uuid.uuid4().hex}"
        index_df.write.parquet(staging_path)
        files.move(self.spark, staging_path, f"{self.folder}/index")

    @property
    def _records(self) -> str:
        return files.qualified(self.spark, f"{self.folder}/records")

    @property
    def _tasks(self) -> int:
        # Index rows are far smaller than their records, so partitions must not be coalesced by size.
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))
