"""Test WARC round trips, the file format and byte-range reads."""

import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from onblock.llm.warc import WebArchive, coalesce_ranges
from onblock.llm.warc_format import CorruptRecordError, parse_record, scan_pages
from tests.llm import brute_force
from tests.llm.corpus import random_words, table
from tests.rows import values

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
HTML = {
    9: "<p>same</p>",
    3: "<p>same</p>",
    4: None,
    2: "",
    5: "é\U0001f6eb\r\n\r\nWARC/1.1\r\n\0",
    6: " ".join(random_words(1, 200_000)),
    -7: "<p>other</p>",
}
URLS = {9: "http://a.example/x y\r\nPage-ID: 0", 3: "http://a.example/é", 5: ""}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WebArchive:
    archive = WebArchive(spark, f"{tmp_path_factory.mktemp('web')}/an archive")
    pages = table(
        spark, [(n, URLS.get(n), html) for n, html in HTML.items()], PAGE_SCHEMA
    )
    archive.write(pages, file_bytes=1000)
    return archive


def test_records_round_trip(archive):
    records = archive.read_records(archive.index())
    assert values(records, *RECORD_COLUMNS) == sorted(
        brute_force.archive_records(HTML).values()
    )


def test_filtered_read_resolves_revisit_payloads(archive):
    pages = archive.read_pages(archive.index().filter("page_id > 3"))
    expected = [(n, URLS.get(n), HTML[n] or "") for n in (4, 5, 6, 9)]
    assert values(pages, "page_id", "url", "html") == expected


def test_files_can_be_read_sequentially_without_index(archive):
    paths = list(Path(archive.folder, "records").glob("*.warc.gz"))
    ids = set()
    references = set()
    for path in paths:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            ids.add(fields["WARC-Record-ID"])
            references.add(fields.get("WARC-Refers-To"))
            remaining = remaining[length + 4 :]
    assert len(paths) > 2 and len(ids) == len(HTML) + len(paths)
    assert len(references & ids) == 2


def test_detects_corrupt_payload(archive):
    entry = archive.index().filter("page_id = 3").first()
    content = Path(archive.folder, "records", entry.file).read_bytes()
    record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
    with pytest.raises(CorruptRecordError):
        parse_record(gzip.compress(record.replace(b"same", b"sane")))


def test_write_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], PAGE_SCHEMA))


def test_write_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [(1, "long"), (1, "long"), (2, "long"), (None, "long"), (3, "s"), (4, "s")]
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        table(spark, [(n, None, html) for n, html in rows], PAGE_SCHEMA),
        min_revisit_bytes=2,
    )
    results = values(archive.read_records(archive.index()), "page_id", "refers_to")
    assert results == [(None, 1), (1, None), (1, None), (2, 1), (3, None), (4, None)]


def test_coalesces_nearby_ranges_up_to_max_bytes():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def _make_external_warc_record(
    record_type: str, uri: str, block: bytes, *extra_headers: str
) -> bytes:
    """Build a synthetic WARC record as a third-party crawler might write it."""
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Target-URI: {uri}",
        *extra_headers,
    ]
    headers += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    shutil.copytree(Path(archive.folder, "records"), tmp_path / "records")
    archive_copy = WebArchive(spark, str(tmp_path))
    archive_copy.build_index()
    columns = (*RECORD_COLUMNS, "file", "offset", "length")
    assert values(archive_copy.index(), *columns) == values(archive.index(), *columns)


def test_indexes_and_reads_external_warc_files(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'<p>one').hexdigest()}"
    records = [
        _make_external_warc_record(
            "request", "http://a.example/1", b"GET /1 HTTP/1.1\r\n\r\n"
        ),
        _make_external_warc_record(
            "response", "<http://a.example/1>", http_headers + b"<p>one"
        ),
        _make_external_warc_record(
            "revisit", "http://a.example/2", http_headers, digest
        ),
        _make_external_warc_record("revisit", "http://a.example/3", b""),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records/crawl 1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    crawl = WebArchive(spark, str(tmp_path))
    crawl.build_index()
    assert values(crawl.read_pages(crawl.index()), "url", "html") == [
        ("http://a.example/1", "<p>one"),
        ("http://a.example/2", "<p>one"),
        ("http://a.example/3", None),
    ]


def test_rejects_truncated_or_multi_record_gzip_members():
    record = _make_external_warc_record(
        "response", "http://a.example/", b"HTTP/1.1 200 OK\r\n\r\ntext"
    )
    for content in (gzip.compress(record)[:-9], gzip.compress(2 * record)):
        with pytest.raises(CorruptRecordError):
            list(scan_pages(io.BytesIO(content)))


def test_write_can_be_retried_after_partial_failure(spark, tmp_path):
    pages = spark.range(0, 40, 1, 4).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    failing_url = when(col("page_id") == 39, raise_error("lost")).otherwise("u")
    archive = WebArchive(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        archive.write(pages.withColumn("url", failing_url))
    archive.write(pages)
    assert values(archive.read_records(archive.index()), "page_id") == list(range(40))
