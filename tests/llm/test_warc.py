import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelytics.llm import page_archive, queries, sql, warc
from tests.comparing import assert_rows_equal
from tests.llm import corpora

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic WARC record, embedded in a page body and a URL to test record injection.
INJECTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def build_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        *fields,
    ]
    header = "\r\n".join([*lines, f"content-length:{len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = corpora.generate_text(1, 60_000)
    pages_with_original_ids = [
        ((1, "http://a.test/1", LARGE), 9),
        ((9, "http://a.test/9", LARGE), None),
        ((9, "http://a.test/9", LARGE), None),
        ((None, None, LARGE), 9),
        ((2, "http://a.test/2", SMALL), None),
        ((3, "http://a.test/3", SMALL), None),
        ((4, None, None), None),
        ((5, "", ""), None),
        ((6, f"http://a.test/{INJECTED_WARC_RECORD}", INJECTED_WARC_RECORD), None),
        ((7, "http://a.test/7", long_page), 8),
        ((8, "http://a.test/8", long_page), None),
        ((10, "http://a.test/10", "y" * 1024), None),
    ]
    pages = spark.createDataFrame(
        [page for page, _ in pages_with_original_ids], PAGE_SCHEMA
    )
    archive_dir = str(tmp_path / "new archives 100%")
    with corpora.disable_broadcast_joins(spark):
        files = page_archive.archive_pages(
            corpora.with_conflicting_columns(pages), archive_dir, 1000, 512
        )
    assert files.agg(F.sum("records")).first()[0] == len(pages_with_original_ids)
    actual = page_archive.parse_archived_pages(
        warc.read_chunks(spark, archive_dir, chunk_bytes=300)
    )
    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha1(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in pages_with_original_ids
    ]
    assert_rows_equal(actual.select(actual.columns[:5]), expected)


def test_writes_one_gzip_member_per_standard_warc_record(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://a.test/{i}", LARGE) for i in (1, 2)], PAGE_SCHEMA
    )
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    page_archive.archive_pages(
        pages.coalesce(1), str(tmp_path / "a"), captured_at=captured_at
    )
    (archive,) = (tmp_path / "a").iterdir()
    remaining, records = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records.append((fields, block[:-4].partition(b"\r\n\r\n")[2]))
        remaining = decompressor.unused_data
    (revisit, revisit_payload), (response, response_payload) = records
    assert (revisit_payload, response_payload) == (b"", LARGE.encode())
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Profile"] == page_archive.REVISIT_PROFILE


def test_external_archives_round_trip_through_shuffled_chunk_table(spark, tmp_path):
    payload = random.Random(0).randbytes(10_000)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = ["Content-Type: application/http", f"WARC-Payload-Digest: sha1:{digest}"]
    response = build_warc_record("response", b"HTTP/1.0 200\n\n" + payload, *fields)
    records = [build_warc_record("warcinfo", b"a: b"), response]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records))

    chunks = warc.read_chunks(spark, str(tmp_path / "in"), chunk_bytes=4000)
    running_digests = chunks.filter("record_id = '<urn:response>'").select(
        "payload_bytes", "payload_digest"
    )
    assert_rows_equal(
        running_digests,
        [(n, hashlib.sha1(payload[:n]).hexdigest()) for n in (4000, 8000, 10_000)],
    )

    chunks.repartition(3).write.parquet(str(tmp_path / "table"))
    stored_chunks = spark.read.parquet(str(tmp_path / "table"))
    warc.write_archives(
        warc.repartition_by_record(stored_chunks), str(tmp_path / "out")
    )
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert output_bytes in (b"".join(records), b"".join(records[::-1]))

    with pytest.raises(
        PythonException, match="Chunk 1 of <urn:response> is not in its place"
    ):
        warc.write_archives(chunks.filter("chunk_number != 1"), str(tmp_path / "gap"))
    assert warc.read_chunks(spark, str(tmp_path / "gap")).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path / "out"))


def test_reads_large_record_with_bounded_memory(tmp_path):
    payload = b"0123456789abcdef" * (4 << 20)
    archive = tmp_path / "huge.warc.gz"
    archive.write_bytes(gzip.compress(build_warc_record("resource", payload), 1))
    tracemalloc.start()
    for chunk in warc.read_archive(f"file:{archive}"):
        assert len(chunk["data"]) <= warc.CHUNK_BYTES
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chunk["payload_digest"] == hashlib.sha1(payload).hexdigest()
    assert peak_bytes < len(payload) / 16


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        build_warc_record("resource", b"x" * 100)[:-50],
        gzip.compress(build_warc_record("resource", b"x" * 100))[:-12],
        build_warc_record("resource", b"x", f"WARC-Payload-Digest: sha1:{sha1('y')}"),
        b"<html>no archive</html>",
    ],
    ids=["cut", "cut member", "wrong digest", "no archive"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(warc.ArchiveError, match="bad.warc is damaged"):
        list(warc.read_archive(f"file:{tmp_path}/bad.warc"))


def test_empty_table(spark, tmp_path):
    archive_dir = str(tmp_path / "none")
    assert page_archive.archive_pages(
        spark.createDataFrame([], PAGE_SCHEMA), archive_dir
    ).isEmpty()
    assert (
        page_archive.parse_archived_pages(
            warc.read_chunks(spark, archive_dir)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicates = pages.filter("page_id % 3 = 0").withColumn(
        "page_id", col("page_id") + 10_000
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    result = queries.archive_round_trip(spark, str(tmp_path))
    path = f"{tmp_path}/pages.parquet/*.parquet"
    corpora.assert_matches_sql(result, sql.ARCHIVED_PAGES, path, "pages")


def test_duplicate_multi_chunk_records_are_reassembled_separately(spark, tmp_path):
    rows = [(1, "http://a.example/", "ab" * 25)] * 30 + [
        (2, None, "x" * 33),
        (3, None, "short"),
    ]
    pages = spark.createDataFrame(
        [*rows, rows[-1]], "page_id long, url string, html string"
    )
    page_archive.archive_pages(pages, f"{tmp_path}/first")
    chunks = warc.read_chunks(spark, f"{tmp_path}/first", chunk_bytes=16)

    files = warc.write_archives(
        warc.repartition_by_record(chunks.repartition(5)), f"{tmp_path}/second"
    )
    output_chunks = warc.read_chunks(spark, f"{tmp_path}/second", chunk_bytes=16)
    assert_rows_equal(
        page_archive.parse_archived_pages(output_chunks),
        page_archive.parse_archived_pages(chunks).collect(),
    )
    assert max(file.records for file in files.collect()) < 30
