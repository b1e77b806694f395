"""Archives crawled pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)

from panelytics.llm.batches import to_utf8_bytes
from panelytics.llm.warc import CHUNK_BYTES, header_field, to_chunks, write_archives
from panelytics.operators.joins import lookup_join

# The standard WARC profile for a revisit record whose payload duplicates an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records back to the source table.
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_ID_FIELD = "Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the files written.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with the same payload of
    at least `min_revisit_bytes`, the largest id becomes the `response` and the others become
    `revisit` records that refer to it. Null ids sort first, and ties are broken by the largest URL.
    Duplicate rows produce identical records. A null URL becomes `about:blank`, and line breaks and
    spaces in URLs are percent-encoded. Other columns are not archived. Empty input produces an
    empty folder.
    """
    records = _build_warc_records(
        pages, min_revisit_bytes, captured_at or datetime.now(UTC)
    )
    return write_archives(to_chunks(records, chunk_bytes), folder)


def parse_archived_pages(chunks: DataFrame) -> DataFrame:
    """Parse chunks read from `archive_pages` output into one row per record.

    `payload_bytes` and `payload_digest` describe the full payload. They are computed on read for a
    response and taken from the headers for a revisit. A revisit's `refers_to` is the `page_id` of
    its response.
    """
    record_type = header_field("warc_header", "WARC-Type")
    is_revisit = record_type == "revisit"
    length = header_field("http_header", "Content-Length").try_cast("long")
    digest = substring_index(
        header_field("warc_header", "WARC-Payload-Digest"), ":", -1
    )
    return chunks.filter("is_last").select(
        header_field("warc_header", PAGE_ID_FIELD).cast("long").alias("page_id"),
        when(is_revisit, length).otherwise(col("payload_bytes")).alias("payload_bytes"),
        when(is_revisit, digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        header_field("warc_header", ORIGINAL_ID_FIELD).cast("long").alias("refers_to"),
        header_field("warc_header", "WARC-Target-URI").alias("url"),
        "record_id",
        (col("chunk_number") + 1).alias("n_chunks"),
    )


def _build_warc_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = to_utf8_bytes("html")
    captures = pages.select(
        struct(col("page_id").alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        # SHA-1 collisions can be crafted, so add a second hash to the deduplication key.
        xxhash64(payload).alias("checksum"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "checksum")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    captures = lookup_join(
        captures, originals.drop("copies"), ["digest", "checksum"], "left"
    )

    is_revisit = coalesce(col("original") != col("page"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        PAGE_ID_FIELD: col("page.id"),
        ORIGINAL_ID_FIELD: when(is_revisit, col("original.id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_header").cast("long")
        + F.length(stored_payload),
    }
    captures = captures.withColumns(
        {"record_id": _record_id("page"), "http_header": http_header}
    )
    return captures.select(
        "record_id",
        _format_header("WARC/1.1", fields).alias("warc_header"),
        "http_header",
        stored_payload.alias("payload"),
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_column: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries reuse ids."""
    hex_digest = md5(
        concat_ws(" ", "digest", f"{page_column}.url", f"{page_column}.id")
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
