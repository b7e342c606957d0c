"""Web archives (WARC 1.1, one gzip member per record): a splittable reader and a writer."""

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    lpad,
    octet_length,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from clickmere.llm.batches import SLICE_BYTES, arrow_schema, iter_slices
from clickmere.llm.shards import plan_byte_ranges, open_file, write_shards
from clickmere.llm.warc_members import BLANK_LINE, GZIP_FORMAT, Member, MemberScanner
from clickmere.operators.joins import lookup_join, sparse_lookup_join
from clickmere.session import checkpoint

RECORD_COLUMNS = """
    file string, offset long, length long, record_id string, record_type string, url string,
    date string, refers_to_record string, page_id long, http_head string, payload binary"""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
READ_BUFFER_BYTES = 2**20

# Base-32 alphabets used by Spark's conv() and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 * 2**20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the archives at ``path`` into exactly one ``RECORD_COLUMNS`` row per record.

    Files are read in splits of ``split_bytes`` without an index; each record belongs to the split
    it starts in. ``offset`` and ``length`` locate the gzip member. ``payload`` is the raw record
    block after any ``http_head``. Missing fields are null; ``page_id`` is a custom field added by
    ``write_warc``. Empty files and directories produce no rows. Corrupt or truncated records fail
    the job unless ``skip_damaged`` is set, in which case reading resumes at the next record.
    """
    schema = arrow_schema(RECORD_COLUMNS)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                for member in _read_members(**split, skip_damaged=skip_damaged):
                    rows.append(_member_to_row(split["file"], member))
                    buffered_bytes += len(member.block) + member.stop - member.start
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return plan_byte_ranges(spark, path, split_bytes).mapInArrow(
        read_splits, RECORD_COLUMNS
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 6,
) -> DataFrame:
    """Add archives to ``output_dir`` with one record per ``page_id``, ``url``, ``html`` row.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: all rows with the largest id are written as response
    records and the rest as revisit records. Null ids sort lowest. Null URLs are omitted, and
    control characters in URLs are percent-encoded. Other columns are ignored.
    Returns ``n_records`` and ``file_name`` for each file; empty input writes no files.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    records = records.withColumn("sha1", unhex(F.sha1("payload")))
    duplicates = (
        records.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(count("*").alias("copies"), F.max("page_id").alias("original_id"))
        .filter("copies > 1")
        .drop("copies")
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(
        batches: Iterator[pa.RecordBatch], file: pa.NativeFile
    ) -> Iterator[pa.RecordBatch]:
        record_count = 0
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                for page in batch[row_slice].to_pylist():
                    file.write(
                        zlib.compress(
                            _serialize_record(date, **page),
                            compression_level,
                            GZIP_FORMAT,
                        )
                    )
            record_count += batch.num_rows
        yield pa.record_batch({"n_records": [record_count]})

    records = sparse_lookup_join(records, duplicates, ["sha1"], "left")
    return write_shards(records, output_dir, ".warc.gz", write, "n_records long")


def describe_captures(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit record from ``read_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base-32 SHA-1),
    ``record_type``, ``refers_to`` and ``url``. Size and digest are computed from the payload as
    read. For a revisit, these and ``refers_to`` come from the referenced response, and are null
    if that response is missing.
    """
    captures = records.filter("record_type IN ('response', 'revisit')").select(
        *("record_id", "record_type", "refers_to_record", "url"),
        struct(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        ).alias("own"),
    )
    captures = checkpoint(captures)
    responses = captures.filter("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("refers_to_record"))
    originals = originals.agg(F.max("own").alias("original"))
    revisits = captures.filter("record_type = 'revisit'")
    revisits = lookup_join(revisits, originals, ["refers_to_record"], "left")

    resolved = when(col("record_type") == "response", col("own")).otherwise(
        col("original")
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "own.page_id",
        resolved["payload_bytes"].alias("payload_bytes"),
        _sha1_hex_to_base32(resolved["sha1"]).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
    )


def _sha1_hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base 32, mapping every 10 hex digits to 8 base-32 digits."""
    parts = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(
        concat(*(lpad(p, 8, "0") for p in parts)), CONV_DIGITS, BASE32_DIGITS
    )


def _read_members(
    file: str, start: int, stop: int, size: int, skip_damaged: bool
) -> Iterator[Member]:
    with io.BufferedReader(open_file(file), READ_BUFFER_BYTES) as stream:
        try:
            yield from MemberScanner(stream, size).members(start, stop, skip_damaged)
        except ValueError as error:
            raise ValueError(f"{file}: {error}") from None


def _member_to_row(file: str, member: Member) -> dict:
    headers = member.headers
    http_head = None
    payload = member.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = payload.partition(BLANK_LINE)
        http_head = raw_headers.decode(errors="replace")
    page_id = headers.get("page-id", "")
    return {
        "file": file,
        "offset": member.start,
        "length": member.stop - member.start,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "http_head": http_head,
        "payload": payload,
    }


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {record_page_id} {sha1.hex()}').urn}>"

    is_revisit = original_id not in (None, page_id)
    block = (
        HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
