"""Test WARC byte-range reads and write/read round trips. All records are synthetic."""

import gzip
import io
from base64 import b32encode
from hashlib import sha1
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from clickmere.llm.queries import archived_pages
from clickmere.llm.queries_sql import ARCHIVED_PAGES
from clickmere.llm.tables import SCHEMAS
from clickmere.llm.warc import describe_captures, read_warc, write_warc
from clickmere.llm.warc_members import GZIP_MAGIC, MemberScanner
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import prose
from tests.rows import NOW, collect_sorted_tuples

PAGES_SCHEMA = SCHEMAS["pages"]


def make_gzip_member(block, level=6):
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nCONTENT-LENGTH: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def make_nested_gzip_archive():
    """Return a list of payloads and an archive that stores them uncompressed.

    The payloads include gzip magic bytes, gzip files and complete nested archives.
    """
    rng = Random(0)
    inner_archive = b"".join(make_gzip_member(rng.randbytes(700)) for _ in range(300))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
        inner_archive,
        b"WARC/",
    ]
    blocks += [rng.randbytes(rng.randrange(2_000)) for _ in range(200)] + [
        inner_archive[:30_000]
    ]
    return blocks, b"".join(make_gzip_member(block, level=0) for block in blocks)


def read_in_ranges(archive, split_bytes, skip_damaged=False):
    scanner = MemberScanner(io.BytesIO(archive), len(archive))
    ranges = (
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    )
    return [
        member.block
        for bounds in ranges
        for member in scanner.members(*bounds, skip_damaged)
    ]


def test_each_record_is_read_once_for_every_split_size():
    blocks = [b"a", make_gzip_member(b"inner"), b"", GZIP_MAGIC]
    archive = b"".join(make_gzip_member(block, level=0) for block in blocks)
    for size in range(1, len(archive) + 1):
        assert read_in_ranges(archive, size) == blocks


@pytest.mark.parametrize("size", [9_001, 65_536, 200_000])
def test_nested_archives_are_not_parsed_as_records(size):
    blocks, archive = make_nested_gzip_archive()
    assert read_in_ranges(archive, size) == blocks


@pytest.mark.parametrize("size", [1, 40, 10_000])
@pytest.mark.parametrize("place", [0, 1, 2])
@pytest.mark.parametrize(
    "damage", [b"?", make_gzip_member(b"cut off")[:-9], gzip.compress(b"WARC/1.0\r\n")]
)
def test_corrupt_record_raises_unless_skipped(size, place, damage):
    members = [make_gzip_member(b"first"), make_gzip_member(b"second")]
    archive = b"".join([*members[:place], damage, *members[place:]])
    with pytest.raises(ValueError, match="No whole WARC record"):
        read_in_ranges(archive, size)
    assert read_in_ranges(archive, size, skip_damaged=True) == [b"first", b"second"]


def test_read_splits_file_across_partitions_and_reports_corrupt_file(spark, tmp_path):
    blocks, archive = make_nested_gzip_archive()
    (tmp_path / "a b.warc.gz").write_bytes(archive)
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes=50_000)
    actual = collect_sorted_tuples(records_df, "offset", "record_type", "payload")
    assert [row[1:] for row in actual] == [("resource", block) for block in blocks]
    assert records_df.select(spark_partition_id()).distinct().count() > 2

    (tmp_path / "plain.warc").write_bytes(b"WARC/1.0\r\n")
    with pytest.raises(PythonException, match="plain.warc"):
        read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, frame, tmp_path, min_revisit_bytes
):
    long_html = prose(1, 500_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    empty_original_id = None if min_revisit_bytes else 2
    cases = [
        (None, warc_like_html, 9),
        (-4, warc_like_html, 9),
        (1, None, empty_original_id),
        (2, "", None),
    ]
    cases += [
        (3, long_html, 5),
        (5, long_html, None),
        (9, warc_like_html, None),
        (9, warc_like_html, None),
    ]
    rows = [
        (page_id, page_id and "http://a/\r\nX: y", html) for page_id, html, _ in cases
    ]
    pages_df = frame(PAGES_SCHEMA, rows).withColumns(
        {"payload": lit(1), "sha1": lit(2)}
    )
    write_warc(pages_df, str(tmp_path), NOW, min_revisit_bytes)

    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        url = page_id and "http://a/%0D%0AX: y"
        digest = b32encode(sha1(payload).digest())
        record_type = "revisit" if original_id else "response"
        expected.append(
            (page_id, len(payload), digest.decode(), record_type, original_id, url)
        )
    assert (
        collect_sorted_tuples(
            describe_captures(read_warc(spark, str(tmp_path), 100_000))
        )
        == expected
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(long_html.encode()) == 1


def test_empty_table_writes_no_archives(spark, frame, tmp_path):
    assert write_warc(frame(PAGES_SCHEMA, []), str(tmp_path), NOW).isEmpty()
    assert describe_captures(read_warc(spark, str(tmp_path))).isEmpty()


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_same_rows(archived_pages(spark, data_dir), run_sql(ARCHIVED_PAGES, data_dir))
