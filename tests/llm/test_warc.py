"""Tests for WARC I/O. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_id, random_text
from tunetally.llm import queries, warc

FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def round_trip_archive(spark, output_dir, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = {
        name: lit("clash") for name in ("digest", "original", "payload_bytes", "count")
    }
    warc.write_archives(
        pages.withColumns(conflicting_columns), str(output_dir), **options
    )
    return warc.read_archives(spark, str(output_dir))


def digest(html):
    return b32encode(sha1(html.encode()).digest()).decode()


def test_round_trip_deduplicates_payloads(spark, tmp_path):
    large_payload = "x" * (1 << 24)
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: y", FAKE_HEADER_PAYLOAD),
        (2, None, FAKE_HEADER_PAYLOAD),
        (3, "", FAKE_HEADER_PAYLOAD),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (5, "u", ""),
        (6, "u", large_payload),
        (None, "u", "no id"),
    ]
    records = round_trip_archive(spark, tmp_path / "out", rows)
    payloads = {
        page_id: row.payload.decode()
        for page_id, row in collect_by_id(records, "page_id").items()
    }
    assert payloads == {
        1: "",
        2: "",
        3: FAKE_HEADER_PAYLOAD,
        4: "",
        5: "",
        6: large_payload,
    }

    captures = collect_by_id(warc.resolve_revisits(records), "page_id")
    size = len(FAKE_HEADER_PAYLOAD.encode())
    assert {
        page_id: (row.record_type, row.refers_to, row.payload_bytes, row.payload_digest)
        for page_id, row in captures.items()
    } == {
        1: ("revisit", 3, size, digest(FAKE_HEADER_PAYLOAD)),
        2: ("revisit", 3, size, digest(FAKE_HEADER_PAYLOAD)),
        3: ("response", None, size, digest(FAKE_HEADER_PAYLOAD)),
        4: ("revisit", 5, 0, digest("")),
        5: ("response", None, 0, digest("")),
        6: ("response", None, len(large_payload), digest(large_payload)),
    }
    assert captures[1].refers_to_record == captures[3].record_id
    assert captures[1].url == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y"


def test_small_payloads_are_responses_and_each_record_is_a_gzip_member(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records = round_trip_archive(spark, tmp_path / "out", rows, min_bytes=3)
    assert [
        row.page_id for row in records.filter("record_type = 'revisit'").collect()
    ] == [3]
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    for _ in rows:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Record-ID") == 1
        )
    assert remaining == b""


def test_large_partition_is_split_into_size_limited_files(spark, tmp_path):
    rows = [(page_id, "u", random_text(page_id, 200)) for page_id in range(60)]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "out"), file_bytes=8000)
    sizes = [path.stat().st_size for path in tmp_path.glob("out/*.warc.gz")]
    assert 1 < len(sizes) < 15 and max(sizes) <= 8000
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )


def test_parses_hex_digests_and_header_continuation_lines(spark, tmp_path):
    hex_digest = sha1(b"abc").hexdigest()
    (tmp_path / "foreign.warc").write_text(
        f"WARC/1.0\nWARC-Type: response\nWARC-Payload-Digest: sha1:{hex_digest}\n"
        "Content-Length: 3\n\nabc\n\n"
        f"WARC/1.0\nWARC-Type: revisit\nWARC-Payload-Digest:\n\tsha1:{digest('abc')}\n"
        "Content-Length: 0\n\n\n\n",
        newline="\r\n",
    )
    captures = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()
    assert [(row.payload_digest, row.payload_bytes) for row in captures] == [
        (digest("abc"), 3)
    ] * 2


def test_revisit_without_original_stays_unresolved(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AB\r\nContent-Length: 0"
    (tmp_path / "plain.warc").write_bytes(record.encode() + b"\r\n" * 4)
    (row,) = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()
    assert (row.payload_digest, row.refers_to, row.payload_bytes) == ("AB", None, None)


@pytest.mark.parametrize("ending", [b"pay", b"altered\r\n\r\n"])
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, ending):
    round_trip_archive(spark, tmp_path / "out", [(1, "u", "payload")])
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    (tmp_path / "broken.warc").write_bytes(
        archive_bytes.removesuffix(b"payload\r\n\r\n") + ending
    )
    with pytest.raises(PythonException, match="damaged archive .*broken.warc"):
        warc.read_archives(spark, str(tmp_path / "broken.warc")).collect()


def test_archive_pages_job_reports_every_page(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    assert collect_by_id(queries.archive_pages(spark, input_dir), "page_id") == {
        page_id: (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, _, html in queries.read(spark, input_dir, "pages").collect()
    }


def test_empty_table_returns_no_records(spark, tmp_path):
    assert (
        warc.resolve_revisits(round_trip_archive(spark, tmp_path / "out", [])).count()
        == 0
    )
