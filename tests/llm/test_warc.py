"""Tests for WARC round trips, records from other crawlers and corrupt archives."""

import base64
import email
import gzip
import hashlib
import io
import random
import zlib

import pytest

from targetrank.filesystem import list_files
from targetrank.llm import queries, queries_sql
from targetrank.llm.warc import read_warc, resolve_revisits, scan_records, write_warc
from tests.llm.support import collect_by_id, random_text, table
from tests.support import assert_same_rows, query_duckdb

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_member(
    block: bytes, length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    """Build a synthetic gzipped WARC record in the format other crawlers write."""
    digest = base64.b32encode(hashlib.sha1(digest_of or block).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest: sha1:{digest}\r\nNote: folded\r\n line\r\n"
        f"Content-Length: {length or len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def parse_reference_records(archive: bytes):
    """Yield the header and block of each gzip member, using the standard library's email parser."""
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        record = decompressor.decompress(archive)
        archive = decompressor.unused_data
        version, rest = record.split(b"\r\n", 1)
        header, body = rest.split(b"\r\n\r\n", 1)
        assert (
            decompressor.eof and version == b"WARC/1.1" and body.endswith(b"\r\n\r\n")
        )
        yield email.message_from_bytes(header), body[:-4]


def digest_matches(field: str, data: bytes) -> bool:
    algorithm, declared_digest = field.split(":")
    digest = hashlib.new(algorithm, data).digest()
    return declared_digest.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().rstrip("="),
    )


def test_reference_parser_reads_written_records(spark, tmp_path):
    html = {
        1: "",
        2: "small",
        3: "small",
        4: "é" * 60 + "\r\n\r\nWARC/1.1\r\n",
        6: random_text(2, 5000),
    }
    html[5] = html[4]
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in html.items()
    ]
    write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path / "a"))
    records = [
        record
        for path in (tmp_path / "a").glob("*.warc.gz")
        for record in parse_reference_records(path.read_bytes())
    ]
    pages = {
        int(header["WARC-Target-URI"].rsplit("/", 1)[1]): (header, block)
        for header, block in records
    }
    assert len(records) == len(html) and pages.keys() == html.keys()
    for page_id, (header, block) in pages.items():
        payload = html[page_id].encode()
        is_duplicate = page_id == 5
        assert int(header["Content-Length"]) == len(block) and header[
            "WARC-Date"
        ].endswith("Z")
        assert digest_matches(header["WARC-Block-Digest"], block) and digest_matches(
            header["WARC-Payload-Digest"], payload
        )
        assert header["WARC-Type"] == ("revisit" if is_duplicate else "response")
        assert header["WARC-Refers-To"] == (
            pages[4][0]["WARC-Record-ID"] if is_duplicate else None
        )
        assert block.partition(b"\r\n\r\n")[2] == (b"" if is_duplicate else payload)


def test_pages_round_trip_across_multiple_archives(spark, tmp_path):
    html_with_delimiter = "é" * 50 + "\r\n\r\nWARC/1.1\r\n"
    html = {
        1: None,
        2: "",
        3: "x" * 99,
        4: "x" * 99,
        5: "é" * 50,
        6: "é" * 50,
        7: random_text(1, 300_000),
    }
    html |= {page_id: html_with_delimiter for page_id in range(10, 60)}
    rows = [
        (i, f"https://example.org/{i}\r\nWARC-Type: é" if i > 1 else None, text)
        for i, text in html.items()
    ]
    pages = table(
        spark, [*rows, rows[4], (None, None, "no id")], PAGES_SCHEMA
    ).selectExpr("*", "1 AS text", "2 AS original")
    folder = tmp_path / "with space"
    manifest = write_warc(pages, str(folder), max_archive_bytes=1500)
    records = collect_by_id(
        resolve_revisits(read_warc(manifest)).select(
            "record_id", "payload", "refers_to", "url"
        )
    )
    assert {record_id: row.payload.decode() for record_id, row in records.items()} == {
        f"urn:page:{page_id}": text or "" for page_id, text in html.items()
    }
    revisits = {
        record_id: row.refers_to for record_id, row in records.items() if row.refers_to
    }
    assert revisits == {"urn:page:6": "urn:page:5"} | {
        f"urn:page:{i}": "urn:page:10" for i in range(11, 60)
    }
    assert records["urn:page:1"].url == "about:blank"
    assert records["urn:page:2"].url == "https://example.org/2%0D%0AWARC-Type:%20%C3%A9"
    archives = list(folder.glob("*.warc.gz"))
    assert len(archives) == manifest.count() > 10
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC-Record-ID") for path in archives
    ) == len(html)


def test_scan_recovers_from_each_kind_of_corruption():
    # Synthetic, deliberately corrupted records.
    large_payload = random.Random(1).randbytes(100_000)
    bad_crc = bytearray(make_warc_member(b"flipped" * 20))
    bad_crc[-6] ^= 1
    corrupt_members = [
        bytes(bad_crc),
        make_warc_member(b"short", length=3),
        make_warc_member(b"long", length=30),
        b"junk" * 9000,
    ]
    corrupt_members += [
        make_warc_member(b"forged", digest_of=b"other"),
        gzip.compress(b"no header"),
        make_warc_member(large_payload)[:-20],
    ]
    archive = b"".join(
        make_warc_member(large_payload[: 10**i]) + member
        for i, member in enumerate(corrupt_members)
    )
    records = list(scan_records(io.BytesIO(archive)))
    assert [record["payload"] for record in records[::2]] == [
        large_payload[: 10**i] for i in range(len(corrupt_members))
    ]
    assert ["damage" in record for record in records] == [False, True] * len(
        corrupt_members
    )
    assert dict(records[0]["headers"])["note"] == "folded line"
    assert all(
        archive[record["offset"] :].startswith(b"\x1f\x8b") for record in records[::2]
    )


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_member(b"good") + make_warc_member(b"forged", digest_of=b"other")
    )
    archives = list_files(spark, str(tmp_path), "*.warc.gz")
    records = (
        read_warc(archives.union(archives), strict=False)
        .select("payload", "damage")
        .collect()
    )
    assert list(map(tuple, records)) == [(b"good", None), (None, "wrong block digest")]
    with pytest.raises(Exception, match="wrong block digest"):
        read_warc(archives).collect()


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.archive_pages(spark, small),
        query_duckdb(small, queries_sql.ARCHIVED_PAGES),
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    manifest = write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_warc(manifest)).collect() == []
