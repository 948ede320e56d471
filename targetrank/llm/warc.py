"""Read and write WARC 1.1 archives with one gzip member per record.

Each archive is streamed record by record in a single task, so it can be of any size. The directory must
be accessible to executors through PyArrow, for example on a shared mount, HDFS or S3.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from targetrank.errors import InvalidInput
from targetrank.filesystem import resolve_arrow_filesystem, qualify_path
from targetrank.llm.batches import iter_text_chunks
from targetrank.llm.corpus import deduplicate_by_key, stage_to_storage
from targetrank.operators.joins import broadcast_if_small, lookup

ID_PREFIX = "urn:page:"
READ_BYTES = 16 << 10
BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 1 << 24
GZIP_WBITS = 31

# Constants defined by the gzip and WARC formats.
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page ``(page_id, url, html)`` to a new directory, ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written
    as a response record and the rest as revisit records. A null html becomes an empty payload and a null
    url becomes ``about:blank``. Rows with a null id are dropped and the rest are deduplicated by id.

    Returns the manifest ``(path, n_records, n_bytes)``, also stored at ``<output_dir>/manifest``. Only
    archives in the manifest are valid, since a lost task may leave an orphaned file behind.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_key(
        pages.selectExpr(
            "bigint(page_id)", "string(url)", "coalesce(string(html), '') AS text"
        ),
        "page_id",
    ).withColumn("text", F.col("text").cast("binary"))
    digests = stage_to_storage(
        pages.where(F.length("text") >= min_revisit_bytes).selectExpr(
            "page_id", "sha2(text, 256) AS digest"
        )
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = stage_to_storage(
        lookup(digests, originals, ["digest"], "inner")
        .where("page_id != original")
        .drop("digest")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(warc_date, **page)
            for chunk in iter_text_chunks(batches)
            for page in chunk.to_pylist()
        )
        file_system, root = resolve_arrow_filesystem(output_dir)
        for first_member in members:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{file_name}", None, BATCH_BYTES
            ) as archive:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                    if n_bytes >= max_archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "path": [f"{output_dir}/{file_name}"],
                    "n_records": [n_records],
                    "n_bytes": [n_bytes],
                }
            )

    annotated_pages = pages.join(broadcast_if_small(revisits), "page_id", "left")
    return stage_to_storage(
        annotated_pages.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        ),
        f"{output_dir}/manifest",
    )


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives at the qualified paths in the ``path`` column into ``RECORD_SCHEMA`` rows.

    Pass a manifest, or the output of :func:`targetrank.filesystem.list_files` for external archives. Each
    record's gzip checksum, content length, block digest and payload digest are verified. Corrupt data raises
    an error if ``strict``; otherwise it produces a row with only ``path``, ``offset`` and ``damage``, and
    reading resumes at the next member. Null paths are skipped and duplicate paths are read once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, file_path = resolve_arrow_filesystem(path)
            with io.BufferedReader(
                file_system.open_input_file(file_path), BATCH_BYTES
            ) as stream:
                for record in scan_records(stream):
                    if strict and "damage" in record:
                        raise InvalidInput(
                            f"{path} at byte {record['offset']}: {record['damage']}"
                        )
                    buffered_records.append(record | {"path": path})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(
                            buffered_records, RECORD_SCHEMA
                        )
                        buffered_records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)

    paths = archives.select("path").dropna().distinct()
    return paths.repartition(max(1, archives.count())).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit record's ``columns`` from the response it references, or with nulls if that is missing."""
    records = stage_to_storage(records)
    responses = (
        records.where("record_type = 'response'")
        .join(
            records.selectExpr("refers_to AS record_id").distinct(),
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.first(F.struct(*columns)).alias("_response"))
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved_columns = {
        name: F.when(is_revisit, F.col("_response")[name]).otherwise(F.col(name))
        for name in columns
    }
    keyed_records = records.withColumn("_source", F.coalesce("refers_to", "record_id"))
    joined = lookup(
        keyed_records, responses.withColumnRenamed("refers_to", "_source"), ["_source"]
    )
    return joined.withColumns(resolved_columns).drop("_source", "_response")


def scan_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of a seekable archive in order, with one error entry per corrupt region."""
    offset, is_resyncing = 0, False
    while stream.read(1):
        stream.seek(offset)
        try:
            headers, block = _inflate_member(stream)
        except (ValueError, zlib.error) as error:
            if not is_resyncing:
                yield {"offset": offset, "damage": str(error)}
            is_resyncing = True
            _seek_member(stream, offset + 1)
        else:
            is_resyncing = False
            yield {"offset": offset} | _parse_record(headers, block)
        offset = stream.tell()


def _inflate_member(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Return the headers and block of the current gzip member, bounding decompression by its declared length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()

    def inflate_next_chunk() -> None:
        if not (compressed := stream.read(READ_BYTES)):
            raise ValueError("the archive ends inside a record")
        content.extend(decompressor.decompress(compressed))

    while (header_end := content.find(BLANK_LINE)) < 0:
        if decompressor.eof or len(content) > MAX_HEADER_BYTES:
            raise ValueError("no WARC header")
        inflate_next_chunk()
    version, *lines = re.split(
        r"\r\n(?![ \t])", content[:header_end].decode(errors="replace")
    )
    fields = (line.partition(":") for line in lines)
    headers = {
        name.strip().lower(): " ".join(value.split()) for name, _, value in fields
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC header with a content length")
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    while not decompressor.eof and len(content) <= block_end + len(BLANK_LINE):
        inflate_next_chunk()
    if content[block_end:] != BLANK_LINE:
        raise ValueError("the content length does not frame the record")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return headers, bytes(memoryview(content)[block_start:block_end])


def _seek_member(stream: BinaryIO, start: int) -> None:
    """Seek to the next gzip magic number at or after ``start``, or to EOF if there is none."""
    stream.seek(start)
    tail = b""
    while data := stream.read(READ_BYTES):
        data = tail + data
        if (magic_index := data.find(GZIP_MAGIC)) >= 0:
            stream.seek(magic_index - len(data), io.SEEK_CUR)
            return
        tail = data[1 - len(GZIP_MAGIC) :]


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    parts_to_verify = {"block": block}
    # Skip the payload digest of revisit and segmented records, as it covers content stored elsewhere.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        parts_to_verify["payload"] = payload
    for part, content in parts_to_verify.items():
        if not _digest_matches(headers.get(f"warc-{part}-digest"), content):
            return {"damage": f"wrong {part} digest"}
    uri_headers = {
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    return {
        column: headers[name].strip("<>")
        for column, name in uri_headers.items()
        if name in headers
    } | {
        "record_type": headers.get("warc-type"),
        "headers": list(headers.items()),
        "http_headers": http_headers.decode("latin-1"),
        "payload": payload,
    }


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Verify a hex or Base32 ``algorithm:value`` digest. Return True if it is missing or the algorithm is unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _build_gzip_member(
    warc_date: str, page_id: int, url: str | None, text: bytes, original: int | None
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(text)}"
    block = http_headers.encode() + BLANK_LINE + (text if original is None else b"")
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{page_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            url or "about:blank", safe=string.punctuation.replace("<=>", "=")
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(text).hexdigest()}",
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{ID_PREFIX}{original}>",
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )
