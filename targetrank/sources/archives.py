"""Streaming readers for gzip files and tar members. Corrupt files are reported as error rows."""

from __future__ import annotations

import gzip
import io
import posixpath
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from targetrank.filesystem import resolve_arrow_filesystem

CHUNK_BYTES = 4 << 20
BATCH_BYTES = 1 << 20

_FILE_FIELDS = {
    "dataset_id": pa.string(),
    "file_name": pa.string(),
    "archived": pa.bool_(),
    "error": pa.string(),
}
LINES_SCHEMA = pa.schema(_FILE_FIELDS | {"line_no": pa.int64(), "line": pa.string()})


class FileSlice(NamedTuple):
    """The byte range of an input file: ``length`` bytes at offset ``start`` in the file at ``path``."""

    dataset_id: str
    file_name: str
    path: str
    start: int
    length: int
    archived: bool = False
    error: str | None = None


def members(archive: FileSlice) -> Iterator[FileSlice]:
    """Yield the byte range of each ``.gz`` member of a tar archive, reading only the headers."""
    with _open_input_file(archive.path) as file:
        try:
            for member in tarfile.open(fileobj=file, mode="r:"):
                name = posixpath.basename(member.name)
                if member.isfile() and name.endswith(".gz"):
                    yield archive._replace(
                        file_name=name,
                        start=member.offset_data,
                        length=member.size,
                        archived=True,
                    )
        except tarfile.TarError as error:
            yield archive._replace(length=0, archived=True, error=repr(error))


def lines(stream: FileSlice) -> Iterator[pa.RecordBatch]:
    """Yield batches of lines from a gzip stream, then a sentinel row with a null line and the error, if any.

    The sentinel also represents an empty file, which still counts as a sample. Lines that are not valid UTF-8 are
    decoded as Latin-1. Storage errors are not treated as corruption: they fail the task so that Spark retries it.
    """
    line_count = 0
    try:
        for chunk in _read_line_chunks(stream) if stream.error is None else ():
            yield _build_record_batch(stream, line_count + 1, _decode_lines(chunk))
            line_count += len(chunk)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        stream = stream._replace(error=repr(error))
    yield _build_record_batch(stream, 0, pa.nulls(1, pa.string()))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``BATCH_BYTES``.

    Passing a batch to Spark costs more than reading a small file.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            buffered_bytes := buffered_bytes + batch.get_total_buffer_size()
        ) >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_line_chunks(stream: FileSlice) -> Iterator[list[bytes]]:
    with _open_input_file(stream.path) as file:
        compressed = io.BufferedReader(
            file.get_stream(stream.start, stream.length),
            min(CHUNK_BYTES, stream.length + 1),
        )
        with gzip.open(compressed) as decompressed:
            while chunk := decompressed.read(CHUNK_BYTES):
                yield (chunk + decompressed.readline()).splitlines()


def _decode_lines(chunk: list[bytes]) -> pa.Array:
    def decode(line: bytes) -> str:
        try:
            return line.decode()
        except UnicodeDecodeError:
            return line.decode("latin-1")

    try:
        return pa.array(chunk, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(map(decode, chunk), pa.string())


def _build_record_batch(
    stream: FileSlice, first_line_no: int, line_array: pa.Array
) -> pa.RecordBatch:
    file_columns = [
        pa.repeat(pa.scalar(getattr(stream, name), dtype), len(line_array))
        for name, dtype in _FILE_FIELDS.items()
    ]
    return pa.record_batch(
        [*file_columns, first_line_no + np.arange(len(line_array)), line_array],
        schema=LINES_SCHEMA,
    )


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, location = resolve_arrow_filesystem(path)
    return file_system.open_input_file(location)
