"""Streaming I/O for WARC files (ISO 28500), holding one payload chunk in memory at a time."""

import base64
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow.fs

_MAX_HEADER_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload. The payload size and SHA-1 are cumulative through this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes
    payload_bytes: int | None = None
    payload_digest: str | None = None


class MalformedRecordError(ValueError):
    """Raised when a record is truncated, malformed or inconsistent with its header."""


def field_pattern(name: str) -> str:
    """Return a regex, valid in both Python and Java, that captures the value of a header field."""
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def read_archive(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or compressed archive. A record with no payload yields one empty chunk."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 16) as stream:
        while header := _read_header(stream, _MAX_HEADER_BYTES).decode(
            errors="replace"
        ):
            if header.isspace():
                continue
            if (
                not header.startswith("WARC/")
                or not _get_header_field(header, "Content-Length").isdecimal()
            ):
                raise MalformedRecordError(
                    f"{uri} has no record header at {header[:60]!r}"
                )
            record_id, size = _get_header_field(header, "WARC-Record-ID"), int(
                _get_header_field(header, "Content-Length")
            )
            is_http = (
                _get_header_field(header, "Content-Type")
                .lower()
                .startswith("application/http")
            )
            http_header = (
                _read_header(stream, min(size, _MAX_HEADER_BYTES)) if is_http else b""
            )
            size, digest = size - len(http_header), hashlib.sha1()
            for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
                end = min(start + chunk_bytes, size)
                if len(data := stream.read(end - start)) < end - start:
                    raise MalformedRecordError(f"{uri} ends inside record {record_id}")
                digest.update(data)
                yield Chunk(
                    record_id,
                    chunk_no,
                    end == size,
                    header,
                    http_header,
                    data,
                    end,
                    digest.hexdigest(),
                )


def write_files(
    chunks: Iterable[Chunk], prefix: str, file_bytes: int, gzip_level: int
) -> Iterator[tuple]:
    """Write each record as a gzip member and yield its id, file name, offset and length.

    Output rolls over after the record that brings a file to ``file_bytes``. Each file is written to a
    temporary path and renamed when complete, so a failed attempt leaves no partial archive and a retry
    overwrites the completed ones.
    """
    filesystem, path = pyarrow.fs.FileSystem.from_uri(prefix)
    output_dir, _, stem = path.rpartition("/")
    chunks = iter(chunks)
    for file_no, first_in_file in enumerate(chunks):
        temp_path = f"{output_dir}/_pending-{uuid.uuid4().hex}"
        file_name = f"{stem}-{file_no:04}.warc.gz"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for first_chunk in itertools.chain([first_in_file], chunks):
                offset = stream.tell()
                _write_record(first_chunk, chunks, stream, gzip_level)
                yield first_chunk.record_id, file_name, offset, stream.tell() - offset
                if stream.tell() >= file_bytes:
                    break
        filesystem.move(temp_path, f"{output_dir}/{file_name}")


def _write_record(
    first_chunk: Chunk,
    remaining_chunks: Iterator[Chunk],
    stream: BinaryIO,
    gzip_level: int,
) -> None:
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    size = len(first_chunk.http_head)
    stream.write(
        compressor.compress(first_chunk.warc_head.encode() + first_chunk.http_head)
    )
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            raise MalformedRecordError(
                f"chunk {chunk_no} of record {first_chunk.record_id} is missing"
            )
        stream.write(compressor.compress(chunk.data))
        digest.update(chunk.data)
        size += len(chunk.data)
        if chunk.is_last:
            break
    expected_digest = _get_header_field(
        first_chunk.warc_head, "WARC-Payload-Digest"
    ).lower()
    verify_digest = (
        expected_digest.startswith("sha1:")
        and _get_header_field(first_chunk.warc_head, "WARC-Type") != "revisit"
    )
    digest_encodings = (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode().lower(),
    )
    size_matches = size == int(
        _get_header_field(first_chunk.warc_head, "Content-Length")
    )
    if not size_matches or (
        verify_digest and expected_digest[5:] not in digest_encodings
    ):
        raise MalformedRecordError(
            f"the payload of record {first_chunk.record_id} does not match its header"
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read through the first blank line, consuming at most ``max_bytes`` bytes."""
    header = b""
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return header


def _get_header_field(header: str, name: str) -> str:
    match = re.search(field_pattern(name), header)
    return match[1].strip() if match else ""
