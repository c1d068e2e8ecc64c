"""Executor-side streaming I/O for a single WARC file (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

INDEX_SUFFIX = ".idx"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC records."""


def normalise(source: str, target: str, level: int) -> tuple[int, int]:
    """Decompress ``source`` once, write each record to ``target`` as a separate gzip member, and index the members.

    Records are streamed in chunks, so neither a record nor the file has to fit in memory. The index is committed
    last. Returns the number of records and the size of the new archive in bytes.
    """
    n_records = offset = 0
    with _atomic_write(target + INDEX_SUFFIX) as index, _atomic_write(
        target
    ) as archive, open_file(source) as compressed:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=compressed), _CHUNK_BYTES)
        try:
            while header := _read_header(stream):
                fields = parse_fields(header)
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                length = archive.write(compressor.compress(header))
                for chunk in _read_block(stream, int(fields["content-length"])):
                    length += archive.write(compressor.compress(chunk))
                length += archive.write(
                    compressor.compress(_BLANK_LINE) + compressor.flush()
                )

                entry = {
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                }
                entry |= {
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + length
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(
                f"{source} is damaged after {n_records} records: {error!r}"
            ) from error
    return n_records, offset


def read_member(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """Fetch and parse the record in one gzip member.

    The payload is the content block minus its HTTP header. A revisit has no payload; its declared size and digest
    are returned instead.
    """
    header, _, body = zlib.decompress(
        archive.read_at(length, offset), _GZIP_WBITS
    ).partition(_BLANK_LINE)
    fields = parse_fields(header)
    http_header = b""
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)

    if fields.get("warc-type") == "revisit":
        declared_size = parse_fields(http_header).get("content-length", "")
        payload = None
        size = int(declared_size) if declared_size.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    header = bytearray(line)
    while line and line != b"\r\n":
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise EOFError("a header does not end")
    return bytes(header)


def _read_block(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size > 0:
        chunk = stream.read(min(size, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("a block is shorter than its header says")
        size -= len(chunk)
        yield chunk


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``uri`` on success."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
