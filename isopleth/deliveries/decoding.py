"""Helpers for running a file reader inside a Spark task with bounded memory.

A reader takes a file's bytes. It raises if any part of the file is invalid, and otherwise returns
the rows as a lazy iterable of chunks, so decoding is all-or-nothing regardless of file size.
Readers return strings and leave type casting to Spark. They are serialized with the job, so
nothing needs to be installed on executors.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Container, Iterable, Iterator
from lzma import LZMAError
from xml.etree import ElementTree
from zipfile import BadZipFile

import pyarrow as pa

Chunk = dict[str, pa.Array]
Reader = Callable[[bytes], Iterable[Chunk]]

# Approximate size of the decoded data in a chunk.
CHUNK_BYTES = 2**21
# Batches from small files use far more memory than their data, so cap the batch count as well.
_MAX_BUFFERED_PIECES = 256

# Exceptions the standard library raises for truncated, corrupt or encrypted files.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    LZMAError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)


class IncompleteFileError(Exception):
    """Raised when a readable file is missing a required member, sheet or header."""


def require_present(
    needed: Iterable[str], present: Container[str], error_prefix: str
) -> None:
    """Raise ``IncompleteFileError`` listing any ``needed`` names missing from ``present``."""
    missing = [f"'{name}'" for name in needed if name not in present]
    if missing:
        raise IncompleteFileError(f"{error_prefix} {', '.join(missing)}")


def examine(
    content: bytes | None, reader: Reader
) -> tuple[str, str | None, Iterable[Chunk]]:
    """Return a file's status, error detail and row chunks. An invalid file has no chunks."""
    if not content:
        return "empty", "no content", ()
    try:
        return "ok", None, reader(content)
    except IncompleteFileError as exc:
        return "incomplete", str(exc), ()
    except _CORRUPT_FILE_ERRORS as exc:
        return "damaged", f"{type(exc).__name__}: {exc}", ()


def decode_batches(
    batches: Iterator[pa.RecordBatch], reader: Reader, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each (file_id, path, content) row into a status row followed by its data rows."""

    def to_record_batch(chunk: Chunk, **constants: object) -> pa.RecordBatch:
        num_rows = max(map(len, chunk.values()), default=1)
        columns = [
            (
                chunk[name]
                if name in chunk
                else pa.repeat(pa.scalar(constants.get(name), dtype), num_rows)
            )
            for name, dtype in zip(schema.names, schema.types, strict=True)
        ]
        return pa.record_batch(columns, schema=schema)

    def iter_decoded_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                file_id, path, content = (value.as_py() for value in row)
                status, detail, chunks = examine(content, reader)
                yield to_record_batch(
                    {}, file_id=file_id, path=path, status=status, detail=detail
                )
                yield from (
                    to_record_batch(chunk, file_id=file_id, path=path)
                    for chunk in chunks
                )

    buffer, buffered_bytes = [], 0
    for decoded_batch in iter_decoded_batches():
        buffer.append(decoded_batch)
        buffered_bytes += decoded_batch.get_total_buffer_size()
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= _MAX_BUFFERED_PIECES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
