"""Readers for delimited text files, standalone or inside a ZIP archive.

``spark.read.csv`` requires file paths and a shared header. Landed files each have their own header
and must preserve their record numbers, so they are parsed here as streams.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isopleth.deliveries.decoding import (
    CHUNK_BYTES,
    Chunk,
    IncompleteFileError,
    require_present,
)

_UTF8 = "utf-8-sig"
# Cap memory use: a cell may be empty or one character on disk, but takes about 100 bytes to parse.
_CELLS_PER_CHUNK = 2**17


@dataclass(frozen=True)
class ColumnSelection:
    """The columns to select from a file, regardless of their order.

    ``fields`` maps output names to a header or column index; missing columns are null. Any other
    columns whose header fully matches ``wide`` are returned as two lists per record, ``headers``
    and ``cells``, along with ``last_header`` and ``last_cell`` for the file's last column.
    """

    fields: Mapping[str, str | int]
    needed: Sequence[str] = ()
    wide: str | None = None
    needs_wide: bool = False

    def locate(self, header: list[str]) -> Callable[[pa.ListArray], Chunk]:
        """Validate the header and return a function that extracts the selected columns."""
        require_present(self.needed, header, "no header")
        index_by_source = {
            name: index for index, name in reversed(list(enumerate(header)))
        }
        index_by_source |= {
            i: i % len(header) for i in range(-len(header), len(header))
        }
        field_indices = {
            name: index_by_source.get(source, -1)
            for name, source in self.fields.items()
        }
        other_indices = (
            i
            for i in range(len(header))
            if self.wide and i not in field_indices.values()
        )
        wide_indices = [i for i in other_indices if re.fullmatch(self.wide, header[i])]
        if self.needs_wide and not wide_indices:
            raise IncompleteFileError(f"no header of the form {self.wide}")
        return partial(
            _columns,
            header=header,
            places=field_indices,
            wide=wide_indices if self.wide else None,
        )


def read_csv(content: bytes, selection: ColumnSelection) -> Iterator[Chunk]:
    """Read a UTF-8 CSV with a header row, adding ``row_no`` and skipping blank lines."""
    return _read_csv_chunks(partial(io.BytesIO, content), selection)


def read_zipped_csv(
    content: bytes, members: Sequence[str], selection: ColumnSelection
) -> Iterator[Chunk]:
    """Read the given CSV members of a ZIP archive, adding ``member_path`` to each record."""

    def with_member_path(path: str, chunks: Iterator[Chunk]) -> Iterator[Chunk]:
        return (
            chunk | {"member_path": pa.repeat(path, len(chunk["row_no"]))}
            for chunk in chunks
        )

    archive = ZipFile(io.BytesIO(content))
    require_present(members, archive.namelist(), "no member")
    member_chunks = {
        path: _read_csv_chunks(partial(archive.open, path), selection)
        for path in members
    }
    return chain.from_iterable(
        map(with_member_path, member_chunks, member_chunks.values())
    )


def read_lines(
    content: bytes, selection: ColumnSelection, separator: str, end: str
) -> Iterator[Chunk]:
    """Read unquoted delimited lines whose field count matches the header, adding ``line_no``.

    The content is decoded as UTF-16 if it starts with a byte order mark, otherwise as Latin-1.
    """
    encoding = "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "latin-1"
    text = _open_validated_text(partial(io.BytesIO, content), encoding, end)
    header = text.readline().removesuffix(end).split(separator)
    select_columns = selection.locate(header)

    def iter_chunks(lines_read: int = 1) -> Iterator[Chunk]:
        for block in _iter_line_blocks(text):
            lines = pc.split_pattern(_split(block.removesuffix(end), end), separator)
            valid_indices = np.flatnonzero(
                lines.value_lengths().to_numpy() == len(header)
            )
            yield select_columns(lines.take(valid_indices)) | {
                "line_no": pa.array(lines_read + 1 + valid_indices, pa.int32())
            }
            lines_read += len(lines)

    return iter_chunks()


def _read_csv_chunks(
    open_bytes: Callable[[], BinaryIO], selection: ColumnSelection
) -> Iterator[Chunk]:
    csv.field_size_limit(2**31 - 1)
    text = _open_validated_text(open_bytes, _UTF8, "")
    remaining_lines = iter(text.readline, "")
    header = next(filter(None, csv.reader(remaining_lines)), [])
    select_columns = selection.locate(header)
    chunk_size = 1 + _CELLS_PER_CHUNK // max(1, len(header))

    def iter_chunks(rows_read: int = 0) -> Iterator[Chunk]:
        for block in _iter_line_blocks(text):
            records = _parse_csv_records(block, remaining_lines)
            for batch in (
                records.slice(start, chunk_size)
                for start in range(0, len(records), chunk_size)
            ):
                row_numbers = np.arange(
                    rows_read + 1, (rows_read := rows_read + len(batch)) + 1
                )
                yield select_columns(batch) | {
                    "row_no": pa.array(row_numbers, pa.int32())
                }

    return iter_chunks()


def _parse_csv_records(block: str, remaining_lines: Iterator[str]) -> pa.ListArray:
    """Parse the records that start in a block. Quoted fields may extend into ``remaining_lines``."""
    if '"' not in block:
        lines = _split(block.replace("\r", "\n"), "\n")
        return pc.split_pattern(lines.filter(pc.not_equal(lines, "")), ",")
    block_lines = io.StringIO(block, newline="")
    records = []
    parser = csv.reader(chain(block_lines, remaining_lines))
    while block_lines.tell() < len(block):
        records.append(next(parser))
    return pa.array(list(filter(None, records)), pa.list_(pa.string()))


def _open_validated_text(
    open_bytes: Callable[[], BinaryIO], encoding: str, end: str
) -> io.TextIOWrapper:
    """Open a stream as text, reading it fully once first to fail fast on corrupt content."""
    with io.TextIOWrapper(open_bytes(), encoding, newline=end) as stream:
        while stream.read(CHUNK_BYTES):
            pass
    return io.TextIOWrapper(open_bytes(), encoding, newline=end)


def _iter_line_blocks(text: io.TextIOWrapper) -> Iterator[str]:
    """Iterate over roughly chunk-sized blocks of text that end on a line boundary."""
    return iter(
        lambda: text.read(min(CHUNK_BYTES, _CELLS_PER_CHUNK)) + text.readline(), ""
    )


def _split(text: str, separator: str) -> pa.Array:
    return pc.split_pattern(pa.array([text]), separator).values


def _columns(
    records: pa.ListArray,
    header: list[str],
    places: dict[str, int],
    wide: list[int] | None,
) -> Chunk:
    """Extract columns from parsed records by index. Empty and missing cells become null."""
    cells = pc.if_else(pc.equal(records.values, ""), None, records.values)
    offsets = records.offsets.to_numpy()[:, None]

    def take_cells(column_indices: list[int]) -> pa.Array:
        cell_indices = offsets[:-1] + np.array(column_indices, int)
        out_of_bounds = (cell_indices < offsets[:-1]) | (cell_indices >= offsets[1:])
        return cells.take(pa.array(cell_indices.ravel(), mask=out_of_bounds.ravel()))

    chunk = {name: take_cells([index]) for name, index in places.items()}
    if wide is not None:
        list_offsets = np.arange(len(records) + 1, dtype=np.int32) * len(wide)
        wide_headers = pa.array(header).take(np.tile(np.array(wide, int), len(records)))
        chunk["headers"] = pa.ListArray.from_arrays(list_offsets, wide_headers)
        chunk["cells"] = pa.ListArray.from_arrays(list_offsets, take_cells(wide))
        chunk["last_header"] = pa.repeat(header[-1], len(records))
        chunk["last_cell"] = take_cells([len(header) - 1])
    return chunk
