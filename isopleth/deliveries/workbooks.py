"""Read cell values from XLSX workbooks, for which Spark has no built-in data source."""

from __future__ import annotations

import io
import posixpath
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import dropwhile, islice
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

from isopleth.deliveries.decoding import (
    CHUNK_BYTES,
    Chunk,
    IncompleteFileError,
    require_present,
)

_XML_CHUNK_BYTES = 2**18
_MAX_BUFFERED_CHUNKS = 16
_INT_MAX = 2**31 - 1


def read_sheets(
    content: bytes,
    sheets: Sequence[str] | None,
    header_row: int,
    fields: Mapping[str, str],
    needed: Sequence[str],
) -> Iterable[Chunk]:
    """Read ``sheet``, ``row_no`` and the requested fields for each non-empty row below the header.

    If ``sheets`` is None, the first sheet in tab order is read. Corruption is only detected during
    parsing, so a workbook too large to buffer is parsed twice: once to validate, once to stream.
    """
    workbook = ZipFile(io.BytesIO(content))
    dtypes = {
        "sheet": pa.string(),
        "row_no": pa.int32(),
        **dict.fromkeys(fields, pa.string()),
    }

    def iter_chunks() -> Iterator[Chunk]:
        rows = _iter_sheet_rows(
            workbook, sheets, header_row, list(fields.values()), needed
        )
        for first_row in rows:
            buffer, size_bytes = [first_row], 0
            while size_bytes < CHUNK_BYTES and (row := next(rows, None)):
                buffer.append(row)
                size_bytes += 64 + sum(map(len, filter(None, row[2:])))
            yield dict(
                zip(dtypes, map(pa.array, zip(*buffer), dtypes.values()), strict=True)
            )

    validation_pass = iter_chunks()
    buffered_chunks = list(islice(validation_pass, _MAX_BUFFERED_CHUNKS))
    return iter_chunks() if deque(validation_pass, maxlen=1) else buffered_chunks


def _iter_sheet_rows(
    workbook: ZipFile,
    sheets: Sequence[str] | None,
    header_row: int,
    headers: Sequence[str],
    needed: Sequence[str],
) -> Iterator[tuple]:
    sheet_paths, shared_strings = _read_workbook_parts(workbook)
    if not sheet_paths:
        raise IncompleteFileError("no sheet")
    sheets = list(sheet_paths)[:1] if sheets is None else sheets
    require_present(sheets, sheet_paths, "no sheet")
    for sheet in sheets:
        rows = dropwhile(
            lambda row: row[0] < header_row,
            _iter_populated_rows(workbook, sheet_paths[sheet], shared_strings),
        )
        row_no, cells = next(rows, (None, {}))
        col_by_header = {
            text: col_no
            for col_no, text in reversed(cells.items())
            if row_no == header_row
        }
        require_present(needed, col_by_header, f"sheet '{sheet}' has no header")
        col_numbers = [col_by_header.get(header) for header in headers]
        for row_no, cells in rows:
            yield sheet, row_no, *map(cells.get, col_numbers)


def _read_workbook_parts(workbook: ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return each sheet's ZIP member path, in tab order, and the workbook's shared strings."""
    members, shared_strings = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        members[rel.attrib["Id"]] = member
        if (
            rel.get("Type", "").endswith("/sharedStrings")
            and member in workbook.namelist()
        ):
            shared_strings = [
                _text(item) for item in _iter_child_elements(workbook, member, "*")
            ]
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_paths = {
        sheet.attrib["name"]: members[rel_id]
        for sheet in sheets
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    return sheet_paths, shared_strings


def _iter_populated_rows(
    workbook: ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the row number and the cell values, keyed by column number, of each non-empty row.

    A row or cell without an explicit address takes the position after the previous one.
    """
    row_no = 0
    for row in _iter_child_elements(workbook, member, "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no <= _INT_MAX:
            raise OverflowError(f"impossible row number {row_no}")
        col_no, cells = 0, {}
        for cell in row:
            address = cell.get("r")
            value = cell.findtext(value_tag)
            col_no = (
                _parse_column_letters(address.rstrip("0123456789"))
                if address
                else col_no + 1
            )
            if value:
                cells[col_no] = (
                    shared_strings[int(value)] if cell.get("t") == "s" else value
                )
            elif (inline := cell.find(inline_tag)) is not None:
                cells[col_no] = _text(inline)
        if cells:
            yield row_no, cells


def _iter_child_elements(
    workbook: ZipFile, member: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream an element's children to avoid holding a large sheet's full XML tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with workbook.open(member) as xml:
        while chunk := xml.read(_XML_CHUNK_BYTES):
            for parent in document.iterfind(parent_path):
                yield from parent[:-1]
                del parent[:-1]
            parser.feed(chunk)
    parser.close()
    for parent in document.iterfind(parent_path):
        yield from parent


def _text(element: ElementTree.Element) -> str:
    """Extract plain or rich text from a string element, skipping phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _text(child)
    return text


def _parse_column_letters(letters: str) -> int:
    """Convert column letters to a 1-based column number (A is 1, AA is 27)."""
    col_no = 0
    for letter in letters.encode():
        col_no = col_no * 26 + letter - 64
    return col_no
