"""Standard-library reference parsers for delivered files, used to validate the Spark readers."""

from __future__ import annotations

import csv
import io
import json
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from isopleth.sources.adaptation import MEMBER_PATHS
from isopleth.sources.minerals import TRANSITION_MINERALS
from tests.files import PROJECTIONS


class MissingInputError(Exception):
    """Raised when a required header, archive member or worksheet is missing."""


def read(kind: str, content: bytes | None) -> tuple[str, list]:
    """Parse a file and return its status and rows."""
    if kind not in READERS:
        return "unknown", []
    if not content:
        return "empty", []
    try:
        return "ok", READERS[kind](content)
    except MissingInputError:
        return "incomplete", []
    except (BadZipFile, ExpatError, KeyError, ValueError):
        return "damaged", []


def records(content: bytes) -> list[list[str]]:
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [record for record in csv.reader(text) if record] or [[]]


def decimal(text: str | None) -> float | None:
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text or ""
    )
    return float(text) if match else None


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"[+-]?[0-9]{1,9}", text or "") else None


def _parse_truncated_int(text: str | None) -> int | None:
    return None if decimal(text) is None else int(float(text))


def _require_names(required, available) -> None:
    if not set(required) <= set(available):
        raise MissingInputError


def _read_csv_columns(content: bytes, *names: str) -> list[tuple]:
    header, *data = records(content)
    _require_names(names, header)
    rows = (dict(zip(header, record, strict=False)) for record in data)
    return [
        (n, *(row.get(name) or None for name in names)) for n, row in enumerate(rows, 1)
    ]


def _read_temperatures(content: bytes) -> list[tuple]:
    rows = _read_csv_columns(content, "Year", "HadCRUT5 (degC)")
    return [(n, _parse_int(year), decimal(anomaly)) for n, year, anomaly in rows]


def _read_panel(content: bytes) -> list[tuple]:
    rows = _read_csv_columns(
        content, "iso_code", "country", "year", "co2", "co2_per_capita"
    )
    return [
        (*row[:3], _parse_int(row[3]), decimal(row[4]), decimal(row[5])) for row in rows
    ]


def _read_outlook_release(content: bytes) -> list[tuple]:
    text = content.decode(
        "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "latin-1"
    )
    header, *lines = (line.split("\t") for line in text.split("\r\n"))
    _require_names(["ISO", "WEO Subject Code", "Country"], header)
    return [
        (
            line_no,
            {name: field or None for name, field in zip(header, fields, strict=True)},
        )
        for line_no, fields in enumerate(lines, 2)
        if len(fields) == len(header)
    ]


def _read_index(content: bytes) -> list[tuple]:
    archive = ZipFile(io.BytesIO(content))
    _require_names(MEMBER_PATHS.values(), archive.namelist())
    rows = []
    for path in MEMBER_PATHS.values():
        header, *data = records(archive.read(path))
        rows += [
            (path, n, dict(zip(header, r, strict=True))) for n, r in enumerate(data, 1)
        ]
    return rows


def _read_sheets(content: bytes) -> dict[str, dict[int, dict[str, str]]]:
    archive = ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(node) -> str:
        return node.nodeValue or "".join(get_text(child) for child in node.childNodes)

    def parse_cells(row) -> dict[str, str]:
        return {
            c.getAttribute("r")[0]: (
                strings[int(get_text(c))] if c.getAttribute("t") == "s" else get_text(c)
            )
            for c in row.childNodes
        }

    has_strings = "xl/sharedStrings.xml" in archive.namelist()
    strings = (
        [get_text(item) for item in find_elements("sharedStrings.xml", "si")]
        if has_strings
        else []
    )
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): parse_cells(row)
            for row in find_elements(targets[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("workbook.xml", "sheet")
    }


def _read_sheet_columns(
    sheet: dict[int, dict[str, str]], header_row: int, *names: str
) -> list[tuple]:
    column_letters = {
        name: letter for letter, name in sheet.get(header_row, {}).items()
    }
    _require_names(names, column_letters)
    data_rows = ((n, cells) for n, cells in sheet.items() if n > header_row and cells)
    return [
        (n, *(cells.get(column_letters[name]) for name in names))
        for n, cells in data_rows
    ]


def _read_disasters(content: bytes) -> list[tuple]:
    first_sheet = next(iter(_read_sheets(content).values()))
    rows = _read_sheet_columns(
        first_sheet, 7, "Year", "Disaster Type", "ISO", "Total Affected"
    )
    return [
        (n, _parse_truncated_int(year), hazard, code, _parse_truncated_int(affected))
        for n, year, hazard, code, affected in rows
    ]


def _read_minerals(content: bytes) -> list[tuple]:
    sheets = _read_sheets(content)
    headers = ("Country", "unit", "Production 2020", "Share in %")
    _require_names(TRANSITION_MINERALS, sheets)
    return [
        (mineral, n, country, unit, _parse_truncated_int(production), decimal(share))
        for mineral in TRANSITION_MINERALS
        for n, country, unit, production, share in _read_sheet_columns(
            sheets[mineral], 2, *headers
        )
    ]


def _read_measures(content: bytes) -> list[dict]:
    header, *data = records(content)
    _require_names(["iso_code", "country", "year"], header)
    rows = [
        {name: cell for name, cell in zip(header, r, strict=False) if cell}
        for r in data
    ]
    return [row | {"year": _parse_int(row.get("year"))} for row in rows]


def _read_indicator_export(content: bytes) -> list[tuple]:
    header, *data = records(content)
    year_columns = [
        (i, int(name))
        for i, name in enumerate(header[2:], 2)
        if re.fullmatch("[0-9]{4}", name)
    ]
    if not year_columns:
        raise MissingInputError
    padded = [[cell or None for cell in record + [""] * len(header)] for record in data]
    return [
        (n, year, *r[:2], decimal(r[i]))
        for n, r in enumerate(padded, 1)
        for i, year in year_columns
    ]


def _read_economies(content: bytes) -> list[tuple]:
    _require_names(["List of economies"], sheets := _read_sheets(content))
    sheet = sheets["List of economies"]
    header = {"?": "Economy", "!": "Region"} | sheet.get(1, {})
    rows = _read_sheet_columns(
        sheet | {1: header}, 1, "Code", "Income group", "Economy", "Region"
    )
    return [tuple(cell or None for cell in row) for row in rows if row[2]]


def _read_projections(content: bytes) -> list[tuple]:
    archive = ZipFile(io.BytesIO(content))
    _require_names([PROJECTIONS], archive.namelist())
    header, *data = records(archive.read(PROJECTIONS))
    _require_names(["LocID", "Location", "Variant", "Time", "TPopulation1Jan"], header)
    parsers = dict(
        LocID=_parse_truncated_int,
        ParentID=_parse_truncated_int,
        Location=str,
        Variant=str,
        Time=_parse_int,
    )
    parsers |= dict(TPopulation1Jan=decimal, MedianAgePop=decimal)
    rows = (dict(zip(header, record, strict=False)) for record in data)
    return [
        tuple(
            parse(r[name]) if r.get(name) else None for name, parse in parsers.items()
        )
        for r in rows
    ]


def _read_shapes(content: bytes) -> list[tuple]:
    pairs = json.loads(content.decode("utf-8-sig"))
    if not (
        isinstance(pairs, list)
        and all(isinstance(p, list) and len(p) == 2 for p in pairs)
    ):
        raise MissingInputError
    return [(position, *pair) for position, pair in enumerate(pairs)][1:]


READERS = {
    "temperature_csv": _read_temperatures,
    "panel_csv": _read_panel,
    "outlook_tsv": _read_outlook_release,
    "index_zip": _read_index,
    "disaster_xlsx": _read_disasters,
    "mineral_xlsx": _read_minerals,
    "geometry_json": _read_shapes,
    "measures_csv": _read_measures,
    "indicator_csv": _read_indicator_export,
    "income_xlsx": _read_economies,
    "projection_zip": _read_projections,
}
