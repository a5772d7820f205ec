"""Synthetic file deliveries for tests. The invalid files are corrupted on purpose."""

from __future__ import annotations

import io
import json
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from isopleth.sources.adaptation import BASE_PATH, MEMBER_PATHS
from isopleth.sources.minerals import TRANSITION_MINERALS
from tests.support import at

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PROJECTIONS = "WPP2022_Demographic_Indicators_Medium.csv"
ERROR_PAGE = b"<html><body>503 Service Unavailable</body></html>"


def archive(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive from member names and contents."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared: bool = True
) -> bytes:
    """Build an XLSX workbook whose worksheet files are numbered in reverse tab order.

    Each sheet is either a sequence of rows or raw row XML.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(65 + n)}{row_num}", v)
            for n, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_num}">{"".join(cells)}</row>' if cells else ""

    members, tabs_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{LINKS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for n, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - n}.xml"
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*r) for r in enumerate(rows, 1))
        )
        sheet_xml = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        members[f"xl/{target}"] = sheet_xml
        tabs_xml += f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
        rels_xml += (
            f'<Relationship Id="r{n}" Type="{LINKS}/worksheet" Target="{target}"/>'
        )
    workbook_xml = f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{tabs_xml}</sheets></workbook>'
    members["xl/workbook.xml"] = workbook_xml
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    members["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{MAIN}">{"".join(shared_strings)}</sst>'
    )
    return archive(members)


def build_disaster_workbook(*rows: Sequence, shared: bool = True) -> bytes:
    """Build a disaster register extract from (year, hazard, ISO code, people affected) rows."""
    preamble = [["Extract"], [], ["Year", "any"], [], [], []]
    header = ["Year", "Disaster Type", "ISO", "Total Affected", "Note"]
    return workbook({"records": [*preamble, header, *rows], "about": [["x"]]}, shared)


def build_index_archive(**overrides: str | bytes | None) -> bytes:
    """Build an archive of the eleven index members, with two countries each.

    Keyword arguments override a member's content, and ``None`` omits the member.
    """
    default_csv = 'ISO3,Name,2019,2020\nAAA,"Aa, Upper",0.1,0.2\nBBB,Bb,0.3,\n'
    members = {
        path: overrides.get(name, default_csv) for name, path in MEMBER_PATHS.items()
    }
    members[f"old/{BASE_PATH}"] = "ISO3,2001\nZZZ,1\n"
    return archive({path: text for path, text in members.items() if text is not None})


def deliveries(kind: str, *contents: bytes | None, first_id: int = 1) -> list[dict]:
    """Build delivery table rows, giving each file a unique path."""
    return [
        dict(
            file_id=n,
            kind=kind,
            path=f"{kind}/{n}",
            landed_at=at("2023-01-01"),
            content=content,
        )
        for n, content in enumerate(contents, first_id)
    ]


def edge_case_deliveries() -> list[dict]:
    """Build valid edge-case files and a range of malformed files for every delivery kind."""
    temperature_csv = "HadCRUT5 (degC),Year\r\n0.5,1999\r\n\r\n-1e-1,2000\nNA,2001\n0.7,2000\n1d,\n0.7,2004"
    panel_csv = (
        '\ufeffUnnamed: 0,year,"iso_code",country,,co2,co2_per_capita,unnamed source\n'
        '0,2020,NA,"Côte, ""d\'Or""",x,1.5,"2.5", padded \n'
        '1,20/21,,"two\r\n\r\nlines",,n/a,+.5,5" pipe\n\n'
        '2,99999999999,""\n \n,,,,,,,,surplus\n'
        '3,-7,"A"B,"cut off, mid'
    )
    outlook_tsv = (
        "ISO\tWEO Subject Code\tCountry\t2021\t20222\t2022\r\n"
        'ØRE\tNGDPD\t"Île\t1,234.5\tx\t n/a\r\n'
        "short\tline\r\n\t\t\t\t\t-2\r\n\r\nEnd of release\r\n"
    )
    header = ["Rank", "Share in %", "Country", "unit", "Production 2020"]
    mineral_rows = [
        [1, 60.5, " Chile ", "t", 1200],
        [],
        [2, "n/a", None, "t", "none"],
        [3, 100, "Total"],
    ]
    sheets = {
        name: [["Title"], header, *mineral_rows]
        for name in ["Gold", *TRANSITION_MINERALS]
    }
    events = [
        [2020, "Flood", "AAA", 10],
        ["2020", "Flood", "AAA"],
        [],
        [2021.0, "Storm", None, 1.5e3],
        ["soon", " Drought", "B&B", "many"],
        [None, None, None, None, "note"],
        [1999, "Flood"],
    ]
    geometries = [["geometry", "code"], ['{"a": "é"}', "AAA"], ["again", "AAA"]]
    geometries += [[None, "B"], ["x", None]]
    files_by_kind = {
        "temperature_csv": [
            temperature_csv.encode(),
            b"\n\nYear,HadCRUT5 (degC)\r-15,1\r",
            b"Year,HadCRUT5 (degC)",
            b"Year,Anomaly\n2000,1\n",
            b"Year,HadCRUT5 (degC)\n2000,\xe9\n",
        ],
        "panel_csv": [
            panel_csv.encode(),
            b"iso_code,country,year,co2\nA,B,1,2\n",
            b"\xef\xbb\xbf",
        ],
        "outlook_tsv": [
            outlook_tsv.encode("utf-16"),
            outlook_tsv.encode("latin-1"),
            b"\xfe\xff" + outlook_tsv.replace("ØRE", "🌍").encode("utf-16-be"),
            outlook_tsv.encode("utf-16")[:-1],
            outlook_tsv.encode("utf-16") + b"\x00\xd8",
            b"ISO\tWEO Subject Code\tCountry\r\nA\tB\tC",
            b"ISO\tCountry\t2020\r\nA\tB\t1\r\n",
        ],
        "index_zip": [
            build_index_archive(),
            build_index_archive(
                water="\ufeffISO3,Name,2021\r\nBBB,Bb,1d\r\n\r\naaa,Aa,9\r\n"
            ),
            build_index_archive(food=None),
            build_index_archive(health="ISO3,Name,2020\nAAA,Aa,1\n"),
            build_index_archive(habitat="ISO3,Name,2020\nAAA,Aa,1\nAAA,Aa,2\n"),
            build_index_archive(economic=""),
            build_index_archive(readiness=b"ISO3,Name,2020\nAAA,\xff,1\nBBB,Bb,2\n"),
        ],
        "disaster_xlsx": [
            build_disaster_workbook(*events),
            build_disaster_workbook(*events, shared=False),
            build_disaster_workbook(),
            workbook(
                {
                    "records": [
                        ["Year", "Disaster Type", "ISO", "Total Affected"],
                        *events,
                    ]
                }
            ),
            workbook({"records": "<row><c>"}),
            archive({"readme.txt": "not a workbook"}),
        ],
        "mineral_xlsx": [
            workbook(sheets),
            workbook({name: rows for name, rows in sheets.items() if name != "Copper"}),
            workbook(sheets | {"Platinum": [["Title"], header[:-1], *mineral_rows]}),
        ],
        "geometry_json": [
            json.dumps(geometries).encode(),
            json.dumps(
                [geometries[0], ["newer", "B"]], indent=1, ensure_ascii=False
            ).encode(),
            b"[]",
            b"null",
            b'{"rows": 6}',
            b'[["geometry", "code"], ["lone"]]',
            b'[["a","b"], 5]',
            b"[['a', 'b']]",
            b'[["a", "b"]] trailing',
            b'[["a", "b"]], []',
            b" ",
        ],
        "shapefile": [b"whatever"],
    }
    return _with_corrupt_files(files_by_kind)


def edge_case_releases() -> list[dict]:
    """Build edge-case and malformed files for the kinds whose schema varies between files."""
    panel_csv = "year,country,,iso_code,co2,solar_electricity,Unnamed: 0\n"
    panel_csv += '2020,"Côte, ""d\'Or""",x,,NA,7,1\n'
    indicator_csv = 'id,"1999",2021,note,2020\r\nNA,"A, a",1e3,x,..\r\n\r\n,,-1\r\n'
    economies = [
        ["Income group", "Code"],
        ["Low income", "NER"],
        [],
        ["", "X"],
        [" High "],
        [None, "Y"],
    ]
    projection_csv = "Time,Variant,LocID,Location,TPopulation1Jan\n"
    projection_csv += "2022,Medium,1,Aa,5\n2022,Medium,1,Ab,\n"
    rows = _with_corrupt_files(
        {
            "measures_csv": [
                panel_csv.encode(),
                b"iso_code,country,year\nQ,Only key,1\n,,2",
                b"country,year",
            ],
            "indicator_csv": [
                indicator_csv.encode(),
                b"code,name,2020\nA,a,1",
                b"2020,2021,note\nA,a,1",
            ],
            "income_xlsx": [
                workbook({"Notes": [], "List of economies": economies}),
                workbook({"List of economies": [["Code", "Economy"]]}),
            ],
            "projection_zip": [
                archive(
                    {PROJECTIONS: projection_csv + "2050,Low,1,,3\nsoon,Low,1,Aa,3\n"}
                ),
                archive({PROJECTIONS: "LocID,Time\n1,2022\n"}),
                archive({f"old/{PROJECTIONS}": projection_csv}),
            ],
        }
    )
    indicator_rows = [row for row in rows if row["kind"] == "indicator_csv"]
    for row in indicator_rows[:1] + indicator_rows[2:]:
        row["path"] = row["path"].replace("/", "/2/SP.POP.TOTL/")
    return rows


def _with_corrupt_files(files_by_kind: Mapping[str, Sequence[bytes]]) -> list[dict]:
    rows: list[dict] = []
    for kind, contents in files_by_kind.items():
        corrupt = [None, b"", ERROR_PAGE, contents[0][: len(contents[0]) // 2]]
        kind_rows = deliveries(
            kind, *contents, *corrupt, contents[0], None, first_id=len(rows) + 1
        )
        kind_rows[-1]["path"] = kind_rows[-2]["path"]
        rows += kind_rows
    return rows
