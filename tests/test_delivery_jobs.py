"""Tests comparing the file ingestion jobs against the standard-library reference parsers."""

import re
from collections import Counter, defaultdict
from statistics import fmean
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from isopleth.plans import deliveries as jobs
from isopleth.plans.reports import report_temperature
from isopleth.plans.sources import economic_outlook
from isopleth.plans.streams import stream_workbook_ingest
from isopleth.sources.adaptation import BASE_PATH, MEMBER_PATHS, get_latest_scores
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import CLIMATE_HAZARDS
from tests import plain_readers
from tests.plain_readers import decimal
from tests.support import assert_rows_equal, collect_rows


class ParsedFile(NamedTuple):
    id: int
    kind: str
    path: str
    content: bytes | None
    superseded: bool
    status: str
    rows: list


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(folder):
    return parse_files(f"{folder}/source_files.parquet")


@pytest.fixture(scope="module")
def releases(folder):
    return parse_files(f"{folder}/release_files.parquet")


def parse_files(path):
    files_table = pq.read_table(path).sort_by("file_id")
    rows = collect_rows(files_table.select(["file_id", "kind", "path", "content"]))
    latest_ids = {(kind, path): file_id for file_id, kind, path, _ in rows}
    return [
        ParsedFile(
            file_id,
            kind,
            path,
            content,
            latest_ids[kind, path] > file_id,
            *plain_readers.read(kind, content),
        )
        for file_id, kind, path, content in rows
    ]


def of(files, kind, newest_only=False):
    return [f for f in files if f.kind == kind and not (newest_only and f.superseded)]


def get_year_cells(cells):
    return [
        (int(name), cell)
        for name, cell in cells.items()
        if re.fullmatch("[0-9]{4}", name)
    ]


def test_audit_covers_every_file(spark, folder, files):
    audit = jobs.source_file_audit(spark, folder)
    sizes = {f.id: len(f.content) for f in files if f.content is not None}
    expected = [
        (f.id, f.kind, f.path, f.status, sizes.get(f.id), f.superseded) for f in files
    ]
    assert_rows_equal(audit.drop("detail"), expected)
    assert audit.where("(status = 'ok') != (detail IS NULL)").isEmpty()


def test_landing_writes_rows_from_accepted_files(spark, folder, files):
    expected = [(f.id, f.kind, f.status == "ok", len(f.rows)) for f in files]
    assert_rows_equal(jobs.land_source_files(spark, folder), expected)


def merge_panel(files, releases):
    """Return the latest non-null ISO code and measure values, keyed by country and year."""
    emission_files = (
        f for f in of(files, "panel_csv", newest_only=True) if f.status == "ok"
    )
    panel = defaultdict(dict)
    for file in [*emission_files, *of(releases, "measures_csv", newest_only=True)]:
        for row in plain_readers.read("measures_csv", file.content)[1]:
            if None not in (key := (row.pop("country", None), row.pop("year"))):
                cells = {
                    col: cell if col == "iso_code" else decimal(cell)
                    for col, cell in row.items()
                }
                panel[key] |= {
                    name: value for name, value in cells.items() if value is not None
                }
    return panel


def get_latest_projections(releases):
    rows = (
        row
        for file in of(releases, "projection_zip", newest_only=True)
        for row in file.rows
    )
    return {(r[0], *r[3:5]): r for r in rows if None not in (r[0], *r[2:5])}.values()


def get_indicator_cells(releases, newest_only=False):
    return [
        (file.id, row_no, year, int(path_match[1]), path_match[2], *rest)
        for file in of(releases, "indicator_csv", newest_only)
        if (path_match := re.search(r"/([0-9]+)/([^/]+)/[^/]+$", file.path))
        for row_no, year, *rest in file.rows
    ]


def test_panel_merges_latest_non_null_values(spark, folder, files, releases):
    panel = merge_panel(files, releases)
    default_panel, full_panel = (
        jobs.panel_from_deliveries(spark, folder, **kwargs)
        for kwargs in ({}, {"measures": None})
    )
    for actual in (default_panel, full_panel):
        assert_rows_equal(
            actual,
            [(*key, *map(row.get, actual.columns[2:])) for key, row in panel.items()],
        )
    named_columns = {
        name for row in panel.values() for name in row if name and "Unnamed" not in name
    }
    assert named_columns <= set(full_panel.columns) and not {"", "Unnamed: 0"} & set(
        full_panel.columns
    )
    with pytest.raises(ValueError, match="measure 'tidal'$"):
        jobs.panel_from_deliveries(
            spark, folder, measures=["co2", "tidal"], strict=True
        )


def test_projections_income_workbooks_and_indicator_exports(
    spark, folder, releases, tmp_path
):
    assert_rows_equal(
        jobs.projections_from_archives(spark, folder, str(tmp_path)),
        get_latest_projections(releases),
    )
    rejected = pq.read_table(
        tmp_path / "rejected/projection_zip", columns=["file_id", "status"]
    )
    latest_files = of(releases, "projection_zip", newest_only=True)
    assert_rows_equal(
        rejected, [(f.id, f.status) for f in latest_files if f.status != "ok"]
    )
    economies = [(f.id, *row) for f in of(releases, "income_xlsx") for row in f.rows]
    assert_rows_equal(jobs.scan_income_workbooks(spark, folder), economies)
    assert_rows_equal(
        jobs.scan_indicator_exports(spark, folder).drop("fetched_at"),
        get_indicator_cells(releases),
    )


def test_promotion_keeps_rows_from_latest_files(
    spark, folder, files, releases, tmp_path
):
    def get_latest_rows(kind):
        return [
            row
            for file in of(files + releases, kind, newest_only=True)
            for row in file.rows
        ]

    scores = {}
    for file in of(files, "index_zip", newest_only=True):
        file_scores = {
            (path, r["ISO3"]): decimal(list(r.values())[-1]) for path, _, r in file.rows
        }
        if set(Counter(path for path, _ in file_scores).values()) == {
            len(file.rows) / len(MEMBER_PATHS)
        }:
            scores |= file_scores
    expected = {
        "country_panel": len(merge_panel(files, releases)),
        "disasters": len(get_latest_rows("disaster_xlsx")),
        "geometries": 1
        + len({code for *_, code in get_latest_rows("geometry_json")} - {None}),
        "income_groups": len(get_latest_rows("income_xlsx")),
        "index_scores": len(scores),
        "indicators": len(get_indicator_cells(releases, newest_only=True)),
        "minerals": len(get_latest_rows("mineral_xlsx")),
        "outlook": len(get_latest_rows("outlook_tsv")),
        "projections": len(get_latest_projections(releases)),
    }
    assert_rows_equal(
        jobs.promote_deliveries(spark, folder, str(tmp_path)), expected.items()
    )
    promoted = Sources(spark, str(tmp_path / "promoted"))
    assert_rows_equal(
        get_latest_scores(promoted.index_scores),
        [(*key, score) for key, score in scores.items()],
    )
    assert (
        "indicator_name" in economic_outlook(spark, str(tmp_path / "promoted")).columns
    )


def test_temperature_report_uses_latest_file_per_path(spark, folder, files, tmp_path):
    latest_files = of(files, "temperature_csv", newest_only=True)
    report = report_temperature(spark, folder, str(tmp_path))
    assert_rows_equal(report, [(f.path, *row) for f in latest_files for row in f.rows])
    rejected = pq.read_table(
        tmp_path / "rejected/temperature_csv", columns=["file_id", "status"]
    )
    assert_rows_equal(
        rejected, [(f.id, f.status) for f in latest_files if f.status != "ok"]
    )


def test_temperature_series_keeps_superseded_files(spark, folder, files):
    expected = [
        (f.id, f.path, *row) for f in of(files, "temperature_csv") for row in f.rows
    ]
    assert_rows_equal(jobs.temperature_series(spark, folder), expected)


def test_temperature_bands(spark, folder, files):
    expected = []
    for file in (f for f in of(files, "temperature_csv") if f.rows):
        header, *data = plain_readers.records(file.content)
        for row_no, year, anomaly in file.rows if "Uncertainty" in header else []:
            margin = decimal(data[row_no - 1][header.index("Uncertainty")])
            band = (
                (None, None)
                if None in (anomaly, margin)
                else (anomaly - margin, anomaly + margin)
            )
            expected.append((file.id, row_no, year, *band))
    assert_rows_equal(jobs.temperature_bands(spark, folder), expected)


def test_temperature_decades(spark, folder, files):
    decades = defaultdict(dict)
    for file in of(files, "temperature_csv", newest_only=True):
        for _, year, anomaly in file.rows:
            if None not in (year, anomaly):
                decades[file.path, year // 10 * 10][year] = anomaly
    expected = [
        (
            *key,
            len(years),
            fmean(years.values()),
            max((v, y) for y, v in years.items())[1],
        )
        for key, years in decades.items()
    ]
    assert_rows_equal(jobs.temperature_decades(spark, folder), expected)


def test_panel_files_with_schema_drift(spark, folder, files):
    expected = [(f.id, *row) for f in of(files, "panel_csv") for row in f.rows]
    assert_rows_equal(jobs.scan_panel_csv(spark, folder), expected)


def test_unnamed_columns_are_dropped(spark, folder, files):
    expected = []
    for file in (f for f in of(files, "panel_csv") if f.status in ("ok", "incomplete")):
        header, *data = plain_readers.records(file.content)
        named_columns = [
            (i, name) for i, name in enumerate(header) if name and "Unnamed" not in name
        ]
        expected += [
            (file.id, row_no, position, name, dict(enumerate(record)).get(i) or None)
            for row_no, record in enumerate(data, 1)
            for position, (i, name) in enumerate(named_columns, 1)
        ]
    assert_rows_equal(jobs.drop_unnamed_columns(spark, folder), expected)


def test_outlook_releases_in_both_encodings(spark, folder, files):
    cells = [
        (
            file.id,
            line_no,
            year,
            line["ISO"],
            line["WEO Subject Code"],
            line["Country"],
            cell,
        )
        for file in of(files, "outlook_tsv")
        for line_no, line in file.rows
        for year, cell in get_year_cells(line)
    ]
    assert_rows_equal(jobs.scan_outlook_release(spark, folder), cells)
    parsed_rows = [
        (*key, decimal((cell or "").replace(",", "").strip(" ")))
        for *key, cell in cells
    ]
    numeric_rows = [row for row in parsed_rows if row[-1] is not None]
    assert_rows_equal(jobs.outlook_release_figures(spark, folder), numeric_rows)


def test_index_archives_are_aligned_or_rejected(spark, folder, files, tmp_path):
    expected, rejected = [], []
    for file in of(files, "index_zip"):
        members = {path: {} for path in MEMBER_PATHS.values()}
        for path, _, record in file.rows:
            members[path][record["ISO3"]] = list(record.items())[-1]
        implied_row_counts = {len(codes) * len(members) for codes in members.values()}
        if file.status != "ok" or implied_row_counts != {len(file.rows)}:
            rejected.append((file.id,))
            continue
        for code, (year, _) in members[BASE_PATH].items():
            scores = (
                decimal(codes.get(code, ("", ""))[1]) for codes in members.values()
            )
            expected.append((file.id, code, int(year), *scores))
    assert_rows_equal(jobs.scan_index_archives(spark, folder, str(tmp_path)), expected)
    assert_rows_equal(
        pq.read_table(tmp_path / "rejected/index_zip", columns=["file_id"]), rejected
    )


def test_index_archive_history(spark, folder, files):
    expected = [
        (file.id, path, row_no, record["ISO3"], year, decimal(cell))
        for file in of(files, "index_zip")
        for path, row_no, record in file.rows
        for year, cell in get_year_cells(record)
    ]
    assert_rows_equal(jobs.index_archive_history(spark, folder), expected)


def test_mineral_workbooks(spark, folder, files):
    expected = [
        (f.id, *row)
        for f in of(files, "mineral_xlsx")
        for row in f.rows
        if row[2] != "Total"
    ]
    assert_rows_equal(jobs.scan_mineral_workbooks(spark, folder), expected)


def test_disaster_workbooks(spark, folder, files):
    latest_files = of(files, "disaster_xlsx", newest_only=True)
    rows = [(f.id, f.path, *row) for f in latest_files for row in f.rows]
    assert_rows_equal(jobs.disaster_workbook_rows(spark, folder), rows)
    affected_totals = Counter()
    event_counts = Counter()
    for *_, year, hazard, code, affected in rows:
        if (year or 0) >= 2000 and hazard in CLIMATE_HAZARDS:
            affected_totals[year, hazard, code or "0"] += affected or 0
            event_counts[year, hazard, code or "0"] += 1
    summary = [
        (*key, affected_totals[key], count) for key, count in event_counts.items()
    ]
    assert_rows_equal(jobs.disaster_summary_from_workbooks(spark, folder), summary)


def test_streamed_disaster_workbooks(spark, folder, files):
    expected = [(f.id, *row) for f in of(files, "disaster_xlsx") for row in f.rows]
    assert_rows_equal(stream_workbook_ingest(spark, folder), expected)


def test_geometry_files(spark, folder, files):
    geometry_files = of(files, "geometry_json")
    rows = [(f.id, f.path, *row) for f in geometry_files for row in f.rows]
    assert_rows_equal(jobs.map_file_shapes(spark, folder), rows)
    shapes = {
        code: (code, file.id, position, geom)
        for file in geometry_files
        for position, geom, code in reversed(file.rows)
        if code is not None
    }
    assert_rows_equal(jobs.scan_geometry_json(spark, folder), shapes.values())
