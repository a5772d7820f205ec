"""Tests for report contents, write order, and refresh failure and recovery."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from isopleth.plans.reports import (
    publish_reports,
    report_changes,
    report_population_growth,
)
from isopleth.plans.stores import indicators_as_of
from isopleth.reports import charts
from isopleth.reports.publish import (
    CLIMATE_EVENTS,
    REFRESH_REPORTS,
    ReportFailed,
    publication_status,
    refresh,
)
from isopleth.sources.adaptation import MEMBER_PATHS, check_members
from isopleth.sources.catalog import Sources
from isopleth.sources.indicators import SERIES
from isopleth.sources.minerals import TRANSITION_MINERALS
from tests.awkward_tables import COUNTRIES
from tests.support import (
    assert_rows_equal,
    collect_rows,
    write_parquet,
    settings,
    read_output_rows,
)

SCORES_SCHEMA = "member_path string, iso3 string, y2020 double, y2021 double"


@pytest.fixture
def countries(table):
    return table("countries", COUNTRIES)


@pytest.fixture(scope="module")
def published(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        status = collect_rows(publish_reports(spark, sample_dir, str(output_dir)))
    return output_dir, status


def test_refresh_writes_all_reports_in_order_and_logs_once(published):
    output_dir, status = published
    expected = [
        (r.name, n, len(read_output_rows(output_dir, r.name)), 1)
        for n, r in enumerate(REFRESH_REPORTS, 1)
    ]
    assert sorted(row[:4] for row in status) == sorted(expected)
    names = [report.name for report in REFRESH_REPORTS] + ["updates"]
    commit_times = [
        (output_dir / name / "_SUCCESS").stat().st_mtime_ns for name in names
    ]
    assert commit_times == sorted(commit_times)


@pytest.mark.parametrize("report", REFRESH_REPORTS, ids=lambda report: report.name)
def test_refresh_output_matches_standalone_report(
    spark, sample_dir, published, tmp_path, report
):
    report.publish(Sources(spark, sample_dir), str(tmp_path))
    standalone = read_output_rows(tmp_path, report.name)
    refreshed = read_output_rows(published[0], report.name)
    assert standalone
    assert sorted(standalone, key=str) == sorted(refreshed, key=str)


@pytest.fixture(scope="module")
def published_earlier(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("earlier")
    refresh(spark, sample_dir, str(output_dir), as_of="2022-12-01")
    return output_dir


def test_report_changes_matches_diff_between_refreshes(
    spark, sample_dir, published, published_earlier
):
    def parse_value(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return text

    def read_cells(output_dir):
        # Use the row index when a report omits its key; those rows don't move between these runs.
        return {
            (
                report.name,
                column,
                *(row.get(key, index) for key in report.key),
            ): parse_value(text)
            for report in REFRESH_REPORTS
            for index, row in enumerate(read_output_rows(output_dir, report.name))
            for column, text in row.items()
            if text
        }

    old = read_cells(published_earlier)
    new = read_cells(published[0])
    expected = [
        (*key[:2], old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    actual = collect_rows(
        report_changes(spark, sample_dir).select("report", "figure", "old", "new")
    )
    assert Counter((*row[:2], *map(parse_value, row[2:])) for row in actual) == Counter(
        expected
    )
    assert {"gain", "temperature_change"} <= {row[0] for row in actual}


def test_indicators_as_of_matches_refresh_for_same_date(
    spark, sample_dir, published_earlier
):
    records = (
        indicators_as_of(spark, sample_dir)
        .where("db_code = 2")
        .orderBy("year")
        .collect()
    )
    latest_values = {
        (record.indicator, record.iso_code): record.value for record in records
    }
    report_columns = [("forest_area", "value", "forest")]
    report_columns += [
        ("electricity_cooking", name, name) for name in ("cooking", "population")
    ]
    for report, name, series in report_columns:
        for row in read_output_rows(published_earlier, report):
            assert latest_values.get((SERIES[series], row["iso_code"]), -1) == float(
                row[name] or -1
            )


SORT_KEYS = {
    "temperature_change": lambda r: (r["path"], int(r["row_no"])),
    "climate_events_africa": lambda r: (r["disaster_type"] == "Total", *r.values()),
    "gain": lambda r: int(r["rank"]),
    "co2_per_capita_continent": lambda r: int(r["year"]),
    "electricity_cooking": lambda r: r["iso_code"],
    "renewables_v_fossil": lambda r: -float(r["share_renewables"] or "-inf"),
    "minerals": lambda r: TRANSITION_MINERALS.index(r["mineral"]),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_outputs_are_sorted_across_part_files(published, name):
    records = read_output_rows(published[0], name)
    assert len(list((published[0] / name).glob("*.csv"))) > 1
    assert records == sorted(records, key=SORT_KEYS[name])


def test_population_growth_is_sorted_by_change_descending(spark, sample_dir, tmp_path):
    report_population_growth(
        spark, sample_dir, str(tmp_path), top=7, end=2100, legend_headers=True
    )
    records = read_output_rows(tmp_path, "population_growth")
    changes = [float(record["change"]) for record in records]
    assert len(changes) == 7 and changes == sorted(changes, reverse=True)
    assert list(records[0]) == [
        "location",
        "2022",
        "2100",
        "change",
        "pop_2022",
        "pop_2100",
    ]


def test_failed_refresh_logs_nothing_and_needs_no_cleanup(spark, awkward_dir, tmp_path):
    def refresh_with_missing_index_scores():
        with pytest.raises(ReportFailed, match="report 'gain' failed"):
            refresh(
                spark,
                awkward_dir,
                str(tmp_path),
                {"index_scores": str(tmp_path / "absent")},
            )

    def get_status():
        status_df = publication_status(spark, str(tmp_path))
        return status_df.select("position", "published", "log_entries")

    refresh_with_missing_index_scores()
    assert_rows_equal(get_status(), [(n, n <= 2, 0) for n in range(1, 9)])
    first_attempt = read_output_rows(tmp_path, "climate_events_africa")

    refresh(
        spark, awkward_dir, str(tmp_path), options={"minerals": {"names": ["Gold"]}}
    )
    assert_rows_equal(get_status(), [(n, True, 1) for n in range(1, 9)])
    assert read_output_rows(tmp_path, "climate_events_africa") == first_attempt
    assert {record["mineral"] for record in read_output_rows(tmp_path, "minerals")} == {
        "Gold"
    }

    minerals_files = sorted((tmp_path / "minerals").iterdir())
    refresh_with_missing_index_scores()
    assert_rows_equal(get_status(), [(n, True, 1) for n in range(1, 9)])
    assert sorted((tmp_path / "minerals").iterdir()) == minerals_files


def test_refresh_rejects_options_for_unknown_report(spark, tmp_path):
    with pytest.raises(ValueError, match="'gian'"):
        refresh(spark, str(tmp_path), str(tmp_path), options={"gian": {"strict": True}})


def test_report_error_names_missing_source_column(spark, tmp_path):
    write_parquet(
        tmp_path / "disasters.parquet",
        "iso_code string, year int, disaster_type string",
        [],
    )
    with pytest.raises(ValueError, match="disasters has no column 'total_affected'"):
        CLIMATE_EVENTS.publish(Sources(spark, str(tmp_path)), str(tmp_path))


def test_report_error_names_missing_panel_measure(table, countries):
    panel_df = table("country_panel", []).drop("co2_per_capita", "fossil_electricity")
    with pytest.raises(ValueError, match="'co2_per_capita'"):
        charts.co2_by_continent(panel_df)
    with pytest.raises(ValueError, match="'fossil_electricity'"):
        charts.renewables(panel_df, countries)


def test_duplicate_continent_year_raises(table):
    panel_df = table("country_panel", [dict(country="Asia", year=1900)] * 2)
    with pytest.raises(PySparkException, match="repeated cell: Asia"):
        charts.co2_by_continent(panel_df).collect()


def test_storms_are_included_only_in_total(table, countries):
    events = [
        ("Drought", 2020, 10),
        ("Flood", 2021, 5),
        ("Storm", 2021, 50),
        ("Flood", 2019, 99),
    ]
    schema = "iso_code string, disaster_type string, year int, total_affected bigint"
    population = dict(
        seq=1, db_code=2, indicator="SP.POP.TOTL", iso_code="NER", year=2021, value=1e3
    )
    inputs = (
        table(schema, [("NER", *e) for e in events]),
        table("indicators", [population]),
        countries,
    )
    assert collect_rows(charts.climate_events(*inputs)) == [
        ("NER", "Drought", 10, 1, "Niger", 1.0),
        ("NER", "Total", 65, 3, "Niger", 6.5),
    ]
    since_2021_df = charts.climate_events(*inputs, start_year=2021)
    assert_rows_equal(since_2021_df, [("NER", "Total", 55, 2, "Niger", 5.5)])


@pytest.mark.parametrize(
    ("blank", "expected"),
    [
        (
            "row",
            [("Kenya", "High risk of debt distress"), ("Norway", None), (None, None)],
        ),
        (
            "label",
            [
                ("Niger", None),
                ("Kenya", "High risk of debt distress"),
                ("Norway", None),
            ],
        ),
    ],
)
def test_ranking_uses_latest_unrounded_score(table, countries, blank, expected):
    gains = {"NER": 80.0, "KEN": 70.04, "NOR": 70.01}
    scores = [
        (path, code, 1.0, gains[code])
        for path in MEMBER_PATHS.values()
        for code in gains
    ]
    debt_df = table(
        "debt_grid", [(1, "Niger", "", "Low", ""), (2, "Kenya", "", "High", "")]
    )
    lookup_dfs = table("income_groups", []), debt_df, table("indicators", [])
    ranking_df = charts.adaptation_ranking(
        table(SCORES_SCHEMA, scores), countries, *lookup_dfs, True, blank
    )
    assert collect_rows(ranking_df.select("country", "debt_distress")) == expected


def test_inconsistent_members_are_logged_or_raise_in_strict_mode(table, caplog):
    paths = [path for name, path in MEMBER_PATHS.items() if name != "food"]
    rows = [(path, "NER", 1.0, 1.0) for path in paths] + [
        (MEMBER_PATHS["water"], "KEN", 1.0, 1.0)
    ]
    assert check_members(table(SCORES_SCHEMA, rows)) == [
        "resources/vulnerability/water.csv has 2 rows instead of 1",
        "resources/vulnerability/food.csv is absent",
    ]
    assert "food.csv is absent" in caplog.text
    with pytest.raises(ValueError, match="food.csv is absent"):
        check_members(table(SCORES_SCHEMA, rows), strict=True)
