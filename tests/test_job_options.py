"""Tests for strict mode and other job options."""

import pytest
from pyspark.errors import PySparkException

from isopleth.plans import cleaning, lookups, reports, reshaping, sources
from tests.support import assert_rows_equal, at, read_source_rows


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (cleaning.parse_number_strict, "not a number: '"),
        (reshaping.pivot_strict, "repeated cell"),
    ],
)
def test_strict_mode_fails_on_first_invalid_cell(spark, awkward_dir, job, complaint):
    with pytest.raises(PySparkException, match=complaint):
        job(spark, awkward_dir, strict=True).collect()


@pytest.mark.parametrize(
    ("job", "options", "complaint"),
    [
        (sources.adaptation_index, {"strict": True}, "governance.csv is absent"),
        (
            reports.report_adaptation_ranking,
            {"strict": True},
            "governance.csv is absent",
        ),
        (sources.select_panel_measures, {"measures": ["co2", "methane"]}, "'methane'"),
        (lookups.filter_countries, {"by": "bloc"}, "'bloc'"),
    ],
)
def test_job_validates_inputs_eagerly(spark, awkward_dir, job, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        job(spark, awkward_dir, **options)


def test_selects_all_columns_when_measures_is_none(spark, awkward_dir):
    panel_df = sources.select_panel_measures(spark, awkward_dir, measures=None)
    assert_rows_equal(
        panel_df,
        [tuple(row.values()) for row in read_source_rows(awkward_dir, "country_panel")],
    )


def test_keep_countries_filters_custom_source_by_numeric_code(spark, awkward_dir):
    country_codes = {
        row["iso_numeric"] for row in read_source_rows(awkward_dir, "countries")
    }
    location_ids = (
        row["loc_id"] for row in read_source_rows(awkward_dir, "projections")
    )
    filtered_df = lookups.keep_countries(
        spark, awkward_dir, "projections", "loc_id", "iso_numeric"
    )
    assert_rows_equal(
        filtered_df.select("loc_id"),
        [(code,) for code in location_ids if code in country_codes],
    )


def test_as_of_report_ignores_later_deliveries(spark, awkward_dir):
    assert {
        row["landed_at"] for row in read_source_rows(awkward_dir, "source_files")
    } == {at("2023-01-01")}
    assert reports.report_temperature(
        spark, awkward_dir, as_of="2022-12-31T23:59"
    ).isEmpty()
    assert not reports.report_temperature(
        spark, awkward_dir, as_of="2023-01-01"
    ).isEmpty()
