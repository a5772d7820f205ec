"""End-to-end tests from raw publisher files to published reports."""

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from isopleth.deliveries.kinds import read_delivery_files
from isopleth.deliveries.promotion import promote
from isopleth.deliveries.releases import read_projections
from isopleth.plans.reports import refresh_from_deliveries
from isopleth.reports import charts
from isopleth.sources.adaptation import MEMBER_PATHS
from isopleth.sources.indicators import SERIES
from isopleth.sources.minerals import TRANSITION_MINERALS
from isopleth.storage.csv_files import scan_csv
from tests.files import (
    archive,
    deliveries,
    build_disaster_workbook,
    build_index_archive,
    workbook,
)
from tests.support import assert_rows_equal, collect_rows, read_output_rows

# Synthetic lookup tables that mimic manually maintained CSV files.
LOOKUPS = {
    "countries": (
        "iso3,iso_numeric,name_short,continent,name_pattern\n"
        'AAA,1,"Aa, Upper",Africa,upper aa\nBBB,2,Bb,Africa,\n'
    ),
    "debt_grid": 'seq,c0,c2\n1,"Country\n1/",Risk\n2,Upper Aa,High\n',
}


def write_landing_files(folder, files, first_day=1):
    """Write files in order, with modification times one day apart."""
    for day, (name, content) in enumerate(files.items(), first_day):
        (path := folder / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (day * 86_400,) * 2)


def test_full_refresh_from_landing_directory(spark, tmp_path):
    mineral_rows = [
        [],
        ["Country", "unit", "Production 2020", "Share in %"],
        ["Bb", "t", 3, 75],
    ]
    mineral_rows += [["Upper Aa", "t", 1, 25], ["Total", "t", 4, 100]]
    panel_template = "iso_code,country,year,co2,co2_per_capita\n,Asia,1900,1,{}\n,,,,\n"
    release_template = "ISO\tWEO Subject Code\tCountry\t{}\r\nAAA\tNGDPDPC\tAa\t{}\r\n"
    indicator_values = {
        "population": 1000,
        "electricity": 40,
        "cooking": 10,
        "forest": 55,
    }
    files = {
        "temperature_csv/global.csv": "Year,HadCRUT5 (degC)\n2020,0.9\n",
        "panel_csv/b.csv": panel_template.format(0.1),
        "panel_csv/a.csv": panel_template.format(0.2),
        "measures_csv/energy.csv": (
            "country,year,iso_code,fossil_electricity,renewables_electricity\nAa,2021,AAA,3,1\n"
        ),
        "disaster_xlsx/north.xlsx": build_disaster_workbook([2021, "Flood", "AAA", 20]),
        "disaster_xlsx/south.xlsx": build_disaster_workbook(
            [2021, "Flood", "BBB", 9], [2022, "Flood", "AAA", 20]
        ),
        "index_zip/2020.zip": build_index_archive(),
        "index_zip/2021.zip": build_index_archive(
            **dict.fromkeys(MEMBER_PATHS, "ISO3,Name,2021\nBBB,Bb,0.7")
        ),
        "index_zip/broken.zip": "cut off",
        "income_xlsx/list.xlsx": workbook(
            {
                "List of economies": [
                    ["Code", "Income group"],
                    ["AAA", "Low income"],
                    ["WLD"],
                ]
            }
        ),
        "mineral_xlsx/all.xlsx": workbook(
            dict.fromkeys(TRANSITION_MINERALS, mineral_rows)
        ),
        "outlook_tsv/april.txt": release_template.format("2020\t2021", "1\t2"),
        "outlook_tsv/october.txt": release_template.format("2021", "1,300"),
    }
    for n in range(8):
        files[f"geometry_json/{n}.json"] = json.dumps(
            [["g", "c"], [f"shape {n}", "AAA"]]
        )
    for name, value in indicator_values.items():
        files[f"indicator_csv/2/{SERIES[name]}/x.csv"] = (
            f"id,name,2022,2021\nAAA,Aa,..,{value}\n"
        )
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    write_landing_files(landing_dir, files)
    write_landing_files(
        tmp_path, {f"{name}.csv": text for name, text in LOOKUPS.items()}
    )
    locations = {name: str(tmp_path / f"{name}.csv") for name in LOOKUPS}
    totals_df = refresh_from_deliveries(
        spark, "", str(output_dir), str(landing_dir), locations=locations
    )

    def read_report(report, *columns):
        return [
            " ".join(record[column] for column in columns)
            for record in read_output_rows(output_dir, report)
        ]

    assert read_report("temperature_change", "year", "temp_change") == ["2020 0.9"]
    assert (
        read_report("climate_events_africa", "events", "total_affected_per_capita")
        == ["2 4.0"] * 2
    )
    assert read_report("gain", "gain", "low_income", "debt_distress") == [
        "0.7  ",
        "0.2 Low income High risk of debt distress",
    ]
    assert read_report("co2_per_capita_continent", "year", "asia") == ["1900 0.2"]
    access_rows = read_report(
        "electricity_cooking", "cooking", "electricity", "gdp_per_capita"
    )
    assert access_rows == ["10.0 40.0 1300.0"]
    assert read_report("renewables_v_fossil", "share_renewables", "value") == [
        "25.0 3.0",
        "25.0 1.0",
    ]
    assert read_report("minerals", "iso_code", "prod_2020") == ["BBB 3", "AAA 1"] * 7
    assert read_report("forest_area", "geom", "year", "value") == ["shape 7 2021 55.0"]
    assert_rows_equal(
        totals_df.where(
            "report = 'gain' AND column_name IN ('gain', 'low_income')"
        ).drop("report"),
        [("gain", 2, 2, 0.9, 1), ("low_income", 2, 1, 10.0, 1)],
    )

    def read_codes_by_record_id():
        disasters_df = spark.read.parquet(f"{output_dir}/promoted/disasters.parquet")
        return dict(collect_rows(disasters_df.select("record_id", "iso_code")))

    codes_before = read_codes_by_record_id()
    write_landing_files(
        landing_dir,
        {
            "disaster_xlsx/north.xlsx": build_disaster_workbook(
                [2021, "Flood", "AAA", 30]
            )
        },
        99,
    )
    promoted_tables = promote(
        read_delivery_files(spark, str(landing_dir)), str(output_dir)
    )
    assert read_codes_by_record_id() == codes_before
    assert_rows_equal(
        promoted_tables["disasters"].select("total_affected"), [(30,), (9,), (20,)]
    )


def test_reads_projections_from_zip_archive(table):
    csv_text = "LocID,Location,Variant,Time,TPopulation1Jan\n"
    csv_text += (
        "1,Aa,Medium,2022,2500\n1,Aa,Medium,2050,3750\n900,World,Medium,2022,9000\n"
    )
    files_df = table(
        "source_files", deliveries("projection_zip", archive({"medium.csv": csv_text}))
    )
    countries_df = table(
        "countries", [dict(iso3="AAA", iso_numeric=1, name_short="Aa")]
    )
    growth_df = charts.population_growth(
        read_projections(files_df, "medium.csv").rows, countries_df
    )
    assert collect_rows(growth_df) == [("Aa", 2500.0, 3750.0, 50.0, 2, 4)]


@pytest.mark.parametrize(
    ("encoding", "unsplit"), [("ISO-8859-1", False), ("UTF-16", True)]
)
def test_scan_csv_supports_custom_delimiter_and_encoding(
    spark, tmp_path, encoding, unsplit
):
    path = tmp_path / "release.txt"
    path.write_bytes("Country\t2021\t2022\nÎle\t1.5\tn/a\nNA\t1d\t\n".encode(encoding))
    csv_options = {"sep": "\t", "encoding": encoding, "multiLine": unsplit}
    release_df = scan_csv(spark, str(path), {"2021": "double"}, **csv_options)
    assert collect_rows(release_df) == [("Île", 1.5, "n/a"), ("NA", None, None)]


def test_scan_csv_rejects_files_with_mismatched_column_order(spark, tmp_path):
    write_landing_files(
        tmp_path, {"a.csv": "co2,year\n200,2\n", "b.csv": "year,co2\n2,200\n"}
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), {}).collect()
