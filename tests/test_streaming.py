"""Tests for streaming jobs with out-of-order, multi-file input, crashes and restarts."""

import os
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from isopleth.plans import get_job_sql, streams
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import CLIMATE_HAZARDS
from isopleth.storage.tables import BatchTable
from isopleth.streaming.deliveries import ingest
from isopleth.streaming.disasters import raise_alerts
from tests.awkward_tables import draw_all
from tests.files import deliveries, build_disaster_workbook
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    read_source_rows,
    write_parquet,
)

TABLES = draw_all(seed=2)


def backdate(path, months):
    """Backdate a file's timestamps to simulate a copy that preserves modification times."""
    os.utime(path, (time.time() - months * 30 * 86_400,) * 2)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Run a job after each of three source files arrives, each a month older than the previous one.

    The second run crashes after writing to ``last_table`` but before Spark commits the
    batch, so the third run must replay that batch.
    """

    def run(job, source, last_table):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        original_write = BatchTable.write
        for name in TABLES.keys() - {source, "outlook", "index_scores"}:
            write_parquet(data_dir / f"{name}.parquet", name, TABLES[name])

        def add_file_and_run(part):
            write_parquet(
                data_dir / f"{source}.parquet/{part}.parquet",
                source,
                TABLES[source][part::3],
            )
            backdate(data_dir / f"{source}.parquet/{part}.parquet", months=part)
            return job(spark, str(data_dir), output_dir)

        def write_then_fail(self, rows, batch):
            original_write(self, rows, batch)
            if last_table in Path(self.path).parts:
                raise OSError("power cut")

        add_file_and_run(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(BatchTable, "write", write_then_fail)
            add_file_and_run(1)
        return add_file_and_run(2), str(data_dir)

    return run


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (streams.stream_disaster_dedup, "disasters", "versions"),
        (streams.stream_disaster_summary, "disasters", "summary"),
        (streams.stream_latest_indicators, "indicators", "table"),
        (streams.stream_weekly_intake, "indicators", "table"),
    ],
)
def test_stream_result_matches_batch_query_after_replay(
    replay, job, source, last_table
):
    result_df, data_dir = replay(job, source, last_table)
    assert_matches_sql(result_df, get_job_sql(job), data_dir)


def assert_alerts(alerts_df, folder):
    """Assert one alert per country and year that reaches the threshold, with none raised early."""
    african_countries = (
        c for c in read_source_rows(folder, "countries") if c["continent"] == "Africa"
    )
    country_names = {
        country["iso3"]: country["name_short"] for country in african_countries
    }
    populations = {
        record["iso_code"]: record["value"]
        for record in sorted(
            read_source_rows(folder, "indicators"), key=itemgetter("year", "seq")
        )
        if (record["db_code"], record["indicator"]) == (2, "SP.POP.TOTL")
        and record["value"] is not None
    }
    max_affected = defaultdict(Counter)
    for row in read_source_rows(folder, "disasters"):
        code, year = row["iso_code"], row["year"] or 0
        is_monitored = code in country_names and populations.get(code, 0) > 0
        if is_monitored and year >= 2020 and row["disaster_type"] in CLIMATE_HAZARDS:
            affected = Counter({row["record_id"]: row["total_affected"] or 0})
            max_affected[code, year, country_names[code], populations[code]] |= affected
    expected = [
        key for key, counts in max_affected.items() if counts.total() * 100 >= key[3]
    ]
    actual = collect_rows(alerts_df)
    assert expected and sorted(row[:4] for row in actual) == sorted(expected)
    assert all(
        row[3] / 100 <= row[4] <= max_affected[row[:4]].total() for row in actual
    )


def test_alerts_are_raised_exactly_once(replay):
    assert_alerts(*replay(streams.stream_climate_alerts, "disasters", "alerts"))


def test_alerts_on_sample_data(spark, sample_dir):
    assert_alerts(streams.stream_climate_alerts(spark, sample_dir), sample_dir)


def test_alert_is_raised_in_batch_that_reaches_threshold(spark, table, tmp_path):
    population = dict(
        seq=1, db_code=2, indicator="SP.POP.TOTL", iso_code="NER", year=2021, value=1e3
    )
    lookup_dfs = table("indicators", [population]), table(
        "countries", TABLES["countries"]
    )
    flood = dict(iso_code="NER", year=2021, disaster_type="Flood")
    alert = ("NER", 2021, "Niger", 1e3, 10)
    batches = [
        ([(1, 4), (1, 6)], []),
        ([(1, 2), (2, 4)], [alert]),
        ([(3, 50)], [alert]),
    ]
    for n, (updates, expected) in enumerate(batches):
        rows = [
            flood | dict(record_id=record_id, total_affected=affected)
            for record_id, affected in updates
        ]
        write_parquet(tmp_path / f"disasters.parquet/{n}.parquet", "disasters", rows)
        stream_df = Sources(spark, str(tmp_path)).stream("disasters")
        assert (
            collect_rows(raise_alerts(stream_df, *lookup_dfs, str(tmp_path / "output")))
            == expected
        )


def test_late_or_reduced_population_raises_alert_without_new_disasters(spark, tmp_path):
    flood = dict(record_id=1, year=2021, disaster_type="Flood", total_affected=50)
    population_fields = dict(db_code=2, indicator="SP.POP.TOTL", year=2021)
    write_parquet(tmp_path / "countries.parquet", "countries", TABLES["countries"])
    floods = [flood | {"iso_code": code} for code in ("NER", "KEN")]
    write_parquet(tmp_path / "disasters.parquet", "disasters", floods)
    updates = [("KEN", 1e6, []), ("NER", 100.0, ["NER"]), ("KEN", 1e3, ["NER", "KEN"])]
    for seq, (code, value, expected) in enumerate(updates):
        population = population_fields | dict(seq=seq, iso_code=code, value=value)
        write_parquet(
            tmp_path / f"indicators.parquet/{seq}.parquet", "indicators", [population]
        )
        alerts_df = streams.stream_climate_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_rows_equal(alerts_df.select("iso_code"), zip(expected))


def test_dedup_reads_only_files_for_dates_in_batch(spark, tmp_path):
    versions = [
        dict(record_id=year, updated_at=at(f"{year}-06-01"))
        for year in (2019, 2020, 2021)
    ]
    write_parquet(tmp_path / "countries.parquet", "countries", TABLES["countries"])
    write_parquet(tmp_path / "disasters.parquet/0.parquet", "disasters", versions)
    streams.stream_disaster_dedup(spark, str(tmp_path), str(tmp_path / "output"))
    pruned_file = sorted((tmp_path / "output/versions").rglob("*.parquet"))[1]
    original_content = pruned_file.read_bytes()
    pruned_file.write_bytes(b"made unreadable for this test")
    write_parquet(tmp_path / "disasters.parquet/1.parquet", "disasters", versions[::2])
    streams.stream_disaster_dedup(spark, str(tmp_path), str(tmp_path / "output"))
    pruned_file.write_bytes(original_content)
    assert spark.read.parquet(str(tmp_path / "output/versions")).count() == 3


def test_ingests_each_workbook_once_and_rejects_corrupt_files(spark, tmp_path):
    workbooks = [
        build_disaster_workbook([2020 + n, "Flood", "NER", n]) for n in range(3)
    ]
    files = deliveries("disaster_xlsx", workbooks[0], workbooks[1][:99], workbooks[2])
    for new_files in (files[:2], files[2:], []):
        for file in new_files:
            part_file = tmp_path / f"source_files.parquet/{file['file_id']}.parquet"
            write_parquet(part_file, "source_files", [file])
            backdate(part_file, months=file["file_id"])
        stream_df = Sources(spark, str(tmp_path)).stream(
            "source_files", bytes_per_batch=1
        )
        stored_df = ingest(stream_df, "disaster_xlsx", str(tmp_path / "output"))
    assert_rows_equal(
        stored_df.where("section != 'accepted'").select("file_id", "status", "year"),
        [(1, None, 2020), (2, "damaged", None), (3, None, 2022)],
    )


def test_long_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    job = streams.stream_latest_indicators
    source_dir = tmp_path / "indicators.parquet"
    write_parquet(source_dir / "0.parquet", "indicators", TABLES["indicators"][::2])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, str(tmp_path), every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_parquet(
                tmp_path / "1.parquet", "indicators", TABLES["indicators"][1::2]
            )
            (source_dir / "1.parquet").hardlink_to(tmp_path / "1.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), get_job_sql(job), str(tmp_path))
