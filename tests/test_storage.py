"""Tests for CSV output, table storage and file landing, including failure recovery."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from isopleth.deliveries.landing import (
    land_files,
    get_landed_rows,
    build_landing_report,
)
from isopleth.plans.quality import validate_disasters
from isopleth.plans.stores import sorted_csv_export, unified_long_panel
from isopleth.sources.indicators import load_series, store_series
from isopleth.storage.csv_files import count_records, write_csv
from isopleth.storage.folders import shared_root, stage
from isopleth.storage.tables import BatchTable, KeyedTable, overwrite_table
from tests import awkward_tables
from tests.files import deliveries
from tests.support import assert_rows_equal, at, collect_rows, settings


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    characters = 'a",\r\n\\ #\0\ufeff'
    texts = [
        None,
        *("".join(text) for n in range(4) for text in product(characters, repeat=n)),
    ]
    rows = [
        (text, 40099462.1, at("2022-01-01T00:00:00.000001"), text) for text in texts
    ]
    rows.append((None,) * 4)
    df = table("first string, number double, moment timestamp, last string", rows)
    (tmp_path / "neighbour.txt").write_text("not ours")
    for _ in range(2):
        assert_rows_equal(write_csv(df, str(tmp_path), "out"), rows)
    assert collect_rows(count_records(spark, str(tmp_path / "out"))) == [(len(rows),)]
    assert (tmp_path / "neighbour.txt").exists()


def test_export_is_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sorted_csv_export(spark, awkward_dir, str(tmp_path))
    part_files = sorted((tmp_path / "disasters").glob("*.csv"))
    sort_keys = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            for record in csv.DictReader(csv_file):
                iso_code, affected = record["iso_code"], float(
                    record["total_affected"] or "-inf"
                )
                version = int(record["record_id"]), record["updated_at"]
                sort_keys.append((not iso_code, iso_code, -affected, *version))
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_long_panel_reads_as_one_table_partitioned_by_source(
    spark, awkward_dir, tmp_path
):
    panel_df = unified_long_panel(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "long_panel"))
    assert_rows_equal(stored_df.select(panel_df.columns), collect_rows(panel_df))


def test_series_partitions_are_overwritten_and_loaded_independently(
    spark, table, tmp_path
):
    def make_indicators(*rows):
        return table(
            "indicators", [dict(seq=n, db_code=2, indicator=code) for n, code in rows]
        )

    def read_series(*codes):
        return load_series(spark, str(tmp_path), codes).select("seq", "indicator")

    edge_cases = [(2, "007"), (3, "a/b=%"), (4, ""), (5, "a.b"), (6, "é" * 300)]
    store_series(make_indicators((0, "A.B"), (1, "OTHER"), *edge_cases), str(tmp_path))
    store_series(make_indicators((7, "A.B")), str(tmp_path))
    [part_file] = (tmp_path / "indicators/db_code=2/series=OTHER").glob("*.parquet")
    part_file.write_bytes(b"made unreadable for this test")
    assert_rows_equal(
        read_series("A.B", *(code for _, code in edge_cases)), [(7, "A.B"), *edge_cases]
    )
    assert_rows_equal(read_series("ABSENT"), [])


def test_upserts_apply_over_snapshots_with_bounded_storage(spark, table, tmp_path):
    schema = table("k int, v int", []).schema
    table_dir = tmp_path / "a table"
    target = KeyedTable(spark, str(table_dir), schema, "k", snapshot_every=4, buckets=2)
    state = {}
    for batch in range(50):
        previous_state = state
        changes = {batch: batch, batch // 2: None, 99: batch}
        target.merge(table("k int, v int", changes.items()), target.next_batch())
        state = previous_state | changes
        assert len(list(table_dir.rglob("*.parquet"))) <= 10
        assert len(list(table_dir.rglob("batch=*"))) <= 14
        if batch in (1, 4, 5, 49):
            assert_rows_equal(target.read(before=batch), previous_state.items())
            assert_rows_equal(
                KeyedTable(spark, str(table_dir), schema, "k").read(), state.items()
            )
    assert_rows_equal(
        target.read(keys_of=table("k bigint", [(99,), (77,)])), [(99, 49)]
    )


def test_small_loads_read_and_compact_only_affected_bucket(spark, tmp_path):
    df = spark.range(100)
    update_df = spark.range(7, 8)
    target = KeyedTable(
        spark, str(tmp_path), df.schema, "id", snapshot_every=2, buckets=8
    )
    target.merge(df, 0)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert (
        len(initial_files) == 8
        and len(target.read(keys_of=update_df).inputFiles()) == 1
    )
    for batch in (1, 2):
        target.merge(update_df, batch)
    assert len(initial_files & set(tmp_path.rglob("*.parquet"))) == 7
    assert len(list(tmp_path.glob("*/snapshots/*/*/*.parquet"))) == 1
    assert_rows_equal(target.read(), collect_rows(df))


@pytest.mark.parametrize("write", [write_csv, overwrite_table])
def test_failed_write_leaves_previous_output_readable(spark, tmp_path, write):
    previous_df = write(spark.range(3), str(tmp_path), "out")
    with pytest.raises(PySparkException, match="disk full"):
        write(
            spark.range(3).where(raise_error("disk full").isNull()),
            str(tmp_path),
            "out",
        )
    assert_rows_equal(previous_df, [(0,), (1,), (2,)])


def test_overwrite_backs_up_output_from_previous_run(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/earlier.csv").write_text("id\n9\n")
    for _ in range(2):
        assert_rows_equal(write_csv(spark.range(1), str(tmp_path), "out"), [(0,)])
    assert [path.name for path in tmp_path.glob("_replaced/*/*")] == ["earlier.csv"]


def test_quarantine_is_readable_with_no_invalid_records(spark, tmp_path):
    awkward_tables.write_all(tmp_path, seed=0, empty=True)
    validate_disasters(spark, str(tmp_path), str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "checked_disasters/quarantined=true")
    )
    assert quarantine_df.isEmpty() and "rules" in quarantine_df.columns


def test_merge_commits_when_success_markers_are_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    target = KeyedTable(session, str(tmp_path), session.range(1).schema, "id")
    target.merge(session.range(1), 0)
    assert target.next_batch() == 1


def test_failed_merge_leaves_table_unchanged(spark, table, tmp_path):
    df = table("k int, v string", [(1, "old"), (2, "old")])
    target = KeyedTable(spark, str(tmp_path), df.schema, "k")
    target.merge(df, 0)
    failing_expr = when(col("k") == 2, raise_error("disk full")).otherwise("new")
    with pytest.raises(PySparkException, match="disk full"):
        target.merge(df.repartition(2).withColumn("v", failing_expr), 1)
    assert_rows_equal(target.read(), collect_rows(df))
    target.merge(table("k int, v string", [(2, "new")]), target.next_batch())
    assert_rows_equal(target.read(), [(1, "old"), (2, "new")])


def test_landing_skips_processed_files_and_retries_uncommitted_batch(table, tmp_path):
    content = b"Year,HadCRUT5 (degC)\n2000,0.5\n2001,0.6\n"
    files = deliveries("temperature_csv", content, b"Year\n", content)
    land_files(table("source_files", files[:2]), str(tmp_path))

    # Simulate a crash during commit: data files exist, but the success marker is missing.
    [part_file] = (tmp_path / "temperature_csv/batch=0/section=rows").glob("*.parquet")
    orphan_file = tmp_path / "temperature_csv/batch=1/section=rows" / part_file.name
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(part_file.read_bytes())

    files[0]["content"] = None
    tables = land_files(table("source_files", files), str(tmp_path))
    kind = "temperature_csv"
    expected_report = [(1, kind, True, 2), (2, kind, False, 0), (3, kind, True, 2)]
    assert_rows_equal(build_landing_report(tables), expected_report)
    landed_df = get_landed_rows(tables[kind]).select("file_id", "row_no", "year")
    assert_rows_equal(
        landed_df, [(1, 1, 2000), (1, 2, 2001), (3, 1, 2000), (3, 2, 2001)]
    )
    rejected_df = tables[kind].where("section = 'rejected'").select("file_id", "detail")
    assert collect_rows(rejected_df) == [(2, "no header 'HadCRUT5 (degC)'")]


def test_interrupted_landing_preserves_committed_batches(table, tmp_path, monkeypatch):
    kind = "temperature_csv"
    original_write = BatchTable.write
    files = deliveries(kind, *[b"Year,HadCRUT5 (degC)\n2000,0.5\n"] * 6)

    def fail_on_third_batch(self, rows, batch):
        if batch == 2:
            raise OSError("stopped")
        original_write(self, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "write", fail_on_third_batch)
        land_files(table("source_files", files), str(tmp_path), slice_files=2)
    null_content_df = table(
        "source_files", [file | {"content": None} for file in files]
    )
    report_df = build_landing_report(
        land_files(null_content_df, str(tmp_path), slice_files=2)
    )
    assert_rows_equal(
        report_df.select("file_id", "rows_landed"),
        [(n, int(n <= 4)) for n in range(1, 7)],
    )


def test_intermediate_tables_are_staged_in_shared_directory(spark):
    root = Path(shared_root(spark).removeprefix("file:"))
    assert all(root.as_uri() in path for path in stage(spark.range(3)).inputFiles())


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert shared_root(session) == "hdfs:///work"
    session.conf["spark.checkpoint.dir"] = "file:/mnt/work"
    with pytest.raises(RuntimeError, match="local to one machine"):
        shared_root(session)
    session.conf["spark.isopleth.sharedMount"] = "true"
    assert shared_root(session) == "file:/mnt/work"
