"""Tests for incremental loads: idempotency, out-of-order batches and failure recovery."""

import pytest
from pyspark.sql.functions import col

from isopleth.incremental.records import CurrentRecords
from isopleth.incremental.summary import IncrementalSummary
from isopleth.plans import get_job_sql, stores
from isopleth.storage.tables import BatchTable
from tests.support import assert_matches_sql, assert_rows_equal

VERSIONS_SCHEMA = "id int, version int, kind string, amount bigint"


@pytest.fixture
def summary(table, tmp_path):
    template_df = table(VERSIONS_SCHEMA, [])
    row_filter = col("kind") != "other"
    return IncrementalSummary(
        template_df, str(tmp_path), "id", "version", "kind", "amount", row_filter
    )


@pytest.mark.parametrize(
    "job",
    [
        stores.upsert_disasters,
        stores.upsert_indicators,
        stores.refresh_summary_incremental,
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), get_job_sql(job), awkward_dir
    )


@pytest.mark.parametrize("step", [1, -1])
def test_keeps_latest_version_regardless_of_load_order(spark, table, tmp_path, step):
    batches = [
        [(1, 1, "a", 5), (2, 4, "a", 6)],
        [(1, 2, None, None), (2, 3, "b", 7), (3, 1, "b", 8)],
    ]
    records = CurrentRecords(
        spark, str(tmp_path), table(VERSIONS_SCHEMA, []).schema, "id", "version"
    )
    for rows in batches[::step]:
        records.load(table(VERSIONS_SCHEMA, rows))
    current_df = records.read().drop("replaced", "loaded_in")
    assert_rows_equal(current_df, [(1, 2, None, None), (2, 4, "a", 6), (3, 1, "b", 8)])


def test_writes_only_groups_with_changed_aggregates(table, summary):
    summary.load(
        table(
            VERSIONS_SCHEMA,
            [(1, 1, "a", 5), (2, 1, "b", 6), (3, 1, "c", 7), (4, 5, "d", 8)],
        )
    )
    updates = [(1, 2, "e", None), (2, 2, "other", 6), (3, 2, "c", 7), (4, 4, "d", 99)]
    changed_df = summary.load(table(VERSIONS_SCHEMA, updates * 2))
    assert_rows_equal(changed_df, [("a", 0, 0, 1), ("b", 0, 0, 1), ("e", 0, 1, 1)])
    assert_rows_equal(summary.read(), [("c", 7, 1, 0), ("d", 8, 1, 0), ("e", 0, 1, 1)])


def test_retry_recovers_from_failure_between_record_and_summary_writes(
    table, summary, monkeypatch
):
    summary.load(table(VERSIONS_SCHEMA, [(1, 1, "a", 5)]))
    update_df = table(VERSIONS_SCHEMA, [(1, 2, "b", 6)])
    original_write = BatchTable.write

    def fail_on_summary_write(self, df, batch_id):
        if "events" in df.columns:
            raise OSError("stopped")
        original_write(self, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "write", fail_on_summary_write)
        summary.load(update_df)
    assert_rows_equal(summary.read(), [("a", 5, 1, 0)])
    summary.load(update_df)
    assert_rows_equal(summary.read(), [("b", 6, 1, 1)])
