"""Plans that build and update stored tables and exports.

Jobs with a ``cutoff`` (an ISO date or timestamp, UTC) load the source in two batches: rows before
the cutoff, then the rest. Rerunning a job with the same ``output`` merges only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from isopleth.analyses import profiles, revisions
from isopleth.functions.columns import Names
from isopleth.functions.instants import utc_instant
from isopleth.incremental.records import CurrentRecords
from isopleth.incremental.summary import IncrementalSummary
from isopleth.operators.cleaning import drop_missing, fill_missing, recode_values
from isopleth.operators.ranking import sort_missing_last
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import (
    FACT_COLUMNS,
    MISSING_COUNTRY_CODE,
    VERSION_KEY,
    is_climate_event,
    summarise_disasters,
)
from isopleth.sources.indicators import (
    CELL_COLUMNS,
    CELL_KEY,
    SERIES,
    get_current_values,
    load_series,
    store_series,
)
from isopleth.storage.csv_files import write_csv
from isopleth.storage.folders import work_folder
from isopleth.storage.tables import overwrite_partitions, overwrite_table


def indicator_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    codes: Names = (SERIES["electricity"], SERIES["cooking"]),
) -> DataFrame:
    """Store all development series for efficient per-series reads, then load those in ``codes``."""
    output = output or work_folder(spark, "indicators")
    store_series(Sources(spark, data_dir).indicators, output)
    return load_series(spark, output, codes)


def sorted_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export disasters to CSV, sorted by country and people affected, and read them back."""
    columns = [
        *VERSION_KEY,
        "iso_code",
        "year",
        "disaster_type",
        "location",
        "total_affected",
    ]
    df = recode_values(Sources(spark, data_dir).disasters.select(*columns), {"": None})
    sorted_df = sort_missing_last(
        df, ["iso_code", "total_affected", *VERSION_KEY], "total_affected"
    )
    return write_csv(sorted_df, output or work_folder(spark, "export"), "disasters")


def summary_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the yearly climate event totals to CSV and read them back."""
    summary = summarise_disasters(Sources(spark, data_dir).disasters)
    return write_csv(
        summary, output or work_folder(spark, "export"), "disaster_summary"
    )


def unified_long_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write four sources with different schemas as one long panel, partitioned by source."""
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "panel")
    partitions = profiles.unpivot_panels(
        sources.country_panel,
        sources.indicators,
        sources.index_scores,
        sources.projections,
        sources.countries,
    )
    return overwrite_partitions(partitions, output, "long_panel", "source")


def country_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one profile per country."""
    sources = Sources(spark, data_dir)
    profiles_df = profiles.build_fact_sheets(
        sources.countries,
        sources.income_groups,
        sources.indicators,
        sources.country_panel,
        sources.index_scores,
        sources.disasters,
    )
    return overwrite_table(
        profiles_df, output or work_folder(spark, "profiles"), "country_profile"
    )


def indicator_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the timestamped revision history of each indicator observation."""
    history = revisions.build_cell_history(Sources(spark, data_dir).indicators)
    return overwrite_table(
        history, output or work_folder(spark, "history"), "indicator_history"
    )


def indicators_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2022-12-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the indicators, to reproduce an earlier refresh."""
    return get_current_values(Sources(spark, data_dir, as_of=as_of).indicators)


def latest_value_changes(
    spark: SparkSession, data_dir: str, since: str = "2022-12-01"
) -> DataFrame:
    """Return the latest indicator values that have changed since an earlier refresh."""
    return revisions.find_changes_since(Sources(spark, data_dir).indicators, since)


def upsert_disasters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2022-01-01",
) -> DataFrame:
    """Upsert disaster records and flag those inserted or updated after the initial load."""
    versions = Sources(spark, data_dir).disasters.select(*FACT_COLUMNS)
    path = f"{output or work_folder(spark, 'records')}/current_disasters"
    table = CurrentRecords(spark, path, versions.schema, "record_id", "updated_at")
    for batch in _split_at_cutoff(versions, "updated_at", cutoff):
        table.load(batch)
    action = (
        when(col("loaded_in") == 0, "kept")
        .when(col("replaced.updated_at").isNull(), "inserted")
        .otherwise("updated")
    )
    return table.read().select(*FACT_COLUMNS, action.alias("action"))


def upsert_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2022-12-01",
) -> DataFrame:
    """Upsert indicator observations, applying revisions and withdrawals.

    A withdrawn observation is kept as a null-valued tombstone so an older fetch cannot restore it.
    """
    columns = [*CELL_COLUMNS, "value", "seq", "fetched_at"]
    observations = drop_missing(Sources(spark, data_dir).indicators, "iso_code").select(
        *columns
    )
    path = f"{output or work_folder(spark, 'cells')}/current_cells"
    table = CurrentRecords(spark, path, observations.schema, CELL_KEY, "seq")
    for batch in _split_at_cutoff(observations, "fetched_at", cutoff):
        table.load(batch)
    return drop_missing(table.read(), "value").select(*columns)


def refresh_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2022-07-01",
    start_year: int = 2000,
) -> DataFrame:
    """Incrementally update yearly climate event totals and flag those changed by later loads."""
    versions = Sources(spark, data_dir).disasters.select(*FACT_COLUMNS)
    versions = fill_missing(versions, {"iso_code": MISSING_COUNTRY_CODE})
    summary = IncrementalSummary(
        versions,
        f"{output or work_folder(spark, 'summary')}/yearly_events",
        keys="record_id",
        version="updated_at",
        by=["year", "disaster_type", "iso_code"],
        measure="total_affected",
        counted=is_climate_event(start_year),
    )
    for batch in _split_at_cutoff(versions, "updated_at", cutoff):
        summary.load(batch)
    return (
        summary.read().withColumn("changed", col("changed_in") > 0).drop("changed_in")
    )


def _split_at_cutoff(
    df: DataFrame, timestamp_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(timestamp_col) < utc_instant(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
