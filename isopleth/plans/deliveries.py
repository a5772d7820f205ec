"""File ingestion jobs. Rejected files are listed under ``rejected/`` in the output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    try_subtract,
)

from isopleth.deliveries import readers, releases
from isopleth.deliveries.audit import audit_files
from isopleth.deliveries.formats import (
    NAMED_HEADER_PATTERN,
    Csv,
    Field,
    limit_file_batch_size,
    explode_wide_cells,
    explode_year_cells,
)
from isopleth.deliveries.kinds import KINDS
from isopleth.deliveries.landing import land_files, build_landing_report
from isopleth.deliveries.promotion import promote
from isopleth.functions.numbers import parse_decimal, parse_number_lenient
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.reshape import union_tagged
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import summarise_disasters
from isopleth.storage.folders import work_folder
from isopleth.storage.tables import overwrite_table

_PANEL_MEASURES = (
    "population",
    "co2",
    "co2_per_capita",
    "coal_co2",
    "fossil_electricity",
    "renewables_electricity",
    "solar_electricity",
)


def source_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit of whether each file is readable and meets its reader's requirements."""
    audit = audit_files(Sources(spark, data_dir).source_files)
    with limit_file_batch_size(spark):
        return overwrite_table(
            audit, output or work_folder(spark, "audit"), "source_file_audit"
        )


def land_source_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new deliveries into one landing table per file kind."""
    files = Sources(spark, data_dir).source_files
    return build_landing_report(
        land_files(files, output or work_folder(spark, "landed"))
    )


def promote_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build source tables from the latest deliveries and return their row counts."""
    tables = promote(
        Sources(spark, data_dir).deliveries(), output or work_folder(spark, "sources")
    )
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tagged(row_counts, "source").select("source", "row_count")


def temperature_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read temperature anomalies from all deliveries, including superseded ones."""
    files = Sources(spark, data_dir).source_files
    return _quarantine_rejected(readers.read_kind(files, "temperature_csv"), output)


def temperature_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute error bounds for each anomaly from the deliveries that report uncertainty."""
    layout = Csv(
        [*KINDS["temperature_csv"].fields, Field("Uncertainty", "margin", "double")]
    )
    files = Sources(spark, data_dir).source_files
    readings = _quarantine_rejected(
        readers.read_kind(files, "temperature_csv", layout=layout), output
    )
    anomaly = col("temp_change")
    margin = col("margin")
    bounds = (anomaly - margin).alias("low"), (anomaly + margin).alias("high")
    return readings.select("file_id", "row_no", "year", *bounds)


def temperature_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean anomaly and warmest year per temperature series and decade."""
    readings = readers.read_temperatures(Sources(spark, data_dir).source_files).rows
    year = col("year")
    return (
        drop_missing(readings, ["year", "temp_change"])
        .groupBy("path", year)
        .agg(max_by("temp_change", "row_no").alias("temp_change"))
        .groupBy("path", try_subtract(year, pmod(year, lit(10))).alias("decade"))
        .agg(
            count("*").alias("years_counted"),
            avg("temp_change").alias("mean_change"),
            max_by(year, struct("temp_change", year)).alias("warmest_year"),
        )
    )


def scan_panel_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the emissions files into one typed panel, tolerating schema drift in their headers."""
    files = Sources(spark, data_dir).source_files
    return _quarantine_rejected(readers.read_kind(files, "panel_csv"), output).drop(
        "path"
    )


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the emissions files as one row per cell, excluding index and unnamed columns."""
    files = Sources(spark, data_dir).source_files
    cells = explode_wide_cells(
        readers.read_kind(
            files, "panel_csv", layout=Csv(wide=NAMED_HEADER_PATTERN)
        ).rows
    )
    return cells.selectExpr(
        "file_id", "row_no", "position", "header AS column_name", "cell"
    )


def panel_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    measures: Sequence[str] | None = _PANEL_MEASURES,
    strict: bool = False,
) -> DataFrame:
    """Merge the emissions and energy files into one panel keyed by country and year.

    ``measures=None`` selects every measure found in any file. If ``strict`` is set, a missing
    measure fails the job.
    """
    results = releases.read_panels(Sources(spark, data_dir).deliveries())
    return releases.merge_panels(
        [_quarantine_rejected(result, output) for result in results], measures, strict
    )


def projections_from_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    member: str | None = None,
) -> DataFrame:
    """Read the zipped population projections into one table by location, variant and year."""
    files = Sources(spark, data_dir).release_files
    return _quarantine_rejected(releases.read_projections(files, member), output)


def scan_income_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read economies and their income groups from each classification workbook."""
    return _quarantine_rejected(
        releases.read_income_lists(Sources(spark, data_dir).release_files), output
    )


def scan_indicator_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the wide-format development indicator exports to one row per record and year."""
    files = Sources(spark, data_dir).release_files
    return _quarantine_rejected(releases.read_indicator_exports(files), output)


def scan_outlook_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the economic outlook releases as raw strings, with one row per record and year."""
    return _quarantine_rejected(
        readers.read_outlook_cells(Sources(spark, data_dir).source_files), output
    )


def outlook_release_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse economic outlook values as signed numbers, dropping missing and malformed values."""
    cells = scan_outlook_release(spark, data_dir, output)
    parsed = cells.withColumn("value", parse_number_lenient("cell")).drop("cell")
    return drop_missing(parsed, "value")


def scan_index_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the latest scores from each index archive, aligned by country."""
    return _quarantine_rejected(
        readers.read_index_archives(Sources(spark, data_dir).source_files), output
    )


def index_archive_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the scores for all years from the index archives in long format."""
    files = Sources(spark, data_dir).source_files
    keys = ["member_path", "row_no", "iso_code"]
    records = _quarantine_rejected(
        readers.read_kind(files, "index_zip", *keys, "headers", "cells"), output
    )
    score = parse_decimal("cell").alias("score")
    return explode_year_cells(records).select("file_id", *keys, "year", score)


def scan_mineral_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the producer rows for energy transition minerals from each workbook."""
    return _quarantine_rejected(
        readers.read_producers(Sources(spark, data_dir).source_files), output
    )


def disaster_workbook_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the records from the latest delivery of each disaster workbook."""
    files = Sources(spark, data_dir).source_files
    result = readers.read_kind(files, "disaster_xlsx", newest_only=True)
    return _quarantine_rejected(result, output).drop("sheet")


def disaster_summary_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_year: int = 2000,
) -> DataFrame:
    """Compute yearly climate event totals per country and hazard directly from the workbooks."""
    return summarise_disasters(
        disaster_workbook_rows(spark, data_dir, output), start_year
    )


def map_file_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read every geometry from the map files, with its code and position in the file."""
    files = Sources(spark, data_dir).source_files
    return _quarantine_rejected(readers.read_kind(files, "geometry_json"), output)


def scan_geometry_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read geometries and deduplicate by code, keeping the one from the latest map file."""
    return _quarantine_rejected(
        readers.read_shapes(Sources(spark, data_dir).source_files), output
    )


def _quarantine_rejected(result: readers.ReadResult, output: str | None) -> DataFrame:
    return result.set_aside(output or work_folder(result.rows.sparkSession, "intake"))
