"""Jobs that publish chart data as CSV.

Each report accepts the options of its function in ``reports.charts``, ``legend_headers``, and the
``locations`` and ``as_of`` arguments of ``Sources``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from isopleth.deliveries.kinds import read_delivery_files
from isopleth.reports import publish
from isopleth.reports.changes import diff_reports
from isopleth.sources.catalog import Sources
from isopleth.storage.folders import work_folder


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Refresh the eight standard reports, log the update and return the publication status."""
    output = output or work_folder(spark, "reports")
    publish.refresh(spark, data_dir, output, **options)
    return publish.publication_status(spark, output).drop("published")


def refresh_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    **options: Any,
) -> DataFrame:
    """Refresh the reports from the publishers' raw files and return control totals per column.

    Files are read from the delivery tables, or from a ``landing`` directory with one subdirectory
    per file kind.
    """
    output = output or work_folder(spark, "reports")
    files = read_delivery_files(spark, landing) if landing else None
    outputs = publish.refresh_from_files(spark, data_dir, output, files, **options)
    log_entry_count = publish.read_update_log(spark, output).agg(count("*")).scalar()
    return publish.describe_outputs(outputs).withColumn("log_entries", log_entry_count)


def report_temperature(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish the yearly anomalies of every delivered temperature series."""
    return _publish(publish.TEMPERATURE, spark, data_dir, output, **options)


def report_climate_events(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish the African countries where recent climate events affected at least 1% of people."""
    return _publish(publish.CLIMATE_EVENTS, spark, data_dir, output, **options)


def report_adaptation_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish country rankings by adaptation score, with income, Africa and debt highlights."""
    return _publish(publish.ADAPTATION_RANKING, spark, data_dir, output, **options)


def report_co2_by_continent(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish yearly CO2 per capita since 1800, with one column per continent."""
    return _publish(publish.CO2_BY_CONTINENT, spark, data_dir, output, **options)


def report_energy_access(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish electricity and clean cooking access, with GDP per capita and population."""
    return _publish(publish.ENERGY_ACCESS, spark, data_dir, output, **options)


def report_renewables(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish the latest fossil and renewable electricity generation for African countries."""
    return _publish(publish.RENEWABLES, spark, data_dir, output, **options)


def report_minerals(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish the producers of energy transition minerals."""
    return _publish(publish.MINERALS, spark, data_dir, output, **options)


def report_forest_cover(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish map data for Africa's forest cover, with Congo basin countries tagged."""
    return _publish(publish.FOREST_COVER, spark, data_dir, output, **options)


def report_population_growth(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Publish the top 20 countries by projected population growth from 2022 to 2050."""
    return _publish(publish.POPULATION_GROWTH, spark, data_dir, output, **options)


def report_changes(
    spark: SparkSession, data_dir: str, since: str = "2022-12-01"
) -> DataFrame:
    """Return a cell-level diff of the eight reports against their values as of ``since``."""
    baseline = publish.SharedSources(spark, data_dir, as_of=since)
    return diff_reports(baseline, publish.SharedSources(spark, data_dir))


def _publish(
    report: publish.Report,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    locations: Mapping[str, str] | None = None,
    as_of: str | None = None,
    **options: Any,
) -> DataFrame:
    output = output or work_folder(spark, "reports")
    return report.publish(Sources(spark, data_dir, locations, as_of), output, **options)
