"""Plans that run streaming jobs over a directory of source tables.

Give each job a dedicated ``output`` directory and reuse it across runs, so that each run reads only
the source files added since the previous one. Extra options are passed to the underlying stream.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isopleth.deliveries.landing import get_landed_rows
from isopleth.sources.catalog import Sources
from isopleth.storage.folders import work_folder
from isopleth.streaming import deliveries, disasters, indicators


def stream_disaster_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Deduplicate disaster record versions and write them to an append-only table."""
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "versions")
    versions = sources.stream("disasters")
    return disasters.append_versions(versions, sources.countries, output, **options)


def stream_disaster_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Maintain climate event totals per country and disaster type as records are revised."""
    versions = Sources(spark, data_dir).stream("disasters")
    return disasters.maintain_totals(
        versions, output or work_folder(spark, "totals"), **options
    )


def stream_climate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Alert once when a year's climate events affect 1% of an African country's population."""
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "alerts")

    def load_indicators() -> DataFrame:
        return Sources(spark, data_dir).indicators

    return disasters.raise_alerts(
        sources.stream("disasters"),
        load_indicators,
        sources.countries,
        output,
        **options,
    )


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Maintain a lookup table of each economy's latest population, access and forest values."""
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "latest")
    return indicators.maintain_latest_values(
        sources.stream("indicators"), output, **options
    )


def stream_weekly_intake(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Maintain weekly counts of fetched observations for each series."""
    stream_df = Sources(spark, data_dir).stream("indicators")
    return indicators.monitor_intake(
        stream_df, output or work_folder(spark, "weekly"), **options
    )


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Ingest each disaster workbook exactly once as it arrives."""
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "workbooks")
    table = deliveries.ingest(
        sources.stream("source_files"), "disaster_xlsx", output, **options
    )
    return get_landed_rows(table).drop("path", "sheet")
