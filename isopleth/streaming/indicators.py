"""Streaming aggregations of fetched indicator cells, with one state row per output row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from isopleth.functions.instants import utc_week
from isopleth.sources.indicators import SERIES, get_latest_values
from isopleth.streaming.sinks import upsert


def maintain_latest_values(
    fetches: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain each economy's latest population, access and forest values, in any arrival order."""
    latest_df = get_latest_values(
        fetches, list(SERIES), F.max("year").alias("newest_year")
    )
    return upsert(latest_df, "iso_code", folder, every)


def monitor_intake(
    fetches: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Count the total and null cells fetched per week and series."""
    value = col("value")
    weekly_df = fetches.groupBy(
        utc_week("fetched_at").alias("week"), "db_code", "indicator"
    ).agg(
        count("*").alias("cells"),
        count_if(value.isNull()).alias("empty_cells"),
        F.max(when(value.isNotNull(), col("year"))).alias("newest_year"),
    )
    metrics_df = weekly_df.select(
        col("week.start").alias("week_start"), *weekly_df.columns[1:]
    )
    return upsert(metrics_df, ["week_start", "db_code", "indicator"], folder, every)
