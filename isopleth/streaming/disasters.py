"""Streaming jobs for disaster records.

Duplicates and revisions can arrive arbitrarily late, so these jobs must retain every record. That
state would outgrow a state store, so it is kept in Parquet tables instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, unix_seconds

from isopleth.incremental.summary import IncrementalSummary
from isopleth.operators.countries import (
    add_country_attributes,
    join_countries,
    keep_countries,
)
from isopleth.operators.joins import lookup_join
from isopleth.sources.disasters import FACT_COLUMNS, VERSION_KEY, is_climate_event
from isopleth.sources.indicators import get_latest_population
from isopleth.storage.tables import BatchTable
from isopleth.streaming.sinks import run

_DAYS_PER_FOLDER = 32


def append_versions(
    disasters: DataFrame, countries: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated record versions, enriched with country and continent.

    Duplicates share a timestamp, so each batch is compared only with stored rows from the same
    days. The table has roughly monthly partitions, with files sorted by day.
    """
    facts_df = disasters.select(*FACT_COLUMNS)
    epoch_day = floor(unix_seconds("updated_at") / 86_400).cast("int")
    date_cols = {
        "day": epoch_day,
        "period": floor(epoch_day / _DAYS_PER_FOLDER).cast("int"),
    }
    schema = add_country_attributes(facts_df.withColumns(date_cols), countries).schema
    path = f"{folder}/versions"
    table = BatchTable(disasters.sparkSession, path, schema, partition_by="period")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumns(date_cols)
        days = [day for (day,) in batch_df.select("day").dropna().distinct().collect()]
        periods = {day // _DAYS_PER_FOLDER for day in days}
        existing_df = table.read(before=batch_id).where(
            _isin_expr("period", periods) & _isin_expr("day", days)
        )
        new_df = batch_df.distinct().join(existing_df, list(VERSION_KEY), "left_anti")
        enriched_df = add_country_attributes(new_df, countries).hint(
            "rebalance", "period"
        )
        table.write(enriched_df.sortWithinPartitions("period", "day"), batch_id)

    run(facts_df.writeStream.foreachBatch(append_batch), folder, every)
    return table.read().drop(*date_cols)


def maintain_totals(
    disasters: DataFrame, folder: str, since: int = 2020, every: str | None = None
) -> DataFrame:
    """Maintain totals of events and people affected per country and climate hazard.

    Only the latest version of each record is counted.
    """
    facts_df = disasters.select(*FACT_COLUMNS)
    group_keys = ["iso_code", "disaster_type"]
    totals = IncrementalSummary(
        facts_df,
        folder,
        "record_id",
        "updated_at",
        group_keys,
        "total_affected",
        is_climate_event(since),
    )
    run(facts_df.writeStream.foreachBatch(totals.load), folder, every)
    return totals.read().select(*group_keys, "events", "total_affected")


def raise_alerts(
    disasters: DataFrame,
    indicators: DataFrame | Callable[[], DataFrame],
    countries: DataFrame,
    folder: str,
    since: int = 2020,
    continent: str = "Africa",
    percent: float = 1.0,
    every: str | None = None,
) -> DataFrame:
    """Alert once per country and year when climate events affect ``percent`` of the population.

    Each record counts once, at its highest reported value, so alerts are never retracted.
    Population data also arrives late and gets revised, so all stored country-year totals are
    checked at startup and after every batch. For a long-running query, pass ``indicators`` as a
    callable that reloads the data.
    """
    continent_df = countries.where(col("continent") == continent)
    group_keys = ["iso_code", "year"]
    affected = col("total_affected")
    reports_df = disasters.where(is_climate_event(since) & (affected > 0))
    reports_df = reports_df.select(*group_keys, "record_id", "total_affected")
    totals = IncrementalSummary(
        reports_df,
        folder,
        keys=["record_id", *group_keys],
        version="total_affected",
        by=group_keys,
        measure="total_affected",
    )

    def get_threshold_breaches() -> DataFrame:
        population_df = get_latest_population(
            indicators() if callable(indicators) else indicators
        )
        monitored_df = join_countries(
            population_df.where("population > 0"),
            continent_df,
            {"name_short": "country"},
        )
        return (
            lookup_join(totals.read(), monitored_df, "iso_code", how="inner")
            .where(affected * 100.0 >= col("population") * percent)
            .select(
                *group_keys,
                "country",
                "population",
                affected.alias("affected_at_alert"),
            )
        )

    alerts = BatchTable(
        disasters.sparkSession, f"{folder}/alerts", get_threshold_breaches().schema
    )

    def get_new_alerts() -> DataFrame:
        return get_threshold_breaches().join(alerts.read(), group_keys, "left_anti")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.load(keep_countries(batch_df, continent_df), batch_id)
        alerts.write(get_new_alerts(), alerts.next_batch())

    if not get_new_alerts().isEmpty():
        alerts.write(get_new_alerts(), alerts.next_batch())
    run(reports_df.writeStream.foreachBatch(process_batch), folder, every)
    return alerts.read()


def _isin_expr(col_name: str, values: Collection[int]) -> Column:
    """Build a SQL ``IN`` predicate, much faster to construct than ``isin`` for thousands of values."""
    return (
        expr(f"{col_name} IN ({', '.join(map(str, values))})") if values else lit(False)
    )
