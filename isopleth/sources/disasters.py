"""Disaster register source: one row per record version, each for one disaster in one country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from isopleth.functions.columns import select_required
from isopleth.operators.aggregates import group_sum_count
from isopleth.operators.cleaning import fill_missing
from isopleth.operators.latest import dedupe_by_key, filter_latest_rows

# Disaster types classified as climate events.
CLIMATE_HAZARDS = ("Drought", "Storm", "Flood")

# Composite key of a record version. Rows sharing this key are duplicates.
VERSION_KEY = ("record_id", "updated_at")

IMPACT_COLUMNS = ("total_affected", "total_deaths", "damage_kusd")

# Columns retained for each version when the register is written to storage.
FACT_COLUMNS = (*VERSION_KEY, "iso_code", "year", "disaster_type", "total_affected")

# Placeholder code used in summaries for events with an unknown country.
MISSING_COUNTRY_CODE = "0"


def is_climate_event(since: int | None = None) -> Column:
    """Return a predicate for droughts, storms and floods, optionally from year ``since`` onwards."""
    is_climate_hazard = col("disaster_type").isin(*CLIMATE_HAZARDS)
    return (
        is_climate_hazard
        if since is None
        else is_climate_hazard & (col("year") >= since)
    )


def get_current_records(disasters: DataFrame, *needed: str) -> DataFrame:
    """Deduplicate to the latest version of each record, selecting the version key and ``needed`` columns."""
    return dedupe_by_key(
        _select_versions(disasters, needed), "record_id", "updated_at", keep="last"
    )


def get_current_records_where(
    disasters: DataFrame, condition: Column, *needed: str
) -> DataFrame:
    """Return records whose latest version satisfies ``condition`` on the ``needed`` columns."""
    return filter_latest_rows(
        _select_versions(disasters, needed), "record_id", "updated_at", condition
    )


def get_current_climate_events(
    disasters: DataFrame, *needed: str, since: int | None = None
) -> DataFrame:
    """Return records whose latest version is a climate event; revisions can reclassify a record."""
    filter_columns = ["disaster_type"] if since is None else ["disaster_type", "year"]
    return get_current_records_where(
        disasters, is_climate_event(since), *filter_columns, *needed
    )


def summarise_disasters(disasters: DataFrame, start_year: int = 2000) -> DataFrame:
    """Sum people affected and count events by year, climate hazard and country.

    Every matching row is counted, including rows with unknown impact. Pass the output of
    ``get_current_records`` to count a revised record only once.
    """
    events = fill_missing(
        disasters.where(is_climate_event(start_year)),
        {"iso_code": MISSING_COUNTRY_CODE},
    )
    group_columns = ["year", "disaster_type", "iso_code"]
    return group_sum_count(events, group_columns, "total_affected", count_as="events")


def _select_versions(disasters: DataFrame, needed: Sequence[str]) -> DataFrame:
    return select_required(
        disasters, list(dict.fromkeys([*VERSION_KEY, *needed])), "disasters"
    )
