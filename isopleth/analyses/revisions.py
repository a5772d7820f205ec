"""Revision history and change detection for development indicators across fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from isopleth.functions.instants import utc_instant
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.runs import collapse_runs
from isopleth.sources.indicators import (
    CELL_COLUMNS,
    CELL_KEY,
    MAIN_DATABASE,
    RECENCY_ORDER,
    observations,
)


def build_cell_history(indicators: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell, with validity intervals based on fetch time."""
    cells = drop_missing(indicators, "iso_code")
    versions = collapse_runs(
        cells, CELL_KEY, "fetched_at", tie_break="seq", count_as="fetches"
    )
    return versions.select(
        *CELL_COLUMNS, "version", "value", "valid_from", "valid_to", "fetches"
    )


def find_changes_since(indicators: DataFrame, cutoff: str) -> DataFrame:
    """Return the latest observations that changed since ``cutoff``, an ISO date or timestamp.

    The ``change`` column is ``added``, ``newer_year`` or ``revised`` (same year, new value).
    """
    observation = struct(*RECENCY_ORDER, "value")
    prior_observation = when(col("fetched_at") < utc_instant(cutoff), observation)
    latest = (
        observations(indicators.where(col("db_code") == MAIN_DATABASE))
        .groupBy("iso_code", "indicator")
        .agg(F.max(prior_observation).alias("old"), F.max(observation).alias("new"))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(old["year"] != new["year"], "newer_year")
        .when(old["value"] != new["value"], "revised")
    )
    comparison_cols = (
        col(version)[field].alias(f"{version}_{field}")
        for version in ("old", "new")
        for field in ("year", "value")
    )
    return latest.where(change_type.isNotNull()).select(
        "indicator", "iso_code", change_type.alias("change"), *comparison_cols
    )
