"""Projected population for regions and other groups of countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from isopleth.operators.cleaning import drop_missing
from isopleth.operators.countries import keep_countries
from isopleth.operators.graphs import sum_descendants
from isopleth.operators.joins import lookup_join
from isopleth.sources.projections import END_YEAR, MAIN_VARIANT
from isopleth.storage.folders import stage


def compute_aggregate_totals(
    projections: DataFrame,
    countries: DataFrame,
    year: int = END_YEAR,
    variant: str = MAIN_VARIANT,
) -> DataFrame:
    """Roll up country populations to every ancestor location, ignoring published aggregates."""
    is_selected = (col("variant") == variant) & (col("year") == year)
    locations = stage(
        projections.groupBy(col("loc_id").alias("node")).agg(
            F.min("parent_id").alias("parent"),
            F.min("location").alias("location"),
            F.max(when(is_selected, col("population_1jan"))).alias("amount"),
        ),
        "locations",
    )
    members = keep_countries(
        drop_missing(locations, "amount"), countries, "node", "iso_numeric"
    )
    totals = sum_descendants(
        locations.select("node", "parent"), members.select("node", "amount")
    )
    return lookup_join(totals, locations.select("node", "location"), "node").select(
        col("node").alias("loc_id"),
        "location",
        "members",
        col("amount").alias(f"population_{year}"),
        col("depth").cast("int"),
    )
