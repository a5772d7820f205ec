"""Jobs that enrich source tables with countries, geometries, population and other lookups."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isopleth.analyses.profiles import add_country_context
from isopleth.operators import countries, enrich, joins
from isopleth.operators.aggregates import group_sum_count
from isopleth.operators.cleaning import drop_missing, fill_missing
from isopleth.operators.fuzzy import suggest_countries
from isopleth.operators.names import match_names
from isopleth.operators.reshape import union_tagged
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import (
    VERSION_KEY,
    get_current_records,
    is_climate_event,
    summarise_disasters,
)
from isopleth.sources.geometries import attach_shapes
from isopleth.sources.panel import panel_measures

# The free-text country name column of each source table.
_NAME_COLUMNS = {"minerals": "country", "debt_grid": "c0", "projections": "location"}


def keep_countries(
    spark: SparkSession,
    data_dir: str,
    table: str = "country_panel",
    code_col: str = "iso_code",
    scheme: str = "iso3",
) -> DataFrame:
    """Filter a source table to countries, dropping continents, groups and unknown codes."""
    sources = Sources(spark, data_dir)
    return countries.keep_countries(
        sources.read(table), sources.countries, code_col, scheme
    )


def filter_countries(
    spark: SparkSession,
    data_dir: str,
    by: str = "un_region",
    values: Collection[str] = ("Western Africa", "Eastern Africa"),
) -> DataFrame:
    """Filter disaster records to countries whose ``by`` attribute is in ``values``."""
    sources = Sources(spark, data_dir)
    filtered = countries.filter_countries(
        sources.disasters, sources.countries, by, values
    )
    return filtered.select(
        *VERSION_KEY, "iso_code", "year", "disaster_type", "location", "total_affected"
    )


def name_mentions(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(_NAME_COLUMNS)
) -> DataFrame:
    """Return every occurrence of a free-text country name, tagged with its source table."""
    sources = Sources(spark, data_dir)
    names = {
        t: sources.read(t).select(col(_NAME_COLUMNS[t]).alias("name")) for t in tables
    }
    return drop_missing(union_tagged(names, "source"), "name")


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match country names to the country dimension, with a reason for each unmatched name."""
    country_dim = Sources(spark, data_dir).countries
    name_counts = group_sum_count(
        name_mentions(spark, data_dir), "name", count_as="mentions"
    )
    attributes = {"name_short": "name_short", "continent": "continent"}
    matched = match_names(name_counts, country_dim)
    resolved = countries.add_country_attributes(matched, country_dim, attributes)
    return fill_missing(resolved, {"iso_code": countries.NOT_FOUND})


def suggest_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy match for each misspelt country in the mineral and debt lists."""
    names = name_mentions(spark, data_dir, ["minerals", "debt_grid"])
    return suggest_countries(names, Sources(spark, data_dir).countries)


def attach_geometries(
    spark: SparkSession, data_dir: str, since: int = 2000
) -> DataFrame:
    """Join world map geometries to climate event counts per country and hazard."""
    sources = Sources(spark, data_dir)
    events = sources.disasters.where(is_climate_event(since))
    counts = group_sum_count(events, ["iso_code", "disaster_type"], count_as="events")
    return attach_shapes(counts, sources.geometries, grouped=True).select(
        *counts.columns, "geom"
    )


def per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute damage per capita and the percentage of people affected for each disaster record."""
    sources = Sources(spark, data_dir)
    enriched = enrich.per_capita(
        sources.disasters, sources.indicators, "damage_kusd", "total_affected"
    )
    return enriched.select(
        *VERSION_KEY, "iso_code", "damage_kusd_per_capita", "total_affected_per_capita"
    )


def enrich_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add country name, income, debt rating, population and GDP to current disaster records."""
    sources = Sources(spark, data_dir)
    return add_country_context(
        get_current_records(sources.disasters, "iso_code").drop("updated_at"),
        sources.countries,
        sources.income_groups,
        sources.debt_grid,
        sources.indicators,
        sources.outlook,
    )


def emissions_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly CO2 emissions with the region from each country's last income group row."""
    sources = Sources(spark, data_dir)
    emissions = panel_measures(sources.country_panel, "co2")
    regions = sources.income_groups.select("code", "region_name", "seq")
    return joins.lookup_join(emissions, regions, "iso_code", "code", order="seq")


def emissions_with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly CO2 per capita with the country's income level."""
    sources = Sources(spark, data_dir)
    emissions = panel_measures(sources.country_panel, "co2_per_capita")
    return enrich.add_income_levels(emissions, sources.income_groups)


def emissions_with_gdp(
    spark: SparkSession, data_dir: str, per_capita: bool = False
) -> DataFrame:
    """Enrich yearly CO2 emissions with the country's latest GDP, total or per capita."""
    sources = Sources(spark, data_dir)
    emissions = panel_measures(sources.country_panel, "co2")
    return enrich.add_gdp(emissions, sources.outlook, per_capita=per_capita)


def emissions_with_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join CO2 emissions and people affected by climate events on country and year."""
    sources = Sources(spark, data_dir)
    keys = ["iso_code", "year"]
    emissions = group_sum_count(drop_missing(sources.country_panel, "co2"), keys, "co2")
    affected = group_sum_count(
        sources.disasters.where(is_climate_event()), keys, "total_affected"
    )
    return joins.natural_inner_join(emissions, affected)


def events_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly climate event totals with country name and continent."""
    sources = Sources(spark, data_dir)
    summary = summarise_disasters(sources.disasters)
    return countries.add_country_attributes(summary, sources.countries)


def events_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly climate event totals with the country's latest population."""
    sources = Sources(spark, data_dir)
    return enrich.add_population(
        summarise_disasters(sources.disasters), sources.indicators
    )


def events_with_debt_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly climate event totals with the country's debt distress rating."""
    sources = Sources(spark, data_dir)
    summary = summarise_disasters(sources.disasters)
    return enrich.add_debt_distress(summary, sources.debt_grid, sources.countries)
