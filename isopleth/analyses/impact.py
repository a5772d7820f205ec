"""Climate disaster impact metrics. Revised records are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, percentile_approx

from isopleth.functions.numbers import THOUSAND, percent_of, rescale, total
from isopleth.operators.aggregates import group_sum_count
from isopleth.operators.cleaning import drop_missing, fill_missing
from isopleth.operators.countries import join_countries, keep_countries
from isopleth.operators.enrich import add_income_levels
from isopleth.operators.graphs import connected_components
from isopleth.operators.joins import as_of_join, lookup_join
from isopleth.operators.latest import dedupe_by_key
from isopleth.operators.ranking import ascending, descending, top_k_per_group
from isopleth.sources.disasters import (
    get_current_climate_events,
    get_current_records_where,
)
from isopleth.sources.indicators import get_latest_population
from isopleth.sources.outlook import get_gdp_history
from isopleth.sources.panel import panel_measures
from isopleth.storage.folders import stage


def rank_worst_disasters(
    disasters: DataFrame, countries: DataFrame, top: int = 20
) -> DataFrame:
    """Return the top events by people affected for each continent and climate hazard."""
    events = get_current_climate_events(disasters, "iso_code", "year", "total_affected")
    with_continent = join_countries(drop_missing(events, "total_affected"), countries)
    group_cols = ["continent", "disaster_type"]
    order = [descending("total_affected"), ascending("record_id")]
    ranked = top_k_per_group(with_continent, top, group_cols, order)
    return ranked.select(
        *group_cols, "position", "record_id", "country", "year", "total_affected"
    )


def compute_affected_quantiles(
    disasters: DataFrame, countries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate p50, p90 and p99 of people affected per continent and hazard.

    Input rows are not deduplicated. Tasks shuffle small sketches instead of raw values, so a
    quantile's rank may be off by ``rank_error`` times the group's row count.
    """
    valid_events = drop_missing(
        disasters.where(col("total_affected") >= 0), "disaster_type"
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total_affected", list(levels.values()), round(1 / rank_error)
    )
    return (
        join_countries(valid_events, countries)
        .groupBy("continent", "disaster_type")
        .agg(
            count("*").alias("events"),
            *(quantiles[i].alias(p) for i, p in enumerate(levels)),
        )
    )


def compute_impact_by_income_group(
    disasters: DataFrame,
    countries: DataFrame,
    income_groups: DataFrame,
    indicators: DataFrame,
    since: int = 2000,
) -> DataFrame:
    """Aggregate disaster impact by income group and hazard.

    ``affected_pct`` is relative to the group's total population, including unaffected countries.
    """
    population = get_latest_population(indicators).where(col("population") > 0)
    with_income_level = (
        keep_countries(population, countries)
        .transform(add_income_levels, income_groups)
        .transform(fill_missing, {"income_level": "Unclassified"})
    )
    impact_cols = ["total_affected", "total_deaths"]
    events = get_current_climate_events(
        disasters, "iso_code", *impact_cols, since=since
    )
    by_country = group_sum_count(
        events, ["iso_code", "disaster_type"], impact_cols, "events"
    )
    group_impact = (
        lookup_join(by_country, with_income_level, "iso_code", how="inner")
        .groupBy("income_level", "disaster_type")
        .agg(
            total("events").alias("events"),
            count("*").alias("countries_hit"),
            *(total(name).alias(name) for name in impact_cols),
        )
    )
    group_population = group_sum_count(with_income_level, "income_level", "population")
    return lookup_join(group_impact, group_population, "income_level").withColumn(
        "affected_pct", percent_of("total_affected", "population")
    )


def compute_damage_share_of_gdp(
    disasters: DataFrame, outlook: DataFrame, since: int = 2008, max_gdp_age: int = 4
) -> DataFrame:
    """Compute each country's yearly damage as a percentage of GDP.

    Uses the latest GDP as of that year, looking back at most ``max_gdp_age`` years.
    """
    events = get_current_climate_events(
        disasters, "iso_code", "damage_kusd", since=since
    )
    events_with_damage = drop_missing(events, "damage_kusd")
    damage = group_sum_count(events_with_damage, ["iso_code", "year"], "damage_kusd")
    gdp_history = get_gdp_history(outlook).withColumn("gdp_year", col("year"))
    return as_of_join(damage, gdp_history, "iso_code", max_age=max_gdp_age).withColumn(
        "damage_pct", percent_of(rescale("damage_kusd", THOUSAND), "gdp")
    )


def compute_affected_population_share(
    disasters: DataFrame, country_panel: DataFrame
) -> DataFrame:
    """Sum people affected per country and year, with a 5-year rolling sum and population share."""
    keys = ["iso_code", "year"]
    events = get_current_climate_events(disasters, *keys, "total_affected")
    population = panel_measures(country_panel, "population").where(
        col("population") > 0
    )
    population_history = dedupe_by_key(population, keys, "country", keep="last").drop(
        "country"
    )
    yearly = as_of_join(
        group_sum_count(events, keys, "total_affected"), population_history, "iso_code"
    )
    window = Window.partitionBy("iso_code").orderBy(col("year").cast("long"))
    return yearly.select(
        *keys,
        "total_affected",
        F.sum("total_affected").over(window.rangeBetween(-4, 0)).alias("affected_5y"),
        "population",
        percent_of("total_affected", "population").alias("affected_pct"),
    )


def find_drought_zones(
    disasters: DataFrame, countries: DataFrame, since: int = 2000
) -> DataFrame:
    """Find connected components of countries that shared a drought, labelled by lowest ISO code.

    Each country in a drought is linked to a single hub country, so the edge count grows linearly
    rather than quadratically with the number of records.
    """
    is_drought = (col("disaster_type") == "Drought") & (col("year") >= since)
    required_cols = ["disaster_id", "iso_code", "year", "disaster_type"]
    droughts = get_current_records_where(disasters, is_drought, *required_cols)
    affected = stage(
        keep_countries(droughts.select("disaster_id", "iso_code").distinct(), countries)
    )
    hubs = affected.groupBy("disaster_id").agg(F.min("iso_code").alias("hub"))
    edges = lookup_join(affected, hubs, "disaster_id", how="inner").select(
        "iso_code", "hub"
    )
    components = connected_components(edges.toDF("a", "b"))
    members = lookup_join(
        affected.select("iso_code").distinct(), components, "iso_code", "node"
    )
    members = stage(members.withColumn("component", coalesce("component", "iso_code")))
    zones = members.groupBy("component").agg(
        F.min("iso_code").alias("zone"), count("*").alias("zone_size")
    )
    return lookup_join(members, zones, "component").drop("component")
