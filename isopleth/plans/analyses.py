"""Analysis jobs over a directory of source tables. Extra options are forwarded to the analysis."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isopleth.analyses import (
    emissions,
    energy,
    impact,
    mining,
    models,
    population,
    profiles,
)
from isopleth.sources.catalog import Sources


def worst_disasters_top_k(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Return the top 20 events by people affected for each continent and climate hazard."""
    sources = Sources(spark, data_dir)
    return impact.rank_worst_disasters(sources.disasters, sources.countries, **options)


def approx_affected_quantiles(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute approximate quantiles of people affected per continent and hazard."""
    sources = Sources(spark, data_dir)
    return impact.compute_affected_quantiles(
        sources.disasters, sources.countries, **options
    )


def disaster_burden_by_income(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute the impact of climate events on each income group, relative to its population."""
    sources = Sources(spark, data_dir)
    return impact.compute_impact_by_income_group(
        sources.disasters,
        sources.countries,
        sources.income_groups,
        sources.indicators,
        **options,
    )


def damage_share_of_gdp(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute each country's yearly climate damage as a percentage of its GDP at the time."""
    sources = Sources(spark, data_dir)
    return impact.compute_damage_share_of_gdp(
        sources.disasters, sources.outlook, **options
    )


def affected_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of people affected by climate events per country and year."""
    sources = Sources(spark, data_dir)
    return impact.compute_affected_population_share(
        sources.disasters, sources.country_panel
    )


def shared_drought_zones(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Group countries into zones connected by cross-border droughts."""
    sources = Sources(spark, data_dir)
    return impact.find_drought_zones(sources.disasters, sources.countries, **options)


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly CO2 emissions with growth, running total and global share."""
    sources = Sources(spark, data_dir)
    return emissions.compute_cumulative_emissions(
        sources.country_panel, sources.countries
    )


def co2_continent_check(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Reconcile each continent's published CO2 per capita with the aggregate of its countries."""
    sources = Sources(spark, data_dir)
    return emissions.reconcile_continent_emissions(
        sources.country_panel, sources.countries, **options
    )


def emissions_by_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate countries' all-time emissions by climate vulnerability quintile."""
    sources = Sources(spark, data_dir)
    return emissions.sum_emissions_by_vulnerability(
        sources.index_scores, sources.country_panel, sources.countries
    )


def emission_trends(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Fit each country's trend in CO2 per capita since 1990 and extrapolate it to 2030."""
    sources = Sources(spark, data_dir)
    return emissions.fit_per_capita_trends(
        sources.country_panel, sources.countries, **options
    )


def people_without_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population without electricity or clean cooking, per continent and worldwide."""
    sources = Sources(spark, data_dir)
    return energy.compute_access_gaps(sources.indicators, sources.countries)


def renewables_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable share of electricity per region and year."""
    sources = Sources(spark, data_dir)
    return energy.compute_regional_renewable_share(
        sources.country_panel, sources.countries
    )


def access_income_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress electricity access on income and return actual and predicted values per country."""
    sources = Sources(spark, data_dir)
    return energy.regress_access_on_income(
        sources.indicators, sources.outlook, sources.countries
    )


def mineral_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply concentration, top producer and Africa's share for each mineral."""
    sources = Sources(spark, data_dir)
    return mining.compute_supply_concentration(sources.minerals, sources.countries)


def location_hierarchy_rollup(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Roll up country population projections to every aggregate in the location hierarchy."""
    sources = Sources(spark, data_dir)
    return population.compute_aggregate_totals(
        sources.projections, sources.countries, **options
    )


def index_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly adaptation index rank and rank change."""
    return profiles.compute_rank_history(Sources(spark, data_dir).index_scores)


def adaptation_peer_groups(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Cluster countries into five peer groups by sector scores."""
    return models.cluster_peer_groups(Sources(spark, data_dir).index_scores, **options)


def estimate_affected(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict the number of people affected by each recent climate event."""
    sources = Sources(spark, data_dir)
    return models.predict_people_affected(
        sources.disasters, sources.indicators, **options
    )


def predict_debt_risk(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Predict each country's probability of high debt risk, including unrated countries."""
    sources = Sources(spark, data_dir)
    return models.debt_risk(
        sources.index_scores, sources.debt_grid, sources.countries, **options
    )
