"""Plans that return each source table in tidy form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isopleth.functions.columns import Names
from isopleth.operators import latest
from isopleth.sources import (
    adaptation,
    debt,
    disasters,
    geometries,
    income,
    indicators,
    minerals,
    outlook,
    panel,
    projections,
)
from isopleth.sources.catalog import Sources


def select_panel_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Names | None = ("co2", "coal_co2", "population"),
) -> DataFrame:
    """Select ``measures`` from the emissions and energy panel, or all measures if ``None``."""
    return panel.panel_measures(Sources(spark, data_dir).country_panel, measures)


def disaster_summary(
    spark: SparkSession, data_dir: str, start_year: int = 2000
) -> DataFrame:
    """Aggregate droughts, storms and floods by year, disaster type and country."""
    return disasters.summarise_disasters(Sources(spark, data_dir).disasters, start_year)


def current_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each disaster record."""
    return disasters.get_current_records(
        Sources(spark, data_dir).disasters, *disasters.FACT_COLUMNS
    )


def newest_index_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's score for each index member and country."""
    return adaptation.get_latest_scores(Sources(spark, data_dir).index_scores)


def adaptation_index(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest scores of the eleven index members as one row per country."""
    index_scores = Sources(spark, data_dir).index_scores
    adaptation.check_members(index_scores, strict)
    return adaptation.get_aligned_scores(index_scores)


def population_projection(
    spark: SparkSession,
    data_dir: str,
    start: int = projections.START_YEAR,
    end: int = projections.END_YEAR,
) -> DataFrame:
    """Return projected population in two years and its change, per country and variant."""
    sources = Sources(spark, data_dir)
    return projections.compute_projected_change(
        sources.projections, sources.countries, start, end
    )


def fetched_series(
    spark: SparkSession,
    data_dir: str,
    codes: Names = tuple(indicators.SERIES.values()),
    database: int = indicators.MAIN_DATABASE,
) -> DataFrame:
    """Return all fetched observations of the given development series."""
    return indicators.select_series(
        Sources(spark, data_dir).indicators, codes, database
    )


def indicator_series(
    spark: SparkSession,
    data_dir: str,
    code: str = indicators.SERIES["forest"],
    database: int = indicators.MAIN_DATABASE,
) -> DataFrame:
    """Return the latest observation of one development series for each economy."""
    return indicators.get_latest_series(
        Sources(spark, data_dir).indicators, code, database
    )


def most_recent_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of every development series for each economy."""
    observations = Sources(spark, data_dir).indicators.drop("fetched_at")
    keys = ["iso_code", "indicator", "db_code"]
    return latest.most_recent_observation(
        observations, keys, indicators.RECENCY_ORDER
    ).drop("seq")


def latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known population of each economy."""
    return indicators.get_latest_population(Sources(spark, data_dir).indicators)


def economic_outlook(
    spark: SparkSession, data_dir: str, subjects: Names | None = None
) -> DataFrame:
    """Unpivot the economic outlook to long format with numeric values."""
    long_df = outlook.unpivot_outlook(Sources(spark, data_dir).outlook, subjects)
    series_cols = ["iso_code", "indicator", "indicator_name", "units", "scale"]
    return long_df.select("seq", "year", *series_cols, "value", "signed_value")


def outlook_as_of(
    spark: SparkSession,
    data_dir: str,
    year: int = outlook.TARGET_YEAR,
    min_year: int = outlook.EARLIEST_YEAR,
) -> DataFrame:
    """Return the latest signed value per economy and subject from ``min_year`` to ``year``."""
    keys = ["iso_code", "indicator"]
    df = outlook.unpivot_outlook(
        Sources(spark, data_dir).outlook, years=range(min_year, year + 1)
    )
    observations = df.select(*keys, "year", "signed_value", "seq")
    latest_df = latest.latest_as_of(
        observations, keys, year, min_year, "seq", value="signed_value"
    )
    return latest_df.drop("seq")


def latest_gdp(
    spark: SparkSession,
    data_dir: str,
    year: int = outlook.TARGET_YEAR,
    min_year: int = outlook.EARLIEST_YEAR,
) -> DataFrame:
    """Return each economy's latest GDP and GDP per capita as of ``year``."""
    return outlook.latest_gdp(Sources(spark, data_dir).outlook, year, min_year)


def income_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest income group of each classified economy."""
    return income.get_latest_income_levels(Sources(spark, data_dir).income_groups)


def debt_distress_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published debt distress list into ratings by country code."""
    sources = Sources(spark, data_dir)
    return debt.get_debt_ratings(sources.debt_grid, sources.countries)


def mineral_production(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = minerals.TRANSITION_MINERALS,
) -> DataFrame:
    """Return the producer rows for the given minerals, as published."""
    producers = minerals.get_producer_rows(Sources(spark, data_dir).minerals, names)
    return producers.select("country", "unit", "prod_2020", "share_pct", "mineral")


def map_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map geometries, excluding the header row."""
    return geometries.get_shape_rows(Sources(spark, data_dir).geometries)


def forest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's latest forest cover percentage to the world map geometries."""
    shapes = Sources(spark, data_dir).geometries
    return geometries.attach_shapes(
        indicator_series(spark, data_dir), shapes, grouped=True
    )
