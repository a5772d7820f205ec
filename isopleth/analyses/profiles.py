"""Country profiles that combine data from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isopleth.functions.windows import previous_year_value
from isopleth.operators.aggregates import group_sum_count
from isopleth.operators.cleaning import drop_missing, fill_missing, project
from isopleth.operators.countries import NAME_AND_CONTINENT, NOT_FOUND, join_countries
from isopleth.operators.enrich import add_lookups, merge_lookups
from isopleth.operators.joins import lookup_join
from isopleth.operators.latest import most_recent_observation
from isopleth.operators.ranking import ascending, descending, ordinal_rank
from isopleth.operators.reshape import unpivot_measures, unpivot_years
from isopleth.sources.adaptation import BASE_PATH, get_member_scores
from isopleth.sources.debt import get_latest_debt_ratings
from isopleth.sources.disasters import get_current_climate_events
from isopleth.sources.income import get_latest_income_levels
from isopleth.sources.indicators import (
    MAIN_DATABASE,
    get_latest_population,
    get_latest_values,
)
from isopleth.sources.outlook import latest_gdp
from isopleth.sources.panel import panel_measures
from isopleth.sources.projections import MAIN_VARIANT
from isopleth.storage.folders import stage


def add_country_context(
    df: DataFrame,
    countries: DataFrame,
    income_groups: DataFrame,
    debt_grid: DataFrame,
    indicators: DataFrame,
    outlook: DataFrame,
) -> DataFrame:
    """Add name, continent, income level, debt rating, population and GDP in a single join.

    The lookup is materialized first so Spark knows its size and, if it is small enough, can
    broadcast it instead of shuffling ``df``.
    """
    country_lookup = merge_lookups(
        _select_country_labels(countries),
        get_latest_income_levels(income_groups),
        get_latest_debt_ratings(debt_grid, countries),
        get_latest_population(indicators),
        latest_gdp(outlook, measures="gdp").drop("gdp_year"),
    )
    enriched = lookup_join(df, stage(country_lookup, "context"), "iso_code")
    return fill_missing(enriched, dict.fromkeys(NAME_AND_CONTINENT.values(), NOT_FOUND))


def build_fact_sheets(
    countries: DataFrame,
    income_groups: DataFrame,
    indicators: DataFrame,
    country_panel: DataFrame,
    index_scores: DataFrame,
    disasters: DataFrame,
    events_since: int = 2020,
) -> DataFrame:
    """Build one row per country with its latest metrics and recent climate event totals."""
    emissions = most_recent_observation(
        panel_measures(country_panel, "co2_per_capita"),
        "iso_code",
        order=["year", "country"],
        value="co2_per_capita",
    )
    events = get_current_climate_events(
        disasters, "iso_code", "total_affected", since=events_since
    )
    impact = group_sum_count(
        events, "iso_code", "total_affected", count_as="climate_events"
    )
    fact_sheets = add_lookups(
        _select_country_labels(countries),
        get_latest_income_levels(income_groups),
        get_latest_values(indicators, ["population", "electricity", "forest"]),
        emissions.select("iso_code", "co2_per_capita"),
        get_member_scores(index_scores, "gain"),
        impact.selectExpr(
            "iso_code", "climate_events", "total_affected AS people_affected"
        ),
    )
    return fill_missing(fact_sheets, {"climate_events": 0, "people_affected": 0})


def unpivot_panels(
    country_panel: DataFrame,
    indicators: DataFrame,
    index_scores: DataFrame,
    projections: DataFrame,
    countries: DataFrame,
) -> dict[str, DataFrame]:
    """Reshape each source to (indicator, iso_code, year, value), dropping missing observations."""
    measures = [name for name, dtype in country_panel.dtypes if dtype == "double"]
    members = index_scores.withColumnsRenamed(
        {"member_path": "indicator", "iso3": "iso_code"}
    )
    projected = projections.where(col("variant") == MAIN_VARIANT)
    projected = join_countries(
        projected, countries, {"iso3": "iso_code"}, "loc_id", "iso_numeric"
    )
    keys = ["iso_code", "year"]
    long_tables = {
        "country_panel": unpivot_measures(country_panel, keys, measures, "indicator"),
        "indicators": indicators.where(col("db_code") == MAIN_DATABASE),
        "index_scores": unpivot_years(members, ["indicator", "iso_code"]),
        "projections": unpivot_measures(
            projected, keys, "population_1jan", "indicator"
        ),
    }
    return {
        source: drop_missing(
            df.select("indicator", *keys, "value"), ["iso_code", "value"]
        )
        for source, df in long_tables.items()
    }


def compute_rank_history(index_scores: DataFrame) -> DataFrame:
    """Compute each country's yearly adaptation index rank and year-over-year rank change."""
    overall = index_scores.where(col("member_path") == BASE_PATH)
    yearly = unpivot_years(
        overall.withColumnRenamed("iso3", "iso_code"), "iso_code", value="gain"
    )
    order = [descending("gain"), ascending("iso_code")]
    ranked = ordinal_rank(drop_missing(yearly, "gain"), order, by="year")
    return ranked.withColumn(
        "places_gained", previous_year_value("rank", "iso_code") - col("rank")
    )


def _select_country_labels(countries: DataFrame) -> DataFrame:
    return project(countries, {"iso3": "iso_code", **NAME_AND_CONTINENT})
