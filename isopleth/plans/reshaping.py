"""Plans that aggregate, sort, pivot and unpivot the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isopleth.operators import aggregates, latest, ranking, reshape
from isopleth.operators.ranking import ascending, descending
from isopleth.sources import panel
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import IMPACT_COLUMNS, VERSION_KEY, get_current_records
from isopleth.sources.indicators import RECENCY_ORDER, SERIES, select_series

_SERIES_NAMES = {code: name for name, code in SERIES.items()}


def yearly_hazard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disaster rows and sum their impacts worldwide by year and disaster type."""
    disasters = Sources(spark, data_dir).disasters
    return aggregates.group_sum_count(
        disasters, ["year", "disaster_type"], IMPACT_COLUMNS, "events"
    )


def subtotal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time impacts by country and disaster type, with a subtotal per country."""
    disasters = Sources(spark, data_dir).disasters
    totals = aggregates.subtotal_rollup(
        disasters, "iso_code", "disaster_type", IMPACT_COLUMNS, "events"
    )
    return totals.select(
        "iso_code", "disaster_type", "is_total", "events", *IMPACT_COLUMNS
    )


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known year, location and impacts per country and disaster type."""
    group_cols = ["iso_code", "disaster_type"]
    disasters = Sources(spark, data_dir).disasters
    latest_df = latest.latest_per_group(
        disasters, group_cols, "year", ["updated_at", "record_id"]
    )
    return latest_df.select(
        *group_cols, "year", "location", "total_deaths", "total_affected", "damage_kusd"
    )


def pivot_strict(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The main series as columns per economy and year, with repeated cells counted or fatal."""
    observations = select_series(
        Sources(spark, data_dir).indicators, list(_SERIES_NAMES)
    )
    valid_df = observations.where(col("iso_code").isNotNull())
    index_cols = ["iso_code", "year"]
    return reshape.pivot_strict(
        valid_df, index_cols, "indicator", "value", _SERIES_NAMES, strict
    )


def observation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation year of each main series per economy with population data."""
    df = select_series(Sources(spark, data_dir).indicators, list(_SERIES_NAMES))
    keys = ["iso_code", "indicator"]
    latest_df = latest.most_recent_observation(
        df.select(*keys, *RECENCY_ORDER, "value"), keys
    )
    return reshape.align_indicators(
        latest_df, "iso_code", "indicator", "year", _SERIES_NAMES
    )


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each index member to one row per country and year, keeping nulls."""
    renames = {"iso3": "iso_code", "name": "country_name"}
    scores = Sources(spark, data_dir).index_scores.withColumnsRenamed(renames)
    return reshape.unpivot_years(scores, ["member_path", *renames.values()])


def long_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the emissions and energy panel to one row per measure, keeping nulls."""
    return reshape.unpivot_measures(Sources(spark, data_dir).country_panel, panel.KEYS)


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all disaster rows globally by the number of people affected."""
    df = Sources(spark, data_dir).disasters.select(
        *VERSION_KEY, "iso_code", "total_affected"
    )
    sort_keys = [descending("total_affected"), *map(ascending, VERSION_KEY)]
    return ranking.ordinal_rank(df, sort_keys).select("rank", *df.columns)


def emitters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort emitters by year, then by CO2 per capita descending with nulls last."""
    df = panel.panel_measures(Sources(spark, data_dir).country_panel, "co2_per_capita")
    return ranking.sort_missing_last(
        df, ["year", "co2_per_capita", "country"], "co2_per_capita"
    )


def deadliest_disasters(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the ``top`` disasters by total deaths, across all disaster types."""
    columns = ["iso_code", "year", "disaster_type", "total_deaths"]
    records = get_current_records(Sources(spark, data_dir).disasters, *columns).drop(
        "updated_at"
    )
    return ranking.top_k(
        records, top, [descending("total_deaths"), ascending("record_id")]
    )
