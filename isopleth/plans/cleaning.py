"""Row-level cleaning jobs for chart data: filtering, labelling, parsing and unit conversion."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from isopleth.functions import numbers
from isopleth.functions.columns import column, get_year_columns
from isopleth.operators import cleaning
from isopleth.reports.charts import BAR_LABELS, CONGO_BASIN
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import (
    CLIMATE_HAZARDS,
    IMPACT_COLUMNS,
    MISSING_COUNTRY_CODE,
    VERSION_KEY,
)
from isopleth.sources.indicators import observations
from isopleth.sources.minerals import TOTAL_LABEL
from isopleth.sources.panel import panel_measures


def debt_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the debt list's raw columns and give them descriptive names."""
    aliases = {"seq": "line", "c0": "country", "c2": "rating", "c1": "reviewed"}
    return cleaning.project(Sources(spark, data_dir).debt_grid, aliases)


def climate_event_rows(
    spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2022
) -> DataFrame:
    """Filter disaster records to droughts, storms and floods within a year range."""
    disasters = Sources(spark, data_dir).disasters.select(
        *VERSION_KEY, "iso_code", "year", "disaster_type"
    )
    return cleaning.filter_rows(
        disasters,
        among={"disaster_type": CLIMATE_HAZARDS},
        between={"year": (first_year, last_year)},
    )


def mineral_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all production sheet rows, including blank rows but excluding totals."""
    return cleaning.exclude_label(
        Sources(spark, data_dir).minerals, "country", TOTAL_LABEL
    )


def observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator observations that have both an economy and a value."""
    return observations(Sources(spark, data_dir).indicators)


def zero_filled_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing disaster impacts and country codes with the defaults used in summaries."""
    impacts = Sources(spark, data_dir).disasters.select(
        *VERSION_KEY, "iso_code", *IMPACT_COLUMNS
    )
    return cleaning.fill_missing(
        impacts, {"iso_code": MISSING_COUNTRY_CODE, **dict.fromkeys(IMPACT_COLUMNS, 0)}
    )


def credible_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set all impact columns to null in disaster records where any impact is negative."""
    impacts = Sources(spark, data_dir).disasters.select(*VERSION_KEY, *IMPACT_COLUMNS)
    return cleaning.nullify_rows(impacts, least(*IMPACT_COLUMNS) < 0, spare=VERSION_KEY)


def highlight_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight the drought type and the multi-year subtype in disaster records."""
    return (
        Sources(spark, data_dir)
        .disasters.transform(
            cleaning.highlight_category, "disaster_type", "Drought", "drought"
        )
        .transform(cleaning.highlight_category, "disaster_subtype", "Multi-year")
        .select(*VERSION_KEY, "disaster_type", "drought", "disaster_subtype")
    )


def basin_emissions(
    spark: SparkSession, data_dir: str, members: Collection[str] = CONGO_BASIN
) -> DataFrame:
    """Return yearly CO2 emissions with Congo basin countries tagged."""
    emissions = panel_measures(Sources(spark, data_dir).country_panel, "co2")
    return cleaning.tag_members(emissions, "iso_code", members, "congo_basin")


def short_labelled_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly renewable generation with country names shortened for bar chart labels."""
    generation = panel_measures(
        Sources(spark, data_dir).country_panel, "renewables_electricity"
    )
    return cleaning.recode_values(generation, BAR_LABELS, "country")


def parse_number_strict(
    spark: SparkSession, data_dir: str, year_column: str = "y2022", strict: bool = False
) -> DataFrame:
    """Parse one year column of the economic outlook as numbers.

    Malformed values are flagged, or fail the job if ``strict`` is set.
    """
    raw_value = column(year_column)
    parse = numbers.parse_number_strict if strict else numbers.parse_number_lenient
    return Sources(spark, data_dir).outlook.select(
        "seq",
        raw_value.alias("cell"),
        parse(raw_value).alias("value"),
        numbers.is_malformed_number(raw_value).alias("rejected"),
    )


def numeric_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the economic outlook's year columns as numbers, keeping the wide format.

    Malformed values become null.
    """
    outlook = Sources(spark, data_dir).outlook
    parsed_cols = (
        numbers.parse_number_lenient(name).alias(name)
        for name in get_year_columns(outlook)
    )
    return outlook.select("seq", "iso", "subject_code", *parsed_cols)


def rounded_emissions(spark: SparkSession, data_dir: str, places: int = 2) -> DataFrame:
    """Return yearly CO2 per capita, rounded half to even to match the published charts."""
    emissions = panel_measures(Sources(spark, data_dir).country_panel, "co2_per_capita")
    return emissions.withColumn(
        "co2_per_capita", numbers.round_half_even("co2_per_capita", places)
    )


def projected_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all population projections from thousands to millions."""
    millions = numbers.rescale("population_1jan", numbers.THOUSAND, numbers.MILLION)
    projections = Sources(spark, data_dir).projections
    return projections.select("loc_id", "variant", "year", millions.alias("millions"))


def projected_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate projected median ages to whole years."""
    age = numbers.cast_integer("median_age").alias("median_age")
    return Sources(spark, data_dir).projections.select("loc_id", "variant", "year", age)


def yearly_renewable_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable percentage of electricity for each entity and year in the panel."""
    share = numbers.share_of_parts("renewables_electricity", "fossil_electricity")
    panel = Sources(spark, data_dir).country_panel
    return panel.select("iso_code", "country", "year", share.alias("share_renewables"))


def index_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index score's percent change between the release's first and last years."""
    scores = Sources(spark, data_dir).index_scores
    year_cols = list(get_year_columns(scores))
    change = numbers.percent_change(year_cols[0], year_cols[-1]).alias("change")
    return scores.select("member_path", col("iso3").alias("iso_code"), change)
