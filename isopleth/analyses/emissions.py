"""CO2 emission trends and comparisons across country groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    regr_intercept,
    regr_slope,
    try_divide,
)

from isopleth.functions.numbers import (
    MILLION,
    percent_change,
    percent_of,
    rescale,
    total,
)
from isopleth.functions.windows import previous_year_value
from isopleth.operators.aggregates import group_sum_count
from isopleth.operators.cleaning import drop_missing, fill_missing
from isopleth.operators.countries import join_countries, keep_countries
from isopleth.operators.joins import lookup_join, null_safe_semi_join
from isopleth.operators.ranking import ascending, ordinal_rank
from isopleth.sources.adaptation import get_member_scores
from isopleth.sources.panel import panel_measures
from isopleth.storage.folders import stage


def compute_cumulative_emissions(
    country_panel: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute each country's yearly CO2, running total, growth and share of the global total.

    Rows are aggregated by ISO code, so a renamed country keeps a single time series.
    """
    emissions = drop_missing(panel_measures(country_panel, "co2"), "co2")
    # Aggregating to one row per code and year removes key skew, and a plain equi-join lets the
    # window below reuse the join's shuffle.
    yearly = group_sum_count(emissions, ["iso_code", "year"], "co2").join(
        countries, col("iso_code") == col("iso3"), "left_semi"
    )
    cumulative_window = Window.partitionBy("iso_code").orderBy("year")
    time_series = yearly.select(
        "*",
        F.sum("co2").over(cumulative_window).alias("cumulative_co2"),
        percent_change(previous_year_value("co2", "iso_code"), "co2").alias(
            "growth_pct"
        ),
    )
    world_totals = (
        keep_countries(emissions, countries)
        .groupBy("year")
        .agg(F.sum("co2").alias("world_co2"))
    )
    joined = lookup_join(time_series, stage(world_totals, "world"), "year")
    return joined.withColumn("share_global_pct", percent_of("co2", "world_co2")).drop(
        "world_co2"
    )


def reconcile_continent_emissions(
    country_panel: DataFrame, countries: DataFrame, since: int = 1800
) -> DataFrame:
    """Compare each continent's ``published`` CO2 per capita with one ``rebuilt`` from countries."""
    panel = country_panel.where(col("year") >= since)
    co2_per_capita = rescale(F.sum("co2"), MILLION) / F.sum("population")
    rebuilt = (
        drop_missing(panel.where(col("population") > 0), "co2")
        .transform(join_countries, countries, {"continent": "continent"})
        .groupBy("continent", "year")
        .agg(count("*").alias("rows_used"), co2_per_capita.alias("rebuilt"))
    )
    candidates = panel.select(
        col("country").alias("continent"),
        "year",
        col("co2_per_capita").alias("published"),
    )
    published = null_safe_semi_join(
        candidates, countries.select("continent").distinct(), "continent"
    )
    joined = rebuilt.join(published, ["continent", "year"], "full")
    return fill_missing(joined, {"rows_used": 0}).withColumn(
        "ratio", try_divide("rebuilt", "published")
    )


def sum_emissions_by_vulnerability(
    index_scores: DataFrame, country_panel: DataFrame, countries: DataFrame
) -> DataFrame:
    """Sum all-time CO2 by country vulnerability quintile, where 1 is the least vulnerable."""
    scores = keep_countries(get_member_scores(index_scores, "vulnerability"), countries)
    with_co2 = lookup_join(
        scores, group_sum_count(country_panel, "iso_code", "co2"), "iso_code"
    )
    ranked = ordinal_rank(with_co2, [ascending("vulnerability"), ascending("iso_code")])
    quintile = floor((col("rank") - 1) * 5 / ranked.agg(count("*")).scalar()) + 1
    quintiles = (
        ranked.withColumn("quintile", quintile.cast("int"))
        .groupBy("quintile")
        .agg(
            count("*").alias("countries_counted"),
            F.min("vulnerability").alias("min_score"),
            F.max("vulnerability").alias("max_score"),
            total("co2").alias("cumulative_co2"),
        )
    )
    total_co2 = ranked.agg(F.sum("co2")).scalar()
    return quintiles.withColumn(
        "co2_share_pct", percent_of("cumulative_co2", total_co2)
    )


def fit_per_capita_trends(
    country_panel: DataFrame,
    countries: DataFrame,
    since: int = 1990,
    horizon: int = 2030,
    min_years: int = 5,
) -> DataFrame:
    """Fit a least squares trend to each country's CO2 per capita and project it to ``horizon``."""
    recent = panel_measures(country_panel, "co2_per_capita").where(col("year") >= since)
    # Center years on the horizon so that the intercept is the projected value.
    year_offset = col("year").cast("double") - horizon
    return (
        drop_missing(recent, ["iso_code", "co2_per_capita"])
        .groupBy("iso_code")
        .agg(
            count("*").alias("points"),
            regr_slope("co2_per_capita", year_offset).alias("slope"),
            regr_intercept("co2_per_capita", year_offset).alias(f"projected_{horizon}"),
            count_distinct("year").alias("years"),
        )
        .where(col("years") >= min_years)
        .drop("years")
        .transform(keep_countries, countries)
    )
