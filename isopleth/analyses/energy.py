"""Energy access and electricity generation mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from isopleth.functions.numbers import share_of_parts
from isopleth.functions.windows import previous_year_value
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.countries import join_countries
from isopleth.operators.enrich import add_gdp
from isopleth.operators.joins import lookup_join
from isopleth.operators.reshape import unpivot_measures
from isopleth.sources.indicators import get_latest_values
from isopleth.sources.panel import panel_measures
from isopleth.storage.folders import stage


def compute_access_gaps(indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Count people without electricity or clean cooking per continent (null is the world total)."""
    services = ["electricity", "cooking"]
    population = col("population")
    access = col("access")
    latest = get_latest_values(indicators, [*services, "population"]).where(
        population > 0
    )
    with_continent = join_countries(latest, countries, grouped=True)
    id_cols = ["continent", "population"]
    by_service = unpivot_measures(
        with_continent, id_cols, services, "service", "access"
    )
    return (
        drop_missing(by_service, "access")
        .groupingSets([["service", "continent"], ["service"]], "service", "continent")
        .agg(
            count("*").alias("countries_counted"),
            F.sum(population).alias("population"),
            F.sum(population * (100 - access) / 100).alias("people_without"),
            (F.sum(population * access) / F.sum(population)).alias("access_pct"),
        )
    )


def compute_regional_renewable_share(
    country_panel: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute renewable electricity share per region and year, using rows with both measures."""
    measures = ["fossil_electricity", "renewables_electricity"]
    complete_rows = drop_missing(panel_measures(country_panel, measures), measures)
    return (
        join_countries(
            complete_rows,
            drop_missing(countries, "un_region"),
            {"un_region": "un_region"},
        )
        .groupBy("un_region", "year")
        .agg(
            count_distinct("iso_code").alias("countries_counted"),
            F.sum("fossil_electricity").alias("fossil"),
            F.sum("renewables_electricity").alias("renewables"),
        )
        .withColumn("share_renewables", share_of_parts("renewables", "fossil"))
        .withColumn(
            "previous_share", previous_year_value("share_renewables", "un_region")
        )
    )


def regress_access_on_income(
    indicators: DataFrame, outlook: DataFrame, countries: DataFrame
) -> DataFrame:
    """Estimate each country's ``expected`` electricity access from its income.

    Fits one least squares regression of access on log GDP per capita for each continent.
    """
    points = (
        get_latest_values(indicators, "electricity")
        .transform(add_gdp, outlook, per_capita=True, grouped=True)
        .where(col("gdp_per_capita") > 0)
        .transform(join_countries, countries, {"continent": "continent"}, grouped=True)
        .transform(stage, "points")
    )
    log_income = log("gdp_per_capita")
    coefficients = points.groupBy("continent").agg(
        when(
            F.min(log_income) < F.max(log_income), regr_slope("electricity", log_income)
        ).alias("slope"),
        regr_intercept("electricity", log_income).alias("intercept"),
    )
    return lookup_join(points, stage(coefficients, "lines"), "continent").select(
        "iso_code",
        "continent",
        "electricity",
        "gdp_per_capita",
        "slope",
        (col("intercept") + col("slope") * log_income).alias("expected"),
    )
