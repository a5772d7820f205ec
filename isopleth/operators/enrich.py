"""Enrich tables with population, GDP, income and debt data by country code.

Each raw source is reduced to one row per country before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from isopleth.functions.columns import Names, as_list, column, with_column
from isopleth.operators.joins import lookup_join
from isopleth.operators.reshape import union_all
from isopleth.sources.debt import get_latest_debt_ratings
from isopleth.sources.income import get_latest_income_levels
from isopleth.sources.indicators import get_latest_population
from isopleth.sources.outlook import TARGET_YEAR, latest_gdp


def add_income_levels(
    df: DataFrame, income_groups: DataFrame, code_col: str = "iso_code"
) -> DataFrame:
    """Add each country's latest ``income_level``."""
    return lookup_join(
        df, get_latest_income_levels(income_groups), code_col, "iso_code"
    )


def add_population(
    df: DataFrame, indicators: DataFrame, code_col: str = "iso_code"
) -> DataFrame:
    """Add each country's latest ``population``, regardless of the row's year."""
    return lookup_join(df, get_latest_population(indicators), code_col, "iso_code")


def add_gdp(
    df: DataFrame,
    outlook: DataFrame,
    code_col: str = "iso_code",
    per_capita: bool = False,
    year: int = TARGET_YEAR,
    grouped: bool = False,
) -> DataFrame:
    """Add ``gdp`` or ``gdp_per_capita`` in dollars, as of ``year``.

    ``grouped`` is passed through to ``lookup_join``.
    """
    measure = "gdp_per_capita" if per_capita else "gdp"
    lookup = latest_gdp(outlook, year, measures=measure).select("iso_code", measure)
    return lookup_join(df, lookup, code_col, "iso_code", grouped=grouped)


def add_debt_distress(
    df: DataFrame,
    debt_grid: DataFrame,
    countries: DataFrame,
    code_col: str = "iso_code",
) -> DataFrame:
    """Add each country's latest ``debt_distress`` rating."""
    return lookup_join(
        df, get_latest_debt_ratings(debt_grid, countries), code_col, "iso_code"
    )


def merge_lookups(*lookups: DataFrame) -> DataFrame:
    """Merge lookups into one wide table in a single shuffle. Each must be unique on ``iso_code``."""
    unioned = union_all(lookups)
    value_cols = (name for name in unioned.columns if name != "iso_code")
    return unioned.groupBy("iso_code").agg(
        *(F.max(column(name)).alias(name) for name in value_cols)
    )


def add_lookups(
    df: DataFrame,
    *lookups: DataFrame,
    code_col: str = "iso_code",
    grouped: bool = False,
) -> DataFrame:
    """Add several lookups in a single join, so that a large ``df`` is shuffled at most once."""
    return lookup_join(
        df, merge_lookups(*lookups), code_col, "iso_code", grouped=grouped
    )


def per_capita(
    df: DataFrame,
    indicators: DataFrame,
    measures: Names = (),
    percent: Names = (),
    new_column: bool = True,
    code_col: str = "iso_code",
) -> DataFrame:
    """Express ``measures`` per person and ``percent`` per 100 people, using the latest population.

    Results are written to ``<measure>_per_capita``, or overwrite the measure if ``new_column`` is
    false. They are null where the population is unknown or zero. An existing ``population`` column
    in ``df`` is preserved.
    """
    population = get_latest_population(indicators).withColumnRenamed(
        "population", "_people"
    )
    df = lookup_join(df, population, code_col, "iso_code")
    for names, scale in ((measures, 1), (percent, 100)):
        for name in as_list(names):
            ratio = try_divide(column(name), col("_people")) * scale
            df = with_column(df, f"{name}_per_capita" if new_column else name, ratio)
    return df.drop("_people")
