"""Filter and enrich rows using the country dimension.

The dimension has one row per country or territory: ``iso3``, ``iso_numeric``, ``name_short``,
``continent`` and any further attributes, such as ``un_region``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from isopleth.functions.columns import column, require_columns
from isopleth.operators.cleaning import fill_missing
from isopleth.operators.joins import lookup_join

NOT_FOUND = "not found"
NAME_AND_CONTINENT = {"name_short": "country", "continent": "continent"}


def keep_countries(
    df: DataFrame,
    countries: DataFrame,
    code_col: str = "iso_code",
    scheme: str = "iso3",
) -> DataFrame:
    """Keep rows that match the country dimension, dropping regions, groups and unknown codes.

    ``scheme`` is the dimension's join key: ``iso3`` or ``iso_numeric``.
    """
    require_columns(countries, [scheme], "countries")
    return lookup_join(
        df, countries.select(column(scheme)), code_col, scheme, how="left_semi"
    )


def filter_countries(
    df: DataFrame,
    countries: DataFrame,
    by: str = "continent",
    values: Collection[str] = ("Africa",),
    code_col: str = "iso_code",
) -> DataFrame:
    """Keep rows whose country attribute ``by`` is in ``values``. Raises if ``by`` is unknown."""
    require_columns(countries, [by], "countries")
    return keep_countries(df, countries.where(column(by).isin(list(values))), code_col)


def add_country_attributes(
    df: DataFrame,
    countries: DataFrame,
    attributes: Mapping[str, str] = NAME_AND_CONTINENT,
    code_col: str = "iso_code",
    scheme: str = "iso3",
) -> DataFrame:
    """Left join attributes under the given aliases, filling null strings with ``not found``."""
    lookup = _select_attributes(countries, attributes, scheme)
    string_cols = [name for name, dtype in lookup.dtypes[1:] if dtype == "string"]
    return fill_missing(
        lookup_join(df, lookup, code_col, "_code"),
        dict.fromkeys(string_cols, NOT_FOUND),
    )


def join_countries(
    df: DataFrame,
    countries: DataFrame,
    attributes: Mapping[str, str] = NAME_AND_CONTINENT,
    code_col: str = "iso_code",
    scheme: str = "iso3",
    grouped: bool = False,
) -> DataFrame:
    """Filter to known countries and add their attributes in a single inner join."""
    lookup = _select_attributes(countries, attributes, scheme)
    return lookup_join(df, lookup, code_col, "_code", how="inner", grouped=grouped)


def _select_attributes(
    countries: DataFrame, attributes: Mapping[str, str], scheme: str
) -> DataFrame:
    require_columns(countries, [scheme, *attributes], "countries")
    aliased_cols = (
        column(attribute).alias(name) for attribute, name in attributes.items()
    )
    return countries.select(column(scheme).alias("_code"), *aliased_cols)
