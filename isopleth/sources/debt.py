"""Debt distress ratings: raw text cells of a published list, including headings and footnotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from isopleth.operators.cleaning import drop_missing, project, recode_values
from isopleth.operators.latest import dedupe_by_key
from isopleth.operators.names import match_names, resolve_country_names

# Ratings grouped by risk level.
HIGH_RISK = ("High", "In debt distress")
LOW_RISK = ("Low", "Moderate")

# Placeholders that the source uses for unrated countries.
_UNRATED_TO_NULL = {"…": None, "": None}


def get_debt_ratings(debt_grid: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every row that resolves to a country, which excludes headings and footnotes."""
    resolved_df = resolve_country_names(_parse_debt_grid(debt_grid), countries, "name")
    return drop_missing(resolved_df, "iso_code").select(
        "seq", "iso_code", "debt_distress"
    )


def get_latest_debt_ratings(debt_grid: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the last rating by ``seq`` for each country, even if it is null."""
    deduped_df = dedupe_by_key(_parse_debt_grid(debt_grid), "name", "seq", keep="last")
    resolved_df = drop_missing(match_names(deduped_df, countries), "iso_code")
    return resolved_df.groupBy("iso_code").agg(
        max_by("debt_distress", "seq").alias("debt_distress")
    )


def _parse_debt_grid(debt_grid: DataFrame) -> DataFrame:
    ratings = project(debt_grid, {"seq": "seq", "c0": "name", "c2": "debt_distress"})
    return recode_values(ratings, _UNRATED_TO_NULL, "debt_distress")
