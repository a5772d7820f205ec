"""Income group classifications by economy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from isopleth.operators.cleaning import drop_missing, project
from isopleth.operators.latest import dedupe_by_key


def get_income_levels(income_groups: DataFrame) -> DataFrame:
    """Return the rows that have an income group, which excludes regions and other aggregates."""
    column_mapping = {"seq": "seq", "code": "iso_code", "income_group": "income_level"}
    return drop_missing(project(income_groups, column_mapping), "income_level")


def get_latest_income_levels(income_groups: DataFrame) -> DataFrame:
    """Return one ``income_level`` per ISO code, keeping the last row by ``seq``."""
    income_levels = drop_missing(get_income_levels(income_groups), "iso_code")
    return dedupe_by_key(income_levels, "iso_code", "seq", keep="last").drop("seq")
