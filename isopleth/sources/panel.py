"""Emissions and energy panel: one row per entity name and year, with one column per measure.

Also includes continents and other aggregates, whose values are not sums of the country rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from isopleth.functions.columns import Names, as_list, select_required

KEYS = ("iso_code", "country", "year")


def panel_measures(panel: DataFrame, measures: Names | None = None) -> DataFrame:
    """Select the keys and ``measures`` (all by default). Unknown measures raise ``ValueError``."""
    if measures is None:
        return panel
    return select_required(panel, [*KEYS, *as_list(measures)], "country_panel")
