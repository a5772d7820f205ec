"""Mineral production: rows from workbooks with one sheet per mineral.

Units differ between minerals, so amounts must never be summed across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isopleth.operators.cleaning import exclude_label, recode_values
from isopleth.operators.names import resolve_country_names

# Sheet names of the minerals critical to the energy transition.
TRANSITION_MINERALS = (
    "Cobalt",
    "Copper",
    "Chromium (Cr2O3)",
    "Manganese",
    "Platinum",
    "Aluminium",
    "Lithium (Li2O)",
)

# The ``country`` value that marks a sheet's total row.
TOTAL_LABEL = "Total"

# Corrections for source spellings that would otherwise resolve to the wrong country.
_COUNTRY_NAME_CORRECTIONS = {"Congo, D.R.": "Congo, Dem. Rep."}


def get_producer_rows(
    minerals: DataFrame, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of the given mineral sheets (all by default), excluding total rows."""
    if sheet_names is not None:
        minerals = minerals.where(col("sheet").isin(list(sheet_names)))
    producers = exclude_label(minerals, "country", TOTAL_LABEL)
    return producers.withColumnsRenamed(
        {"sheet": "mineral", "production_2020": "prod_2020"}
    )


def locate_producers(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``iso_code`` for each row's country, or null if the name cannot be resolved."""
    return resolve_country_names(
        recode_values(lines, _COUNTRY_NAME_CORRECTIONS, "country"), countries
    )
