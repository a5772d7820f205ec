"""Population projections, in thousands, per location, variant and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from isopleth.functions.numbers import percent_change
from isopleth.operators.cleaning import recode_values
from isopleth.operators.countries import keep_countries

MAIN_VARIANT = "Medium"
START_YEAR, END_YEAR = 2022, 2050

# Short display names for official labels that are too long for a chart.
_DISPLAY_NAMES = {
    "China, Hong Kong SAR": "Hong Kong",
    "China, Taiwan Province of China": "Taiwan",
    "China, Macao SAR": "Macao",
}


def compute_projected_change(
    projections: DataFrame,
    countries: DataFrame,
    start: int = START_YEAR,
    end: int = END_YEAR,
) -> DataFrame:
    """Return both populations (e.g. ``y2022``) and percent ``change`` per country and variant."""
    year = col("year")
    population = col("population_1jan")
    wide_df = (
        projections.where(year.isin(start, end))
        .groupBy("loc_id", "variant")
        .agg(
            min_by("location", year).alias("location"),
            *(F.max(when(year == y, population)).alias(f"y{y}") for y in (start, end)),
        )
        .transform(keep_countries, countries, "loc_id", "iso_numeric")
    )
    recoded_df = recode_values(wide_df, _DISPLAY_NAMES, "location")
    return recoded_df.withColumn("change", percent_change(f"y{start}", f"y{end}"))
