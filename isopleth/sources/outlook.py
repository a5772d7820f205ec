"""Economic outlook: string data with one row per country and subject, and one column per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from isopleth.functions.columns import (
    Names,
    as_list,
    require_columns,
    with_columns_evaluated_once,
)
from isopleth.functions.numbers import BILLION, parse_number_lenient, rescale
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.reshape import unpivot_years

TARGET_YEAR = 2022
EARLIEST_YEAR = 2018

# Maps each GDP measure to its subject code and the multiplier that converts it to dollars.
GDP_SUBJECTS = {"gdp": ("NGDPD", BILLION), "gdp_per_capita": ("NGDPDPC", 1.0)}

_COLUMN_RENAMES = {
    "iso": "iso_code",
    "subject_code": "indicator",
    "subject_descriptor": "indicator_name",
}


def unpivot_outlook(
    outlook: DataFrame, subjects: Names | None = None, years: range | None = None
) -> DataFrame:
    """Unpivot to one row per numeric cell, optionally filtering by subject and year.

    ``value`` ignores hyphens, which matches how published figures have always been cleaned and is
    correct for levels. Use ``signed_value`` for rates and balances.
    """
    require_columns(outlook, ["seq", "iso", "subject_code"], "outlook")
    if subjects is not None:
        outlook = outlook.where(col("subject_code").isin(as_list(subjects)))
    long_df = unpivot_years(
        outlook.withColumnsRenamed(_COLUMN_RENAMES), years=years, value="cell"
    )
    parsed_df = with_columns_evaluated_once(
        long_df, {"value": parse_number_lenient("cell", strip_minus=True)}
    )
    signed_value = when(col("cell").contains("-"), parse_number_lenient("cell"))
    return (
        drop_missing(parsed_df, "value")
        .withColumn("signed_value", signed_value.otherwise(col("value")))
        .drop("cell")
    )


def latest_gdp(
    outlook: DataFrame,
    year: int = TARGET_YEAR,
    min_year: int = EARLIEST_YEAR,
    measures: Names = tuple(GDP_SUBJECTS),
) -> DataFrame:
    """Return each economy's latest GDP measures up to ``year``, in dollars, with the year of each.

    Values before ``min_year`` are excluded as stale, and values after ``year`` as forecasts.
    """
    subjects = {measure: GDP_SUBJECTS[measure] for measure in as_list(measures)}
    codes = [code for code, _ in subjects.values()]
    agg_exprs = []
    for measure, (code, unit) in subjects.items():
        latest = F.max(when(col("indicator") == code, struct("year", "seq", "value")))
        agg_exprs.append(rescale(latest["value"], unit).alias(measure))
        agg_exprs.append(latest["year"].alias(f"{measure}_year"))
    long_df = unpivot_outlook(outlook, codes, range(min_year, year + 1))
    return drop_missing(long_df, "iso_code").groupBy("iso_code").agg(*agg_exprs)


def get_gdp_history(outlook: DataFrame) -> DataFrame:
    """Return ``gdp`` in dollars per economy and year, keeping the last value by ``seq``."""
    code, unit = GDP_SUBJECTS["gdp"]
    by_year = drop_missing(unpivot_outlook(outlook, code), "iso_code").groupBy(
        "iso_code", "year"
    )
    return by_year.agg(rescale(max_by("value", "seq"), unit).alias("gdp"))
