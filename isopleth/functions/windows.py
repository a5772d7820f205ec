"""Window functions for year-over-year comparisons in annual time series."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql.functions import lag, when

from isopleth.functions.columns import Names, column, columns


def previous_year_value(value: str | Column, by: Names, year: str = "year") -> Column:
    """Return the value for the previous calendar year, or null if that year is missing.

    The input must have one row per key and year, so the number of years bounds the size of each
    window partition.
    """
    window = Window.partitionBy(*columns(by)).orderBy(column(year))
    is_consecutive = lag(column(year)).over(window) + 1 == column(year)
    return when(is_consecutive, lag(column(value)).over(window))
