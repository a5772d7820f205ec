"""Deduplication and latest-record selection by key.

These operators use aggregations rather than window functions: partial aggregation reduces each
partition before the shuffle, so skewed keys add no extra cost. The aggregations are sort-based and
run fastest when the highest-cardinality key column is listed first.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, when

from isopleth.functions.columns import Names, as_list, column, columns, quote_identifier
from isopleth.operators.cleaning import drop_missing


def dedupe_by_key(
    df: DataFrame, by: Names, order: Names, keep: Literal["first", "last"] = "first"
) -> DataFrame:
    """Keep the first or last row per key, sorted by ``order`` ascending with nulls first.

    Null keys form their own group, and the remaining columns break ties. Every column of ``df`` is
    shuffled, so select only the required columns first.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    keys, order = as_list(by), as_list(order)
    agg_func = F.min if keep == "first" else F.max
    value_cols = [name for name in df.columns if name not in keys + order]
    deduped = df.groupBy(*columns(keys)).agg(
        agg_func(struct(*columns(order + value_cols))).alias("_row")
    )
    return deduped.select(
        *(
            quote_identifier(n) if n in keys else f"_row.{quote_identifier(n)}"
            for n in df.columns
        )
    )


def filter_latest_rows(
    df: DataFrame, by: Names, order: str, condition: Column
) -> DataFrame:
    """Return the latest row per key if it meets ``condition``, dropping the ``order`` column.

    Filtering first could return a superseded row. Rows that fail the condition are therefore still
    aggregated, but with a null payload to reduce shuffle size.
    """
    keys = columns(by)
    payload = struct(
        *(
            quote_identifier(name)
            for name in df.columns
            if name not in (*as_list(by), order)
        )
    )
    packed_rows = df.select(
        *keys, quote_identifier(order), when(condition, payload).alias("_row")
    )
    latest_rows = packed_rows.groupBy(*keys).agg(
        max_by("_row", column(order)).alias("_row")
    )
    return drop_missing(latest_rows, "_row").select(*keys, "_row.*")


def latest_per_group(
    df: DataFrame, by: Names, date_col: str = "date", tie_break: Names = ()
) -> DataFrame:
    """Return the latest non-null value of every column per key, ordered by date.

    Columns are aggregated independently, so an output row can combine values from different dates.
    Rows with a null date are treated as the latest, and rows with a null key are dropped.
    """
    date = column(date_col)
    sort_keys = [date.isNull(), date, *columns(tie_break)]

    def get_latest_non_null(name: str) -> Column:
        if name == date_col:
            return F.max(date)
        sortable_value = struct(*sort_keys, column(name).alias("_value"))
        return F.max(when(column(name).isNotNull(), sortable_value))["_value"]

    agg_exprs = (
        get_latest_non_null(name).alias(name)
        for name in df.columns
        if name not in as_list(by)
    )
    return drop_missing(df, by).groupBy(*columns(by)).agg(*agg_exprs)


def most_recent_observation(
    df: DataFrame, by: Names, order: Names = "year", value: str = "value"
) -> DataFrame:
    """Return the latest row per key, ignoring rows with a null key or ``value``."""
    return dedupe_by_key(
        drop_missing(df, [*as_list(by), value]), by, order, keep="last"
    )


def latest_as_of(
    df: DataFrame,
    by: Names,
    target_year: int = 2022,
    min_year: int = 2018,
    tie_break: Names = (),
    year_col: str = "year",
    value: str = "value",
) -> DataFrame:
    """Return each key's latest observation from ``min_year`` through ``target_year``, if any."""
    in_range = df.where(column(year_col).between(min_year, target_year))
    return most_recent_observation(in_range, by, [year_col, *as_list(tie_break)], value)
