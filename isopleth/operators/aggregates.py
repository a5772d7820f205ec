"""Sum and count aggregations with optional subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, grouping, when

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.functions.numbers import total
from isopleth.operators.cleaning import drop_missing


def group_sum_count(
    df: DataFrame, by: Names, measures: Names = (), count_as: str | None = None
) -> DataFrame:
    """Sum the measures per key, optionally adding a row count named ``count_as``.

    Missing values are treated as zero. Rows with a null key are dropped.
    """
    count_exprs = [count("*").alias(count_as)] if count_as else []
    return (
        drop_missing(df, by)
        .groupBy(*columns(by))
        .agg(*_sum_exprs(measures), *count_exprs)
    )


def subtotal_rollup(
    df: DataFrame,
    by: Names,
    category_col: str,
    measures: Names,
    count_as: str | None = None,
    label: str = "Total",
) -> DataFrame:
    """Sum by key and category, and add a subtotal row for each key.

    ``is_total`` distinguishes subtotal rows from a real category with the same label. There is no
    grand total. Subtotals are computed from the aggregated rows to avoid duplicating the input.
    """
    keys = as_list(by)
    sum_cols = [*as_list(measures), *([count_as] if count_as else [])]
    group_cols = columns([*keys, category_col])
    return (
        group_sum_count(df, [*keys, category_col], measures, count_as)
        .groupingSets([group_cols, columns(keys)], *group_cols)
        .agg(
            (grouping(column(category_col)) == 1).alias("is_total"),
            *_sum_exprs(sum_cols),
        )
        .withColumn(
            category_col, when(col("is_total"), label).otherwise(column(category_col))
        )
    )


def _sum_exprs(measures: Names) -> list[Column]:
    return [total(name).alias(name) for name in as_list(measures)]
