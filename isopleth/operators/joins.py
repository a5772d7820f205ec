"""Joins that tolerate skewed keys.

No broadcast hints are used, because every lookup here grows with the data. Adaptive query execution
(AQE) broadcasts a side that is small at runtime, and otherwise splits skewed partitions of the
sort-merge join.

Skew join optimization only applies when both inputs come directly from a shuffle. A lookup that was
just grouped by the join key would skip that shuffle and disable the optimization. Joining with
``<=>`` hashes the key differently, which forces the lookup to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, struct, when

from isopleth.functions.columns import Names, as_list, column, columns, require_columns
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.latest import dedupe_by_key


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Names,
    lookup_key: Names | None = None,
    order: Names | None = None,
    how: str = "left",
    grouped: bool = False,
) -> DataFrame:
    """Join the lookup's non-key columns onto ``df``, replacing columns of the same name.

    Null keys never match. The lookup must be unique on its key unless ``order`` is given, in which
    case it is deduplicated to the last row per key. ``how="inner"`` drops unmatched rows.
    Set ``grouped`` when ``df`` is also unique on the join key. There is then no skew to handle, and
    both sides reuse the partitioning from their aggregations.
    """
    lookup_key = as_list(lookup_key or key)
    if how in ("inner", "left_semi"):
        require_columns(df, as_list(key))
        df = drop_missing(df, key)
    lookup = drop_missing(lookup, lookup_key)
    if order:
        lookup = dedupe_by_key(lookup, lookup_key, order, keep="last").drop(
            *as_list(order)
        )
    overlapping_cols = [
        name for name in lookup.columns if name not in lookup_key and name in df.columns
    ]
    df = df.drop(*overlapping_cols) if overlapping_cols else df
    return _join(df, lookup, key, lookup_key, how, "=" if grouped else "<=>")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Names,
    right_key: Names | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    return _join(left, right, key, right_key or key, how, "<=>")


def natural_inner_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all common columns using null-safe equality."""
    common_cols = [name for name in left.columns if name in right.columns]
    if not common_cols:
        raise ValueError("the tables share no column to join on")
    return null_safe_join(left, right, common_cols)


def null_safe_semi_join(df: DataFrame, other: DataFrame, key: Names) -> DataFrame:
    """Return rows whose key exists in ``other``, using null-safe equality."""
    return null_safe_join(df, other, key, how="left_semi")


def null_safe_anti_join(df: DataFrame, other: DataFrame, key: Names) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using null-safe equality."""
    return null_safe_join(df, other, key, how="left_anti")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    year_col: str = "year",
    max_age: int | None = None,
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key in or before the row's year.

    Both inputs must already be unique on key and year, so window partition size is bounded by the
    number of years. History records more than ``max_age`` years older than the row are ignored.
    """
    value_cols = [name for name in history.columns if name not in (key, year_col)]
    history_records = drop_missing(history, [key, year_col]).select(
        *columns([key, year_col]),
        struct(*columns([year_col, *value_cols])).alias("_entry"),
    )
    history_first = col("_entry").isNull()
    running_window = (
        Window.partitionBy(column(key))
        .orderBy(column(year_col), history_first)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        df.unionByName(history_records, allowMissingColumns=True)
        .withColumn("_match", last("_entry", ignorenulls=True).over(running_window))
        .where(col("_entry").isNull())
    )
    match = col("_match")
    if max_age is not None:
        match = when(column(year_col).cast("long") - match[year_col] <= max_age, match)
    return matched.select(
        *columns(df.columns), *(match[name].alias(name) for name in value_cols)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    key: Names,
    right_key: Names,
    how: str,
    equality_op: str,
) -> DataFrame:
    aliases = {name: f"_key{n}" for n, name in enumerate(as_list(right_key))}
    require_columns(left, as_list(key))
    require_columns(right, aliases, "the joined table")
    key_pairs = zip(columns(key), aliases.values(), strict=True)
    join_condition = expr(
        " AND ".join(f"{name} {equality_op} {alias}" for name, alias in key_pairs)
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
