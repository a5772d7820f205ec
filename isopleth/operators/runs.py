"""Collapse consecutive equal values into versions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.operators.joins import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from isopleth.operators.ranking import ordinal_rank
from isopleth.storage.folders import stage

_SAMPLED_ROWS_PER_LARGE_KEY = 100


def collapse_runs(
    df: DataFrame,
    by: Names,
    time_col: str,
    tie_break: Names,
    value: str = "value",
    count_as: str = "readings",
    max_key_rows: int = 500_000,
) -> DataFrame:
    """Return one row per run of equal values for each key, in time order. Nulls compare equal.

    Each run has a ``version`` (starting at 1), ``valid_from``, ``valid_to`` (null for the current
    version) and a row count. Most keys use a single window. Skewed keys, with more than roughly
    ``max_key_rows`` rows, use a more expensive join-based strategy that distributes them across
    tasks. Skew is detected by sampling, which affects only the strategy, never the result.
    """
    keys = as_list(by)
    order_by = [time_col, *as_list(tie_break)]
    readings = df.select(*columns([*keys, *order_by, value]))
    skewed_keys = _find_skewed_keys(readings, keys, max_key_rows)
    if skewed_keys.isEmpty():
        runs = _runs_by_window(readings, keys, order_by, value)
    else:
        skewed_keys = stage(skewed_keys, "large")
        runs = _runs_by_window(
            null_safe_anti_join(readings, skewed_keys, keys), keys, order_by, value
        ).unionByName(
            _runs_by_position(
                null_safe_semi_join(readings, skewed_keys, keys), keys, order_by, value
            )
        )
    return runs.select(
        *columns(keys),
        col("version").cast("int"),
        column(value),
        column(time_col).alias("valid_from"),
        "valid_to",
        (coalesce("_next_position", col("_size") + 1) - col("_position")).alias(
            count_as
        ),
    )


def _find_skewed_keys(df: DataFrame, keys: list[str], max_key_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_KEY / max_key_rows)
    counts = (
        df.sample(fraction, seed=0)
        .groupBy(*columns(keys))
        .agg(count("*").alias("_seen"))
    )
    return counts.where(col("_seen") > max_key_rows * fraction).drop("_seen")


def _runs_by_window(
    df: DataFrame, keys: list[str], order_by: list[str], value: str
) -> DataFrame:
    """Return the first row of each run, with the next run's start position and time."""
    window = Window.partitionBy(*columns(keys)).orderBy(*columns(order_by))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumns(
        {
            "_position": row_number().over(window),
            "_size": count("*").over(unbounded_window),
            "_previous": lag(column(value)).over(window),
        }
    )
    return _filter_run_starts(numbered, value).withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead(column(order_by[0])).over(window),
            "_next_position": lead("_position").over(window),
        }
    )


def _runs_by_position(
    df: DataFrame, keys: list[str], order_by: list[str], value: str
) -> DataFrame:
    """Return the same rows as ``_runs_by_window``, using self-joins on row number for lag/lead."""
    key_cols = columns(keys)
    numbered = ordinal_rank(df, [column(name) for name in order_by], keys, "_position")
    previous_values = numbered.select(
        *key_cols,
        (col("_position") + 1).alias("_position"),
        column(value).alias("_previous"),
    )
    joined = null_safe_join(numbered, previous_values, [*keys, "_position"], how="left")
    run_starts = ordinal_rank(
        _filter_run_starts(joined, value), [col("_position")], keys, "version"
    )
    next_runs = run_starts.select(
        *key_cols,
        (col("version") - 1).alias("version"),
        column(order_by[0]).alias("valid_to"),
        col("_position").alias("_next_position"),
    )
    key_counts = stage(
        numbered.groupBy(*key_cols).agg(count("*").alias("_size")), "sizes"
    )
    runs = null_safe_join(run_starts, next_runs, [*keys, "version"], how="left")
    return null_safe_join(runs, key_counts, keys)


def _filter_run_starts(df: DataFrame, value: str) -> DataFrame:
    value_changed = ~column(value).eqNullSafe(col("_previous"))
    return df.where((col("_position") == 1) | value_changed).drop("_previous")
