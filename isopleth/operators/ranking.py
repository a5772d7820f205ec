"""Sorting, top-k and row numbering without moving a whole table or group to one partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.operators.joins import null_safe_join
from isopleth.storage.folders import stage

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ascending(name: str | Column) -> Column:
    """Return an ascending sort expression with nulls last."""
    return column(name).asc_nulls_last()


def descending(name: str | Column) -> Column:
    """Return a descending sort expression with nulls last."""
    return column(name).desc_nulls_last()


def sort_missing_last(df: DataFrame, by: Names, descend: Names = ()) -> DataFrame:
    """Sort by the given columns with nulls last, descending for those in ``descend``."""
    descending_cols = as_list(descend)
    return _salted_sort(
        df,
        [descending(n) if n in descending_cols else ascending(n) for n in as_list(by)],
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task retains only its local top ``k``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, k: int, by: Names, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark's window group limit keeps only ``k`` rows per group in each partition before the shuffle,
    but applies only up to a threshold. Larger ``k`` falls back to range-partitioned ranking.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        group_window = Window.partitionBy(*columns(by)).orderBy(*order)
        ranked = df.withColumn(name, row_number().over(group_window))
    else:
        ranked = ordinal_rank(df, order, by, name)
    return ranked.where(column(name) <= k).withColumn(name, column(name).cast("int"))


def skip_rows(df: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """Drop the first ``n`` rows by a unique, non-null order column, without a full sort."""
    skipped_rows = top_k(
        df.select(column(order).alias("_order")), n, [ascending("_order")]
    )
    last_skipped = skipped_rows.agg(F.max("_order")).scalar()
    return df.where(coalesce(column(order) > last_skipped, lit(True)))


def ordinal_rank(
    df: DataFrame, order: Sequence[Column], by: Names = (), name: str = "rank"
) -> DataFrame:
    """Number rows from 1 by ``order``, globally or within groups. Ties get distinct ranks.

    A ``row_number`` window would sort a whole group in one task. Instead, the table is sorted into
    balanced range partitions, and each partition's row numbers are offset by the row count of the
    preceding partitions. The sort runs eagerly.
    """
    group_cols = columns(by)
    ranked = _number_rows(df, [*map(asc, group_cols), *order], name)
    if not group_cols:
        return ranked
    group_starts = stage(
        ranked.groupBy(*group_cols).agg(F.min(column(name)).alias("_start")), "starts"
    )
    return (
        null_safe_join(ranked, group_starts, by)
        .withColumn(name, column(name) - col("_start") + 1)
        .drop("_start")
    )


def _salted_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Using the input partition ID as the last sort key spreads tied rows across range partitions.
    # Unlike a random salt, it is deterministic across task retries.
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*order, "_origin").drop("_origin")


def _number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    # Range boundaries are sampled, so stage the sort to count and number the same partitions.
    sorted_df = stage(
        _salted_sort(df, order).withColumn("_id", monotonically_increasing_id()),
        "ranges",
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_in_partition = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)

    partition_sizes = dict(
        sorted_df.groupBy(partition_id).count().collect()
    )  # One row per partition.
    cumulative_counts = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets = from_json(lit(json.dumps(list(cumulative_counts))), "array<bigint>")
    return sorted_df.withColumn(
        name, offsets[partition_id] + row_in_partition + 1
    ).drop("_id")
