"""Development indicators: one row per fetch of a cell (database, series, economy and year)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, md5, struct, when

from isopleth.functions.columns import Names, as_list
from isopleth.operators.cleaning import drop_missing, filter_rows
from isopleth.operators.latest import most_recent_observation
from isopleth.sources.catalog import SCHEMAS

MAIN_DATABASE = 2

# Maps output column names to the publisher's codes for the series used in reports.
SERIES = {
    "population": "SP.POP.TOTL",
    "electricity": "EG.ELC.ACCS.ZS",
    "cooking": "EG.CFT.ACCS.ZS",
    "forest": "AG.LND.FRST.ZS",
}

# The key columns of a cell, in display order and in the order that sorts fastest.
CELL_COLUMNS = ("db_code", "indicator", "iso_code", "year")
CELL_KEY = ("iso_code", "year", "indicator", "db_code")

# Observation year takes precedence over fetch order.
RECENCY_ORDER = ("year", "seq")


def select_series(
    indicators: DataFrame, codes: Names, database: int = MAIN_DATABASE
) -> DataFrame:
    """Return all fetched rows for the given series."""
    return filter_rows(
        indicators, equal={"db_code": database}, among={"indicator": as_list(codes)}
    )


def observations(indicators: DataFrame) -> DataFrame:
    """Drop rows with a missing ``iso_code`` or ``value``."""
    return drop_missing(indicators, ["iso_code", "value"])


def get_current_values(indicators: DataFrame) -> DataFrame:
    """Return the last non-null ``value`` by ``seq`` for each cell, as used in reports."""
    return (
        observations(indicators)
        .groupBy(*CELL_COLUMNS)
        .agg(max_by("value", "seq").alias("value"))
    )


def get_latest_series(
    indicators: DataFrame, code: str, database: int = MAIN_DATABASE
) -> DataFrame:
    """Return each economy's latest observation of one series, including its year."""
    series = select_series(indicators, code, database)
    selected_df = series.select("iso_code", "country_name", "year", "value", "seq")
    return most_recent_observation(selected_df, "iso_code", RECENCY_ORDER).drop("seq")


def get_latest_values(
    indicators: DataFrame, names: Names, *extra_aggs: Column
) -> DataFrame:
    """Return the latest value of each named series per economy, using a single aggregation.

    Values may come from different years. ``extra_aggs`` are computed over the same rows.
    """
    codes = {name: SERIES[name] for name in as_list(names)}
    recency = struct(*RECENCY_ORDER)
    latest_aggs = (
        max_by("value", when(col("indicator") == code, recency)).alias(name)
        for name, code in codes.items()
    )
    valid_df = observations(select_series(indicators, list(codes.values())))
    return valid_df.groupBy("iso_code").agg(*latest_aggs, *extra_aggs)


def get_latest_population(indicators: DataFrame) -> DataFrame:
    """Return the latest known ``population`` of each economy."""
    return get_latest_values(indicators, "population")


def store_series(indicators: DataFrame, folder: str) -> None:
    """Overwrite the partitions for the series in ``indicators``, leaving all others unchanged.

    Rebalancing coalesces each small series into one file and splits large ones across several.
    """
    partition_cols = ["db_code", "series"]
    output_df = indicators.withColumn("series", _safe_partition_value(col("indicator")))
    writer = output_df.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(f"{folder}/indicators", mode="overwrite", partitionBy=partition_cols)


def load_series(
    spark: SparkSession, folder: str, codes: Names, database: int = MAIN_DATABASE
) -> DataFrame:
    """Read the given series from the store, using partition pruning to skip all others."""
    reader = spark.read.schema(f"{SCHEMAS['indicators']}, series string")
    partition_filter = col("series").isin(
        [_safe_partition_value(lit(code)) for code in as_list(codes)]
    )
    stored_df = select_series(
        reader.parquet(f"{folder}/indicators").where(partition_filter), codes, database
    )
    return stored_df.select(
        "seq",
        "db_code",
        "indicator",
        "iso_code",
        "country_name",
        "year",
        "value",
        "fetched_at",
    )


def _safe_partition_value(code: Column) -> Column:
    """Return the code if it is valid and unambiguous on any file system, otherwise its MD5 hash."""
    return when(code.rlike(r"\A[A-Z][A-Z0-9._-]{0,99}\z"), code).otherwise(md5(code))
