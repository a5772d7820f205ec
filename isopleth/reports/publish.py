"""Publish reports to an output directory, individually or as a full refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from isopleth.deliveries.promotion import promote
from isopleth.deliveries.readers import read_temperatures
from isopleth.functions.columns import column, select_required
from isopleth.functions.text import empty_to_null
from isopleth.operators.latest import most_recent_observation
from isopleth.operators.reshape import union_all, union_tagged
from isopleth.reports import charts
from isopleth.session import side_by_side
from isopleth.sources.catalog import Sources
from isopleth.sources.indicators import RECENCY_ORDER, SERIES, select_series
from isopleth.storage.csv_files import (
    append_csv,
    count_records,
    write_csv_draft,
    read_csv,
    write_csv,
)
from isopleth.storage.folders import Draft, is_complete, stage

# Columns that reports require from each source. Measure and year columns are validated where used.
_REQUIRED_COLUMNS = {
    "countries": ("iso3", "name_short", "continent"),
    "country_panel": ("iso_code", "country", "year"),
    "debt_grid": ("seq", "c0", "c2"),
    "disasters": ("iso_code", "year", "disaster_type", "total_affected"),
    "geometries": ("seq", "geom", "iso_code"),
    "income_groups": ("seq", "code", "income_group"),
    "index_scores": ("member_path", "iso3"),
    "indicators": (
        "seq",
        "db_code",
        "indicator",
        "iso_code",
        "country_name",
        "year",
        "value",
    ),
    "minerals": ("seq", "sheet", "country", "unit", "production_2020", "share_pct"),
    "outlook": ("seq", "iso", "subject_code"),
    "projections": ("loc_id", "location", "variant", "year", "population_1jan"),
    "source_files": ("file_id", "kind", "path", "content"),
}

_LOG = "updates"
_LOG_SCHEMA = "logged_at timestamp"


@dataclass(frozen=True)
class Report:
    """A report definition: its output name, chart function and input sources.

    ``key`` identifies a row across refreshes. A chart that omits its key columns includes them
    when called with ``with_key=True``.
    """

    name: str
    chart: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str]
    shows_key: bool = True

    def rows(
        self,
        sources: Sources,
        output: str,
        legend_headers: bool = False,
        **options: Any,
    ) -> DataFrame:
        """Read and validate the sources, then build the report, passing ``options`` to the chart.

        If ``legend_headers`` is set, columns shown in a legend are renamed to their legend labels.
        """
        df = self.chart(
            *(_open(sources, name, output) for name in self.inputs), **options
        )
        return (
            df.withColumnsRenamed(charts.legend_headers(df)) if legend_headers else df
        )

    def publish(self, sources: Sources, output: str, **options: Any) -> DataFrame:
        """Overwrite the report's CSV in the output directory and return the written data."""
        return write_csv(self.rows(sources, output, **options), output, self.name)


TEMPERATURE = Report(
    "temperature_change",
    charts.temperature_change,
    ["source_files"],
    key=["path", "row_no"],
)
CLIMATE_EVENTS = Report(
    "climate_events_africa",
    charts.climate_events,
    ["disasters", "indicators", "countries"],
    key=["iso_code", "disaster_type"],
)
ADAPTATION_RANKING = Report(
    "gain",
    charts.adaptation_ranking,
    ["index_scores", "countries", "income_groups", "debt_grid", "indicators"],
    key=["iso_code"],
    shows_key=False,
)
CO2_BY_CONTINENT = Report(
    "co2_per_capita_continent", charts.co2_by_continent, ["country_panel"], key=["year"]
)
ENERGY_ACCESS = Report(
    "electricity_cooking",
    charts.energy_access,
    ["indicators", "outlook", "countries"],
    key=["iso_code"],
)
RENEWABLES = Report(
    "renewables_v_fossil",
    charts.renewables,
    ["country_panel", "countries"],
    key=["iso_code", "country", "variable"],
)
MINERALS = Report(
    "minerals",
    charts.mineral_producers,
    ["minerals", "countries"],
    key=["seq"],
    shows_key=False,
)
FOREST_COVER = Report(
    "forest_area",
    charts.forest_cover,
    ["geometries", "indicators", "countries"],
    key=["iso_code"],
)
POPULATION_GROWTH = Report(
    "population_growth",
    charts.population_growth,
    ["projections", "countries"],
    key=["location"],
)

# Reports in publish order. Projections rarely change, so population growth is written on demand.
REFRESH_REPORTS = (
    TEMPERATURE,
    CLIMATE_EVENTS,
    ADAPTATION_RANKING,
    CO2_BY_CONTINENT,
    ENERGY_ACCESS,
    RENEWABLES,
    MINERALS,
    FOREST_COVER,
)


class SharedSources(Sources):
    """Sources shared across reports. Indicators are reduced to their latest observations once."""

    def _load(self, name: str) -> DataFrame:
        df = super()._load(name)
        if name != "indicators":
            return df
        series_df = select_series(
            select_required(df, _REQUIRED_COLUMNS[name], name), list(SERIES.values())
        )
        return stage(
            most_recent_observation(
                series_df, ["iso_code", "indicator"], RECENCY_ORDER
            ),
            "newest",
        )


class ReportFailed(RuntimeError):
    """Raised when a refresh fails. ``report`` is the name of the report that failed."""

    def __init__(self, report: str, cause: Exception):
        super().__init__(f"report {report!r} failed: {cause}")
        self.report = report


def refresh(
    spark: SparkSession,
    data_dir: str,
    output: str,
    locations: Mapping[str, str | DataFrame] | None = None,
    as_of: str | None = None,
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> dict[str, DataFrame]:
    """Write reports concurrently, publish them in order, and append a timestamp to the update log.

    Returns the outputs read back from CSV. The first failure in publish order raises
    ``ReportFailed``. Earlier outputs stay published, the rest are unchanged and nothing is logged,
    so a retry needs no cleanup. ``locations`` and ``as_of`` are passed to ``Sources``, and
    ``options`` maps report names to chart options.
    """
    options = options or {}
    if unknown_reports := options.keys() - {report.name for report in REFRESH_REPORTS}:
        raise ValueError(
            f"options for reports that are not refreshed: {sorted(unknown_reports)}"
        )
    sources = SharedSources(spark, data_dir, locations, as_of)

    def write_draft(report: Report) -> tuple[Draft, StructType]:
        df = report.rows(sources, output, **options.get(report.name, {}))
        return write_csv_draft(df, output, report.name), df.schema

    published = {}
    with side_by_side(
        spark, {r.name: partial(write_draft, r) for r in REFRESH_REPORTS}
    ) as futures:
        for name, future in futures.items():
            try:
                draft, schema = future.result()
                draft.publish()
            except Exception as exc:
                raise ReportFailed(name, exc) from exc
            published[name] = read_csv(spark, draft.target, schema)
    append_csv(spark.sql("SELECT current_timestamp() AS logged_at"), output, _LOG)
    return published


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str,
    files: DataFrame | None = None,
    locations: Mapping[str, str] | None = None,
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> dict[str, DataFrame]:
    """Promote delivered files to source tables under ``output``, then ``refresh`` from them.

    Only ``countries`` and ``debt_grid`` are used as is. ``files`` holds the delivered files, for
    example from ``read_delivery_files``, and defaults to the two delivery tables.
    """
    files = Sources(spark, data_dir, locations).deliveries() if files is None else files
    tables = {**(locations or {}), **promote(files, output), "source_files": files}
    return refresh(spark, data_dir, output, tables, options=options)


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per ``report`` and ``column_name`` so consumers can verify a copy.

    ``filled`` counts the values that are neither null nor empty. ``total`` sums their absolute
    values, or their lengths for string columns.
    """

    def control_totals(name: str, dtype: str) -> Column:
        value = (
            length(empty_to_null(column(name))) if dtype == "string" else column(name)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(value).alias("filled"),
            coalesce(F.sum(F.abs(value.cast("double"))), lit(0.0)).alias("total"),
        )

    def describe(df: DataFrame) -> DataFrame:
        totals_df = df.agg(array(*starmap(control_totals, df.dtypes)).alias("totals"))
        return totals_df.select(inline("totals"))

    combined_df = union_tagged(
        {name: describe(df) for name, df in outputs.items()}, "report"
    )
    return combined_df.select("report", *combined_df.columns[:-1])


def read_update_log(spark: SparkSession, output: str) -> DataFrame:
    """Return the completion timestamp of each successful refresh of ``output``."""
    if is_complete(spark, f"{output}/{_LOG}"):
        return read_csv(spark, f"{output}/{_LOG}", _LOG_SCHEMA)
    return spark.createDataFrame([], _LOG_SCHEMA).limit(0)


def publication_status(spark: SparkSession, output: str) -> DataFrame:
    """Return a ``published`` flag and the CSV row count for each report in the refresh.

    Every row also includes the update log's entry count and latest timestamp.
    """
    count_dfs = []
    for position, report in enumerate(REFRESH_REPORTS, start=1):
        path = f"{output}/{report.name}"
        if is_complete(spark, path):
            count_df = count_records(spark, path)
        else:
            count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
        metadata_cols = {"report": lit(report.name), "position": lit(position)}
        count_dfs.append(count_df.withColumns(metadata_cols))
    update_log = read_update_log(spark, output)
    return union_all(count_dfs).select(
        "report",
        "position",
        col("row_count").isNotNull().alias("published"),
        "row_count",
        update_log.agg(count("*")).scalar().alias("log_entries"),
        update_log.agg(F.max("logged_at")).scalar().alias("logged_at"),
    )


def _open(sources: Sources, name: str, output: str) -> DataFrame:
    """Read and validate a source. For ``source_files``, return only the parsed temperatures."""
    df = sources.read(name, _REQUIRED_COLUMNS[name])
    return read_temperatures(df).set_aside(output) if name == "source_files" else df
