"""Readers for releases whose schema varies by file: panels, exports, income lists and projections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, regexp_extract, struct, when

from isopleth.deliveries.formats import (
    NAMED_HEADER_PATTERN,
    get_cell_by_header,
    collect_wide_headers,
    explode_year_cells,
)
from isopleth.deliveries.kinds import (
    KINDS,
    RELEASE_KINDS,
    get_latest_per_path,
    filter_by_kind,
)
from isopleth.deliveries.readers import ReadResult, read_kind
from isopleth.functions.columns import column, columns
from isopleth.functions.numbers import parse_decimal, parse_integer
from isopleth.operators.cleaning import drop_missing, project
from isopleth.operators.joins import lookup_join
from isopleth.operators.latest import dedupe_by_key
from isopleth.operators.reshape import union_all

# Export paths end in /<database>/<series>/<file name>.
_EXPORT_PATH = r"/([^/]+)/([^/]+)/[^/]+\z"


def read_panels(files: DataFrame) -> list[ReadResult]:
    """Read all columns of the latest emissions files and the latest measures files, in that order."""
    emissions_format = replace(KINDS["panel_csv"], wide=NAMED_HEADER_PATTERN)
    return [
        read_kind(files, "panel_csv", newest_only=True, layout=emissions_format),
        read_kind(files, "measures_csv", newest_only=True),
    ]


def merge_panels(
    panels: Sequence[DataFrame],
    measures: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the rows from ``read_panels`` into one row per country and year.

    The ISO code and each measure take their last non-null value, ordered by panel, file and row, so
    nulls never overwrite earlier values. ``measures`` defaults to all measures found in any file.
    A requested measure that no file contains is null, or raises ``ValueError`` if ``strict``.
    """
    keys = ["country", "year"]
    if measures is None or strict:
        available = {
            name
            for panel in panels
            for name in (*_get_measure_columns(panel), *collect_wide_headers(panel))
        }
        if missing := sorted(set(measures or ()) - available):
            raise ValueError(
                f"no delivered panel has the measure {', '.join(map(repr, missing))}"
            )
        if measures is None:
            # Spark column names are case-insensitive, so deduplicate them, preferring lowercase.
            canonical_names = {name.lower(): name for name in sorted(available)}
            measures = [
                v
                for k, v in sorted(canonical_names.items())
                if k not in (*keys, "iso_code")
            ]

    def select_measures(panel_index: int, panel: DataFrame) -> DataFrame:
        typed_columns = _get_measure_columns(panel)
        measure_columns = (
            (
                column(name)
                if name in typed_columns
                else parse_decimal(get_cell_by_header(name))
            ).alias(name)
            for name in measures
        )
        sort_key = struct(lit(panel_index).alias("part"), "file_id", "row_no").alias(
            "_order"
        )
        return drop_missing(panel, keys).select(
            *keys, "iso_code", *measure_columns, sort_key
        )

    def last_non_null(name: str) -> Column:
        return max_by(
            column(name), when(column(name).isNotNull(), col("_order"))
        ).alias(name)

    records = union_all(
        select_measures(*indexed_panel) for indexed_panel in enumerate(panels)
    )
    return records.groupBy(*keys).agg(*map(last_non_null, ["iso_code", *measures]))


def read_indicator_exports(files: DataFrame, newest_only: bool = False) -> ReadResult:
    """Read exports as one row per record and year, parsing the database and series from the path."""
    kind = "indicator_csv"
    exports = (
        get_latest_per_path(filter_by_kind(files, kind))
        if newest_only
        else filter_by_kind(files, kind)
    )
    db_code = parse_integer(regexp_extract("path", _EXPORT_PATH, 1))
    result = read_kind(exports.where(db_code.isNotNull()), kind)
    invalid_paths = exports.where(db_code.isNull()).selectExpr(
        "file_id",
        "path",
        "'incomplete' AS status",
        "'no /DB/SERIES/FILE in the path' AS detail",
    )
    series_columns = {
        "db_code": db_code,
        "indicator": regexp_extract("path", _EXPORT_PATH, 2),
    }
    records = with_landing_time(result.rows, exports, "fetched_at").withColumns(
        series_columns
    )
    unpivoted = explode_year_cells(records).withColumn("value", parse_decimal("cell"))
    output_columns = [
        "file_id",
        "row_no",
        "year",
        *series_columns,
        "iso_code",
        "country_name",
        "value",
        "fetched_at",
    ]
    return ReadResult(
        kind,
        unpivoted.select(*output_columns),
        result.rejected.unionByName(invalid_paths),
    )


def read_income_lists(files: DataFrame, newest_only: bool = False) -> ReadResult:
    """Read the economies that have an income group from each classification workbook."""
    result = read_kind(files, "income_xlsx", newest_only=newest_only)
    return result._replace(
        rows=drop_missing(result.rows, "income_group").drop("path", "sheet")
    )


def read_projections(files: DataFrame, member: str | None = None) -> ReadResult:
    """Read the latest archives, keeping the last record per location, variant and year.

    ``member`` overrides the CSV file name inside the archives, to read a non-default release.
    """
    file_format = RELEASE_KINDS["projection_zip"]
    file_format = replace(file_format, members=[member]) if member else file_format
    result = read_kind(files, "projection_zip", newest_only=True, layout=file_format)
    keys = ["loc_id", "variant", "year"]
    records = drop_missing(result.rows, [*keys, "location"]).drop("path")
    latest = dedupe_by_key(records, keys, ["file_id", "row_no"], keep="last")
    return result._replace(
        rows=latest.select(*columns([field.name for field in file_format.fields]))
    )


def with_landing_time(df: DataFrame, files: DataFrame, output_column: str) -> DataFrame:
    """Add the landing timestamp of each row's source file as ``output_column``."""
    return lookup_join(
        df,
        project(files, {"file_id": "file_id", "landed_at": output_column}),
        "file_id",
    )


def _get_measure_columns(panel: DataFrame) -> list[str]:
    return [name for name, dtype in panel.dtypes if dtype == "double"]
