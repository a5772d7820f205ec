"""Promote deliveries to source tables so that reports can run on publishers' raw files.

Only the latest delivery of each path is used. Where files overlap, the highest ``file_id`` takes
precedence. ``seq`` orders rows by file and then by position within the file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from isopleth.deliveries import readers, releases
from isopleth.deliveries.formats import (
    WIDE_COLUMNS,
    get_cell_by_header,
    collect_wide_headers,
)
from isopleth.deliveries.kinds import filter_by_kind
from isopleth.functions.numbers import parse_decimal
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.latest import dedupe_by_key
from isopleth.operators.ranking import ascending, ordinal_rank
from isopleth.operators.reshape import union_all
from isopleth.session import side_by_side
from isopleth.sources.catalog import SCHEMAS
from isopleth.sources.outlook import TARGET_YEAR
from isopleth.storage.tables import overwrite_table


def promote(files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Build source tables from the deliveries and write them to ``promoted/`` under ``folder``.

    Each table includes every column in its catalog schema; columns that no file provides are null.
    Invalid files are recorded under ``rejected/``.
    """
    builders = {
        "country_panel": _promote_panel,
        "disasters": _promote_disasters,
        "geometries": _promote_geometries,
        "income_groups": _promote_income_groups,
        "index_scores": _promote_index_scores,
        "indicators": _promote_indicators,
        "minerals": _promote_minerals,
        "outlook": _promote_outlook,
        "projections": _promote_projections,
    }

    def write_table(name: str) -> DataFrame:
        table = builders[name](files, folder)
        declared_types = dict(field.split() for field in SCHEMAS[name].split(","))
        missing_columns = {
            c: lit(None).cast(dtype)
            for c, dtype in declared_types.items()
            if c not in table.columns
        }
        return overwrite_table(
            table.withColumns(missing_columns), folder, f"promoted/{name}.parquet"
        )

    jobs = {name: partial(write_table, name) for name in builders}
    with side_by_side(files.sparkSession, jobs) as futures:
        return {name: future.result() for name, future in futures.items()}


def _promote_panel(files: DataFrame, folder: str) -> DataFrame:
    return releases.merge_panels(
        [result.set_aside(folder) for result in releases.read_panels(files)]
    )


def _promote_disasters(files: DataFrame, folder: str) -> DataFrame:
    """Build the disasters table, using each file's landing time as ``updated_at``.

    The workbooks have no record IDs, so a surrogate key is hashed from the path and row number.
    """
    workbooks = filter_by_kind(files, "disaster_xlsx")
    rows = readers.read_kind(workbooks, "disaster_xlsx", newest_only=True).set_aside(
        folder
    )
    records = rows.withColumn("record_id", xxhash64("path", "row_no"))
    timestamped = releases.with_landing_time(records, workbooks, "updated_at")
    return timestamped.drop("file_id", "path", "sheet", "row_no")


def _promote_geometries(files: DataFrame, folder: str) -> DataFrame:
    """Build the geometries table with the leading header row that downstream readers expect."""
    geometries = readers.read_shapes(files, newest_only=True).set_aside(folder)
    header = files.sparkSession.sql(
        "SELECT 0L AS seq, 'geometry' AS geom, 'code' AS iso_code"
    )
    return union_all([header, _add_sequence_number(geometries, "position")])


def _promote_income_groups(files: DataFrame, folder: str) -> DataFrame:
    income_groups = releases.read_income_lists(files, newest_only=True).set_aside(
        folder
    )
    return _add_sequence_number(income_groups, "row_no")


def _promote_index_scores(files: DataFrame, folder: str) -> DataFrame:
    """Build the index scores table. Archives end in different years, so add ``newest_score`` per row."""
    records = readers.read_index_records(files, newest_only=True).set_aside(folder)
    keys = ["iso_code", "member_path"]
    latest = dedupe_by_key(
        drop_missing(records, keys), keys, ["file_id", "row_no"], keep="last"
    )
    return latest.select(
        "member_path",
        col("iso_code").alias("iso3"),
        "name",
        *(
            parse_decimal(get_cell_by_header(year)).alias(f"y{year}")
            for year in collect_wide_headers(records)
        ),
        parse_decimal("last_cell").alias("newest_score"),
    )


def _promote_indicators(files: DataFrame, folder: str) -> DataFrame:
    indicators = releases.read_indicator_exports(files, newest_only=True).set_aside(
        folder
    )
    return _add_sequence_number(
        indicators.withColumn("column", col("year")), "row_no", "column"
    )


def _promote_minerals(files: DataFrame, folder: str) -> DataFrame:
    minerals = readers.read_kind(files, "mineral_xlsx", newest_only=True).set_aside(
        folder
    )
    minerals = minerals.withColumns(
        {"workbook_id": col("file_id"), "tab": col("sheet")}
    )
    return _add_sequence_number(minerals, "tab", "row_no").withColumnRenamed(
        "prod_2020", "production_2020"
    )


def _promote_outlook(files: DataFrame, folder: str) -> DataFrame:
    outlook = readers.read_kind(files, "outlook_tsv", newest_only=True).set_aside(
        folder
    )
    years = collect_wide_headers(outlook) or [str(TARGET_YEAR)]
    wide = outlook.withColumns({f"y{year}": get_cell_by_header(year) for year in years})
    renamed = wide.withColumnsRenamed({"iso_code": "iso", "indicator": "subject_code"})
    return _add_sequence_number(renamed.drop(*WIDE_COLUMNS), "line_no")


def _promote_projections(files: DataFrame, folder: str) -> DataFrame:
    return releases.read_projections(files).set_aside(folder)


def _add_sequence_number(df: DataFrame, *position_columns: str) -> DataFrame:
    """Add ``seq`` ordered by ``file_id`` and ``position_columns``, then drop those and ``path``."""
    sort_keys = ["file_id", *position_columns]
    return ordinal_rank(
        df.drop("path"), list(map(ascending, sort_keys)), name="seq"
    ).drop(*sort_keys)
