"""Readers that parse the deliveries of one kind into a tidy table and report rejected files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    struct,
    when,
)

from isopleth.deliveries.formats import (
    DIAGNOSIS,
    OK,
    Format,
    get_data_rows,
    get_diagnoses,
    limit_file_batch_size,
    explode_year_cells,
)
from isopleth.deliveries.kinds import (
    KINDS,
    RELEASE_KINDS,
    get_latest_per_path,
    filter_by_kind,
    spread,
)
from isopleth.functions.numbers import parse_decimal, parse_integer
from isopleth.operators.cleaning import drop_missing, exclude_label
from isopleth.operators.latest import dedupe_by_key
from isopleth.sources.adaptation import BASE_PATH, MEMBER_PATHS
from isopleth.sources.minerals import TOTAL_LABEL
from isopleth.storage.folders import stage
from isopleth.storage.tables import overwrite_table


class ReadResult(NamedTuple):
    """The ``rows`` from accepted files of one kind, and the ``rejected`` files with their errors."""

    kind: str
    rows: DataFrame
    rejected: DataFrame

    def set_aside(self, folder: str) -> DataFrame:
        """Record rejected files in ``rejected/<kind>`` under ``folder`` and return the data rows."""
        overwrite_table(self.rejected, folder, f"rejected/{self.kind}")
        return self.rows


def read_kind(
    files: DataFrame,
    kind: str,
    *needed: str,
    newest_only: bool = False,
    layout: Format | None = None,
) -> ReadResult:
    """Decode and stage the deliveries of one kind, keeping the ``needed`` columns (default: all).

    ``layout`` overrides the kind's registered format, or supplies the format for a custom kind.
    """
    file_format = layout or (KINDS | RELEASE_KINDS)[kind]
    files = filter_by_kind(files, kind)
    if newest_only:
        files = get_latest_per_path(files)
    decoded = file_format.decode(spread(files))
    if needed:
        decoded = decoded.select(*DIAGNOSIS, *needed)
    with limit_file_batch_size(files.sparkSession):
        decoded = stage(decoded, kind)
    return ReadResult(
        kind, get_data_rows(decoded), get_diagnoses(decoded).where(col("status") != OK)
    )


def read_temperatures(files: DataFrame) -> ReadResult:
    """Read yearly temperature anomalies from the latest delivery of each path."""
    return read_kind(files, "temperature_csv", newest_only=True)


def read_outlook_cells(files: DataFrame) -> ReadResult:
    """Read each economic outlook release as one row per line and year, with ``cell`` as a string."""
    result = read_kind(files, "outlook_tsv")
    output_columns = [
        "file_id",
        "line_no",
        "year",
        "iso_code",
        "indicator",
        "country",
        "cell",
    ]
    return result._replace(rows=explode_year_cells(result.rows).select(*output_columns))


def read_producers(files: DataFrame) -> ReadResult:
    """Read transition mineral producers from each workbook, excluding total rows."""
    result = read_kind(files, "mineral_xlsx")
    producers = exclude_label(result.rows, "country", TOTAL_LABEL)
    return result._replace(
        rows=producers.drop("path").withColumnRenamed("sheet", "mineral")
    )


def read_shapes(files: DataFrame, newest_only: bool = False) -> ReadResult:
    """Read one geometry per ISO code, keeping the first in the latest file that contains the code."""
    result = read_kind(files, "geometry_json", newest_only=newest_only)
    geometries = drop_missing(result.rows, "iso_code").select(
        "iso_code",
        "file_id",
        "position",
        "geom",
        (-col("position")).alias("_earliness"),
    )
    deduplicated = dedupe_by_key(
        geometries, "iso_code", ["file_id", "_earliness"], keep="last"
    )
    return result._replace(rows=deduplicated.drop("_earliness"))


def read_index_records(
    files: DataFrame, *needed: str, newest_only: bool = False
) -> ReadResult:
    """Read records from the index archives whose members can be aligned.

    An archive is also rejected if a member has duplicate ISO codes or member row counts differ.
    """
    result = read_kind(files, "index_zip", *needed, newest_only=newest_only)
    misaligned = stage(_find_misaligned_archives(result.rows), "misaligned")
    valid_rows = result.rows.join(misaligned, "file_id", "left_anti")
    return ReadResult(result.kind, valid_rows, result.rejected.unionByName(misaligned))


def read_index_archives(files: DataFrame) -> ReadResult:
    """Read each member's latest score per archive, for each country in the overall score member."""
    result = read_index_records(
        files, "member_path", "iso_code", "last_header", "last_cell"
    )
    member = col("member_path")
    score = parse_decimal("last_cell")
    base_header = when(member == BASE_PATH, col("last_header"))
    pivoted = (
        result.rows.groupBy("file_id", "iso_code")
        .agg(
            bool_or(member == BASE_PATH).alias("_in_base"),
            F.max(parse_integer(base_header)).alias("score_year"),
            *(
                F.max(when(member == path, score)).alias(name)
                for name, path in MEMBER_PATHS.items()
            ),
        )
        .where("_in_base")
    )
    return result._replace(rows=pivoted.drop("_in_base"))


def _find_misaligned_archives(records: DataFrame) -> DataFrame:
    """Return a diagnosis for each archive whose members have duplicate codes or unequal row counts."""
    member_stats = records.groupBy("file_id", "path", "member_path").agg(
        F.count("*").alias("length"), count_distinct(struct("iso_code")).alias("codes")
    )
    member = col("member_path")
    row_count = col("length")
    row_counts = {
        path: F.max(when(member == path, row_count)) for path in MEMBER_PATHS.values()
    }
    duplicate_error = F.min(
        when(col("codes") < row_count, concat(member, lit(" repeats a code")))
    )
    count_errors = (
        when(
            ~count.eqNullSafe(row_counts[BASE_PATH]),
            f"{path} differs from {BASE_PATH} in length",
        )
        for path, count in row_counts.items()
    )
    errors = member_stats.groupBy("file_id", "path").agg(
        coalesce(duplicate_error, *count_errors).alias("detail")
    )
    return drop_missing(errors, "detail").withColumn("status", lit("misaligned"))
