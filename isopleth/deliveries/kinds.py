"""The kinds of file that publishers deliver, and helpers to load and filter the delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, unix_seconds, xxhash64

from isopleth.deliveries.formats import (
    NAMED_HEADER_PATTERN,
    YEAR_HEADER_PATTERN,
    Csv,
    Field,
    Format,
    JsonTable,
    Workbook,
    YearWideText,
    ZippedCsv,
)
from isopleth.functions.columns import require_columns
from isopleth.sources.adaptation import MEMBER_PATHS
from isopleth.sources.minerals import TRANSITION_MINERALS

_PANEL_KEYS = [
    Field("iso_code", "iso_code"),
    Field("country", "country"),
    Field("year", "year", "int"),
]

# The file format of each kind in ``source_files``, using the publisher's original headers.
KINDS: dict[str, Format] = {
    "temperature_csv": Csv(
        [
            Field("Year", "year", "int"),
            Field("HadCRUT5 (degC)", "temp_change", "double"),
        ]
    ),
    "panel_csv": Csv(
        [
            *_PANEL_KEYS,
            Field("co2", "co2", "double"),
            Field("co2_per_capita", "co2_per_capita", "double"),
        ]
    ),
    "outlook_tsv": YearWideText(
        [
            Field("ISO", "iso_code"),
            Field("WEO Subject Code", "indicator"),
            Field("Country", "country"),
            Field("Subject Descriptor", "subject_descriptor", needed=False),
            Field("Units", "units", needed=False),
            Field("Scale", "scale", needed=False),
        ]
    ),
    "index_zip": ZippedCsv(
        list(MEMBER_PATHS.values()),
        [Field("ISO3", "iso_code", needed=False), Field("Name", "name", needed=False)],
        wide=YEAR_HEADER_PATTERN,
    ),
    "disaster_xlsx": Workbook(
        [
            Field("Year", "year", "int"),
            Field("Disaster Type", "disaster_type"),
            Field("ISO", "iso_code"),
            Field("Total Affected", "total_affected", "bigint"),
        ],
        header_row=7,
    ),
    "mineral_xlsx": Workbook(
        [
            Field("Country", "country"),
            Field("unit", "unit"),
            Field("Production 2020", "prod_2020", "bigint"),
            Field("Share in %", "share_pct", "double"),
        ],
        header_row=2,
        sheets=TRANSITION_MINERALS,
    ),
    "geometry_json": JsonTable(["geom", "iso_code"]),
}

# The file format of each kind in ``release_files``.
RELEASE_KINDS: dict[str, Format] = {
    "measures_csv": Csv(_PANEL_KEYS, wide=NAMED_HEADER_PATTERN),
    "indicator_csv": Csv(
        [Field(0, "iso_code"), Field(1, "country_name")],
        YEAR_HEADER_PATTERN,
        needs_wide=True,
    ),
    "income_xlsx": Workbook(
        [
            Field("Code", "code"),
            Field("Income group", "income_group"),
            Field("Economy", "economy", needed=False),
            Field("Region", "region_name", needed=False),
        ],
        sheets=["List of economies"],
    ),
    "projection_zip": ZippedCsv(
        ["WPP2022_Demographic_Indicators_Medium.csv"],
        [
            Field("LocID", "loc_id", "bigint"),
            Field("ParentID", "parent_id", "bigint", needed=False),
            Field("Location", "location"),
            Field("Variant", "variant"),
            Field("Time", "year", "int"),
            Field("TPopulation1Jan", "population_1jan", "double"),
            Field("MedianAgePop", "median_age", "double", needed=False),
        ],
    ),
}


def read_delivery_files(
    spark: SparkSession, pattern: str, kind: str | None = None
) -> DataFrame:
    """Load the files under a path on any Spark-readable storage as a delivery table.

    If ``kind`` is omitted, it is inferred from the nearest parent directory named after a kind.
    ``file_id`` combines the modification time in seconds (high bits) with a hash of the path and
    modification time (low bits), so it increases with landing time and is stable across runs.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    tie_breaker = xxhash64("path", "modificationTime").bitwiseAND(2**31 - 1)
    inferred_kind = regexp_extract(
        "path", f".*/({'|'.join(KINDS | RELEASE_KINDS)})/", 1
    )
    deliveries = files.select(
        (unix_seconds("modificationTime") * 2**31 + tie_breaker).alias("file_id"),
        (lit(kind) if kind else inferred_kind).alias("kind"),
        "path",
        col("modificationTime").alias("landed_at"),
        "content",
    )
    paths_by_id = deliveries.groupBy("file_id").agg(
        F.min("path").alias("a"), F.max("path").alias("b")
    )
    if collision := paths_by_id.where("a != b").first():
        raise ValueError(
            f"{collision.a} and {collision.b} get the same id; touch one of them"
        )
    return deliveries


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the deliveries of the given kind."""
    require_columns(files, ["file_id", "kind", "path", "content"], "source_files")
    return files.where(col("kind") == kind)


def get_latest_per_path(files: DataFrame) -> DataFrame:
    """Return the latest delivery per kind and path, selected without reading file content."""
    latest_ids = files.groupBy("kind", "path").agg(F.max("file_id").alias("file_id"))
    return files.join(latest_ids, "file_id", "left_semi")


def spread(files: DataFrame) -> DataFrame:
    """Repartition files evenly across tasks. Decoding costs far more than the shuffle."""
    return files.repartition("file_id")
