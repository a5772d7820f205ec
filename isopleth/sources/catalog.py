"""Schemas and readers for the thirteen source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from isopleth.functions.columns import (
    column,
    nan_to_null,
    require_columns,
    get_year_columns,
)
from isopleth.functions.instants import utc_instant
from isopleth.functions.numbers import parse_decimal
from isopleth.storage.csv_files import scan_csv

_DELIVERY_SCHEMA = (
    "file_id bigint, kind string, path string, landed_at timestamp, content binary"
)

# The fixed columns of each table. ``index_scores`` and ``outlook`` also have one column per year,
# which jobs discover from the stored schema.
SCHEMAS = {
    "countries": (
        "iso3 string, iso_numeric bigint, name_short string, continent string, un_region string, "
        "name_pattern string"
    ),
    "country_panel": (
        "country string, year int, iso_code string, population double, co2 double, "
        "co2_per_capita double, coal_co2 double, fossil_electricity double, "
        "renewables_electricity double"
    ),
    "debt_grid": "seq bigint, c0 string, c1 string, c2 string, c3 string",
    "disasters": (
        "record_id bigint, disaster_id bigint, year int, disaster_type string, "
        "disaster_subtype string, iso_code string, location string, start_month int, "
        "start_day int, total_deaths bigint, total_affected bigint, damage_kusd bigint, "
        "updated_at timestamp"
    ),
    "geometries": "seq bigint, geom string, iso_code string",
    "income_groups": (
        "seq bigint, economy string, code string, region_name string, income_group string"
    ),
    "index_scores": "member_path string, iso3 string, name string",
    "indicators": (
        "seq bigint, db_code int, indicator string, iso_code string, country_name string, "
        "year int, value double, fetched_at timestamp"
    ),
    "minerals": (
        "seq bigint, workbook_id bigint, sheet string, country string, unit string, "
        "production_2020 bigint, share_pct double"
    ),
    "outlook": (
        "seq bigint, iso string, subject_code string, country string, subject_descriptor string, "
        "units string, scale string"
    ),
    "projections": (
        "loc_id bigint, parent_id bigint, location string, variant string, year int, "
        "population_1jan double, median_age double"
    ),
    "release_files": _DELIVERY_SCHEMA,
    "source_files": _DELIVERY_SCHEMA,
}

# The arrival timestamp column of each append-only table.
_ARRIVAL_TIME_COLUMNS = {
    "disasters": "updated_at",
    "indicators": "fetched_at",
    "release_files": "landed_at",
    "source_files": "landed_at",
}

# Approximate Parquet bytes per micro-batch when processing a backlog. Batches commit separately.
BYTES_PER_BATCH = 256 * 2**30

# By default, streams skip files over a week older than the newest, which would drop backfills.
_UNLIMITED_FILE_AGE = "3650000d"


class Sources:
    """Catalog of source tables, each stored in a folder as a ``<name>.parquet`` file or directory.

    Tables are exposed as attributes, e.g. ``Sources(spark, folder).disasters``, and loaded lazily.
    ``locations`` overrides individual tables with another Parquet path, a ``.csv`` file with a
    header, or a DataFrame.
    ``as_of``, an ISO date or time, excludes records, fetches and deliveries that arrived later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str | DataFrame] | None = None,
        as_of: str | None = None,
    ):
        self.spark, self._as_of = spark, as_of
        self._paths = {name: f"{folder}/{name}.parquet" for name in SCHEMAS} | dict(
            locations or {}
        )
        self._opened: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in self._paths}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table {name!r}")
        return self.read(name)

    def read(self, name: str, needed: Iterable[str] = ()) -> DataFrame:
        """Read a table with NaN as null. Raise ``ValueError`` if a ``needed`` column is missing."""
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._load(name)
        require_columns(self._opened[name], needed, name)
        return self._opened[name]

    def deliveries(self) -> DataFrame:
        """Return the union of source and release files. File IDs are unique within a ``kind``."""
        cols = [field.split()[0] for field in _DELIVERY_SCHEMA.split(",")]
        source_df, release_df = (
            self.read(name, cols) for name in ("source_files", "release_files")
        )
        return source_df.select(*cols).union(release_df.select(*cols))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream a table's existing and newly arriving files using its declared schema."""
        # Streaming sources reject a single file path, but accept a glob matching only that file.
        parent, _, basename = self._paths[name].rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return nan_to_null(reader.parquet(f"{parent}/{{{basename}}}"))

    def _load(self, name: str) -> DataFrame:
        path = self._paths[name]
        if isinstance(path, DataFrame):
            df = path
        else:
            df = (
                self._load_csv(name)
                if path.endswith(".csv")
                else self.spark.read.parquet(path)
            )
        if self._as_of and name in _ARRIVAL_TIME_COLUMNS:
            df = df.where(
                column(_ARRIVAL_TIME_COLUMNS[name]) <= utc_instant(self._as_of)
            )
        return nan_to_null(df)

    def _load_csv(self, name: str) -> DataFrame:
        column_types = dict(field.split() for field in SCHEMAS[name].split(","))
        df = scan_csv(self.spark, self._paths[name], column_types, multiLine=True)
        year_cols = get_year_columns(df) if name == "index_scores" else {}
        return df.withColumns({year: parse_decimal(year) for year in year_cols})
