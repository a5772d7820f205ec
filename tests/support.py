"""Test helpers for building DataFrames, comparing results and running SQL on Parquet tables."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isopleth.sources.catalog import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null.

    ``schema`` is a DDL string or the name of a source table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_parquet(path: Path, schema: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def read_source_rows(folder: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts, replacing NaN with ``None``."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: None if _is_nan(v) else v for k, v in row.items()} for row in rows]


def read_output_rows(folder: Path, name: str) -> list[dict]:
    """Read an output's CSV part files in file name order, independently of Spark."""
    records = []
    for part_path in sorted((folder / name).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of the SQL query."""
    expected = run_sql(sql, folder)
    actual = result.toArrow()
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )
