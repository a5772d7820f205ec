"""I/O for CSV files with headers: outputs that round-trip losslessly, and external source files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isopleth.functions.numbers import parse_as
from isopleth.storage.folders import SUCCESS_MARKER_OPTIONS, Draft

# RFC 4180 quoting. Spark's defaults escape with backslashes and trim spaces.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Writers need an explicit timestamp format to keep microseconds; readers parse faster without one.
_WRITE_OPTIONS = {
    **DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``folder/name`` as CSV with headers, and return a DataFrame that reads it back.

    Nulls are written as empty fields. If ``df`` is sorted, each part file holds one range partition
    and files are numbered in sort order, so the output stays ordered despite parallel writes.
    """
    draft = write_csv_draft(df, folder, name)
    draft.publish()
    return read_csv(df.sparkSession, draft.target, df.schema)


def write_csv_draft(df: DataFrame, folder: str, name: str) -> Draft:
    """Write like ``write_csv``, but leave the old output in place until the draft is published."""
    draft = Draft(df.sparkSession, f"{folder}/{name}")
    df.write.options(**_WRITE_OPTIONS).csv(draft.path, mode="append")
    return draft


def append_csv(df: DataFrame, folder: str, name: str) -> None:
    """Append rows to ``folder/name`` as new CSV part files with headers."""
    df.write.options(**_WRITE_OPTIONS).csv(f"{folder}/{name}", mode="append")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an output written by ``write_csv``."""
    # Spark's default null marker is the empty string, which would turn a quoted "" into null too.
    # A sentinel that appears in no file ensures that only unquoted empty fields become null.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**DIALECT, **options).csv(path)


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``row_count`` of a CSV output with any schema, excluding each file's header."""
    reader = spark.read.schema("first string").options(**DIALECT, multiLine=True)
    records = reader.csv(path, header=False)
    return records.selectExpr(
        "count(*) - count(DISTINCT _metadata.file_name) AS row_count"
    )


def scan_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], **dialect: Any
) -> DataFrame:
    """Read external delimited files of any size that share the same header.

    Columns in ``types`` are cast, with ``NA`` and other invalid values as null; the rest remain
    strings. ``dialect`` takes Spark's CSV options, such as ``sep`` and ``encoding``. Files are
    split across tasks unless ``multiLine`` is set, which UTF-16 and quoted line breaks require.
    A mismatched header fails the read.
    """
    options = {"header": True, "escape": '"', "enforceSchema": False, **dialect}
    raw_df = spark.read.options(**options).csv(path)
    return raw_df.withColumns(
        {c: parse_as(c, types[c]) for c in raw_df.columns if c in types}
    )
