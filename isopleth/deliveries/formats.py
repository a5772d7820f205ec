"""File formats, each defined by the fields to read from it.

``diagnosis`` validates a file's content: ``status`` is ``ok``, ``empty``, ``damaged`` (cannot be
decoded) or ``incomplete`` (a required part is missing), and ``detail`` describes the error.

``decode`` validates and parses in a single pass. Every file produces exactly one row with a
``status``; accepted files also produce data rows, whose ``status`` is null. Use ``get_diagnoses``
and ``get_data_rows`` to separate the two.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from isopleth.deliveries import decoding, delimited, workbooks
from isopleth.functions.columns import column
from isopleth.functions.numbers import parse_as, parse_whole_number
from isopleth.functions.text import empty_to_null, utf8_text
from isopleth.session import temporary_settings

for module in (decoding, delimited, workbooks):
    cloudpickle.register_pickle_by_value(module)

OK = "ok"
DIAGNOSIS = ("file_id", "path", "status", "detail")

# Header patterns for wide columns: years, and anything except a leftover index column.
YEAR_HEADER_PATTERN = "[0-9]{4}"
NAMED_HEADER_PATTERN = "(?s)(?!.*Unnamed).+"

_TEXT = pa.string()
WIDE_COLUMNS = dict(
    headers=pa.list_(_TEXT), cells=pa.list_(_TEXT), last_header=_TEXT, last_cell=_TEXT
)


def limit_file_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about ``CHUNK_BYTES`` of files, or one larger file."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(decoding.CHUNK_BYTES)}
    return temporary_settings(spark, settings)


def get_diagnoses(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its validation ``status`` and ``detail``."""
    return decoded.where(col("status").isNotNull()).select(*DIAGNOSIS)


def get_data_rows(decoded: DataFrame) -> DataFrame:
    """Return the data rows of the accepted files."""
    return decoded.where(col("status").isNull()).drop("status", "detail")


def explode_wide_cells(df: DataFrame) -> DataFrame:
    """Unpivot wide rows to one row per ``header`` and ``cell``, with a 1-based ``position``."""
    exploded = df.select("*", posexplode("headers").alias("position", "header"))
    cell_columns = {
        "cell": col("cells")[col("position")],
        "position": col("position") + 1,
    }
    return exploded.withColumns(cell_columns).drop(*WIDE_COLUMNS)


def explode_year_cells(df: DataFrame) -> DataFrame:
    """Unpivot wide rows with year headers to one row per ``year`` and ``cell``."""
    exploded = explode_wide_cells(df).withColumn("year", col("header").cast("int"))
    return exploded.drop("position", "header")


def get_cell_by_header(header: str) -> Column:
    """Return a wide row's cell for the given header, or null if its file lacks that header."""
    return get("cells", (array_position("headers", header) - 1).cast("int"))


def collect_wide_headers(df: DataFrame) -> list[str]:
    """Collect the distinct wide column headers across all rows, in sorted order."""
    header_lists = df.select("headers").distinct()
    return sorted(
        name for (name,) in header_lists.select(explode("headers")).distinct().collect()
    )


@dataclass(frozen=True)
class Field:
    """A source column, matched by exact ``header`` or, in delimited text, by column index.

    Values that cannot be parsed as ``dtype`` are null, as are missing optional columns.
    """

    header: str | int
    name: str
    dtype: str = "string"
    needed: bool = True


class Format(ABC):
    """Base class for validating and decoding the ``content`` of delivered files."""

    @abstractmethod
    def diagnosis(self, content: Column) -> Column:
        """Validate the content and return a struct of ``status`` and ``detail``."""

    @abstractmethod
    def decode(self, files: DataFrame) -> DataFrame:
        """Return a diagnosis row for every file, plus the data rows of accepted files."""


class Tabular(Format):
    """A format parsed by a Python reader. Parsing is slow, so decode each file only once."""

    fields: Sequence[Field]

    @abstractmethod
    def _reader(self) -> decoding.Reader:
        """Return the function that parses a single file into rows."""

    @abstractmethod
    def _place(self) -> dict[str, pa.DataType]:
        """Return the names and types of the columns that locate a row within its file."""

    def diagnosis(self, content: Column) -> Column:
        validate = partial(decoding.examine, reader=self._reader())

        @arrow_udf("status string, detail string")
        def diagnose(contents: pa.Array) -> pa.Array:
            results = [validate(content.as_py())[:2] for content in contents]
            return pa.array(
                results, pa.struct({"status": pa.string(), "detail": pa.string()})
            )

        return diagnose(content)

    def decode(self, files: DataFrame) -> DataFrame:
        schema = pa.schema(
            {
                "file_id": pa.int64(),
                **dict.fromkeys(DIAGNOSIS[1:], _TEXT),
                **self._place(),
            }
            | {field.name: _TEXT for field in self.fields}
            | (WIDE_COLUMNS if getattr(self, "wide", None) else {})
        )
        decode = partial(decoding.decode_batches, reader=self._reader(), schema=schema)
        contents = files.select("file_id", "path", "content")
        decoded = contents.mapInArrow(decode, from_arrow_schema(schema))
        return decoded.withColumns(
            {field.name: self._typed(field) for field in self.fields}
        )

    def _typed(self, field: Field) -> Column:
        return parse_as(field.name, field.dtype)

    def _sources(self) -> dict[str, str | int]:
        return {field.name: field.header for field in self.fields}

    def _needed(self) -> list[str]:
        return [f.header for f in self.fields if f.needed and isinstance(f.header, str)]


@dataclass(frozen=True)
class Csv(Tabular):
    """UTF-8 CSV with a header row and columns in any order. ``row_no`` numbers data records from 1.

    Other columns whose header matches ``wide`` are returned as the string arrays ``headers`` and
    ``cells``.
    """

    fields: Sequence[Field] = ()
    wide: str | None = None
    needs_wide: bool = False

    def _reader(self) -> decoding.Reader:
        selection = delimited.ColumnSelection(
            self._sources(), self._needed(), self.wide, self.needs_wide
        )
        return partial(delimited.read_csv, selection=selection)

    def _place(self) -> dict[str, pa.DataType]:
        return {"row_no": pa.int32()}


@dataclass(frozen=True)
class ZippedCsv(Tabular):
    """Named members of a ZIP archive, of any size, each read like ``Csv``."""

    members: Sequence[str]
    fields: Sequence[Field]
    wide: str | None = None

    def _reader(self) -> decoding.Reader:
        selection = delimited.ColumnSelection(
            self._sources(), self._needed(), self.wide
        )
        return partial(
            delimited.read_zipped_csv, members=list(self.members), selection=selection
        )

    def _place(self) -> dict[str, pa.DataType]:
        return {"member_path": _TEXT, "row_no": pa.int32()}


@dataclass(frozen=True)
class YearWideText(Tabular):
    """Unquoted delimited text in UTF-16 or Latin-1, with one wide column per year.

    Lines whose field count differs from the header's, such as footers, are skipped.
    """

    fields: Sequence[Field]
    separator: str = "\t"
    line_end: str = "\r\n"
    wide: str = YEAR_HEADER_PATTERN

    def _reader(self) -> decoding.Reader:
        selection = delimited.ColumnSelection(
            self._sources(), self._needed(), self.wide
        )
        dialect = {"separator": self.separator, "end": self.line_end}
        return partial(delimited.read_lines, selection=selection, **dialect)

    def _place(self) -> dict[str, pa.DataType]:
        return {"line_no": pa.int32()}


@dataclass(frozen=True)
class Workbook(Tabular):
    """Named sheets of an XLSX workbook (default: the first). Rows have ``sheet`` and ``row_no``."""

    fields: Sequence[Field]
    header_row: int = 1
    sheets: Sequence[str] | None = None

    def _reader(self) -> decoding.Reader:
        return partial(
            workbooks.read_sheets,
            sheets=self.sheets,
            header_row=self.header_row,
            fields=self._sources(),
            needed=self._needed(),
        )

    def _place(self) -> dict[str, pa.DataType]:
        return {"sheet": _TEXT, "row_no": pa.int32()}

    def _typed(self, field: Field) -> Column:
        if field.dtype in ("int", "bigint"):
            return parse_whole_number(field.name, field.dtype)
        return parse_as(empty_to_null(column(field.name)), field.dtype)


@dataclass(frozen=True)
class JsonTable(Format):
    """A UTF-8 JSON array of rows, each an array of the columns in ``names``. Row 0 is a header."""

    names: Sequence[str]

    def diagnosis(self, content: Column) -> Column:
        # Bind the text to a lambda variable so it is decoded once, however many checks use it.
        return transform(array(self._text(content)), partial(self._diagnose, content))[
            0
        ]

    def decode(self, files: DataFrame) -> DataFrame:
        content, text = col("content"), col("_text")
        decoded = files.withColumn("_text", self._text(content))
        decoded = decoded.withColumn("_diagnosis", self._diagnose(content, text))
        rows = self._rows(when(col("_diagnosis.status") == OK, text))
        diagnosis = when(coalesce("position", lit(0)) == 0, col("_diagnosis"))
        return decoded.select(
            "*", posexplode_outer(rows).alias("position", "_row")
        ).select(
            "file_id",
            "path",
            *(diagnosis[name].alias(name) for name in ("status", "detail")),
            "position",
            *(get("_row", i).alias(name) for i, name in enumerate(self.names)),
        )

    def _diagnose(self, content: Column, text: Column) -> Column:
        def build_diagnosis(status: str, detail: str | None) -> Column:
            return struct(lit(status).alias("status"), lit(detail).alias("detail"))

        is_table = forall(
            self._rows(text), lambda row: array_size(row) == len(self.names)
        )
        return (
            when(
                content.isNull() | (length(content) == 0),
                build_diagnosis("empty", "no content"),
            )
            .when(text.isNull(), build_diagnosis("damaged", "not JSON in UTF-8"))
            .when(is_table, build_diagnosis(OK, None))
            .otherwise(
                build_diagnosis(
                    "incomplete", f"no array of [{', '.join(self.names)}] rows"
                )
            )
        )

    def _text(self, content: Column) -> Column:
        text = utf8_text(content)
        # The parser stops after one JSON value, so append a sentinel to detect trailing content.
        wrapped = self._parse(concat(lit("["), text, lit(',"end"]')), "array<string>")
        return when(F.slice(wrapped, 2, 2) == array(lit("end")), text)

    def _rows(self, text: Column) -> Column:
        return self._parse(text, "array<array<string>>")

    @staticmethod
    def _parse(text: Column, dtype: str) -> Column:
        return from_json(text, dtype, {"allowSingleQuotes": "false"})
