"""Helpers for quoting and validating column names that come from publishers or from the data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import DoubleType, FloatType

Names = str | Sequence[str]

_YEAR_HEADER = re.compile(r"(?:y|YR)?([0-9]{4})")


def as_list(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its literal name, e.g. ``EG.ELC.ACCS.ZS``. Columns pass through."""
    return expr(quote_identifier(name)) if isinstance(name, str) else name


def columns(names: Names) -> list[str]:
    """Return quoted column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) for name in as_list(names)]


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the table"
) -> None:
    """Raise ``ValueError`` listing any missing columns. Only the schema is inspected."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"{source} has no column {', '.join(map(repr, missing))}")


def select_required(df: DataFrame, names: Sequence[str], source: str) -> DataFrame:
    """Select the required columns from a source, raising ``ValueError`` if any are missing."""
    require_columns(df, names, source)
    return df.select(*columns(names))


def with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Call ``withColumn``, raising if an existing column's name differs only by case."""
    for existing in df.columns:
        if existing != name and existing.lower() == name.lower():
            raise ValueError(f"column {name!r} would replace {existing!r}")
    return df.withColumn(name, value)


def with_columns_evaluated_once(
    df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add new columns whose expressions are evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter and join condition
    that references it. Producing the columns with a generator prevents this.
    """
    row = struct(*(value.alias(name) for name, value in values.items()))
    return df.select("*", inline(array(row)))


def get_year_columns(df: DataFrame) -> dict[str, int]:
    """Map year column names (``2020``, ``y2020``, ``YR2020``) to their years, in schema order."""
    matches = (_YEAR_HEADER.fullmatch(name) for name in df.columns)
    return {match[0]: int(match[1]) for match in matches if match}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns.

    Spark sorts NaN above every number and propagates it through sums. Readers apply this once so
    that downstream operators only need to handle null.
    """
    float_cols = {
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    }
    if not float_cols:
        return df
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if name in float_cols
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )
