"""Row-level projections, filters and recoding. None of these operations requires a shuffle."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from isopleth.functions.columns import (
    Names,
    as_list,
    column,
    columns,
    require_columns,
    with_column,
)

# Default names that pandas and Spark assign to columns with a blank header.
_UNNAMED_MARKER = "Unnamed"
_POSITIONAL_NAME_PATTERN = re.compile(r"_c[0-9]+")


def project(
    df: DataFrame, names: Mapping[str | int, str], skip_missing: bool = False
) -> DataFrame:
    """Select, reorder and rename columns by name or position.

    Raises ``ValueError`` if a named column is missing, unless ``skip_missing`` is set.
    """
    input_cols = df.columns
    renames = [
        (input_cols[old] if isinstance(old, int) else old, new)
        for old, new in names.items()
    ]
    if not skip_missing:
        require_columns(df, (old for old, _ in renames))
    return df.select(
        *(column(old).alias(new) for old, new in renames if old in input_cols)
    )


def is_unnamed(header: Column) -> Column:
    """Check whether a header is empty or a pandas placeholder, as for an exported index."""
    return (header == "") | header.contains(_UNNAMED_MARKER)


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns with empty or auto-generated names."""
    named_cols = [
        n
        for n in df.columns
        if n and _UNNAMED_MARKER not in n and not _POSITIONAL_NAME_PATTERN.fullmatch(n)
    ]
    return df.select(*map(column, named_cols))


def filter_rows(
    df: DataFrame,
    equal: Mapping[str, Any] | None = None,
    among: Mapping[str, Collection] | None = None,
    between: Mapping[str, tuple[Any, Any]] | None = None,
) -> DataFrame:
    """Keep rows that meet every condition. Ranges are inclusive; a ``None`` bound is unbounded."""
    for name, value in (equal or {}).items():
        df = df.where(column(name) == value)
    for name, values in (among or {}).items():
        df = df.where(column(name).isin(list(values)))
    for name, (low, high) in (between or {}).items():
        df = df if low is None else df.where(column(name) >= low)
        df = df if high is None else df.where(column(name) <= high)
    return df


def exclude_label(df: DataFrame, name: str, label: Any) -> DataFrame:
    """Drop rows where the column equals ``label``. Unlike ``!=``, the comparison is null-safe."""
    return df.where(~column(name).eqNullSafe(label))


def drop_missing(df: DataFrame, names: Names) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns(names)) or "true"
    )


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with the default value given for each column."""
    require_columns(df, values)
    return df.withColumns(
        {n: coalesce(column(n), lit(value)) for n, value in values.items()}
    )


def highlight_category(
    df: DataFrame, name: str, category: str, new_column: bool | str = False
) -> DataFrame:
    """Set all values other than ``category`` to null, so that a chart can highlight it.

    Overwrites the column by default. Set ``new_column`` to an output column name, or to ``True``
    to name the output column after the category.
    """
    output_col = category if new_column is True else new_column or name
    return with_column(df, output_col, when(column(name) == category, column(name)))


def tag_members(df: DataFrame, key: str, members: Collection, label: str) -> DataFrame:
    """Add a column named ``label``, set to the label for keys in ``members`` and null otherwise."""
    return with_column(df, label, when(column(key).isin(list(members)), label))


def nullify_rows(df: DataFrame, condition: Column, spare: Names = ()) -> DataFrame:
    """Set all columns except those in ``spare`` to null in rows matching ``condition``."""
    preserved_cols = as_list(spare)
    keep_values = ~coalesce(condition, lit(False))
    return df.withColumns(
        {n: when(keep_values, column(n)) for n in df.columns if n not in preserved_cols}
    )


def recode_values(
    df: DataFrame, mapping: Mapping[str, str | None], names: Names | None = None
) -> DataFrame:
    """Replace exact matches in ``names`` (default: all string columns). ``None`` becomes null."""
    if names is None:
        names = [name for name, dtype in df.dtypes if dtype == "string"]

    def apply_mapping(value: Column) -> Column:
        result = value
        for old, new in mapping.items():
            result = when(value == old, new).otherwise(result)
        return result

    return df.withColumns(
        {name: apply_mapping(column(name)) for name in as_list(names)}
    )
