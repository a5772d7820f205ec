"""Operators to pivot, unpivot, union and align DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    assert_true,
    expr,
    format_string,
    lit,
    struct,
    to_json,
)

from isopleth.functions.columns import (
    Names,
    as_list,
    column,
    columns,
    quote_identifier,
    require_columns,
    get_year_columns,
)


def pivot_strict(
    df: DataFrame,
    index: Names,
    on: str,
    value: str,
    labels: Mapping[Any, str] | Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Pivot column ``on`` into one column per label, without aggregating.

    ``labels`` lists the pivot values or maps them to column names; other rows are ignored.
    Duplicate rows for an index and label fail the job with an error identifying the cell. With
    ``strict=False`` the cell is null instead, and a ``conflicts`` column counts such cells.
    """
    aliases = (
        dict(labels)
        if isinstance(labels, Mapping)
        else {label: label for label in labels}
    )
    wide = _pivot(df, index, on, value, list(aliases))
    if strict:
        wide = _fail_on_duplicates(wide, index, list(aliases))
    output_cols = columns(list(aliases.values()))
    value_exprs = [
        f"if(_n{n} = 1, _v{n}, NULL) AS {name}" for n, name in enumerate(output_cols)
    ]
    conflicts = (
        " + ".join(f"int(_n{n} > 1)" for n in range(len(aliases))) + " AS conflicts"
    )
    return wide.selectExpr(
        *columns(index), *value_exprs, *([] if strict else [conflicts])
    )


def unpivot_years(
    df: DataFrame,
    ids: Names | None = None,
    years: range | None = None,
    value: str = "value",
) -> DataFrame:
    """Unpivot year columns into rows with an integer ``year``, preserving null values.

    Year columns are detected from the schema, and ``ids`` defaults to all other columns. If
    ``years`` is given, columns outside that range are pruned from the scan.
    """
    year_cols = get_year_columns(df)
    if not year_cols:
        raise ValueError("the table has no year columns")
    id_cols = columns(
        [name for name in df.columns if name not in year_cols] if ids is None else ids
    )
    selected = {
        name: year for name, year in year_cols.items() if years is None or year in years
    }
    if not selected:
        return unpivot_years(df, ids, value=value).where(lit(False))
    stack_args = ", ".join(
        f"{year}, {quote_identifier(name)}" for name, year in selected.items()
    )
    return df.selectExpr(
        *id_cols,
        f"stack({len(selected)}, {stack_args}) AS (year, {quote_identifier(value)})",
    )


def unpivot_measures(
    df: DataFrame,
    ids: Names,
    measures: Names | None = None,
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot measure columns (by default all except ``ids``), preserving null values."""
    return df.unpivot(columns(ids), measures and columns(measures), variable, value)


def latest_year_column(df: DataFrame, ids: Names, name: str) -> DataFrame:
    """Select the ID columns and the last year column in schema order, aliased as ``name``.

    Years appended by new releases are picked up automatically. Null values do not fall back to
    earlier years.
    """
    year_cols = list(get_year_columns(df))
    if not year_cols:
        raise ValueError("the table has no year columns")
    return df.select(*columns(ids), column(year_cols[-1]).alias(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each input's label in ``tag_col``."""
    return union_all(df.withColumn(tag_col, lit(label)) for label, df in dfs.items())


def align_indicators(
    df: DataFrame, key: Names, on: str, value: str, labels: Mapping[str, str]
) -> DataFrame:
    """Pivot a union of single-measure tables, keeping only the keys of the first table.

    ``labels`` maps each table's tag in column ``on`` to its output column name. This is equivalent
    to left-joining the tables in order, but needs only one shuffle. A duplicate key within any
    table fails the job.
    """
    wide = _fail_on_duplicates(
        _pivot(df, key, on, value, list(labels)), key, list(labels)
    )
    value_exprs = (
        f"_v{n} AS {quote_identifier(name)}" for n, name in enumerate(labels.values())
    )
    return wide.where("_n0 > 0").selectExpr(*columns(key), *value_exprs)


def _pivot(df: DataFrame, index: Names, on: str, value: str, labels: list) -> DataFrame:
    """Group by ``index``, computing a value ``_v<i>`` and row count ``_n<i>`` for label ``i``."""
    require_columns(df, [*as_list(index), on, value])
    label_index = array_position(lit(labels), column(on)) - 1
    indexed = df.where(column(on).isin(labels)).withColumn("_slot", label_index)
    agg_exprs = []
    for n in range(len(labels)):
        agg_exprs.append(
            expr(f"max(if(_slot = {n}, {quote_identifier(value)}, NULL)) AS _v{n}")
        )
        agg_exprs.append(expr(f"count(if(_slot = {n}, 1, NULL)) AS _n{n}"))
    return indexed.groupBy(*columns(index)).agg(*agg_exprs)


def _fail_on_duplicates(wide: DataFrame, index: Names, labels: list) -> DataFrame:
    """Fail the job if any pivoted cell has more than one source row.

    The assertion runs in a filter because the optimiser would prune an unused assertion column.
    """
    when_clauses = " ".join(f"WHEN _n{n} > 1 THEN {n}" for n in range(len(labels)))
    duplicate_index = expr(f"CASE {when_clauses} END")
    message_args = lit([str(label) for label in labels])[duplicate_index], to_json(
        struct(*columns(index))
    )
    message = format_string("repeated cell: %s at %s", *message_args)
    return wide.where(assert_true(duplicate_index.isNull(), message).isNull())
