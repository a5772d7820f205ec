"""Tests for the row-level cleaning, latest-value, pivot and subtotal operators."""

from random import Random

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from isopleth.operators import cleaning, latest, reshape
from isopleth.operators.aggregates import subtotal_rollup
from tests.support import assert_rows_equal, collect_rows


def test_project_by_name_and_position(table):
    df = table("`EG.ELC` int, b int, c int", [(1, 2, 3)])
    projected = cleaning.project(df, {-1: "last", "EG.ELC": "Share in %"})
    assert (projected.columns, collect_rows(projected)) == (
        ["last", "Share in %"],
        [(3, 1)],
    )
    assert cleaning.project(df, {"b": "b", "gone": "g"}, skip_missing=True).columns == [
        "b"
    ]
    with pytest.raises(ValueError, match="'gone'"):
        cleaning.project(df, {"gone": "g"})


def test_drop_unnamed_columns_drops_only_autogenerated_names(table):
    df = table("`Unnamed: 0` int, `unnamed source` int, _c2 int, co2 int", [])
    assert cleaning.drop_unnamed_columns(df).columns == ["unnamed source", "co2"]


def test_operators_accept_column_names_with_dots_and_spaces(table):
    df = table(
        "`iso.code` string, `a b` string, `2022` int", [("A", "x", None), ("B", "y", 2)]
    )
    result = (
        cleaning.fill_missing(df, {"2022": 0})
        .transform(cleaning.drop_missing, "iso.code")
        .transform(cleaning.recode_values, {"A": "Z"}, "iso.code")
        .transform(cleaning.highlight_category, "a b", "x", new_column=True)
        .transform(latest.dedupe_by_key, "iso.code", "2022")
        .transform(latest.latest_per_group, "iso.code", "2022")
    )
    assert result.columns == ["iso.code", "a b", "2022", "x"]
    assert_rows_equal(result, [("Z", "x", 0, "x"), ("B", "y", 2, None)])


def test_nullify_rows_skips_rows_with_null_condition(table):
    df = table("rating string, score int", [("Low", 1), ("High", 2), (None, 3)])
    nullified = cleaning.nullify_rows(df, col("rating") == "Low")
    assert collect_rows(nullified) == [(None, None), ("High", 2), (None, 3)]


def test_recode_values_replaces_exact_matches_without_chaining(table):
    df = table(
        "text string, n int", [("a", 1), ("b", 2), ("ab", 3), ("…", 4), (None, 5)]
    )
    recoded = cleaning.recode_values(df, {"a": "b", "b": "c", "…": None})
    assert collect_rows(recoded) == [
        ("b", 1),
        ("c", 2),
        ("ab", 3),
        (None, 4),
        (None, 5),
    ]
    assert collect_rows(cleaning.recode_values(df, {})) == collect_rows(df)


def test_latest_per_group_matches_pandas(table):
    rng = Random(0)
    rows = [
        (key, year, rng.choice([None, None, 1, 2]), rng.choice([None, "", "x"]))
        for key in [None, *"ABCDEFGHIJKL"]
        for year in rng.sample([None, *range(2015, 2022)], 3)
    ]
    pdf = pd.DataFrame(rows, columns=["key", "year", "a", "b"])
    latest_pdf = pdf.sort_values("year").groupby("key").last().astype(object)
    expected = [
        tuple(
            None if pd.isna(v) else int(v) if isinstance(v, float) else v for v in row
        )
        for row in latest_pdf.itertuples()
    ]
    df = table("key string, year int, a int, b string", rows).repartition(3)
    assert_rows_equal(latest.latest_per_group(df, "key", "year"), expected)


def test_dedupe_keeps_whole_rows_and_null_keys(table):
    rows = [("A", 2, None), ("A", 1, 7), (None, 3, 8), (None, 4, 9)]
    df = table("k string, seq int, v int", rows)
    assert_rows_equal(latest.dedupe_by_key(df, "k", "seq"), [("A", 1, 7), (None, 3, 8)])
    assert_rows_equal(
        latest.dedupe_by_key(df, "k", "seq", "last"), [("A", 2, None), (None, 4, 9)]
    )
    with pytest.raises(ValueError, match="keep"):
        latest.dedupe_by_key(df, "k", "seq", "any")


def test_filter_latest_rows_does_not_fall_back_to_earlier_rows(table):
    rows = [
        ("A", 1, 5),
        ("A", 2, -1),
        ("B", 1, -1),
        ("B", 2, 6),
        ("C", 1, 7),
        ("C", 2, None),
    ]
    df = table("k string, seq int, v int", rows)
    assert_rows_equal(
        latest.filter_latest_rows(df, "k", "seq", col("v") > 0), [("B", 6)]
    )


def test_latest_as_of_ignores_stale_and_future_values(table):
    rows = [
        ("A", 2017, 1),
        ("A", 2023, 2),
        ("B", 2018, 3),
        ("B", 2021, 4),
        ("B", 2022, None),
    ]
    assert_rows_equal(
        latest.latest_as_of(table("k string, year int, value int", rows), "k"),
        [rows[3]],
    )


def test_pivot_strict_reports_duplicate_cell_even_on_count(table):
    df = table(
        "year int, name string, v int", [(2000, "a", 1), (2001, "b", 2), (2001, "b", 2)]
    )
    with pytest.raises(PySparkException, match='repeated cell: b at {"year":2001}'):
        reshape.pivot_strict(df, "year", "name", "v", ["a", "b"]).count()


def test_align_indicators_keeps_exactly_the_base_indicator_keys(table):
    rows = [("A", "base", None), ("B", "base", 1), ("B", "other", 2), ("C", "other", 3)]
    df = table("k string, part string, v int", rows)
    aligned = reshape.align_indicators(
        df, "k", "part", "v", {"base": "x", "other": "y"}
    )
    assert_rows_equal(aligned, [("A", None, None), ("B", 1, 2)])


def test_year_columns_are_inferred_from_schema(table):
    df = table("code string, `2020` double, `2021` double", [("A", 1.0, None)])
    assert_rows_equal(reshape.unpivot_years(df), [("A", 2020, 1.0), ("A", 2021, None)])
    assert_rows_equal(reshape.unpivot_years(df, years=range(1990, 2000)), [])
    assert collect_rows(reshape.latest_year_column(df, "code", "score")) == [
        ("A", None)
    ]
    with pytest.raises(ValueError, match="no year columns"):
        reshape.unpivot_years(df.select("code"))


def test_union_fills_missing_columns_with_null(table):
    dfs_by_tag = {"one": table("a int", [(1,)]), "two": table("b int, a int", [(2, 3)])}
    assert_rows_equal(
        reshape.union_tagged(dfs_by_tag, "part"), [(1, "one", None), (3, "two", 2)]
    )


def test_rollup_distinguishes_subtotals_from_category_with_same_label(table):
    rows = [("A", "Total", 1), ("A", "x", None), ("A", None, 9), (None, "x", 9)]
    totals = subtotal_rollup(
        table("k string, kind string, v int", rows), "k", "kind", "v", "n"
    )
    expected = [
        ("A", "Total", False, 1, 1),
        ("A", "x", False, 0, 1),
        ("A", "Total", True, 1, 2),
    ]
    assert_rows_equal(totals, expected)
