"""Tests for column expression helpers."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, regexp_like

from isopleth.functions import numbers
from isopleth.functions.columns import nan_to_null, with_column, get_year_columns
from isopleth.functions.instants import utc_instant, utc_week, utc_year
from isopleth.functions.patterns import is_valid_pattern, pattern_clues
from isopleth.functions.windows import previous_year_value
from tests.support import assert_rows_equal, at, collect_rows


@pytest.fixture
def apply(table):
    def apply_to_values(function, values, dtype="string", **options):
        df = table(f"cell {dtype}", [(value,) for value in values])
        return [
            row[0] for row in collect_rows(df.select(function(col("cell"), **options)))
        ]

    return apply_to_values


def test_lenient_parsing_preserves_sign_unless_strip_minus(apply):
    cells = ["1,234.5", "--", "n/a", "1d", "nan", " -3.2 ", None]
    assert apply(numbers.parse_number_lenient, cells) == [
        1234.5,
        *[None] * 4,
        -3.2,
        None,
    ]
    assert apply(numbers.parse_number_lenient, ["-3.2"], strip_minus=True) == [3.2]


def test_strict_parsing_allows_blanks_and_reports_invalid_value(apply, table):
    assert apply(numbers.parse_number_strict, ["1,000", "", " ", None]) == [
        1000,
        None,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="not a number: 'abc'"):
        table("cell string", [("abc",)]).select(
            numbers.parse_number_strict("cell")
        ).collect()


@pytest.mark.parametrize("places", [-1, 0, 1, 2])
def test_round_half_even_matches_numpy(apply, places):
    values = np.arange(-30_000, 30_000, 5) / 1000
    rounded = apply(numbers.round_half_even, values.tolist(), "double", places=places)
    assert rounded == np.round(values, places).tolist()


def test_cast_integer_truncates_and_returns_null_on_overflow(apply):
    assert apply(numbers.cast_integer, [2.9, -2.9, None, 1e30], "double") == [
        2,
        -2,
        None,
        None,
    ]


def test_ratios_are_null_for_zero_or_null_divisor(table):
    df = table("a double, b double", [(1.0, 3.0), (0.0, 0.0), (0.0, 2.0), (None, 1.0)])
    ratios_df = df.select(
        numbers.share_of_parts("a", "b"), numbers.percent_change("a", "b")
    )
    assert collect_rows(ratios_df) == [
        (25.0, 200.0),
        (None, None),
        (0.0, None),
        (None, None),
    ]


def test_nan_to_null_handles_special_characters_in_column_names(table):
    df = table(
        "`a.b` double, `Share in %` float, text string", [(np.nan, np.nan, "NaN")]
    )
    assert collect_rows(nan_to_null(df)) == [(None, None, "NaN")]
    assert nan_to_null(df).dtypes == df.dtypes


def test_get_year_columns_matches_supported_name_formats(table):
    df = table("code string, `2019` int, y2020 int, YR2021 int, y20222 int", [])
    assert get_year_columns(df) == {"2019": 2019, "y2020": 2020, "YR2021": 2021}


def test_with_column_rejects_case_insensitive_name_collision(table):
    with pytest.raises(ValueError, match="would replace 'africa'"):
        with_column(table("africa string", []), "Africa", lit("x"))


def test_utc_functions_ignore_session_time_zone(table):
    timestamps_df = table(
        "t timestamp", [(at("2023-12-31T23:59:59"),), (at("2024-01-01"),)]
    )
    is_before_cutoff = col("t") < utc_instant("2024-01-01T02:00+02:00")
    assert collect_rows(
        timestamps_df.select(utc_year("t"), utc_week("t")["start"], is_before_cutoff)
    ) == [
        (2023, at("2023-12-25"), True),
        (2024, at("2024-01-01"), False),
    ]


def test_previous_year_value_is_null_after_gap(table):
    rows = [(1, 2000, 5), (1, 2001, 6), (1, 2003, 7), (2, 2004, 8)]
    series_df = table("k int, year int, v int", rows)
    expected = [(5, None), (6, 5), (7, None), (8, None)]
    assert_rows_equal(series_df.select("v", previous_year_value("v", "k")), expected)


def test_pattern_clues_extracts_longest_literals(apply):
    patterns = [
        "(^| )niger($|[ ,])",
        "congo.*dem|zaire",
        r"\bcolou?r",
        "(?i)mali",
        "a((b)|c)",
    ]
    assert apply(pattern_clues, patterns) == [
        ["niger"],
        ["congo", "zaire"],
        ["colo"],
        [""],
        [""],
    ]


def test_pattern_clues_prefilter_has_no_false_negatives(table):
    rng = Random(0)
    tokens = [
        *"aaabbbc .|()[]^$?*+\\{}-&",
        "(?i)",
        "(?:",
        "(?!",
        "(?x)",
        "{0}",
        "{1,2}",
        "[^a]",
    ]
    tokens += ["A", "(a|b)", "[ab]", r"\b", r"\Q", r"\E", r"\1", r"\x61", r"\p{L}", "#"]
    patterns = [
        "".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(20_000)
    ]
    texts = {"".join(rng.choices("aaabbc ]|)", k=rng.randint(0, 5))) for _ in range(80)}
    pattern, text = col("pattern"), col("text")
    matches_df = (
        table("pattern string", [(p,) for p in patterns])
        .where(is_valid_pattern(pattern))
        .withColumn("clues", pattern_clues(pattern))
        .withColumn("text", explode(lit(sorted(texts))))
        .where(regexp_like(text, pattern))
    )
    matches = collect_rows(matches_df)
    assert len(matches) > 50_000
    assert [
        row for row in matches if not any(literal in row[2] for literal in row[1])
    ] == []
