"""Tests for lookup joins, country filters, name resolution and fuzzy matching."""

from random import Random

import pytest

from isopleth.operators import joins
from isopleth.operators.countries import (
    add_country_attributes,
    filter_countries,
    keep_countries,
)
from isopleth.operators.enrich import per_capita
from isopleth.operators.fuzzy import find_fuzzy_matches
from isopleth.operators.names import match_names
from tests.awkward_tables import COUNTRIES
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def countries(table):
    return table("countries", COUNTRIES)


def test_lookup_join_uses_latest_match_and_preserves_row_count(table):
    df = table("code string, v int", [("A", 0), ("A", 0), ("B", 0), (None, 0)])
    lookup_rows = [("A", 1, 1), ("A", None, 2), ("B", 3, 3), (None, 4, 4)]
    lookup_df = table("k string, v int, seq int", lookup_rows)
    joined_df = joins.lookup_join(df, lookup_df, "code", "k", order="seq")
    assert_rows_equal(joined_df, [("A", None), ("A", None), ("B", 3), (None, None)])


def test_natural_join_is_null_safe(table):
    left_df = table("k string, a int", [("A", 1), (None, 2), ("", 3)])
    right_df = table("b int, k string", [(4, "A"), (5, None)])
    assert_rows_equal(
        joins.natural_inner_join(left_df, right_df), [("A", 1, 4), (None, 2, 5)]
    )
    with pytest.raises(ValueError, match="share no column"):
        joins.natural_inner_join(left_df, right_df.drop("k"))


def test_as_of_join_limits_lookback_to_max_age(table):
    rows = [("A", 1999), ("A", 2000), ("A", 2002), ("A", 2003), (None, 2000)]
    df = table("k string, year int", rows)
    history_df = table(
        "k string, year int, v int", [("A", 2000, 7), ("A", 2004, 8), (None, 2000, 9)]
    )
    joined_df = joins.as_of_join(df, history_df, "k", max_age=2)
    assert [v for *_, v in collect_rows(joined_df.orderBy("k", "year"))] == [
        None,
        None,
        7,
        7,
        None,
    ]


def test_keep_countries_supports_iso3_and_numeric_codes(table, countries):
    df = table(
        "iso_code string, number bigint", [("NER", 900), ("ner", 566), (None, None)]
    )
    assert collect_rows(keep_countries(df, countries)) == [("NER", 900)]
    assert collect_rows(keep_countries(df, countries, "number", "iso_numeric")) == [
        ("ner", 566)
    ]


def test_unknown_country_attribute_fails_fast(table, countries):
    df = table("iso_code string", [])
    with pytest.raises(ValueError, match="countries has no column 'bloc'"):
        filter_countries(df, countries, by="bloc")
    with pytest.raises(ValueError, match="countries has no column 'bloc'"):
        add_country_attributes(df, countries, {"bloc": "bloc"})


def test_lookups_preserve_input_columns_with_conflicting_names(table, countries):
    df = table(
        "code string, continent string, population int, hit int",
        [("NER", "mine", 1, 5)],
    )
    population_row = dict(
        seq=1, db_code=2, indicator="SP.POP.TOTL", iso_code="NER", year=2021, value=50.0
    )
    africa_df = filter_countries(df, countries, code_col="code")
    indicators_df = table("indicators", [population_row])
    shares_df = per_capita(
        africa_df, indicators_df, percent="hit", new_column=False, code_col="code"
    )
    assert collect_rows(shares_df) == [("NER", "mine", 1, 10.0)]


@pytest.mark.parametrize("max_inline_patterns", [1000, 2])
def test_match_names_prefers_exact_over_pattern_matches(
    table, countries, max_inline_patterns
):
    expected = [
        ("Congo, Dem. Rep.", "pattern", "COD"),
        ("Dem. Congo (dem.)", "pattern", "COD"),
        ("Congo, Rep.", "pattern", "COG"),
        ("Congo Republic", "exact", "COG"),
        (" NIGER ", "exact", "NER"),
        ("Nigeria 1/", "pattern", "NGA"),
        ("CÔTE D'IVOIRE", "exact", "CIV"),
        ("FJI", "exact", "FJI"),
        ("Georgia", "ambiguous", None),
        ("Republic of Niger", "ambiguous", None),
        ("Kenya\u00a0", "unmatched", None),
        ("(unclosed", "unmatched", None),
        ("", "unmatched", None),
        (None, "unmatched", None),
    ]
    names_df = table("name string", [row[:1] for row in expected])
    assert_rows_equal(
        match_names(names_df, countries, max_inline_patterns=max_inline_patterns),
        expected,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "short"), [(0, 40), (2**30, 40), (0, 100)]
)
def test_fuzzy_matching_finds_all_pairs_across_string_lengths(
    table, max_broadcast_bytes, short
):
    rng, alphabet = Random(0), "abé🌍 "

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            offset = rng.randint(0, len(text))
            inserted = rng.choice(["", *alphabet])
            num_removed = rng.randint(0, 1)
            text = text[:offset] + inserted + text[offset + num_removed :]
        return text

    lengths = [0, 1, 2, 3, 5, 9, 38, 39, 40, 41, 42, 43, 70] * 2
    targets = sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})
    texts = {apply_random_edits(target) for target in targets for _ in range(12)}
    candidate_pairs = (
        (a, b) for a in texts for b in targets if abs(len(a) - len(b)) <= 2
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    input_dfs = table("text string", zip(texts)), table("target string", zip(targets))
    matches_df = find_fuzzy_matches(*input_dfs, max_broadcast_bytes, short)
    assert_rows_equal(matches_df, [row for row in distances if row[2] <= 2])
