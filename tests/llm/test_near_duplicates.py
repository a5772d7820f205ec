"""Tests for near-duplicate grouping against exact pairwise similarity."""

from random import Random

import pytest

from isopleth.llm import queries
from isopleth.llm.near_duplicates import deduplicate_documents, group_near_copies
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_copy_groups(sample_texts)
    ]
    assert_rows_equal(queries.near_copy_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("tile", [4, 256])
def test_handles_large_clusters_transitive_matches_and_borderline_pairs_across_tile_sizes(
    table, tile
):
    rng = Random(0)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 900),
        *[original.upper()] * 30,
    ]
    texts += [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        generate_text(rng, 99),
    ]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    groups_df = group_near_copies(table(TEXT_SCHEMA, enumerate(texts)), tile=tile)
    expected = brute_force.near_copy_groups(dict(enumerate(texts)))
    assert_rows_equal(
        groups_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(table):
    rows = [
        (None, "a"),
        (5, "A"),
        (None, "b"),
        (None, "B "),
        (5, "c"),
        (7, None),
        (8, None),
    ]
    docs = [dict(doc_id=doc_id, text=text, lang="de") for doc_id, text in rows]
    docs += [dict(doc_id=9, text="d", lang=lang) for lang in ("fr", "de", "de")]
    deduplicated_df = deduplicate_documents(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, docs))
    )
    expected = [(5, "a"), (None, "b"), (5, "c"), (7, None), (8, None), (9, "d")]
    actual_df = deduplicated_df.selectExpr(
        "doc_id", "lower(trim(text))", "lang", "key_id"
    )
    assert_rows_equal(actual_df, [(*row, "de", "mine") for row in expected])


def test_empty_input_returns_no_rows(table):
    assert collect_rows(deduplicate_documents(table(DOCUMENT_SCHEMA, []))) == []
