"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
from random import Random

import pytest

from isopleth.llm import queries
from isopleth.llm.decontamination import remove_overlap, drop_contaminated, mark_overlap
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = collect_rows(queries.read_table(spark, sample_dir, "benchmark"))
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in brute_force.benchmark_overlap(
            sample_texts, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("windows_per_block", [25, 1000])
def test_handles_short_overlapping_and_null_id_items_across_block_sizes(
    table, windows_per_block
):
    rng = Random(0)
    words = generate_text(rng, 40).split()
    items = [
        (10, " ".join(words)),
        (9, ", ".join(words[5:30]).upper()),
        (9, "same line"),
        (2, "É"),
    ]
    items += [(None, "one"), (3, None), (4, "?!"), (5, "la " * 14)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:7]),
        " ".join(words[7:14]),
        "one " + "two " * 19,
    ]
    texts += ["one " + "two " * 20, f"{generate_text(rng, 400_000)} {items[0][1]}"]
    for start in range(30):
        texts.append(
            " ".join(
                [generate_text(rng, 9), *words[start : start + rng.randint(11, 20)]]
            )
        )
    docs = with_conflicting_columns(
        table(TEXT_SCHEMA, [*enumerate(texts), *enumerate(texts[:9])])
    )
    marked_df = mark_overlap(
        docs, table(ITEM_SCHEMA, items), windows_per_block=windows_per_block
    )
    expected = brute_force.benchmark_overlap(dict(enumerate(texts)), items)
    assert_rows_equal(marked_df.select(*RESULT_COLUMNS), expected + expected[:9])


def test_removes_overlapping_spans_or_drops_contaminated_documents(table):
    docs = table(
        TEXT_SCHEMA, [(None, "Ça: two, PLUS two! Fin"), (1, None), (1, "two plus")]
    )
    items = table(ITEM_SCHEMA, [(1, "two plus two")])
    assert_rows_equal(
        remove_overlap(docs, items), [(None, "Ça: ! Fin"), (1, None), (1, "two plus")]
    )
    assert_rows_equal(drop_contaminated(docs, items), [(1, None), (1, "two plus")])


def test_handles_empty_corpus_or_benchmark(table):
    assert (
        collect_rows(
            mark_overlap(table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, [(1, "a")]))
        )
        == []
    )
    marked_df = mark_overlap(table(TEXT_SCHEMA, [(1, "a")]), table(ITEM_SCHEMA, []))
    assert collect_rows(marked_df.select(*RESULT_COLUMNS)) == [(1, 1, 0, [], False)]
