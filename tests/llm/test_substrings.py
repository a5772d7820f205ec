"""Tests for exact substring deduplication against a brute-force scan of all byte windows."""

import hashlib
from random import Random

import pytest

from isopleth.llm import queries, substrings
from isopleth.llm.kernels.suffixes import induced_sort
from isopleth.llm.substrings import mark_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, spans in brute_force.repeated_spans(sample_texts, 100).items():
        deduplicated = bytearray(original := sample_texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert_rows_equal(queries.repeated_substrings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("length", "pieces_per_anchor"), [(100, 1000), (100, 2), (12, 5)]
)
def test_marks_shared_substrings_in_different_contexts(
    table, length, pieces_per_anchor
):
    rng = Random(0)
    shared_line = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        shared_line[:60],
        shared_line[60:120],
        generate_text(rng, 20_000) * 2,
    ]
    for _ in range(200):
        texts.append(
            generate_text(rng, 9, "a b")
            + shared_line[: rng.randint(40, 130)]
            + generate_text(rng, 9, "a")
        )
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    docs = table(TEXT_SCHEMA, texts_by_id.items()).repartition(3)
    marked_df = mark_repeats(docs, length=length, pieces_per_anchor=pieces_per_anchor)
    actual = {row.doc_id: list(map(tuple, row.repeats)) for row in marked_df.collect()}
    assert actual == brute_force.repeated_spans(texts_by_id, length)


def test_removal_respects_utf8_boundaries_and_drops_only_newly_empty_documents(table):
    rows = [
        (1, "abcdefé"),
        (1, "abcdefé"),
        (2, "<abcdefè>"),
        (None, " abcdefé"),
        (3, None),
        (3, ""),
    ]
    docs = table(
        DOCUMENT_SCHEMA, [dict(doc_id=n, text=text, n_chars=99) for n, text in rows]
    )
    deduplicated_df = remove_repeats(with_conflicting_columns(docs), length=6)
    expected = [
        (1, "abcdefé", 99),
        (1, "abcdefé", 99),
        (2, "<>", 2),
        (3, None, 99),
        (3, "", 99),
    ]
    assert deduplicated_df.columns == with_conflicting_columns(docs).columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chars", "repeats"),
        [(*r, "mine") for r in expected],
    )


def test_empty_input_returns_no_rows(table):
    assert collect_rows(remove_repeats(table(DOCUMENT_SCHEMA, []))) == []


def _collect_repeated_spans(docs, **options):
    marked_df = mark_repeats(docs, **options)
    return {row.doc_id: list(map(tuple, row.repeats)) for row in marked_df.collect()}


def test_suffix_sort_runs_only_on_distinct_segments_that_may_share_a_window(
    spark, table, monkeypatch
):
    sorted_bytes = spark.sparkContext.accumulator(0)

    def induced_sort_spy(text):
        sorted_bytes.add(len(text))
        return induced_sort(text)

    def generate_hex(size):
        return rng.randbytes(size // 2).hex()

    rng = Random(0)
    passage = generate_hex(20_000)
    phrase = generate_hex(56)
    duplicate_text = generate_hex(20_000)
    texts = [
        duplicate_text,
        duplicate_text,
        *(
            generate_hex(200) + shared + generate_hex(200)
            for shared in [passage, phrase] * 2
        ),
    ]
    texts_by_id = dict(
        enumerate(
            [
                *texts,
                *(generate_hex(80) + phrase + generate_hex(80) for _ in range(300)),
            ]
        )
    )
    monkeypatch.setattr(substrings, "induced_sort", induced_sort_spy)
    assert _collect_repeated_spans(
        table(TEXT_SCHEMA, texts_by_id.items())
    ) == brute_force.repeated_spans(texts_by_id, 100)
    assert 0 < sorted_bytes.value < 3_000


@pytest.mark.parametrize(("length", "pieces_per_anchor"), [(1, 3), (9, 1000), (31, 4)])
def test_handles_copied_edited_and_periodic_texts_with_duplicate_rows(
    table, length, pieces_per_anchor
):
    rng = Random(length)
    texts = [
        generate_text(rng, 60, "a b c") + generate_text(rng, 3) * 20 for _ in range(10)
    ]
    for _ in range(150):
        text = rng.choice(texts)
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset]
            + rng.choice(["", "é", text[offset : offset + 40]])
            + text[offset:]
        )
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    docs = table(
        TEXT_SCHEMA, [*texts_by_id.items(), *list(texts_by_id.items())[::3]]
    ).repartition(3)
    actual = _collect_repeated_spans(
        docs, length=length, pieces_per_anchor=pieces_per_anchor
    )
    assert actual == brute_force.repeated_spans(texts_by_id, length)
