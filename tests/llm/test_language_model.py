"""Tests for the sharded Katz backoff model against a dictionary-based reference model."""

import math
from collections import Counter
from random import Random
from zlib import crc32

import pytest

from isopleth.llm import language_model, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    held_out = {n: crc32(str(n).encode()) % 7 == 2 for n in sample_texts}
    reference = brute_force.KatzBackoffModel(
        [text for n, text in sample_texts.items() if not held_out[n]], 3
    )
    unigram_counts = reference.following[()]
    total = unigram_counts.total()
    rows = collect_rows(queries.likelihood_scores(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(sample_texts)
    for doc_id, *actual, base_score, score in rows:
        token_counts = [
            unigram_counts[word]
            for word in [*brute_force.words(sample_texts[doc_id]), b""]
        ]
        assert actual == [
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        ]
        expected_base = sum(
            math.log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert base_score == pytest.approx(expected_base, rel=1e-12)
        assert score == pytest.approx(reference.score(sample_texts[doc_id]), rel=1e-6)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (4, 150)])
def test_reloaded_model_matches_reference_regardless_of_sharding(
    table, tmp_path, order, shard_tokens
):
    rng = Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *["always the same"] * 9,
        *(generate_text(rng, 30, "a b c") for _ in range(60)),
    ]
    texts = [
        *train_texts,
        *(generate_text(rng, 30, "a b c d") for _ in range(40)),
        generate_text(rng, 9000, "a d"),
    ]
    docs = with_conflicting_columns(
        table(TEXT_SCHEMA, [(None, text) for text in train_texts])
    )
    language_model.save(language_model.fit(docs, order, shard_tokens), str(tmp_path))
    model = language_model.load(docs.sparkSession, str(tmp_path))
    scored_df = language_model.score(
        table(TEXT_SCHEMA, [*enumerate(texts), (0, None)]).repartition(3), model
    )
    rows = collect_rows(scored_df.select("doc_id", "score"))
    reference = brute_force.KatzBackoffModel(train_texts, order)
    assert Counter(doc_id for doc_id, _ in rows) == Counter([0, *range(len(texts))])
    assert [score for _, score in rows] == pytest.approx(
        [reference.score(texts[n]) for n, _ in rows]
    )


def test_reference_probabilities_sum_to_one_for_every_context():
    rng = Random(0)
    reference = brute_force.KatzBackoffModel(
        [*["x y z"] * 9, *(generate_text(rng, 30, "a b c") for _ in range(40))], 3
    )
    vocabulary = [*reference.following[()], b"unknown"]
    for context in [*reference.following, (b"unknown", b"a"), (b"a", b"unknown")]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_fit_and_score_handle_empty_input(table):
    model = language_model.fit(table(TEXT_SCHEMA, []))
    scored_df = language_model.score(table(TEXT_SCHEMA, [(None, "a b")]), model)
    assert collect_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score")
    ) == [(3, 0, 0.0, 0.0)]
    assert collect_rows(language_model.score(table(TEXT_SCHEMA, []), model)) == []
