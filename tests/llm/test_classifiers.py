"""Tests for the toxicity and language classifiers, evaluated on held-out data."""

from random import Random

import numpy as np
import pytest

from isopleth.llm import language_id, queries, toxicity
from isopleth.llm.sampling import collect_balanced_sample
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_toxicity_on_held_out_sample_documents(spark, sample_dir, sample_texts):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert (
        sorted(scores.doc_id) == sorted(sample_texts)
        and scores.score.between(0, 1).all()
    )
    labelled = scores.merge(queries.read_table(spark, sample_dir, "labels").toPandas())
    positive_rates = labelled[labelled.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.03


def test_learning_toxic_word_interactions_requires_latent_factors(table):
    # Each made-up slur is toxic for only one group, so no single word predicts the label.
    rng = Random(0)
    pair_labels = {"zorp blues": 1, "zorp reds": 0, "quax blues": 0, "quax reds": 1}
    cases = list(enumerate(rng.choices(list(pair_labels), k=1200)))
    docs = table(
        TEXT_SCHEMA,
        [(n, pair.replace(" ", f" {generate_text(rng, 6)} ")) for n, pair in cases],
    )
    labels = table(LABEL_SCHEMA, [(n, pair_labels[pair]) for n, pair in cases[:1000]])

    def compute_accuracy(rank):
        scored_df = toxicity.add_toxicity(docs, toxicity.fit(docs, labels, rank=rank))
        scores = dict(collect_rows(scored_df.select("doc_id", "toxicity")))
        return np.mean(
            [(scores[n] > 0.5) == pair_labels[pair] for n, pair in cases[1000:]]
        )

    assert compute_accuracy(4) > 0.95 and compute_accuracy(0) < 0.8


def test_toxicity_detects_insult_at_end_of_long_text_and_scores_edge_cases(table):
    rng = Random(0)  # "zorp" is a made-up insult.
    train_df = table(
        TEXT_SCHEMA,
        [(n, generate_text(rng, 50) + " zorp" * (n % 8 == 0)) for n in range(400)],
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.fit(
        with_conflicting_columns(train_df), table(LABEL_SCHEMA, labels)
    )
    long_text = generate_text(rng, 200_000)
    docs = table(
        TEXT_SCHEMA,
        [
            (1, f"{long_text} Zorp!"),
            (2, long_text),
            *((None, t) for t in EDGE_CASE_TEXTS * 2),
        ],
    )
    scored_df = toxicity.add_toxicity(with_conflicting_columns(docs), model)
    flagged_df = scored_df.selectExpr("doc_id", "toxicity > 0.3")
    assert_rows_equal(
        flagged_df, [(1, True), (2, False), *[(None, False)] * 2 * len(EDGE_CASE_TEXTS)]
    )


def test_language_id_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).toPandas()
    labelled = predictions.merge(
        queries.read_table(spark, sample_dir, "documents").toPandas()
    )
    assert labelled.score.between(0, 1).all()
    assert (labelled.lang == labelled.lang_pred)[labelled.held_out].mean() > 0.98


def test_language_id_uses_full_text_and_returns_undetermined_without_letters(table):
    rng = Random(0)
    syllables = {"aa": "ka lo mi", "bb": "ak ol im", "cc": "жа ро ти", None: "ka"}
    rows = [
        dict(text=generate_text(rng, 30, s), lang=lang)
        for lang, s in [*syllables.items()] * 20
    ]
    model = language_id.fit(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, [*rows, dict(lang="zz")])),
        steps=200,
    )
    mixed_text = f"{generate_text(rng, 5000, syllables['aa'])} {generate_text(rng, 50_000, syllables['bb'])}"
    expected = [
        (mixed_text, "bb"),
        ("KALOMI LOKA MILO", "aa"),
        ("жаро тижа", "cc"),
        ("жаро тижа", "cc"),
    ]
    expected += [(None, "und"), ("", "und"), ("12 + 🌍", "und")]
    docs = with_conflicting_columns(
        table(TEXT_SCHEMA, [(None, text) for text, _ in expected])
    )
    assert_rows_equal(
        language_id.add_language(docs, model).select("text", "lang_pred"), expected
    )


def test_models_fit_on_empty_data_return_default_predictions(table):
    empty_df = table(DOCUMENT_SCHEMA, [])
    single_row_df = table(TEXT_SCHEMA, [(1, "a")])
    toxicity_model = toxicity.fit(empty_df, table(LABEL_SCHEMA, []))
    lang_model = language_id.fit(empty_df)
    assert collect_rows(toxicity.add_toxicity(single_row_df, toxicity_model)) == [
        (1, "a", 0.5)
    ]
    assert collect_rows(language_id.add_language(single_row_df, lang_model)) == [
        (1, "a", "und", 0.0)
    ]
    assert (
        collect_rows(
            language_id.add_language(
                toxicity.add_toxicity(empty_df, toxicity_model), lang_model
            )
        )
        == []
    )


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(40, 10**6), (10**6, 160)])
def test_balanced_sample_respects_limits_and_keeps_minority_class(
    spark, max_rows, max_bytes
):
    docs = spark.range(1000, 4000).selectExpr(
        "string(id) AS text", "id < 1005 AS label"
    )
    sample = collect_balanced_sample(docs.union(docs), None, max_rows, max_bytes)
    assert len(sample) == 40 and sum(sample["label"].to_pylist()) == 5
