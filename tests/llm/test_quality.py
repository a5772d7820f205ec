"""Tests for text quality metrics, quantile sketches and the derived outlier thresholds."""

from random import Random

import numpy as np
import pytest

from isopleth.llm import quality, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_brute_force_for_edge_cases_and_long_texts(table):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000, "a b"),
        *(generate_text(rng, n, "a") for n in range(60)),
    ]
    docs = table(
        DOCUMENT_SCHEMA, [dict(doc_id=n, text=text) for n, text in enumerate(texts)]
    )
    expected = [(n, *brute_force.quality_counts(text)) for n, text in enumerate(texts)]
    assert_rows_equal(quality.measure(docs).select("doc_id", *COUNT_COLUMNS), expected)


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(
    spark, sample_dir, sample_texts
):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (n, *brute_force.quality_counts(text)) for n, text in sample_texts.items()
    ]
    assert_rows_equal(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
    labelled_df = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    results = collect_rows(
        labelled_df.where("NOT base_failed").select("quality", "kept")
    )
    assert (
        np.mean([is_kept for is_high_quality, is_kept in results if is_high_quality])
        > 0.99
    )
    assert (
        np.mean(
            [is_kept for is_high_quality, is_kept in results if not is_high_quality]
        )
        < 0.1
    )


def test_outlier_thresholds_depend_on_source(table):
    rng = Random(0)

    def make_row(doc_id, source, separator):
        text = generate_text(rng, 60).replace(" ", separator)
        return dict(doc_id=doc_id, text=text, lang=None, source=source)

    rows = [make_row(n, None, " ") for n in range(150)] + [
        make_row(n, "tables", " | ") for n in range(40)
    ]
    tabular_row = make_row(None, "tables", " | ")
    valid_rows = [*rows, tabular_row, tabular_row, make_row(1, "tiny", " ")]
    invalid_rows = [
        tabular_row | {"source": None},
        tabular_row | {"source": "tiny", "lang": "xx"},
        dict(doc_id=2),
    ]
    filtered_df = quality.filter_by_quality(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, valid_rows + invalid_rows))
    )
    assert_rows_equal(
        filtered_df,
        collect_rows(with_conflicting_columns(table(DOCUMENT_SCHEMA, valid_rows))),
    )


def test_sparse_metric_threshold_is_tightened_by_tail_but_not_widened_by_outliers(
    table,
):
    rng = Random(0)

    def make_row(source, n_symbols):
        return dict(
            doc_id=n_symbols,
            text=generate_text(rng, 100) + "#" * n_symbols,
            source=source,
        )

    tails = {"tidy": [1] * 10 + [8], "littered": [50] * 10 + [8], "bare": [1]}
    rows = [
        make_row(source, n) for source, tail in tails.items() for n in [0] * 150 + tail
    ]
    rejected_df = quality.evaluate_quality(table(DOCUMENT_SCHEMA, rows)).where(
        "NOT kept"
    )
    assert_rows_equal(
        rejected_df.select("source", "n_symbols"),
        [("tidy", 8), *[("littered", 50)] * 10],
    )


def test_merged_sketches_match_full_sketch_and_approximate_quartiles(table):
    rng = Random(0)
    texts = [generate_text(rng, 12) for _ in range(400)]
    metrics_df = quality.measure(
        table(DOCUMENT_SCHEMA, [dict(doc_id=n, text=t) for n, t in enumerate(texts)])
    )
    even_sketches, odd_sketches = (
        quality.build_sketches(metrics_df.where(f"doc_id % 2 = {n}")) for n in (0, 1)
    )
    merged_df = quality.merge_sketches(
        even_sketches.union(odd_sketches), quality.GROUP_COLUMNS
    )
    assert_rows_equal(merged_df, collect_rows(quality.build_sketches(metrics_df)))
    thresholds = quality.compute_thresholds(merged_df, reach=0).first()["fences"][
        "word_length"
    ]
    mean_word_lengths = [np.mean(list(map(len, text.split()))) for text in texts]
    assert thresholds == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )


def test_empty_input_returns_no_rows(table):
    assert collect_rows(quality.evaluate_quality(table(DOCUMENT_SCHEMA, []))) == []
