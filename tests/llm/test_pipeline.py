"""Integration tests for the corpus pipeline, using injected defects and edge-case inputs."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, write_parquet

QUESTION = generate_text(Random(1), 14)


@pytest.fixture
def folder(tmp_path):
    items = [dict(item_id=1, text=QUESTION)]
    write_parquet(tmp_path / "benchmark.parquet", "item_id long, text string", items)
    return tmp_path


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, folder):
    rng = Random(0)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    unique_text = generate_text(rng, 150) + "."
    dirty_texts = [
        generate_text(rng, 100).replace(" ", "### "),
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        unique_text + clean_texts[2][:400],
        f"{generate_text(rng, 100)} {QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        dict(doc_id=n, text=text, lang="xx", source=None, n_chars=len(text or ""))
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    write_parquet(folder / "documents.parquet", DOCUMENT_SCHEMA, rows + rows[:5])
    mixed_df = corpus_pipeline.run(spark, str(folder)).where("epoch = 0")
    expected = [
        (n, text, len(text)) for n, text in [*enumerate(clean_texts), (63, unique_text)]
    ]
    assert_rows_equal(mixed_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, table, folder, name, stage):
    text = generate_text(Random(0), 50)
    docs = with_conflicting_columns(
        table(
            DOCUMENT_SCHEMA,
            [dict(text=t) for t in [text, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]],
        )
    )
    actual_df = stage(spark, docs, str(folder))
    assert actual_df.dtypes == docs.dtypes
    assert collect_rows(docs)[0] in collect_rows(actual_df)


def test_empty_corpus_returns_no_rows(spark, folder):
    write_parquet(folder / "documents.parquet", DOCUMENT_SCHEMA, [])
    assert collect_rows(corpus_pipeline.run(spark, str(folder))) == []
