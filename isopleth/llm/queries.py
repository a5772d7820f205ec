"""Queries that run each operator on a full table in a dataset directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from isopleth.llm import (
    captures,
    decontamination,
    extraction,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    substrings,
    toxicity,
    warc,
)
from isopleth.llm.spans import remove_spans_from_bytes
from isopleth.storage.folders import work_folder

__all__ = [
    "archived_pages",
    "benchmark_overlap",
    "likelihood_scores",
    "main_texts",
    "near_copy_groups",
    "predicted_languages",
    "quality_verdicts",
    "repeated_substrings",
    "source_mix",
    "toxicity_scores",
]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's slots, if any, in a corpus-sized mix that downweights large sources."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mixing.mix_sources(documents, keep_unused=True).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and flag outliers for its language and source."""
    return quality.evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(4, 2)
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.add_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(3, 1)
    model = language_id.fit(documents.where(~held_out))
    return language_id.add_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(7, 2)
    model, scores = language_model.fit_and_score(documents, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimator.layout.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, and hash the remaining bytes."""
    marked = substrings.mark_repeats(read_table(spark, sf_dir, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return marked.withColumn("kept", remove_spans_from_bytes("text", "repeats")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicates.group_near_copies(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id", "n_shingles", "component_id", expr("doc_id <=> component_id AS kept")
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, merge the capture index, and summarize the records read back via it."""
    folder = output or work_folder(spark, "archives")
    runs = warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_records(captures.merge_runs(runs))
    with_sizes = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    return warc.resolve_revisits(with_sizes, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
