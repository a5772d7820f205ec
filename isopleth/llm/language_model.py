"""A Katz backoff language model with sharded training, storage and scoring.

Texts are encoded as blocks of word ids. Each block pre-aggregates its n-gram counts and emits one
compressed payload per shard, so an n-gram costs about five bytes of shuffle and even a hot key is
shuffled only once per block. The shard key is the second-to-last word. This co-locates a context
with all its continuations and lower-order forms, so its backoff weight can be computed exactly.

To handle skew, a word that is too frequent for one shard is split across several by the next word.
Contexts that end in such a word are aggregated across shards in the ``spread_contexts`` table.

Scoring uses the same partitioning: blocks send their distinct n-grams to the shards, the shards run
the backoff recursion, and the results are shuffled back to the blocks. Nothing is pruned, and no
task holds the whole model or vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
)

from isopleth.llm import ngram_steps
from isopleth.llm.frames import (
    KEY_SCHEMA,
    arrow_schema,
    select_with_key,
    materialize,
    spread,
)
from isopleth.llm.kernels import arrays, backoff
from isopleth.llm.kernels.arrays import pack, unpack
from isopleth.llm.kernels.backoff import Estimator, ModelLayout
from isopleth.llm.kernels.words import split_words
from isopleth.llm.ngram_steps import Rows
from isopleth.operators.ranking import ordinal_rank
from isopleth.operators.reshape import union_all
from isopleth.storage.folders import discard, staged_tables
from isopleth.storage.tables import overwrite_table

_END_TOKEN = 0  # Sentinel word hash for the end-of-text token.
_BLOCK_BYTES = 2**23
_MAX_PASSES = (
    4  # Each pass shuffles only a fraction of the data, which limits peak disk usage.
)
_TABLES = ("vocabulary", "ngrams", "backoffs", "spread_contexts")
_DOCUMENT_SCHEMA = f"{KEY_SCHEMA}, doc_id long"
_RESPONSE_SCHEMA = "block long, shard long, answer binary"
_SCORES_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, n_tokens long, n_known long, base_score double, score double"
)
_BLOCK_DOCS_SCHEMA = (
    f"docs array<struct<{_DOCUMENT_SCHEMA}, training boolean, n_tokens long>>"
)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, backed by tables on shared storage."""

    estimator: Estimator
    vocabulary: DataFrame  # Maps each ``word`` (a 64-bit hash) to its ``id``.
    ngrams: DataFrame  # Packed ``grams`` and ``counts`` per ``shard``.
    backoffs: DataFrame  # Packed context backoff ``weights`` per ``shard``.
    spread_contexts: (
        DataFrame  # Packed ``tallies`` of cross-shard contexts per ``bucket``.
    )


def fit(docs: DataFrame, order: int = 3, shard_tokens: int = 400_000) -> KatzModel:
    """Count n-grams in all rows, including duplicates, and compute discounts and backoff weights.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null text
    has only the end token. If ``docs`` is empty, every token is unknown and has probability 1.
    ``shard_tokens`` bounds per-task memory and does not affect the probabilities.
    """
    model, blocks = _fit(_tokenise(docs, lit(True)), order, shard_tokens)
    discard(blocks)
    return model


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text and its end token, with all out-of-vocabulary
    words treated as one class. ``base_score`` is the same under a unigram model with add-one
    smoothing. A null text is scored as an empty string.
    """
    blocks = _tokenise(docs, lit(False))
    return _score(_encode(blocks, model.vocabulary, model.estimator.layout), model)


def fit_and_score(
    docs: DataFrame, is_training: Column, order: int = 3, shard_tokens: int = 400_000
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows matching ``is_training`` and score all rows, reading the input only once."""
    model, blocks = _fit(_tokenise(docs, is_training), order, shard_tokens)
    return model, _score(blocks, model)


def save(model: KatzModel, folder: str) -> None:
    """Write the model to ``folder`` for later applications, overwriting any existing model."""
    for name in _TABLES:
        overwrite_table(getattr(model, name), folder, name)
    settings = json.dumps(asdict(model.estimator), default=np.ndarray.tolist)
    settings_df = model.ngrams.sparkSession.sql("SELECT ? AS json", [settings])
    overwrite_table(settings_df, folder, "settings")


def load(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by ``save``."""
    settings = json.loads(spark.read.parquet(f"{folder}/settings").first()[0])
    layout_arrays = {
        name: np.array(settings["layout"][name], np.int64)
        for name in ("counts", "words")
    }
    estimator = Estimator(
        ModelLayout(**settings["layout"] | layout_arrays), settings["discounts"]
    )
    return KatzModel(
        estimator, *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
    )


def _fit(
    blocks: DataFrame, order: int, shard_tokens: int
) -> tuple[KatzModel, DataFrame]:
    """Fit on the training texts and return the model and the blocks encoded with its word ids."""
    if order < 2:
        raise ValueError("order must be at least 2")
    word_counts = blocks.select(inline(arrays_zip("words", "times"))).where("times > 0")
    word_counts = word_counts.groupBy(col("words").alias("word")).agg(
        F.sum("times").alias("count")
    )
    vocabulary, layout = _build_vocabulary(
        materialize(word_counts, "words"), order, shard_tokens
    )
    blocks = _encode(blocks, vocabulary, layout)

    ngram_schema = "shard long, grams binary, counts binary"
    partial_counts = _map_rows(blocks, ngram_steps.count, ngram_schema, layout=layout)
    partial_counts = partial_counts.repartition(
        layout.n_shards, "shard"
    ).sortWithinPartitions("shard")
    ngrams = _map_rows(
        partial_counts,
        ngram_steps.merge,
        f"{ngram_schema}, spectrum array<long>",
        layout=layout,
    )
    ngrams = materialize(ngrams, "ngrams")
    estimator = Estimator(layout, _compute_discounts(ngrams, layout))

    schema = "shard long, weights binary, partial array<struct<bucket: long, tallies: binary>>"
    weights = materialize(
        _map_rows(ngrams, ngram_steps.weigh, schema, estimator=estimator), "tallies"
    )
    partial_totals = (
        weights.select(inline("partial"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    contexts = materialize(
        _map_rows(partial_totals, ngram_steps.total, "bucket long, tallies binary"),
        "spread",
    )
    backoffs = materialize(weights.drop("partial"), "backoffs", replaces=[weights])
    return (
        KatzModel(estimator, vocabulary, ngrams.drop("spectrum"), backoffs, contexts),
        blocks,
    )


def _score(blocks: DataFrame, model: KatzModel) -> DataFrame:
    layout = model.estimator.layout
    # Replicate the shards when there is more text to score than they were trained on.
    n_tokens = blocks.select(inline("docs")).agg(F.sum("n_tokens")).first()[0] or 0
    n_replicas = max(1, round(n_tokens / (layout.n_shards * layout.shard_tokens)))

    def replicate(df: DataFrame) -> DataFrame:
        return df.withColumn("copy", explode(sequence(lit(0), lit(n_replicas - 1))))

    def build_requests(step: Callable, payload_col: str, **options) -> DataFrame:
        schema = f"block long, shard long, {payload_col} binary"
        requests = _map_rows(blocks, step, schema, layout=layout, **options)
        return requests.withColumn("copy", pmod(F.hash("block"), lit(n_replicas)))

    context_requests = build_requests(ngram_steps.want, "wanted")
    contexts = _fetch_contexts(
        context_requests, replicate(model.spread_contexts), layout
    )
    model_tables = [replicate(model.ngrams), replicate(model.backoffs), contexts]
    responses = []
    for pass_index in range(n_passes := min(_MAX_PASSES, layout.n_shards // 16 + 1)):
        pass_tables = (
            df.where(f"shard % {n_passes} = {pass_index}") for df in model_tables
        )
        shard_input = union_all(
            [
                build_requests(
                    ngram_steps.ask, "question", turn=pass_index, passes=n_passes
                ),
                *pass_tables,
            ]
        )
        shard_input = shard_input.repartition(
            -(-layout.n_shards * n_replicas // n_passes), "shard", "copy"
        )
        shard_input = shard_input.sortWithinPartitions("shard", "copy", "block")
        pass_responses = _map_rows(
            shard_input, ngram_steps.answer, _RESPONSE_SCHEMA, estimator=model.estimator
        )
        responses.append(materialize(pass_responses, "answers"))
    discard(contexts)

    scores = []
    for pass_index in range(n_passes := (n_passes + 1) // 2):
        block_input = union_all([blocks, *responses]).where(
            f"pmod(xxhash64(block), {n_passes}) = {pass_index}"
        )
        block_input = block_input.repartition("block").sortWithinPartitions(
            "block", "shard"
        )
        scores.append(
            materialize(
                _map_rows(
                    block_input, ngram_steps.add_up, _SCORES_SCHEMA, layout=layout
                ),
                "scores",
            )
        )
    for table in (blocks, *responses):
        discard(table)
    return union_all(scores)


def _fetch_contexts(
    requests: DataFrame, contexts: DataFrame, layout: ModelLayout
) -> DataFrame:
    """Fetch the context totals each shard needs, deduplicating requests across blocks."""
    requests = requests.repartition("shard", "copy").sortWithinPartitions(
        "shard", "copy"
    )
    schema = "bucket long, shard long, copy int, wanted binary"
    lookup_input = union_all(
        [contexts, _map_rows(requests, ngram_steps.request, schema, layout=layout)]
    )
    lookup_input = lookup_input.repartition("bucket", "copy").sortWithinPartitions(
        "bucket", "copy", "shard"
    )
    fetched = _map_rows(
        lookup_input, ngram_steps.look_up, "shard long, copy int, spread binary"
    )
    return materialize(fetched, "fetched")


def _tokenise(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise documents into dictionary-encoded blocks, where ``tokens`` index into ``words``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_by_bytes(batches, "text", _BLOCK_BYTES):
            chunks = [
                split_words(chunk["text"])
                for chunk in arrays.split_by_bytes([batch], "text", 2**20)
            ]
            counts = np.concatenate([chunk.counts for chunk in chunks])
            hashes = np.concatenate([chunk.hashes() for chunk in chunks]).view(np.int64)
            encoded = pc.dictionary_encode(
                np.insert(hashes, np.cumsum(counts), _END_TOKEN)
            )
            tokens = encoded.indices.to_numpy()
            vocab_sizes = [len(encoded.dictionary)]
            block_docs = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counts + 1)
            )
            training_tokens = tokens.compress(
                np.repeat(np.asarray(batch["training"]), counts + 1)
            )
            yield pa.record_batch(
                {
                    "docs": arrays.list_column(
                        block_docs.to_struct_array(), [len(batch)]
                    ),
                    "words": arrays.list_column(encoded.dictionary, vocab_sizes),
                    "times": arrays.list_column(
                        np.bincount(training_tokens, minlength=vocab_sizes[0]),
                        vocab_sizes,
                    ),
                    "tokens": [pack(tokens)],
                }
            )

    texts = spread(
        docs.select("doc_id", "text", is_training.eqNullSafe(True).alias("training"))
    )
    texts = select_with_key(texts, col("doc_id").cast("long"), "training", "text")
    schema = (
        f"{_BLOCK_DOCS_SCHEMA}, words array<long>, times array<long>, tokens binary"
    )
    blocks = texts.mapInArrow(to_blocks, schema)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def _build_vocabulary(
    word_counts: DataFrame, order: int, shard_tokens: int
) -> tuple[DataFrame, ModelLayout]:
    spectrum = word_counts.groupBy("count").agg(F.count("*")).collect()
    counts, words_per_count = (
        np.array(sorted(spectrum, reverse=True), np.int64).reshape(-1, 2).T
    )
    with staged_tables() as sort_tables:
        ranked = ordinal_rank(word_counts, [desc("count"), asc("word")], name="id")
    vocabulary = materialize(
        ranked.select("word", "id"), "vocabulary", replaces=[word_counts, *sort_tables]
    )
    end_token = vocabulary.where(col("word") == _END_TOKEN).first()
    return vocabulary, ModelLayout(
        order,
        shard_tokens,
        end_token["id"] if end_token else 0,
        counts,
        words_per_count,
    )


def _encode(blocks: DataFrame, vocabulary: DataFrame, layout: ModelLayout) -> DataFrame:
    """Encode each block's tokens as word ids, joining only its distinct words to the vocabulary."""
    n_ids = int(layout.words.sum()) + 1

    def encode_tokens(rows: Rows) -> Rows:
        for row in rows:
            tokens = unpack(row["tokens"], np.int32)
            ids = np.zeros(tokens.max() + 1, layout.id_type)
            if row["known"] is not None:
                positions, known_ids = np.divmod(row["known"].to_numpy(), n_ids)
                ids[positions] = known_ids
            block_docs = arrays.list_column(row["docs"], [len(row["docs"])])
            yield {
                "block": [row["block"]],
                "docs": block_docs,
                "tokens": [pack(ids[tokens])],
            }

    block_words = blocks.select("block", posexplode("words").alias("place", "word"))
    packed_id = expr(
        f"place * {n_ids}L + id"
    )  # A long is much cheaper to collect than a struct.
    known_words = (
        block_words.join(vocabulary, "word")
        .groupBy("block")
        .agg(collect_list(packed_id).alias("known"))
    )
    joined = blocks.select("block", "docs", "tokens").join(known_words, "block", "left")
    schema = f"block long, {_BLOCK_DOCS_SCHEMA}, tokens binary"
    return materialize(
        _map_rows(joined, encode_tokens, schema), "encoded", replaces=[blocks]
    )


def _compute_discounts(ngrams: DataFrame, layout: ModelLayout) -> list[list[float]]:
    spectrum_totals = (
        ngrams.select(posexplode("spectrum")).groupBy("pos").agg(F.sum("col"))
    )
    spectra = [dict(zip(layout.counts.tolist(), layout.words.tolist(), strict=True))]
    spectra += [{} for _ in range(layout.order - 1)]
    for position, n_ngrams in spectrum_totals.collect():
        level, count = divmod(position, backoff.MAX_DISCOUNTED_COUNT + 2)
        if n_ngrams:
            spectra[level + 1][count] = n_ngrams
    return [backoff.good_turing(spectrum) for spectrum in spectra]


def _map_rows(
    df: DataFrame, step: Callable[..., Rows], schema: str, **options
) -> DataFrame:
    """Apply ``step`` to a table of a few large rows. It takes row dicts and yields column dicts."""
    output_schema = arrow_schema(schema)

    def unwrap_scalar(scalar: pa.Scalar):
        return scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {name: unwrap_scalar(batch[name][i]) for name in batch.column_names}
            for batch in batches
            for i in range(len(batch))
        )
        return (
            pa.record_batch(columns, schema=output_schema)
            for columns in step(rows, **options)
        )

    return df.mapInArrow(map_partition, schema)
