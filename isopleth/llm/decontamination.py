"""Detect benchmark contamination in training documents using one FM-index per training shard.

Each task indexes its own documents locally, one shard at a time. It runs a backward search for
every benchmark window (word n-gram), locates the occurrences and merges them into spans. Only the
match results are shuffled. The benchmark is broadcast in blocks of bounded size, with one pass
over the documents per block, so it can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from isopleth.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    temp_column_name,
    select_with_key,
    materialize,
    spread,
    anti_join_keys,
)
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.fm_index import FMIndex
from isopleth.llm.kernels.words import ALPHANUMERIC, split_words
from isopleth.llm.spans import remove_spans_from_text
from isopleth.operators.reshape import union_all

Batches = Iterator[pa.RecordBatch]

_SHARD_BYTES = 2**21
# Document separator symbol. Also used for out-of-vocabulary words, since they can never match.
_OTHER = 1
_BOUNDARIES_TYPE = "array<struct<word: int, byte: int>>"
_MATCHES_SCHEMA = f"{KEY_SCHEMA}, n_words long, opens {_BOUNDARIES_TYPE}, closes {_BOUNDARIES_TYPE}, items array<string>"


class _BenchmarkBlock(NamedTuple):
    """A block of distinct benchmark windows."""

    vocabulary: pa.Array  # Word hashes; a word's symbol is its index here plus two.
    symbols: np.ndarray  # One window per row, left-padded with zeros.
    items: (
        pa.Array
    )  # For each window, the ``item_ids`` indices of the items that contain it.
    item_ids: pa.Array


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    windows_per_block: int = 500_000,
) -> DataFrame:
    """Return one row per document key, describing its overlap with the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lower-cased, and are compared by 64-bit hash. Each
    item is split into sliding windows of ``window`` words; a shorter item yields one window, and an
    item without words yields none. A word counts as a hit if it is inside any matched window.

    The output columns are ``n_words``, ``n_hit``, ``hit_spans`` (byte offsets), ``item_ids``
    (distinct, sorted as strings) and ``contaminated``, which is true if at least one word and at
    least ``min_percent`` percent of all words are hits. Null text has no words. An item with a null
    id still produces hits but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = benchmark.select(col("item_id").cast("string"), "text")
    windows_df = items_df.mapInArrow(
        partial(_extract_windows, window=window), "item_id string, words binary"
    )
    windows_df = materialize(windows_df.distinct(), "windows")
    n_blocks = max(1, -(-windows_df.count() // windows_per_block))
    block_id_col = pmod(xxhash64("item_id", "words"), lit(n_blocks))

    texts_df = select_with_key(spread(docs.select("doc_id", "text")), "text")
    match_dfs = []
    for block_id in range(n_blocks):
        block = _build_benchmark_block(
            windows_df.where(block_id_col == block_id).toArrow(), window
        )
        broadcast_block = docs.sparkSession.sparkContext.broadcast(tuple(block))
        match_dfs.append(
            materialize(
                texts_df.mapInArrow(
                    partial(_find_window_matches, shared=broadcast_block),
                    _MATCHES_SCHEMA,
                ),
                "hits",
            )
        )
        broadcast_block.destroy()

    def collect_sorted(name: str) -> Column:
        return sort_array(flatten(collect_list(name))).alias(name)

    # Sorting start and end boundaries separately allows overlapping spans to be merged in one pass.
    starts_sql = "filter(opens, (at, n) -> n = 0 OR at.word > get(closes, n - 1).word)"
    ends_sql = "filter(closes, (at, n) -> n = size(opens) - 1 OR at.word < get(opens, n + 1).word)"
    lengths_sql = "zip_with(opens, closes, (a, b) -> b.word - a.word)"
    return (
        union_all(match_dfs)
        .distinct()
        .groupBy(*KEY_COLUMNS, "n_words")
        .agg(collect_sorted("opens"), collect_sorted("closes"), collect_sorted("items"))
        .withColumns({"opens": expr(starts_sql), "closes": expr(ends_sql)})
        .selectExpr(
            *KEY_COLUMNS,
            "n_words",
            f"aggregate({lengths_sql}, 0L, (total, length) -> total + length) AS n_hit",
            "zip_with(opens, closes, (a, b) -> struct(a.byte AS start, b.byte AS end)) hit_spans",
            "array_distinct(items) AS item_ids",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def mark_overlap(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add the ``find_overlap`` output columns to every input row."""
    return join_results(docs, find_overlap(docs, benchmark, **options))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    contaminated_df = (
        find_overlap(docs, benchmark, **options)
        .where("contaminated")
        .select(*KEY_COLUMNS)
    )
    return anti_join_keys(docs, materialize(contaminated_df, "contaminated"))


def remove_overlap(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the matched spans from ``text``, keeping every row."""
    spans_col = temp_column_name()
    matched_df = find_overlap(docs, benchmark, **options).where(col("n_hit") > 0)
    joined_df = join_results(
        docs,
        materialize(
            matched_df.select(*KEY_COLUMNS, col("hit_spans").alias(spans_col)), "spans"
        ),
    )
    return joined_df.withColumn("text", remove_spans_from_text("text", spans_col)).drop(
        spans_col
    )


def _extract_windows(batches: Batches, window: int) -> Batches:
    for batch in arrays.split_by_bytes(batches, "text", _SHARD_BYTES // window):
        words = split_words(batch["text"], ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        rows = arrays.lengths_to_run_ids(window_counts)
        word_offsets = arrays.lengths_to_offsets(words.counts)[:-1]
        positions = arrays.ranges(word_offsets + window_sizes - window, window_counts)[
            :, None
        ] + np.arange(window)
        hashes = words.hashes()[np.maximum(positions, 0)] * (
            positions >= word_offsets[rows, None]
        )
        packed_windows = arrays.binary_column(hashes, np.arange(len(rows) + 1))
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(rows), "words": packed_windows}
        )


def _build_benchmark_block(windows: pa.Table, window: int) -> _BenchmarkBlock:
    encoded_ids = pc.dictionary_encode(windows["item_id"].combine_chunks())
    indexed = windows.append_column("item", encoded_ids.indices)
    grouped = indexed.group_by("words").aggregate([("item", "list")])
    hashes = arrays.flatten_bytes(grouped["words"].combine_chunks())[0].view(np.uint64)
    encoded_words = pc.dictionary_encode(pa.array(hashes, mask=hashes == 0))
    symbols = encoded_words.indices.fill_null(-2).to_numpy().reshape(-1, window) + 2
    return _BenchmarkBlock(
        encoded_words.dictionary,
        symbols,
        grouped["item_list"].combine_chunks(),
        encoded_ids.dictionary,
    )


def _find_window_matches(batches: Batches, shared: Broadcast) -> Batches:
    block = _BenchmarkBlock(*shared.value)
    window_sizes = np.count_nonzero(block.symbols, axis=1)
    for shard in arrays.split_by_bytes(batches, "text", _SHARD_BYTES):
        words = split_words(shard["text"], ALPHANUMERIC)
        word_offsets = arrays.lengths_to_offsets(words.counts)
        symbol_offsets = word_offsets + np.arange(len(word_offsets))
        vocab_indices = (
            pc.index_in(words.hashes(), block.vocabulary)
            .fill_null(_OTHER - 2)
            .to_numpy()
        )
        index = FMIndex(
            np.insert(vocab_indices + 2, word_offsets[1:], _OTHER),
            len(block.vocabulary) + 2,
        )

        range_starts, counts = index.search(block.symbols)
        window_ids = arrays.lengths_to_run_ids(counts)
        positions = index.locate(arrays.ranges(range_starts, counts))
        starts, ends = arrays.merge_spans(
            positions, positions + window_sizes[window_ids]
        )
        rows = np.searchsorted(symbol_offsets, starts, "right") - 1
        starts = starts - rows
        ends = ends - rows
        spans_per_row = np.bincount(rows, minlength=len(shard))

        output_cols = {name: shard[name] for name in KEY_COLUMNS} | {
            "n_words": words.counts
        }
        for name, word_pos, byte_pos in (
            (
                "opens",
                starts - word_offsets[rows],
                words.starts[starts] - words.text_starts[rows],
            ),
            (
                "closes",
                ends - word_offsets[rows],
                words.ends[ends - 1] - words.text_starts[rows],
            ),
        ):
            boundaries = arrays.struct_column(
                word=word_pos.astype(np.int32), byte=byte_pos.astype(np.int32)
            )
            output_cols[name] = arrays.list_column(boundaries, spans_per_row)
        match_rows = np.searchsorted(symbol_offsets, positions, "right") - 1
        yield pa.record_batch(
            output_cols
            | {"items": _collect_item_ids(block, window_ids, match_rows, len(shard))}
        )


def _collect_item_ids(
    block: _BenchmarkBlock, window_ids: np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.Array:
    """Return the distinct ids of the benchmark items whose windows matched in each row."""
    pairs = np.unique(rows << 32 | window_ids)
    item_indices, counts = arrays.flatten_lists(block.items.take(pairs & 0xFFFFFFFF))
    pairs = np.unique(
        np.repeat(pairs >> 32, counts) << 32 | item_indices.fill_null(-1).to_numpy()
    )
    pairs = pairs[pairs >= 0]
    item_ids = block.item_ids.take(pairs & 0xFFFFFFFF)
    return arrays.list_column(item_ids, np.bincount(pairs >> 32, minlength=n_rows))
