"""Exact substring deduplication with sharded suffix arrays, keeping only the first occurrence.

A suffix array only finds duplicates within its shard, so text is partitioned by content. Each
``length``-byte window has an anchor (its minimizer, the substring with the lowest hash), and
consecutive windows with the same anchor form a piece. Identical windows have the same anchor and
are therefore assigned to the same shard:

1. Exact duplicates of an earlier document are marked in full and are not split into pieces.
2. A piece can only contain duplicates if its anchor occurs elsewhere with the same flanking bytes
   on one side. The text of all other pieces is never shuffled, no matter how many short phrases
   match by chance in a large corpus.
3. Identical pieces are deduplicated, keeping the earliest. Pieces with a frequent anchor are
   deduplicated before partitioning by anchor, so a passage in a billion documents becomes one row.
4. Skewed anchors that still have too many distinct pieces are replaced by longer anchors.
5. Each shard's suffix array is built by induced sorting. Longest common prefixes (LCP) group the
   identical windows, and the earliest in each group is the first occurrence in the corpus. A piece
   with the only remaining occurrence of its anchor skips the sort, since all its windows are first
   occurrences.
6. Every window of a shuffled piece that is not a first occurrence is removed.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from isopleth.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    arrow_schema,
    join_results,
    temp_column_name,
    select_with_key,
    materialize,
    settled,
    spread,
    within,
    anti_join_keys,
)
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.anchors import find_anchor_runs, find_anchor_runs_with_flanks
from isopleth.llm.kernels.suffixes import induced_sort, permuted_lcp
from isopleth.llm.packets import PACKET_SCHEMA, Batches, LanePartitioner, blocks
from isopleth.llm.spans import SPANS_TYPE, remove_spans_from_text
from isopleth.operators.joins import null_safe_semi_join, null_safe_anti_join
from isopleth.operators.reshape import union_all

# Anchor widths as fractions of the window length. The last makes the anchor the entire window.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.66, 1.0)
_PIECES_PER_SHARD = 8_000
_TEXT_BYTES_PER_BATCH = 2**21
_TEXT_BYTES_PER_LANE = 2**24
_MIN_LANES = 256

# A run is ``windows`` consecutive windows in a document, beginning at byte offset ``start``. It is
# ``periodic`` if it contains its anchor more than once.
_WINDOWS_SCHEMA = "start int, windows int"
_RUN_SCHEMA = f"{KEY_SCHEMA}, {_WINDOWS_SCHEMA}"
_ANCHOR_SCHEMA = "anchor long, periodic boolean"
_SHARED_RUN_SCHEMA = f"{_WINDOWS_SCHEMA}, {_ANCHOR_SCHEMA}, frequent boolean"
_PIECE_SCHEMA = f"{_ANCHOR_SCHEMA}, {KEY_SCHEMA}, start int, piece binary"


@settled
def find_repeats(
    docs: DataFrame, length: int = 100, pieces_per_anchor: int = 1_000
) -> DataFrame:
    """Return the key and duplicate spans (``repeats``) of each document that has any.

    The spans cover every ``length``-byte substring that also starts earlier, either in a document
    with a smaller id or at a lower offset in the same document. Substrings may overlap but never
    cross document boundaries. Texts that are null, empty or shorter than ``length`` have no spans,
    and duplicate rows do not match each other. ``pieces_per_anchor`` limits memory use per task and
    does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    widths = sorted({math.ceil(length * ratio) for ratio in _ANCHOR_WIDTH_RATIOS})
    texts = docs.select("doc_id", "text").where(octet_length("text") >= length)
    sizes = materialize(
        select_with_key(texts, octet_length("text").alias("size")), "sizes"
    )
    duplicates = _later_copies(texts, sizes)
    unique_texts = anti_join_keys(spread(texts), duplicates)

    lanes = max(
        _MIN_LANES,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        (sizes.agg(F.sum("size")).first()[0] or 0) // _TEXT_BYTES_PER_LANE,
    )
    candidates = _runs_with_shared_anchors(
        unique_texts, length, widths[0], pieces_per_anchor, lanes
    )
    candidate_docs = materialize(
        select_with_key(join_results(texts, candidates, "inner"), "text", "runs"),
        "carriers",
    )
    first_runs = _find_first_occurrence_runs(
        candidate_docs, length, widths[1:], pieces_per_anchor, lanes
    )
    repeats = candidates.join(first_runs, KEY_COLUMNS, "left").mapInArrow(
        partial(_repeated_spans, length=length), f"{KEY_SCHEMA}, repeats {SPANS_TYPE}"
    )
    full_span = array(struct(lit(0).alias("start"), col("size").alias("end")))
    return union_all(
        [
            repeats.where(size("repeats") > 0),
            duplicates.select(*KEY_COLUMNS, full_span.alias("repeats")),
        ]
    )


def mark_repeats(docs: DataFrame, **options) -> DataFrame:
    """Add the ``repeats`` column from ``find_repeats``, defaulting to an empty array."""
    marked = join_results(docs, find_repeats(docs, **options))
    return marked.withColumn("repeats", coalesce("repeats", array().cast(SPANS_TYPE)))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, dropping rows that become blank.

    Rows without repeats are unchanged. ``n_chars`` is updated if the column exists.
    """
    spans_col = temp_column_name()
    repeats = find_repeats(docs, length).withColumnRenamed("repeats", spans_col)
    is_unchanged = col(spans_col).isNull()
    deduplicated = join_results(docs, repeats).withColumn(
        "text", remove_spans_from_text("text", spans_col)
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(F.length("text"))
        deduplicated = deduplicated.withColumn("n_chars", n_chars)
    return deduplicated.where(is_unchanged | col("text").rlike(r"\S")).drop(spans_col)


@settled
def _later_copies(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the key and ``size`` of each document that exactly duplicates an earlier one."""
    hashes = sizes.groupBy("key_hash").agg(
        (F.min("key_id") < F.max("key_id")).alias("shared")
    )
    candidates = materialize(
        null_safe_semi_join(sizes, hashes.where("shared"), "key_hash").distinct(),
        "alike",
    )
    by_text = select_with_key(within(texts, candidates), "text").groupBy(
        "key_hash", "text"
    )
    return candidates.join(
        by_text.agg(F.min("key_id").alias("key_id")), KEY_COLUMNS, "left_anti"
    )


@settled
def _runs_with_shared_anchors(
    texts: DataFrame, length: int, width: int, limit: int, lanes: int
) -> DataFrame:
    """Return each document's candidate duplicate ``runs``.

    A run is flagged ``frequent`` if more than ``limit`` runs share its anchor.
    """
    run_schema = f"{KEY_SCHEMA}, {_SHARED_RUN_SCHEMA}"
    by_anchor = LanePartitioner(
        arrow_schema(f"{run_schema}, before int, after int"), "anchor", lanes
    )
    by_document = LanePartitioner(arrow_schema(run_schema), "key_hash", lanes)

    def extract_anchor_runs(batches: Batches) -> Batches:
        for batch in arrays.split_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            *runs, anchors, occurrences, before, after = find_anchor_runs_with_flanks(
                batch["text"], length, width
            )
            flanks = {
                "before": before.astype(np.int32),
                "after": after.astype(np.int32),
            }
            yield _build_run_batch(
                batch, *runs, anchor=anchors, periodic=occurrences > 1, **flanks
            )

    def partition_runs(batches: Batches) -> Batches:
        for runs in blocks(extract_anchor_runs(batches)):
            unique_indices, anchor_ids = arrays.distinct(runs["anchor"].to_numpy())
            frequent = (np.bincount(anchor_ids) > limit).take(anchor_ids)
            # One run is enough to flag a frequent anchor in its lane. Distribute the rest
            # round-robin to avoid skew.
            redistribute = frequent.copy()
            redistribute[unique_indices] = False
            lane_ids = np.where(
                redistribute, np.arange(len(runs)) % lanes, by_anchor.of(runs)
            )
            yield by_anchor.address(
                runs.append_column("frequent", pa.array(frequent)), lane_ids
            )

    def filter_candidates(batches: Batches) -> Batches:
        for runs in batches:
            anchors = runs["anchor"].to_numpy()
            unique_indices, anchor_ids = arrays.distinct(anchors)
            frequent, periodic = (
                np.bincount(anchor_ids, _to_numpy_mask(runs[flag])) > 0
                for flag in ("frequent", "periodic")
            )
            # Always keep these anchors: they have other occurrences whose flanks are unavailable here.
            is_candidate = (frequent | periodic).take(anchor_ids)
            for flank in ("before", "after"):
                _, context_ids = arrays.distinct(
                    anchors ^ runs[flank].to_numpy().astype(int) << 32
                )
                is_candidate |= np.bincount(context_ids).take(context_ids) > 1
            frequent |= (
                np.bincount(
                    anchor_ids.compress(is_candidate), minlength=len(unique_indices)
                )
                > limit
            )
            frequent_flags = pa.array(frequent.take(anchor_ids))
            yield runs.drop_columns("frequent").append_column(
                "frequent", frequent_flags
            ).filter(is_candidate)

    run_packets = select_with_key(texts, "text").mapInArrow(
        partition_runs, PACKET_SCHEMA
    )
    candidate_packets = by_anchor.deliver(
        run_packets,
        lambda runs: by_document.pack(filter_candidates(runs)),
        PACKET_SCHEMA,
    )
    return _collect_runs_by_document(
        candidate_packets, by_document, "runs", _SHARED_RUN_SCHEMA
    )


def _find_first_occurrence_runs(
    candidate_docs: DataFrame, length: int, widths: list[int], limit: int, lanes: int
) -> DataFrame:
    """Return each document's ``firsts``: the parts of its candidate runs with no earlier match."""
    by_anchor = LanePartitioner(arrow_schema(_PIECE_SCHEMA), "anchor", lanes)
    by_document = LanePartitioner(arrow_schema(_RUN_SCHEMA), "key_hash", lanes)
    extract = partial(_extract_pieces, length=length)

    rare = candidate_docs.mapInArrow(
        lambda rows: by_anchor.pack(extract(rows, frequent=False)), PACKET_SCHEMA
    )
    frequent = candidate_docs.where(array_contains("runs.frequent", True))
    frequent = _combine(
        frequent.mapInArrow(partial(extract, frequent=True), _PIECE_SCHEMA)
    )
    frequent = _split_skewed_anchors(frequent, length, widths, limit).mapInArrow(
        by_anchor.pack, PACKET_SCHEMA
    )
    first_run_packets = by_anchor.deliver(
        union_all([rare, frequent]),
        lambda pieces: by_document.pack(_find_first_occurrences(pieces, length)),
        PACKET_SCHEMA,
    )
    return _collect_runs_by_document(
        first_run_packets, by_document, "firsts", _WINDOWS_SCHEMA
    )


def _collect_runs_by_document(
    packets: DataFrame, by_document: LanePartitioner, name: str, fields: str
) -> DataFrame:
    """Return one row per document with an array of its distinct runs."""

    def group_runs(batches: Batches) -> Batches:
        for runs in batches:
            order = _corpus_sort_indices(runs)
            sort_keys = (
                runs[column].to_numpy().take(order)
                for column in (*KEY_COLUMNS, "start")
            )
            runs = runs.take(order.compress(arrays.mark_run_starts(*sort_keys)))
            doc_starts = np.flatnonzero(
                arrays.mark_run_starts(
                    *(runs[column].to_numpy() for column in KEY_COLUMNS)
                )
            )
            values = runs.drop_columns(KEY_COLUMNS)
            counts = np.diff(doc_starts, append=len(runs))
            run_lists = arrays.list_column(values.to_struct_array(), counts)
            yield runs.select(KEY_COLUMNS).take(doc_starts).append_column(
                name, run_lists
            )

    return by_document.deliver(
        packets, group_runs, f"{KEY_SCHEMA}, {name} array<struct<{fields}>>"
    )


@settled
def _combine(pieces: DataFrame) -> DataFrame:
    # Materialize in extraction order, where adjacent pieces overlap and compress well.
    grouped = materialize(pieces, "pieces").groupBy("anchor", "periodic", "piece")
    earliest = grouped.agg(F.min(struct(*KEY_COLUMNS, "start")).alias("at"))
    return earliest.select("anchor", "periodic", "at.*", "piece")


def _split_skewed_anchors(
    pieces: DataFrame, length: int, widths: list[int], limit: int
) -> DataFrame:
    results = []
    for width in widths:
        skewed = materialize(
            pieces.groupBy("anchor").count().where(col("count") > limit), "crowded"
        )
        if skewed.isEmpty():
            break
        results.append(null_safe_anti_join(pieces, skewed, "anchor"))
        reanchor = partial(_reanchor_pieces, length=length, width=width)
        pieces = _combine(
            null_safe_semi_join(pieces, skewed, "anchor").mapInArrow(
                reanchor, _PIECE_SCHEMA
            )
        )
    return union_all([*results, pieces])


def _extract_pieces(batches: Batches, length: int, frequent: bool) -> Batches:
    for batch in arrays.split_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        runs, counts = arrays.flatten_lists(batch["runs"])
        mask = _to_numpy_mask(runs.field("frequent")) == frequent
        starts, windows, anchors, periodic, _ = runs.filter(mask).flatten()
        rows = arrays.lengths_to_run_ids(counts).compress(mask)
        starts = starts.to_numpy()
        sizes = windows.to_numpy() + length - 1
        yield from _build_piece_batches(
            batch, "text", rows, starts, sizes, anchors, periodic, starts
        )


def _reanchor_pieces(batches: Batches, length: int, width: int) -> Batches:
    for batch in arrays.split_by_bytes(batches, "piece", _TEXT_BYTES_PER_BATCH):
        rows, starts, windows, anchors, occurrences = find_anchor_runs(
            batch["piece"], length, width
        )
        doc_offsets = batch["start"].to_numpy()[rows] + starts
        sizes = windows + length - 1
        yield from _build_piece_batches(
            batch, "piece", rows, starts, sizes, anchors, occurrences > 1, doc_offsets
        )


def _build_piece_batches(
    batch, column, rows, starts, sizes, anchors, periodic, doc_offsets
) -> Batches:
    data, offsets = arrays.flatten_bytes(batch[column])
    for chunk_start in range(0, len(rows), _PIECES_PER_SHARD):
        chunk = slice(chunk_start, chunk_start + _PIECES_PER_SHARD)
        buffer_starts = offsets[rows[chunk]] + starts[chunk]
        lengths = sizes[chunk].astype(np.int64)
        content = (
            pa.LargeListViewArray.from_arrays(buffer_starts, lengths, data)
            .flatten()
            .to_numpy()
        )
        yield pa.record_batch(
            {
                "anchor": anchors[chunk],
                "periodic": periodic[chunk],
                **{name: batch[name].take(rows[chunk]) for name in KEY_COLUMNS},
                "start": doc_offsets[chunk].astype(np.int32),
                "piece": arrays.binary_column(
                    content, arrays.lengths_to_offsets(lengths)
                ),
            }
        )


def _find_first_occurrences(batches: Batches, length: int) -> Batches:
    """Yield runs of windows with no earlier match. An anchor's pieces must all be in one batch."""
    for pieces in batches:
        order = _corpus_sort_indices(pieces)
        content_ids = pieces["piece"].dictionary_encode().indices.to_numpy()
        earliest = order.take(np.unique(content_ids.take(order), return_index=True)[1])
        anchor_order, anchors = arrays.sort_hashes(
            pieces["anchor"].to_numpy().take(earliest)
        )
        pieces = pieces.take(earliest.take(anchor_order))

        # Identical windows have their anchor at the same offset, so the windows around a single
        # anchor occurrence are all distinct.
        is_group_start = arrays.mark_run_starts(anchors)
        is_singleton = (
            is_group_start
            & np.roll(is_group_start, -1)
            & ~_to_numpy_mask(pieces["periodic"])
        )
        rows = np.flatnonzero(is_singleton)
        sizes = pc.binary_length(pieces["piece"]).to_numpy()
        yield _build_run_batch(
            pieces, rows, pieces["start"].to_numpy()[rows], sizes[rows] - length + 1
        )
        for shard in arrays.rebatch_by_key(
            [pieces.filter(~is_singleton)], "anchor", _PIECES_PER_SHARD
        ):
            yield _find_first_occurrences_by_suffix_array(shard, length)


def _find_first_occurrences_by_suffix_array(
    shard: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    # Sort in corpus order so that a window's first occurrence has the smallest position.
    shard = shard.take(_corpus_sort_indices(shard))
    data, offsets = arrays.flatten_bytes(shard["piece"])
    text = np.zeros(len(data) + 1, np.min_scalar_type(int(data.max()) + 1))
    np.add(data, 1, out=text[:-1], dtype=text.dtype)
    suffix_array = induced_sort(text)
    group_starts = np.flatnonzero(
        (permuted_lcp(text, suffix_array) < length)[suffix_array]
    )

    # Exclude windows that cross a piece boundary by mapping them to the trailing zero sentinel.
    in_bounds = arrays.span_mask(len(text), offsets[:-1], offsets[1:] - length + 1)
    positions = np.where(in_bounds[suffix_array], suffix_array, len(data))
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(positions, group_starts)] = True

    first_positions = np.flatnonzero(is_first[:-1])
    rows = arrays.lengths_to_run_ids(np.diff(np.searchsorted(first_positions, offsets)))
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(rows, first_positions - np.arange(len(first_positions)))
    )
    starts = (
        first_positions[run_starts]
        - offsets[rows[run_starts]]
        + shard["start"].to_numpy()[rows[run_starts]]
    )
    return _build_run_batch(
        shard,
        rows[run_starts],
        starts,
        np.diff(run_starts, append=len(first_positions)),
    )


def _repeated_spans(batches: Batches, length: int) -> Batches:
    def get_run_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs, counts = arrays.flatten_lists(column)
        starts = (
            arrays.lengths_to_run_ids(counts) << 32 | runs.field("start").to_numpy()
        )
        return starts, starts + runs.field("windows").to_numpy()

    for batch in batches:
        (run_starts, run_ends), (first_starts, first_ends) = get_run_bounds(
            batch["runs"]
        ), get_run_bounds(batch["firsts"])
        # Subtract first occurrences from the runs that contain them: each one ends a duplicate
        # interval and starts the next.
        run_starts = np.sort(np.concatenate([run_starts, first_ends]))
        run_ends = np.sort(np.concatenate([run_ends, first_starts]))
        non_empty = run_starts < run_ends
        starts, ends = arrays.merge_spans(
            run_starts[non_empty], run_ends[non_empty] + length - 1
        )
        spans = arrays.struct_column(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        span_counts = np.bincount(starts >> 32, minlength=len(batch))
        yield batch.select(KEY_COLUMNS).append_column(
            "repeats", arrays.list_column(spans, span_counts)
        )


def _build_run_batch(
    batch: pa.RecordBatch, rows, starts, windows, **extra_columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in KEY_COLUMNS},
            "start": starts.astype(np.int32),
            "windows": windows.astype(np.int32),
            **extra_columns,
        }
    )


def _corpus_sort_indices(runs: pa.RecordBatch) -> np.ndarray:
    return pc.sort_indices(
        runs, [(name, "ascending") for name in (*KEY_COLUMNS, "start")]
    ).to_numpy()


def _to_numpy_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
