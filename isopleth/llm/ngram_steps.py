"""Per-partition steps for training the n-gram language model and scoring documents.

Each step consumes the rows of one partition, sorted by destination key, and yields columnar batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np

from isopleth.llm.frames import KEY_COLUMNS
from isopleth.llm.kernels import arrays, backoff
from isopleth.llm.kernels.arrays import pack, unpack
from isopleth.llm.kernels.backoff import Estimator, ModelLayout

Rows = Iterator[dict]


def count(blocks: Rows, layout: ModelLayout) -> Rows:
    """Count each block's training n-grams and emit one packet per shard."""
    for block in blocks:
        training_mask = np.repeat(
            *(
                np.asarray(block["docs"].field(name))
                for name in ("training", "n_tokens")
            )
        )
        ngrams, inverse, indices_by_shard = _partition_ngrams(
            _extract_ngrams(block, layout).compress(training_mask, axis=0), layout
        )
        counts = _build_packets(np.bincount(inverse), indices_by_shard)
        yield {
            "shard": list(indices_by_shard),
            "grams": _build_packets(ngrams, indices_by_shard),
            "counts": counts,
        }


def merge(packets: Rows, layout: ModelLayout) -> Rows:
    """Sum each shard's counts and compute the count-of-counts of rare n-grams for each order."""
    for shard_id, group in groupby(packets, lambda row: row["shard"]):
        ngrams, counts = map(
            np.concatenate, zip(*(_unpack_counts(row, layout) for row in group))
        )
        unique_indices, inverse = arrays.distinct(backoff.hash_suffixes(ngrams)[-1])
        counts = np.bincount(inverse, counts).astype(np.int64)
        # This sort order is not needed for correctness, but it compresses well.
        sort_order = np.argsort(
            ngrams[unique_indices, -2].astype(np.uint64) << np.uint64(32)
            | ngrams[unique_indices, -1]
        )
        ngrams, counts = (
            ngrams.take(unique_indices[sort_order], axis=0),
            counts[sort_order],
        )
        n_bins = backoff.MAX_DISCOUNTED_COUNT + 2
        rare_counts = (
            level.counts[level.counts < n_bins]
            for level in backoff.levels(ngrams, counts)
        )
        count_of_counts = np.concatenate(
            [np.bincount(level, minlength=n_bins) for level in rare_counts]
        )
        yield dict(
            shard=[shard_id],
            grams=[pack(ngrams)],
            counts=[pack(counts)],
            spectrum=[count_of_counts],
        )


def weigh(shards: Rows, estimator: Estimator) -> Rows:
    """Compute each shard's backoff weights and its partial tallies for cross-shard contexts."""
    for row in shards:
        weights, tallies = estimator.weigh(*_unpack_counts(row, estimator.layout))
        indices_by_bucket = _group_indices_by_target(
            estimator.layout.bucket_of(tallies["context"])
        )
        partial_tallies = list(
            zip(
                indices_by_bucket,
                _build_packets(tallies, indices_by_bucket),
                strict=True,
            )
        )
        yield {
            "shard": [row["shard"]],
            "weights": [pack(weights)],
            "partial": [partial_tallies],
        }


def total(parts: Rows) -> Rows:
    """Merge the partial tallies for each bucket of cross-shard contexts."""
    for bucket_id, group in groupby(parts, lambda row: row["bucket"]):
        tallies = np.concatenate(
            [unpack(row["tallies"], backoff.TALLY_DTYPE) for row in group]
        )
        yield {"bucket": [bucket_id], "tallies": [pack(backoff.merge_tallies(tallies))]}


def want(blocks: Rows, layout: ModelLayout) -> Rows:
    """List the cross-shard contexts that each block will query on each shard."""
    for block in blocks:
        ngrams = _extract_ngrams(block, layout)
        ngrams = ngrams.compress(
            (layout.parts_of(ngrams[:, -2]) > 1) & (ngrams[:, -2] != 0), axis=0
        )
        contexts = np.concatenate(backoff.hash_suffixes(ngrams[:, :-1]))
        shard_ids = np.tile(layout.shard_of(ngrams), layout.order - 1)
        unique_indices, _ = arrays.distinct(contexts + (shard_ids << 32))
        indices_by_shard = _group_indices_by_target(shard_ids[unique_indices])
        block_ids = [block["block"]] * len(indices_by_shard)
        yield {
            "block": block_ids,
            "shard": list(indices_by_shard),
            "wanted": _build_packets(contexts[unique_indices], indices_by_shard),
        }


def request(wishes: Rows, layout: ModelLayout) -> Rows:
    """Deduplicate the contexts that each shard needs and emit one lookup request per bucket."""
    for (shard_id, replica_id), group in groupby(
        wishes, lambda row: (row["shard"], row["copy"])
    ):
        contexts = np.concatenate([unpack(row["wanted"], np.int64) for row in group])
        contexts = contexts.take(arrays.distinct(contexts)[0])
        indices_by_bucket = _group_indices_by_target(layout.bucket_of(contexts))
        requester = {
            "shard": [shard_id] * len(indices_by_bucket),
            "copy": [replica_id] * len(indices_by_bucket),
        }
        yield requester | {
            "bucket": list(indices_by_bucket),
            "wanted": _build_packets(contexts, indices_by_bucket),
        }


def look_up(requests: Rows) -> Rows:
    """Look up the tallies of the requested contexts.

    A bucket's data row must precede its requests. Buckets without one have no contexts to return.
    """
    for (_, replica_id), (bucket_row, *request_rows) in groupby(
        requests, lambda row: (row["bucket"], row["copy"])
    ):
        if bucket_row["tallies"]:
            tallies = unpack(bucket_row["tallies"], backoff.TALLY_DTYPE)
            keys = np.ascontiguousarray(tallies["context"])
            match_indices = (
                arrays.find(keys, unpack(row["wanted"], np.int64))[1]
                for row in request_rows
            )
            yield {
                "shard": [row["shard"] for row in request_rows],
                "copy": [replica_id] * len(request_rows),
                "spread": [pack(tallies.take(indices)) for indices in match_indices],
            }


def ask(blocks: Rows, layout: ModelLayout, turn: int, passes: int) -> Rows:
    """Emit each block's distinct n-grams as queries to the shards processed in pass ``turn``."""
    for block in blocks:
        ngrams = _extract_ngrams(block, layout)
        in_current_pass = (np.arange(layout.n_shards) % passes == turn).take(
            layout.shard_of(ngrams)
        )
        ngrams, _, indices_by_shard = _partition_ngrams(
            ngrams.compress(in_current_pass, axis=0), layout
        )
        block_ids = [block["block"]] * len(indices_by_shard)
        yield {
            "block": block_ids,
            "shard": list(indices_by_shard),
            "question": _build_packets(ngrams, indices_by_shard),
        }


def answer(mail: Rows, estimator: Estimator) -> Rows:
    """Compute n-gram log probabilities in batches. A shard's model rows must precede its queries."""
    layout = estimator.layout
    for _, rows in groupby(mail, lambda row: (row["shard"], row["copy"])):
        parts = []
        while (row := next(rows, None)) and row["block"] is None:
            parts.append(row)
        shard = row and _load_shard(parts, estimator)
        shard_id = row and row["shard"]
        while row:
            queries, batch_size = {}, 0
            while row and batch_size < layout.shard_tokens:
                queries[row["block"]] = ngrams = unpack(
                    row["question"], layout.id_type, layout.order
                )
                row, batch_size = next(rows, None), batch_size + len(ngrams)
            log_probs = np.log10(
                shard.probabilities(np.concatenate(list(queries.values())))
            )
            responses = np.split(
                log_probs.astype(np.float32),
                np.cumsum([*map(len, queries.values())])[:-1],
            )
            yield dict(
                block=[*queries],
                shard=[shard_id] * len(queries),
                answer=[*map(pack, responses)],
            )


def add_up(returned: Rows, layout: ModelLayout) -> Rows:
    """Aggregate scores per document. Each block must be followed by its responses in shard order."""
    smoothed_total = layout.n_tokens + int(layout.words.sum()) + 1
    for _, (block, *responses) in groupby(returned, lambda row: row["block"]):
        ngrams, inverse, indices_by_shard = _partition_ngrams(
            _extract_ngrams(block, layout), layout
        )
        log_probs = np.empty(len(ngrams))
        for indices, row in zip(indices_by_shard.values(), responses, strict=True):
            log_probs[indices] = unpack(row["answer"], np.float32)
        counts = layout.count_of(ngrams[:, -1])
        ngram_metrics = {
            "n_known": np.sign(counts),
            "base_score": np.log10((counts + 1) / smoothed_total),
            "score": log_probs,
        }
        doc_columns = {
            name: block["docs"].field(name)
            for name in (*KEY_COLUMNS, "doc_id", "n_tokens")
        }
        starts = arrays.lengths_to_offsets(doc_columns["n_tokens"].to_numpy())[:-1]
        yield doc_columns | {
            name: np.add.reduceat(values.take(inverse), starts)
            for name, values in ngram_metrics.items()
        }


def _extract_ngrams(block: dict, layout: ModelLayout) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with boundary tokens."""
    tokens = unpack(block["tokens"], layout.id_type)
    context_length = layout.order - 1
    lengths = block["docs"].field("n_tokens").to_numpy()
    padded = np.insert(
        tokens,
        arrays.lengths_to_offsets(lengths)[:-1].repeat(context_length),
        layout.boundary,
    )
    starts = arrays.ranges(
        arrays.lengths_to_offsets(lengths + context_length)[:-1], lengths
    )
    return np.column_stack([padded[i:].take(starts) for i in range(layout.order)])


def _group_indices_by_target(targets: np.ndarray) -> dict[int, np.ndarray]:
    """Map each target, in ascending order, to the indices where it occurs."""
    packed_keys = np.sort(targets << 32 | np.arange(len(targets)))
    run_starts = np.flatnonzero(arrays.mark_run_starts(packed_keys >> 32))
    return dict(
        zip(
            packed_keys[run_starts] >> 32,
            np.split(packed_keys & 0xFFFFFFFF, run_starts)[1:],
            strict=True,
        )
    )


def _build_packets(values: np.ndarray, places: dict[int, np.ndarray]) -> list[bytes]:
    return [pack(values.take(indices, axis=0)) for indices in places.values()]


def _partition_ngrams(
    ngrams: np.ndarray, layout: ModelLayout
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the distinct n-grams, each token's index into them, and their indices by shard."""
    unique_indices, inverse = arrays.distinct(backoff.hash_suffixes(ngrams)[-1])
    ngrams = ngrams.take(unique_indices, axis=0)
    return ngrams, inverse, _group_indices_by_target(layout.shard_of(ngrams))


def _unpack_counts(row: dict, layout: ModelLayout) -> tuple[np.ndarray, np.ndarray]:
    return unpack(row["grams"], layout.id_type, layout.order), unpack(
        row["counts"], np.int64
    )


def _load_shard(parts: list[dict], estimator: Estimator) -> backoff.Shard:
    def unpack_column(name: str, dtype: np.dtype, *shape: int) -> np.ndarray:
        chunks = [unpack(row[name], dtype, *shape) for row in parts if row[name]]
        return np.concatenate([np.zeros((0, *shape), dtype), *chunks])

    ngrams = unpack_column("grams", estimator.layout.id_type, estimator.layout.order)
    counts = unpack_column("counts", np.int64)
    weights = unpack_column("weights", np.float32)
    return backoff.Shard(
        estimator, ngrams, counts, weights, unpack_column("spread", backoff.TALLY_DTYPE)
    )
