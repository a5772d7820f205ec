"""Katz backoff estimation (Katz, 1987) within one shard of an n-gram table.

An n-gram is a row of word ids. Ids are 1-based frequency ranks; 0 means out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from isopleth.llm.kernels.arrays import distinct, find

MAX_DISCOUNTED_COUNT = 5  # Higher counts are not discounted.

# Sums used to compute a context's backoff weight: its raw counts, its discounted counts, and the
# discounted counts of the same words in the lower-order (``shorter``) context.
SUM_FIELDS = ("total", "kept", "shorter_kept")
TALLY_DTYPE = np.dtype(
    [("context", "i8"), ("shorter", "i8"), *((name, "f8") for name in SUM_FIELDS)]
)

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def good_turing(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return Good-Turing discounted values for counts 0 to 5, given the n-grams per count.

    Falls back to subtracting 0.5 where the distribution is too irregular to give a valid discount.
    """
    n_singletons = count_of_counts.get(1, 0)
    limit = MAX_DISCOUNTED_COUNT + 1
    correction = (
        limit * count_of_counts.get(limit, 0) / n_singletons if n_singletons else 1
    )
    discount_table = [0.0]
    for count in range(1, limit):
        turing_ratio = (
            (count + 1)
            * count_of_counts.get(count + 1, 0)
            / (count * count_of_counts.get(count, 1))
        )
        ratio = (turing_ratio - correction) / (1 - correction) if correction < 1 else 0
        discount_table.append(count * ratio if 0 < ratio < 1 else count - 0.5)
    return discount_table


def discounted(counts: np.ndarray, discount_table: list[float]) -> np.ndarray:
    """Discount ``counts`` using a lookup table from ``good_turing``."""
    return np.where(
        counts > MAX_DISCOUNTED_COUNT,
        counts,
        np.take(discount_table, counts, mode="clip"),
    )


def hash_suffixes(grams: np.ndarray) -> list[np.ndarray]:
    """Hash the suffixes of each n-gram: the last word, the last two words and so on."""
    keys, key = [], _MULTIPLIER
    for word_ids in grams.T[::-1]:
        key = (key ^ (key >> _HALF)) + word_ids
        key *= _MULTIPLIER
        keys.append(key.view(np.int64))
    return keys


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata shared by all tasks: word counts and the n-gram sharding scheme.

    Ids are ordered by frequency, so counts can be run-length encoded. ``N`` tokens have fewer than
    ``sqrt(2 * N)`` distinct counts, which bounds the size of this object.
    """

    order: int
    shard_tokens: int
    boundary: int  # Id of the token that marks both the start and the end of a text.
    counts: np.ndarray  # Distinct word counts, in descending order.
    words: np.ndarray  # Number of words with each count.

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def n_shards(self) -> int:
        return self.n_tokens // self.shard_tokens + 1

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.words.sum())

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._commonest.take(ids, mode="clip")
        is_rare = ids >= len(self._commonest)
        counts[is_rare] = self._steps(ids[is_rare])
        return counts

    def parts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of shards that each word's successors are split across."""
        shard_counts = 2 * self.counts // self.shard_tokens + 1
        frequent_shard_counts = np.repeat(
            shard_counts[shard_counts > 1], self.words[shard_counts > 1]
        )
        return np.concatenate([[self.n_shards], frequent_shard_counts, [1]]).take(
            ids, mode="clip"
        )

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Assign shards by the last two words, co-locating each n-gram with its backoff n-grams."""

        def hash_to_range(
            word_ids: np.ndarray, range_size: np.ndarray | int
        ) -> np.ndarray:
            return ((word_ids * _MULTIPLIER) >> _HALF).view(np.int64) * range_size >> 32

        prev_ids, last_ids = grams[:, -2], grams[:, -1]
        shard_ids = hash_to_range(prev_ids, self.n_shards) + hash_to_range(
            last_ids, self.parts_of(prev_ids)
        )
        return shard_ids - self.n_shards * (shard_ids >= self.n_shards)

    def bucket_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the bucket that aggregates and stores each multi-shard context's tallies."""
        return (contexts >> 16) % (self.n_shards // 4 + 1)

    @cached_property
    def _commonest(self) -> np.ndarray:
        return self._steps(np.arange(min(self.words.sum() + 1, 2**16)))

    def _steps(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(np.append(0, self.words.cumsum()), ids)
        ]


class NgramLevel(NamedTuple):
    """A shard's n-grams of a single order, and their contexts. Keys are sorted."""

    keys: np.ndarray
    counts: np.ndarray
    rows: (
        np.ndarray
    )  # For each n-gram, the index of a shard row that has it as a suffix.
    of_row: np.ndarray
    context_keys: np.ndarray
    context_rows: np.ndarray
    context_of: np.ndarray

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context_of, values)


def levels(grams: np.ndarray, counts: np.ndarray) -> Iterator[NgramLevel]:
    """Aggregate a shard's highest-order n-gram counts into bigrams, trigrams and so on."""
    for keys, contexts in zip(
        hash_suffixes(grams)[1:], hash_suffixes(grams[:, :-1]), strict=True
    ):
        rows, ngram_ids = distinct(keys)
        context_rows, context_ids = distinct(contexts[rows])
        totals = np.bincount(ngram_ids, counts).astype(np.int64)
        context_rows = rows[context_rows]
        yield NgramLevel(
            keys[rows],
            totals,
            rows,
            ngram_ids,
            contexts[context_rows],
            context_rows,
            context_ids,
        )


def context_denominator(total, discounted_total):
    """Return the context total, adding one for unseen words if nothing was discounted."""
    return total + (discounted_total == total)


def compute_backoff_weights(
    tallies: np.ndarray, lower_order_denoms: np.ndarray
) -> np.ndarray:
    """Divide each context's leftover probability mass by its unseen words' lower-order mass."""
    leftover_mass = 1 - tallies["kept"] / context_denominator(
        tallies["total"], tallies["kept"]
    )
    return leftover_mass / (1 - tallies["shorter_kept"] / lower_order_denoms)


def merge_tallies(tallies: np.ndarray) -> np.ndarray:
    """Sum partial tallies into one per context, sorted by context key."""
    rows, context_ids = distinct(tallies["context"])
    merged = tallies[rows]
    for name in SUM_FIELDS:
        merged[name] = np.bincount(context_ids, tallies[name])
    return merged


@dataclass(frozen=True)
class Estimator:
    """A model layout with ``good_turing`` discount tables for unigrams, bigrams and so on."""

    layout: ModelLayout
    discounts: list[list[float]]

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. The out-of-vocabulary class gets the leftover mass."""
        layout = self.layout
        discounted_total = discounted(layout.counts, self.discounts[0]) @ layout.words
        total = context_denominator(layout.n_tokens, discounted_total)
        discounted_counts = discounted(layout.count_of(ids), self.discounts[0])
        return np.where(ids == 0, total - discounted_total, discounted_counts) / total

    def weigh(
        self, grams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a shard's context backoff weights, level by level, and its partial tallies.

        A context whose last word is split across shards gets a placeholder weight of 1, because
        other shards hold part of its sums.
        """
        lower_order_counts = self.unigrams(grams[:, -1])
        lower_order_denoms = np.ones(len(grams))
        lower_order_keys = np.zeros(len(grams), np.int64)
        weights = []
        partial_tallies = []
        for level, discount_table in zip(
            levels(grams, counts), self.discounts[1:], strict=True
        ):
            discounted_counts = discounted(level.counts, discount_table)
            rows = level.context_rows
            sums = list(
                map(
                    level.per_context,
                    (level.counts, discounted_counts, lower_order_counts[level.rows]),
                )
            )
            tallies = np.rec.fromarrays(
                [level.context_keys, lower_order_keys[rows], *sums], TALLY_DTYPE
            )
            is_multi_shard = self.layout.parts_of(grams[rows, -2]) > 1
            weights.append(
                np.where(
                    is_multi_shard,
                    1,
                    compute_backoff_weights(tallies, lower_order_denoms[rows]),
                )
            )
            partial_tallies.append(tallies.compress(is_multi_shard))
            context_ids = level.context_of.take(level.of_row)
            lower_order_counts = discounted_counts.take(level.of_row)
            lower_order_denoms = context_denominator(*sums[:2]).take(context_ids)
            lower_order_keys = level.context_keys.take(context_ids)
        return np.concatenate(weights).astype(np.float32), np.concatenate(
            partial_tallies
        )


class Shard:
    """One shard's counts and weights, plus merged tallies for the multi-shard contexts it needs."""

    def __init__(
        self, estimator: Estimator, grams, counts, weights, tallies: np.ndarray
    ):
        self._unigrams = estimator.unigrams
        self._levels = []
        tallies = tallies.take(distinct(tallies["context"])[0])
        global_denoms = context_denominator(tallies["total"], tallies["kept"])
        lower_order_denoms = np.ones(len(tallies))
        higher_order_idx, lower_order_idx = find(tallies["context"], tallies["shorter"])
        lower_order_denoms[higher_order_idx] = global_denoms[lower_order_idx]
        multi_shard_contexts = (
            tallies["context"],
            global_denoms,
            compute_backoff_weights(tallies, lower_order_denoms),
        )
        for level, discount_table in zip(
            levels(grams, counts), estimator.discounts[1:], strict=True
        ):
            discounted_counts = discounted(level.counts, discount_table)
            local_denoms = context_denominator(
                level.per_context(level.counts), level.per_context(discounted_counts)
            )
            level_weights, weights = np.split(weights, [len(local_denoms)])
            # Lookups return the first match, so merged contexts override this shard's partial sums.
            contexts = list(
                map(
                    np.append,
                    multi_shard_contexts,
                    (level.context_keys, local_denoms, level_weights),
                )
            )
            order = np.argsort(contexts[0], kind="stable")
            self._levels.append(
                (
                    level.keys,
                    discounted_counts,
                    *(values.take(order) for values in contexts),
                )
            )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last word given its context."""
        if grams.shape[1] == 1:
            return self._unigrams(grams[:, 0])
        keys, discounted_counts, context_keys, context_denoms, context_weights = (
            self._levels[grams.shape[1] - 2]
        )
        denoms, weights = np.ones((2, len(grams)))
        known_context_rows, positions = find(
            context_keys, hash_suffixes(grams[:, :-1])[-1]
        )
        denoms[known_context_rows], weights[known_context_rows] = context_denoms.take(
            positions
        ), context_weights.take(positions)
        seen_rows, positions = find(keys, hash_suffixes(grams)[-1])
        probs = np.zeros(len(grams))
        probs[seen_rows] = discounted_counts.take(positions) / denoms.take(seen_rows)
        unseen_rows = np.flatnonzero(probs == 0)
        lower_order_probs = self.probabilities(grams.take(unseen_rows, axis=0)[:, 1:])
        probs[unseen_rows] = weights.take(unseen_rows) * lower_order_probs
        return probs
