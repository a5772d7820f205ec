"""Shingling, b-bit MinHash signatures (Li and König, 2010) and Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from isopleth.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    mark_run_starts,
)
from isopleth.llm.kernels.words import chain, split_words

_MISS_PROBABILITY = 1e-5
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicates: texts whose shingle Jaccard similarity is at least ``percent``%."""

    percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or not 0 < self.bits <= 32
        ):
            raise ValueError("percent, shingle_words or bits is out of range")
        if self.hashes < 64 or self.hashes % 64:
            raise ValueError("hashes must be a multiple of 64")

    @property
    def band_rows(self) -> int:
        """Maximum rows per LSH band with a false negative rate of at most 1e-5 at the threshold."""

        def miss_probability(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)

        return max(
            [
                1,
                *(
                    rows
                    for rows in range(1, 17)
                    if miss_probability(rows) <= _MISS_PROBABILITY
                ),
            ]
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the size of each set."""
        words = split_words(texts)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = padded[: starts[-1]]
        for i in range(1, self.shingle_words):
            hashes = chain(hashes, padded[i : i + starts[-1]])
        counts = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
        hashes = hashes[ranges(starts[:-1], counts)]
        text_ids = lengths_to_run_ids(counts)
        for text_shingles in np.split(hashes, np.cumsum(counts)):
            text_shingles.sort()
        distinct_mask = mark_run_starts(text_ids, hashes)
        return hashes[distinct_mask], np.bincount(
            text_ids[distinct_mask], minlength=len(counts)
        )

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash value for every hash function. Sets must be non-empty."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        values = shingles.astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.hashes, len(sizes)), np.uint32)
        for multiplier, row in zip(
            seeds.astype(np.uint32) | np.uint32(1), min_hashes, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        # Rehash so that the low bits of different minima collide only by chance.
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Compute LSH band keys from full-width minima. Sets that share a key are candidates."""
        rows = self.band_rows
        banded = minima[:, : self.hashes // rows * rows]
        return (
            banded.reshape(len(minima), self.hashes // rows, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into one bit plane of 64-bit words per retained bit."""
        planes = minima[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[
            :, None
        ] & np.uint64(1)
        return np.packbits(planes.astype(bool), axis=2).view(np.uint64)

    def read_signatures(self, data: np.ndarray) -> np.ndarray:
        """Deserialise signatures from their concatenated bytes."""
        return data.view(np.uint64).reshape(-1, self.bits, self.hashes // 64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random low-bit collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(
            axis=-1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def may_match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the estimate is at most five standard errors below the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return (
            self.estimate(left, right)
            >= self.percent / 100 - _STANDARD_ERRORS * std_error
        )

    def confirm(self, shingles, sizes, signatures, groups: np.ndarray) -> np.ndarray:
        """Merge the ``groups`` of sets that pass an exact Jaccard check. Skip same-group pairs."""
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        in_current = np.zeros(len(vocabulary), np.int32)
        groups = groups.copy()
        for i in range(len(sizes) - 1):
            candidates = i + np.flatnonzero(groups[i:] != groups[i])
            candidates = candidates[
                self.may_match(signatures[i], signatures[candidates])
            ]
            if not len(candidates):
                continue
            current_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current[current_ids] = 1
            hits = in_current[
                shingle_ids[ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current[current_ids] = 0
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap >= self.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            groups[np.isin(groups, groups[matches])] = groups[i]
        return groups
