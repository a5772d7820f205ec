"""FM-index: a compressed full-text index of one shard (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from isopleth.llm.kernels.arrays import lengths_to_offsets
from isopleth.llm.kernels.suffixes import doubling_sort


class RankedBits:
    """A packed bit vector with constant-time rank queries (count of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro's matrix layout, 2012).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A descent
    therefore ends at a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for depth in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << depth) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Traverse to the leaves using ``symbols``, defaulting to those stored at ``positions``."""
        for depth, level in enumerate(self._levels):
            go_right = (
                level[positions] if symbols is None else symbols & (1 << depth) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(go_right, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over symbols 1 to ``alphabet_size - 1`` that does not store the text."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_array = doubling_sort(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % sample_every == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        ``phrases`` has one phrase per row, with shorter phrases left-padded with zeros.
        """
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        pending = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            pending = pending[
                (symbols[pending] != 0) & (bounds[0, pending] < bounds[1, pending])
            ]
            bounds[:, pending] = self._transform.descend(
                bounds.take(pending, axis=1), symbols[pending]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
