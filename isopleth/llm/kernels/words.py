"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from isopleth.llm.kernels.arrays import flatten_bytes, mix64, lengths_to_offsets, ranges

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching a regex character class."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_word_byte_table(rb"[0-9a-z\x80-\xFF]")


class Words(NamedTuple):
    """The words of a text column, stored in order as byte offsets."""

    data: np.ndarray  # Concatenated, lowercased bytes of all texts.
    text_starts: np.ndarray  # Start offset of each text in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # Number of words in each text.

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)


def split_words(texts: pa.Array, alphabet: bytes = NON_SPACE) -> Words:
    """Lowercase A-Z and split texts into runs of ``alphabet`` bytes. Null texts have no words."""
    data, offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowercased.translate(alphabet), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        np.frombuffer(lowercased, np.uint8), offsets[:-1], starts, ends, counts
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte strings of any length, eight bytes at a time."""
    chunks = sliding_uint64(data)
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        remaining = np.repeat(lengths[long_indices], n_extra_chunks) - chunk_offsets
        tails = (
            chunks[np.repeat(starts[long_indices], n_extra_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(tails + chunk_offsets.astype(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA)


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with its next item."""
    return mix64(hashes * _GOLDEN_GAMMA + following + np.uint64(1))
