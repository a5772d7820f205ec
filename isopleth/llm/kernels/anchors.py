"""Content-defined anchor selection: identical windows get the same anchor at any position.

The anchor of a window is its minimizer (Roberts et al., 2004).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from isopleth.llm.kernels.arrays import flatten_bytes, mix64, mark_run_starts

_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOWS_PER_BATCH = 2**15  # Small enough for each pass to fit in the CPU cache.
_MERGED_WINDOWS = 256


def find_anchor_runs(
    texts: pa.Array, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Group all ``length``-byte windows into runs that share a ``width``-byte anchor.

    Returns each run's row index, start offset, window count, anchor hash and anchor occurrence
    count.
    """
    return find_anchor_runs_with_flanks(texts, length, width)[:-2]


def find_anchor_runs_with_flanks(
    texts: pa.Array, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the ``find_anchor_runs`` arrays plus left and right flank hashes for each run.

    The flanks are the bytes before and after the run's first anchor. At least half of a window's
    non-anchor bytes lie on one side of the anchor, so two occurrences of an anchor can belong to
    identical windows only if at least one flank matches.
    """
    data, offsets = flatten_bytes(texts)
    n_windows = max(0, len(data) - length + 1)
    position_mask = np.uint32(2 ** (_WINDOWS_PER_BATCH + length).bit_length() - 1)
    batch_runs = [np.zeros((2, 0), np.int64)]
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1]
        minimizers = _compute_minimizers(batch, length, width, position_mask)
        change_idx = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        batch_runs.append(
            batch_start
            + np.array([change_idx, minimizers.take(change_idx) & position_mask])
        )
    starts, anchor_positions = np.concatenate(batch_runs, axis=1)
    is_run_start = mark_run_starts(anchor_positions)
    starts, anchor_positions = starts[is_run_start], anchor_positions[is_run_start]

    rows = np.searchsorted(offsets, anchor_positions, "right") - 1
    ends = np.minimum(np.append(starts, n_windows)[1:], offsets[rows + 1] - length + 1)
    starts = np.maximum(starts, offsets[rows])
    is_valid = starts < ends
    rows, window_counts, starts = (
        rows[is_valid],
        (ends - starts)[is_valid],
        (starts - offsets[rows])[is_valid],
    )
    flank_size = (length - width + 1) // 2
    padded, anchor_positions = (
        np.pad(data, (flank_size, flank_size + 8)),
        anchor_positions[is_valid] + flank_size,
    )
    anchor_hashes = _hash_substrings(padded, anchor_positions, width)

    # Merge adjacent runs with the same anchor, since periodic text repeats it every period.
    group_starts = np.flatnonzero(
        mark_run_starts(rows, anchor_hashes, starts // _MERGED_WINDOWS)
    )
    anchor_counts = np.diff(group_starts, append=len(rows)).astype(np.int32)
    runs = (
        rows[group_starts],
        starts[group_starts],
        np.add.reduceat(window_counts, group_starts),
        anchor_hashes[group_starts],
        anchor_counts,
    )
    return *runs, *(
        _hash_substrings(padded, anchor_positions[group_starts] + shift, flank_size)
        for shift in (-flank_size, width)
    )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash ``size`` bytes at each start offset. At least eight bytes must follow each substring."""
    n_limbs = size // 8 + 1
    slices = np.ndarray(
        max(0, len(data) - 8 * n_limbs + 1), f"V{8 * n_limbs}", data, strides=(1,)
    )
    limbs = slices[starts].view("<u8").reshape(-1, n_limbs)
    limbs[:, -1] &= np.uint64(256 ** (size % 8) - 1)
    limbs ^= limbs >> np.uint64(32)
    return mix64(limbs @ (mix64(np.arange(1, n_limbs + 1, dtype=np.uint64)) | 1)).view(
        np.int64
    )


def _compute_minimizers(
    data: np.ndarray, length: int, width: int, position_mask: np.uint32
) -> np.ndarray:
    """Return each window's minimizer, with its hash in the high bits and position in the low."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left >> np.uint32(15)
        combined ^= left
        combined *= _MULTIPLIER
        combined += right
        return combined

    hashes = _widen_windows(data.astype(np.uint32), 1, width, combine_hashes)
    hashes *= _MULTIPLIER
    hashes &= ~position_mask
    hashes |= np.arange(len(hashes), dtype=np.uint32)
    return _widen_windows(hashes, 1, length - width + 1, np.minimum)


def _widen_windows(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``target_span`` items by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
