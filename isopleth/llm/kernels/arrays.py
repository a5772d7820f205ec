"""Helpers for converting between Arrow batches and flat NumPy arrays of contiguous runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort signed 64-bit hashes, returning the sort indices and the sorted hashes.

    Sorting the high bits with each index packed into the low bits is several times faster than
    argsort, and leaves very few out-of-order elements to fix.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order.take(fixup_order)
        sorted_hashes = sorted_hashes.take(fixup_order)
    return order, sorted_hashes


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, ordered by hash, and the inverse indices."""
    order, sorted_hashes = sort_hashes(hashes)
    is_run_start = mark_run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order.compress(is_run_start), inverse


def find(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes, returning the indices of matches in ``queries`` and in ``sorted_hashes``."""
    order, queries = sort_hashes(queries if len(sorted_hashes) else queries[:0])
    positions = np.searchsorted(sorted_hashes, queries)
    is_match = sorted_hashes.take(positions, mode="clip") == queries
    return order.compress(is_match), positions.compress(is_match)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open spans."""
    starts, ends = merge_spans(starts, ends)
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split at ``offsets`` along axis 0."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).reshape(-1)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack(values: np.ndarray) -> bytes:
    """Compress an array with zstd. Byte-shuffling it first halves the compressed size."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(len(values), row_bytes).T
    )
    return byte_planes.size.to_bytes(4) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype: np.dtype, *row_shape: int) -> np.ndarray:
    """Decompress an array serialized by ``pack``."""
    byte_planes = pa.decompress(
        packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True
    )
    row_bytes = np.dtype(dtype).itemsize * int(np.prod(row_shape))
    rows = np.frombuffer(byte_planes, np.uint8).reshape(row_bytes, -1).T
    return rows.ravel().view(dtype).reshape(-1, *row_shape)


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list column from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_column(**fields: np.ndarray) -> pa.Array:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating nulls as empty."""
    return column.flatten(), pc.list_value_length(column).fill_null(0).to_numpy()


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(lengths)[:-1] // size)
        )
        for start, end in zip(
            slice_starts, [*slice_starts[1:], len(batch)], strict=False
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    rows: int = 1,
    max_bytes: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that rows with the same key stay together.

    Each batch ends at the first key boundary once it has ``rows`` rows, so the default is one group
    per batch. If ``max_bytes`` is set, a group that exceeds it may still be split.
    """
    buffer, n_buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(mark_run_starts(keys))[int(keys[0] == last_key) :]
        start, last_key = 0, keys[-1]
        while (
            next_group := np.searchsorted(group_starts, start + rows - n_buffered_rows)
        ) < len(group_starts):
            end = group_starts[next_group]
            yield pa.concat_batches([*buffer, batch.slice(start, end - start)])
            buffer, n_buffered_rows, start = [], 0, end
        buffer.append(batch.slice(start))
        n_buffered_rows += len(batch) - start
        if (
            max_bytes
            and not len(group_starts)
            and sum(chunk.nbytes for chunk in buffer) > max_bytes
        ):
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
