"""Suffix arrays for a single shard. A text is an integer array ending in a unique zero sentinel."""

from __future__ import annotations

import numpy as np

from isopleth.llm.kernels.arrays import lengths_to_offsets, ranges, mark_run_starts
from isopleth.llm.kernels.words import sliding_uint64


def induced_sort(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009).

    A suffix is S-type if it is smaller than the next suffix, and L-type if it is larger. The
    leftmost S-type (LMS) suffixes are sorted first, by recursing on the names of the LMS
    substrings. Their order induces the order of all other suffixes in two linear scans.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)
    follows_s_type = np.append(False, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    order, names = _name_lms_substrings(text, is_s_type, lms_positions)
    is_duplicate = np.bincount(names).take(names) > 1
    if is_duplicate.any():
        # Comparisons stop at the first unique name, so the recursion can skip other unique names.
        recurse_mask = np.append(
            is_duplicate[:-1] | np.roll(is_duplicate, 1)[:-1], True
        )
        reduced_text = (
            np.cumsum(np.bincount(names[recurse_mask]) > 0, dtype=np.int32)[
                names[recurse_mask]
            ]
            - 1
        )
        order[recurse_mask[order]] = np.flatnonzero(recurse_mask)[
            induced_sort(reduced_text)
        ]

    l_suffixes = _induced_sort(text, ~is_s_type, lms_positions.take(order))
    leftmost_l = l_suffixes.compress(follows_s_type.take(l_suffixes))
    s_suffixes = _induced_sort(text.max() - text, is_s_type, leftmost_l[::-1])[::-1]

    # Within each symbol's bucket, L-type suffixes sort before S-type suffixes.
    suffixes = np.empty(len(text), np.int64)
    for positions, other_mask, shift in (
        (l_suffixes, is_s_type, 0),
        (s_suffixes, ~is_s_type, 1),
    ):
        other_offsets = lengths_to_offsets(
            np.bincount(text.compress(other_mask), minlength=int(text.max()) + 1)
        )
        suffixes[
            np.arange(len(positions)) + other_offsets[shift:].take(text.take(positions))
        ] = positions
    return suffixes


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its sorted predecessor.

    Most values are the previous value minus one. Only the rest are compared, one machine word at
    a time (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    prev_suffix = np.empty_like(suffixes)
    prev_suffix[suffixes] = np.roll(suffixes, 1)
    prev_symbol = np.roll(text, 1)
    pending = np.flatnonzero(prev_symbol != prev_symbol[prev_suffix])
    chunks = np.ascontiguousarray(sliding_uint64(text.view(np.uint8))[:: text.itemsize])
    match_ends = np.zeros(len(text), np.int64)
    left, right = pending, prev_suffix[pending]
    while len(pending):
        diff_bits = chunks[left] ^ chunks[right]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        match_ends[pending] = left + equal_bits // (8 * text.itemsize)
        matched = np.flatnonzero(diff_bits == 0)
        step = 8 // text.itemsize
        pending = pending[matched]
        left = left[matched] + step
        right = right[matched] + step
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def doubling_sort(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, which needs few passes when symbols are words."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    position_bits = size.bit_length()
    prefix_len = max(1, (63 - position_bits) // symbol_bits)
    padded = np.append(text, np.zeros(prefix_len, text.dtype))
    prefixes = np.zeros(size, np.int64)
    for i in range(prefix_len):
        prefixes = prefixes << symbol_bits | padded[i : i + size]
    slots = np.arange(size)
    sorted_keys = np.sort(prefixes << position_bits | slots)
    suffixes = sorted_keys & (2**position_bits - 1)
    keys = sorted_keys >> position_bits
    rank, tied = np.empty(size, np.int64), suffixes
    while len(tied):
        is_group_start = mark_run_starts(keys)
        rank[tied] = np.maximum.accumulate(slots * is_group_start)
        slots = slots.compress(~(is_group_start & np.roll(is_group_start, -1)))
        tied = suffixes[slots]
        keys = rank[tied] * size + rank[tied + prefix_len]
        order = np.argsort(keys)
        tied = tied[order]
        keys = keys[order]
        prefix_len = 2 * prefix_len
        suffixes[slots] = tied
    return suffixes


def _induced_sort(
    symbols: np.ndarray, target_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in ``target_mask``, given the sorted ``seeds`` that follow their runs.

    Each scanned suffix appends its left neighbour to that symbol's bucket. All slots before the
    first empty one are final, so they are processed in one vectorised step. A bucket that depends
    only on its own suffixes is filled in bulk; otherwise a long run would take one step per symbol.
    """
    alphabet_size = int(symbols.max()) + 1
    seed_symbols = symbols.take(seeds)
    target_offsets = lengths_to_offsets(
        np.bincount(symbols.compress(target_mask), minlength=alphabet_size)
    )
    next_free = (
        target_offsets
        + lengths_to_offsets(np.bincount(seed_symbols, minlength=alphabet_size))
    )[:-1]
    queue = np.full(target_offsets[-1] + len(seeds), -1)
    indices = np.arange(len(queue))
    queue[indices[: len(seeds)] + target_offsets[1:].take(seed_symbols)] = seeds
    if target_mask[-1]:  # The sentinel has no following suffix to induce it.
        queue[next_free[symbols[-1]]] = len(symbols) - 1
    can_induce = np.append(False, target_mask[:-1])
    run_starts = np.maximum.accumulate(
        np.arange(len(symbols), dtype=np.int32) * mark_run_starts(symbols)
    )
    cursor, lookahead = 0, 64
    while cursor < len(queue):
        batch = queue[cursor : cursor + lookahead]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        lookahead = 4 * len(batch) + 512
        if next_free[symbols[batch[0]]] == cursor:
            lengths = batch - run_starts.take(batch)
            depths = ranges(np.ones_like(lengths), lengths)
            run_suffixes = (np.repeat(batch, lengths) - depths).take(
                np.argsort(depths, kind="stable")
            )
            queue[cursor : cursor + len(run_suffixes)] = run_suffixes
            cursor += len(run_suffixes)
            batch = (batch - lengths).take(np.argsort(lengths, kind="stable"))
        induced = batch.compress(can_induce.take(batch)) - 1
        scan_order = indices[: len(induced)]
        sort_keys = (
            np.left_shift(symbols.take(induced), 32, dtype=np.int64) | scan_order
        )
        sort_keys.sort()
        buckets = sort_keys >> 32
        slots = next_free.take(buckets) + scan_order
        slots[1:] -= np.maximum.accumulate(
            scan_order[1:] * (buckets[1:] != buckets[:-1])
        )
        queue[slots] = induced.take(sort_keys & 0xFFFFFFFF)
        next_free[buckets] = slots + 1
    return queue.compress(target_mask.take(queue))


def _name_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> tuple:
    """Sort the LMS substrings and name each by its rank.

    Symbols and their types are compared one machine word at a time. Reading past the end of a
    substring is safe, as it only breaks ties between equal substrings in suffix order.
    """
    typed_text = (
        text.astype(np.min_scalar_type(2 * int(text.max()) + 1)) * 2 + is_s_type
    )
    bits = int(typed_text.max()).bit_length()
    lengths = np.diff(lms_positions, append=lms_positions[-1])
    order = np.arange(len(lms_positions))
    slots = np.arange(len(lms_positions))
    is_group_start, n_compared = slots == 0, 0
    while len(slots):
        keys = np.cumsum(is_group_start[slots]) - 1
        starts = lms_positions.take(order[slots])
        for _ in range((63 - int(keys[-1]).bit_length()) // bits):
            keys = keys << bits | typed_text.take(starts + n_compared, mode="clip")
            n_compared += 1
        key_order = np.argsort(keys)
        order[slots] = tied = order[slots].take(key_order)
        is_group_start[slots] = is_new_key = mark_run_starts(keys.take(key_order))
        slots = slots.compress(
            ~(is_new_key & np.roll(is_new_key, -1)) & (lengths.take(tied) >= n_compared)
        )
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(is_group_start) - 1
    return order, names
