"""Extract the main text of web pages by detecting boilerplate repeated within each host.

Deduplicated pages are hash-partitioned into shards and their tokens concatenated. Identical token
windows are adjacent in a shard's suffix array, so one scan counts the pages containing each window.
These counts are summed across shards by a hash of host and window, then sent back to the shards.
Each page is thus compared with its entire host without any task having to load the whole host.
Blocks covered by repeated windows are boilerplate; unique runs are kept.

Repetition alone misses user comments and one-off ads, and would remove a paragraph shared by two
articles, so markup is used as well. Elements marked up as boilerplate are dropped, and unique runs
are kept only around the container with the most unique text. Within that container, a block is
boilerplate only if it appears on most of the host's pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from isopleth.llm.frames import materialize, settled, spread
from isopleth.llm.kernels import arrays, markup
from isopleth.llm.kernels.suffixes import doubling_sort, permuted_lcp
from isopleth.llm.kernels.words import chain, split_words
from isopleth.llm.urls import extract_host
from isopleth.operators.joins import null_safe_join

Batches = Iterator[pa.RecordBatch]
Page = tuple[markup.Block, ...]

_MIN_COVERAGE_RATIO = (
    0.8  # Fraction of a block's words; tolerates a changing date or counter.
)
_SITE_WIDE_SHARE, _SITE_WIDE_PAGES = 0.7, 5
# Weights for repeated text and for containers with an <h1> when selecting the main container.
_REPEATED_WEIGHT, _TITLED_WEIGHT = 0.25, 8

_WAVE_SHARE, _LEAST_WAVE_SHARDS = 0.25, 4
# Every shard sends a packet to every bucket, so large jobs use fewer buckets than shards.
_SHARDS_PER_BUCKET, _FEW_BUCKETS = 8, 64
_PACKET_SCHEMA = "shard long, bucket long, hashes binary, counts binary"


class _TokenWindows(NamedTuple):
    """A shard's concatenated tokens and the windows that do not cross a page boundary."""

    tokens: np.ndarray  # Token hashes, salted by host.
    counts: (
        np.ndarray
    )  # Token counts, alternating between each block's tags and its text.
    starts: np.ndarray
    pages: np.ndarray
    hashes: np.ndarray


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    min_pages: int = 2,
    shard_pages: int = 400,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_boilerplate_chars`` for each row.

    A substring is boilerplate if it has at least ``min_tokens`` words or tags and appears on at
    least ``min_pages`` distinct pages; ``n_boilerplate_chars`` counts the characters in removed
    blocks covered by such substrings. Pages with identical blocks count once and get the same text.
    Null or empty pages produce empty text, and pages without a host are grouped as a single host.
    Blocks are joined with a newline. ``shard_pages`` and ``shard_bytes`` control task size and do
    not affect the result.
    """
    host = xxhash64(extract_host("url")).alias("host")
    key = xxhash64("html").alias("key")
    hosted = pages.select("page_id", "url", "html", host, key)
    coverage_dfs = [
        _covers(
            spread(hosted.where(host_filter)),
            min_tokens,
            min_pages,
            shard_pages,
            shard_bytes,
        )
        for host_filter in _build_host_batch_filters(hosted, shard_bytes)
    ]
    schema = hosted.select("page_id", "url").schema.toDDL()
    extract = partial(_extract_text_batches, size=shard_bytes)
    return (
        null_safe_join(
            spread(hosted),
            reduce(DataFrame.union, coverage_dfs),
            ["host", "key"],
            how="left",
        )
        .select("page_id", "url", "html", "cover")
        .mapInArrow(extract, f"{schema}, text string, n_boilerplate_chars long")
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) n_chars",
            "n_boilerplate_chars",
        )
    )


def _build_host_batch_filters(hosted: DataFrame, shard_bytes: int) -> list[Column]:
    """Build filters that split hosts into batches to be processed sequentially.

    Window hashes take more space than the pages, so only one batch's hashes are on disk at a time.
    Hosts are never split. A host larger than half a batch gets its own; there are at most seven.
    """
    host_sizes_df = materialize(
        hosted.groupBy("host").agg(F.sum(octet_length("html")).alias("size")), "hosts"
    )
    total_bytes = host_sizes_df.agg(F.sum("size")).first()[0] or 0
    batch_bytes = max(_WAVE_SHARE * total_bytes, _LEAST_WAVE_SHARDS * shard_bytes)
    if total_bytes <= batch_bytes:
        return [lit(True)]
    large_hosts = dict(host_sizes_df.where(col("size") > batch_bytes / 2).collect())
    host = col("host")
    n_shared_batches = max(
        math.ceil((total_bytes - sum(large_hosts.values())) / batch_bytes), 1
    )
    shared_filters = [
        ~host.isin(list(large_hosts)) & (pmod(host, n_shared_batches) == i)
        for i in range(n_shared_batches)
    ]
    return [*(host == large_host for large_host in large_hosts), *shared_filters]


@settled
def _covers(
    hosted: DataFrame, length: int, min_pages: int, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Compute per-block coverage flags (``cover``) for each ``host`` and ``key``."""
    parsed_df = hosted.select("host", "key", "html").mapInArrow(
        partial(_parse, size=shard_bytes),
        "host long, key long, form long, parts array<string>",
    )
    parsed_df = materialize(parsed_df, "parsed")
    content_hashes_df = materialize(
        parsed_df.select("host", "key", "form").distinct(), "forms"
    )
    deduped_df = parsed_df.drop("key").dropDuplicates(["host", "form"])
    deduped_df = deduped_df.withColumn("size", octet_length(concat_ws(" ", "parts")))
    deduped_df = materialize(deduped_df, "pages", replaces=[parsed_df])

    n_pages, total_bytes = deduped_df.agg(count("*"), F.sum("size")).first()
    n_shards = math.ceil(
        max(n_pages / shard_pages, (total_bytes or 0) / shard_bytes, 1)
    )
    n_buckets = max(
        math.ceil(n_shards / _SHARDS_PER_BUCKET), min(n_shards, _FEW_BUCKETS)
    )
    sharded_df = deduped_df.drop("size").withColumn(
        "shard", pmod(xxhash64("host", "form"), n_shards)
    )
    count_windows = partial(_count_windows, length=length, buckets=n_buckets)
    counts_df = _repartition_and_sort(sharded_df, "shard").mapInArrow(
        count_windows, _PACKET_SCHEMA
    )
    sum_counts = partial(_sum_counts, least=min(min_pages, _SITE_WIDE_PAGES))
    totals_df = materialize(
        _repartition_and_sort(counts_df, "bucket").mapInArrow(
            sum_counts, _PACKET_SCHEMA
        ),
        "totals",
    )

    host_counts_df = materialize(
        deduped_df.groupBy("host").agg(count("*").alias("host_pages")), "hosts"
    )
    combined_df = null_safe_join(sharded_df, host_counts_df, "host").unionByName(
        totals_df, allowMissingColumns=True
    )
    mark_covered = partial(_mark_covered_blocks, length=length, min_pages=min_pages)
    coverage_df = _repartition_and_sort(combined_df, "shard").mapInArrow(
        mark_covered, "host long, form long, cover binary"
    )
    return null_safe_join(content_hashes_df, coverage_df, ["host", "form"]).select(
        "host", "key", "cover"
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _parse(batches: Batches, size: int) -> Batches:
    """Parse pages into a content hash (``form``) and alternating tags and text (``parts``)."""
    for batch in arrays.split_by_bytes(batches, "html", size):
        pages = [markup.split_blocks(html) for html in batch["html"].to_pylist()]
        content_hashes = b"".join(
            blake2b(repr(page).encode(), digest_size=8).digest() for page in pages
        )
        parts = [
            [part for block in page for part in (block.tags, block.text)]
            for page in pages
        ]
        yield (
            batch.select(["host", "key"])
            .append_column("form", pa.array(np.frombuffer(content_hashes, np.int64)))
            .append_column("parts", pa.array(parts, pa.list_(pa.string())))
        )


def _build_token_windows(pages: pa.RecordBatch, length: int) -> _TokenWindows:
    parts, parts_per_page = arrays.flatten_lists(pages["parts"])
    words = split_words(parts)
    page_ids = np.repeat(arrays.lengths_to_run_ids(parts_per_page), words.counts)
    tokens = words.hashes() ^ pages["host"].to_numpy().view(np.uint64)[page_ids]
    end_page_ids = page_ids[length - 1 :]
    starts = np.flatnonzero(page_ids[: len(end_page_ids)] == end_page_ids)
    hashes = reduce(
        chain, (tokens[i : i + len(end_page_ids)] for i in range(length))
    ).view(np.int64)
    return _TokenWindows(
        tokens.view(np.int64), words.counts, starts, page_ids[starts], hashes[starts]
    )


def _count_windows(batches: Batches, length: int, buckets: int) -> Batches:
    """Count the pages containing each window, yielding one packet per shard and hash bucket."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        windows = _build_token_windows(batch, length)
        if not len(windows.starts):
            continue
        token_ids = np.append(arrays.distinct(windows.tokens)[1] + 1, 0).astype(
            np.int32
        )
        suffix_array = doubling_sort(token_ids)
        suffix_groups = np.empty(len(token_ids), np.int64)
        suffix_groups[suffix_array] = np.cumsum(
            permuted_lcp(token_ids, suffix_array)[suffix_array] < length
        )
        window_groups = suffix_groups[windows.starts]
        group_page_keys = np.sort(window_groups << 32 | windows.pages)
        page_counts = np.bincount(
            group_page_keys[arrays.mark_run_starts(group_page_keys)] >> 32
        )

        hashes = np.empty(len(page_counts), np.int64)
        hashes[window_groups] = windows.hashes
        order, hashes = arrays.sort_hashes(hashes[page_counts > 0])
        shard_ids = np.full(len(hashes), batch["shard"][0].as_py())
        bucket_ids = ((hashes >> 32) + 2**31) * buckets >> 32
        yield _build_packets(
            shard_ids, bucket_ids, hashes, page_counts[page_counts > 0][order]
        )


def _sum_counts(batches: Batches, least: int) -> Batches:
    """Sum window counts across shards and send totals >= ``least`` back to their source shards."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        hashes, counts, packet_ids = _unpack_packets(batch)
        group_ids = arrays.distinct(hashes)[1]
        totals = np.bincount(group_ids, counts).astype(np.int64)[group_ids]
        if len(frequent_idx := np.flatnonzero(totals >= least)):
            routing_keys = (
                batch[name].to_numpy()[packet_ids[frequent_idx]]
                for name in ("shard", "bucket")
            )
            yield _build_packets(
                *routing_keys, hashes[frequent_idx], totals[frequent_idx]
            )


def _build_packets(
    shard_ids: np.ndarray,
    bucket_ids: np.ndarray,
    hashes: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack each run of windows with the same shard and bucket into one row."""
    run_starts = np.flatnonzero(arrays.mark_run_starts(shard_ids, bucket_ids))
    packed = {
        name: pa.array(map(arrays.pack, np.split(values, run_starts[1:])), pa.binary())
        for name, values in (("hashes", hashes), ("counts", counts))
    }
    return pa.record_batch(
        {"shard": shard_ids[run_starts], "bucket": bucket_ids[run_starts], **packed}
    )


def _unpack_packets(
    packets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated hashes and counts of all packets, and each entry's packet index."""
    hashes, counts = (
        [arrays.unpack(payload, np.int64) for payload in packets[name].to_pylist()]
        or [np.empty(0, np.int64)]
        for name in ("hashes", "counts")
    )
    return (
        np.concatenate(hashes),
        np.concatenate(counts),
        arrays.lengths_to_run_ids(list(map(len, hashes))),
    )


def _mark_covered_blocks(batches: Batches, length: int, min_pages: int) -> Batches:
    """Flag whether each block is covered by repeated windows and by site-wide windows."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        pages, packets = (
            batch.filter(batch[name].is_valid()) for name in ("form", "bucket")
        )
        windows = _build_token_windows(pages, length)
        hashes, totals, _ = _unpack_packets(packets)
        order, hashes = arrays.sort_hashes(hashes)
        window_idx, hash_idx = arrays.find(hashes, windows.hashes)
        starts = windows.starts[window_idx]
        page_counts = totals[order[hash_idx]]

        site_wide_thresholds = np.maximum(
            _SITE_WIDE_SHARE * pages["host_pages"].to_numpy(), _SITE_WIDE_PAGES
        )
        flags = []
        for threshold in (min_pages, site_wide_thresholds[windows.pages[window_idx]]):
            frequent_starts = starts[page_counts >= threshold]
            is_covered = arrays.span_mask(
                len(windows.tokens), frequent_starts, frequent_starts + length
            )
            covered_per_part = np.diff(
                arrays.lengths_to_offsets(is_covered)[
                    arrays.lengths_to_offsets(windows.counts)
                ]
            )
            flags.append(
                (covered_per_part >= _MIN_COVERAGE_RATIO * windows.counts)[1::2]
            )
        offsets = arrays.lengths_to_offsets(
            arrays.flatten_lists(pages["parts"])[1] // 2
        )
        coverage = arrays.binary_column(np.column_stack(flags), offsets)
        yield pages.select(["host", "form"]).append_column("cover", coverage)


def _extract_text_batches(batches: Batches, size: int) -> Batches:
    for batch in arrays.split_by_bytes(batches, "html", size):
        pages = (tuple(markup.split_blocks(html)) for html in batch["html"].to_pylist())
        coverage = (
            list(zip(flags[::2], flags[1::2])) for flags in batch["cover"].to_pylist()
        )
        texts, n_removed_chars = zip(*map(_select_main_text, pages, coverage))
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("n_boilerplate_chars", pa.array(n_removed_chars, pa.int64()))
        )


def _select_main_text(page: Page, cover: list[tuple[bool, bool]]) -> tuple[str, int]:
    """Return a page's main text and the number of characters of repeated text removed."""
    zone = max([markup.BURIED_ARTICLE, *(block.zone for block in page)])
    repeated, site_wide = (
        {i for i, flags in enumerate(cover) if flags[flag_idx]} for flag_idx in (0, 1)
    )
    candidates = {
        i: block
        for i, block in enumerate(page)
        if block.zone == zone and (zone == markup.ARTICLE or not block.is_link)
    }
    # An article that is mostly site-wide text is widely duplicated content, not a template.
    text_lengths = {i: len(block.text) for i, block in candidates.items()}
    if (
        zone == markup.ARTICLE
        and sum(text_lengths.get(i, 0) for i in site_wide)
        > sum(text_lengths.values()) / 2
    ):
        site_wide = set()

    scores, h1_containers = Counter(), set()
    for i in sorted(candidates.keys() - site_wide):
        scores[page[i].container] += text_lengths[i] * (
            _REPEATED_WEIGHT if i in repeated else 1
        )
        if "<h1" in page[i].tags:
            h1_containers.add(page[i].container)
    selected = set()
    if scores:
        main_container = max(
            scores,
            key=lambda c: scores[c] * (_TITLED_WEIGHT if c in h1_containers else 1),
        )
        main_blocks = {
            i for i, block in candidates.items() if block.container == main_container
        }
        selected = (main_blocks - site_wide) | _expand_main_content(
            page, main_blocks, candidates.keys() - repeated
        )
    text = "\n".join(page[i].text for i in sorted(selected))
    return text, sum(len(page[i].text) for i in repeated - selected)


def _expand_main_content(
    page: Page, main_blocks: set[int], unique_blocks: set[int]
) -> set[int]:
    """Return indices of unique blocks that lead into, lie within or continue the main container."""
    first, last = min(main_blocks), max(main_blocks)
    main_container = page[first].container
    while first and (
        first - 1 in unique_blocks or page[first].floor >= main_container.depth
    ):
        first -= 1
    for block in page[last + 1 :]:
        in_parent = (
            block.floor == block.container.depth == main_container.depth - 1
            and last + 1 in unique_blocks
        )
        if block.floor < main_container.depth and not in_parent:
            break
        last += 1
    return {
        i
        for i in unique_blocks
        if first <= i <= last or page[i].container.path == main_container.path
    }
