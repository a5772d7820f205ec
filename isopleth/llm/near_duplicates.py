"""Group near-duplicates with b-bit MinHash, verifying every edge against the full shingle sets.

1. Compute LSH band keys and a packed signature for each text. Texts with identical shingle sets
   collapse into one node.
2. Compare nodes that share a band by the Hamming distance of their signatures. Candidate matches
   form clusters, and only the texts of clustered nodes are read again.
3. Verify each cluster in tiles of bounded size. Tasks emit a spanning forest rather than all pairs.

A cluster that needs several tiles is randomly partitioned into them twice, which connects a large
group of near-duplicates in linear time. Only the nodes left outside the largest group are then
compared with the whole cluster, so no match is lost, regardless of bucket or group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from isopleth.functions.columns import columns
from isopleth.llm import frames
from isopleth.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_with_key,
    materialize,
    settled,
)
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.minhash import MinHash
from isopleth.operators.graphs import connected_components
from isopleth.operators.joins import null_safe_join, null_safe_anti_join
from isopleth.operators.stars import find_min_reachable_nodes

Batches = Iterator[pa.RecordBatch]

_TEXT_BYTES_PER_BATCH = 2**19
# When sizing tiles, a text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 2_000
_EDGE_SCHEMA = "a long, b long"
_SKETCH_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, signature binary"
)


@settled
def group_near_copies(
    docs: DataFrame, minhash: MinHash = MinHash(), tile: int = 256
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle counts as a single shingle. Null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ``is_first`` marks one document per component, even when documents share an id.
    ``tile`` is the approximate number of texts compared at a time; it does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = select_with_key(frames.spread(texts), "doc_id", "text").mapInArrow(
        partial(_compute_signatures, minhash=minhash),
        f"{_SKETCH_SCHEMA}, bands array<long>",
    )
    sketches = materialize(sketches, "sketches")
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    nodes = sketches.dropna(subset="digest").groupBy("digest")
    nodes = nodes.agg(F.min(struct(*KEY_COLUMNS)).alias("first"), *sketch_aggs)
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    clusters = connected_components(_candidate_links(nodes, minhash, 4 * tile))
    clustered = nodes.join(clusters.toDF("node", "cluster"), "node")
    clustered = materialize(
        clustered.select("first.*", "node", "cluster", "signature"), "clusters"
    )
    groups = _verify_clusters(_with_shingles(texts, clustered, minhash), minhash, tile)

    grouped = nodes.select("node", "digest", "first").join(groups, "node", "left")
    grouped = materialize(
        grouped.withColumn("group", coalesce("group", "node")), "groups"
    )
    canonical_keys = grouped.groupBy("group").agg(F.min("first").alias("leader"))
    canonical_keys = null_safe_join(grouped, canonical_keys, "group").select(
        "digest", "leader"
    )
    # Texts without shingles have a null digest. Fall back to the document key to avoid join skew.
    digest = coalesce("digest", concat_ws(" ", *KEY_COLUMNS).cast("binary"))
    canonical_key = coalesce("leader", struct(*KEY_COLUMNS))
    return (
        sketches.withColumn("digest", digest)
        .join(canonical_keys, "digest", "left")
        .select(
            *KEY_COLUMNS,
            "doc_id",
            "n_shingles",
            nullif(canonical_key["key_id"], lit(frames.MAX_ID)).alias("component_id"),
            (canonical_key == struct(*KEY_COLUMNS)).alias("is_first"),
        )
    )


def deduplicate_documents(docs: DataFrame, **options) -> DataFrame:
    """Return one unchanged row per ``group_near_copies`` component, choosing the smallest id."""
    key_counts = (
        group_near_copies(docs, **options).groupBy(*KEY_COLUMNS, "is_first").count()
    )
    duplicate_keys = materialize(
        key_counts.where(~col("is_first") | (col("count") > 1)), "copies"
    )
    unique_docs = frames.anti_join_keys(docs, duplicate_keys)
    repeated_canonical_keys = materialize(
        duplicate_keys.where("is_first").select(*KEY_COLUMNS), "repeated"
    )

    row_number_col = frames.temp_column_name()
    tiebreaker = to_json(struct(*columns(docs.drop("text").columns)))
    key_window = Window.partitionBy(*frames.document_key().values()).orderBy(tiebreaker)
    ranked = join_results(docs, repeated_canonical_keys, "left_semi").withColumn(
        row_number_col, row_number().over(key_window)
    )
    return unique_docs.union(
        ranked.where(col(row_number_col) == 1).drop(row_number_col)
    )


@settled
def _candidate_links(nodes: DataFrame, minhash: MinHash, max_bucket: int) -> DataFrame:
    """Return edges connecting all candidate matches. Oversized buckets skip the signature filter."""
    banded = nodes.select("node", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        count("*").alias("size"), F.min("node").alias("hub")
    )
    collisions = materialize(
        banded.join(materialize(buckets.where("size > 1"), "buckets"), "band"), "banded"
    )
    estimated_edges = (
        collisions.where(col("size") <= max_bucket)
        .join(nodes, "node")
        .select("band", "node", "signature")
        .repartition("band")
        .sortWithinPartitions("band")
        .mapInArrow(partial(_estimate_edges, minhash=minhash), _EDGE_SCHEMA)
    )
    unfiltered_edges = collisions.where(col("size") > max_bucket).select("node", "hub")
    return estimated_edges.union(unfiltered_edges)


def _with_shingles(
    texts: DataFrame, clustered: DataFrame, minhash: MinHash
) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            hashes, sizes = minhash.shingles(batch["text"])
            shingle_sets = arrays.list_column(hashes.view(np.int64), sizes)
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    members = (
        join_results(texts, clustered, "inner")
        .select("node", "cluster", "signature", "text")
        .dropDuplicates(["node"])
        .mapInArrow(
            compute_shingles,
            "node long, cluster long, signature binary, shingles array<long>",
        )
        .withColumn("load", ceil(size("shingles") / _SHINGLES_PER_NODE))
    )
    return materialize(members, "members")


def _verify_clusters(members: DataFrame, minhash: MinHash, tile: int) -> DataFrame:
    """Return the ``group`` of each ``node`` connected to another by verified edges."""
    block_counts = members.groupBy("cluster").agg(
        ceil(F.sum("load") / tile).alias("blocks")
    )
    members = members.join(materialize(block_counts, "sizes"), "cluster").withColumn(
        "group", col("node")
    )
    small_clusters = members.where("blocks = 1")
    large_clusters = members.where("blocks > 1")
    groups = _verify_tiles(small_clusters, array(lit(0)), minhash).toDF("node", "group")
    large_clusters = materialize(large_clusters, "large")
    if large_clusters.isEmpty():
        return groups

    random_tiles = array(*(2 * _block("blocks", seed) + seed for seed in (0, 1)))
    edges = _verify_tiles(large_clusters, random_tiles, minhash)
    partial_groups = large_clusters.drop("group").join(
        connected_components(edges), "node", "left"
    )
    partial_groups = partial_groups.withColumn("group", coalesce("component", "node"))
    partial_groups = materialize(
        null_safe_anti_join(
            partial_groups, _find_unmatchable_nodes(large_clusters, minhash), "node"
        ),
        "joined",
    )

    group_loads = partial_groups.groupBy("cluster", "group").agg(
        F.sum("load").alias("load")
    )
    layout = group_loads.groupBy("cluster").agg(
        F.max(struct("load", "group"))["group"].alias("mass"),
        ceil(F.max("load") / tile).alias("mass_blocks"),
        ceil((F.sum("load") - F.max("load")) / tile).alias("rest_blocks"),
    )
    # Blocks of the largest group have negative ids. The rest start at 0 and pair with every block.
    in_largest_group = col("group") == col("mass")
    block_id = when(in_largest_group, -1 - _block("mass_blocks", 2)).otherwise(
        _block("rest_blocks", 2)
    )
    first_paired_id = when(in_largest_group, 0).otherwise(-col("mass_blocks"))
    paired_ids = sequence(first_paired_id, col("rest_blocks") - 1)
    block_pairs = transform(
        paired_ids, lambda paired_id: sort_array(array(block_id, paired_id))
    )
    unresolved_clusters = partial_groups.join(
        materialize(layout.where("rest_blocks > 0"), "layout"), "cluster"
    )
    edges = edges.union(_verify_tiles(unresolved_clusters, block_pairs, minhash))
    return groups.union(connected_components(edges))


def _find_unmatchable_nodes(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes with too many unshared shingles to reach the similarity threshold."""
    unshared_shingles = (
        members.select(
            "node", size("shingles").alias("size"), explode("shingles").alias("one")
        )
        .groupBy("one")
        .agg(
            count("*").alias("owners"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .where("owners = 1")
    )
    unshared_counts = unshared_shingles.groupBy("node", "size").count()
    return unshared_counts.where(
        f"100 * (size - count) < {minhash.percent}L * size"
    ).select("node")


def _block(block_count_col: str, seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), col(block_count_col))


def _verify_tiles(members: DataFrame, tiles: Column, minhash: MinHash) -> DataFrame:
    """Replicate each member to the given tiles of its cluster and emit an edge to its root in each."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            shingles, sizes = arrays.flatten_lists(batch["shingles"])
            signatures = minhash.read_signatures(
                arrays.flatten_bytes(batch["signature"])[0]
            )
            groups = batch["group"].to_numpy()
            roots = minhash.confirm(
                shingles.to_numpy(), sizes.astype(np.int64), signatures, groups
            )
            yield pa.record_batch({"a": batch["node"], "b": roots})

    tiled = members.withColumn("tile", explode(tiles)).select(
        xxhash64("cluster", "tile").alias("tile"),
        "node",
        "group",
        "signature",
        "shingles",
    )
    edges = (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_batches, _EDGE_SCHEMA)
    )
    return materialize(edges, "links")


def _compute_signatures(batches: Batches, minhash: MinHash) -> Batches:
    for batch in arrays.split_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        shingles, sizes = minhash.shingles(batch["text"])
        minima = minhash.minima(shingles, sizes[sizes > 0])
        bands = minhash.bands(minima)
        row_offsets = np.arange(len(minima) + 1)
        starts = arrays.lengths_to_offsets(sizes[sizes > 0])[:-1]
        checksums = [
            np.add.reduceat(terms, starts)
            for terms in (shingles, arrays.mix64(shingles))
        ]
        sketch_columns = {
            "digest": arrays.binary_column(np.column_stack(checksums), row_offsets),
            "signature": arrays.binary_column(minhash.signatures(minima), row_offsets),
            "bands": arrays.list_column(bands.ravel(), np.full(*bands.shape)),
        }
        sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY_COLUMNS, "doc_id")}
            | {"n_shingles": sizes}
            | {
                name: values.take(sketch_indices)
                for name, values in sketch_columns.items()
            }
        )


def _estimate_edges(batches: Batches, minhash: MinHash) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "band", rows=10_000):
        bands = batch["band"].to_numpy()
        nodes = batch["node"].to_numpy()
        signatures = minhash.read_signatures(
            arrays.flatten_bytes(batch["signature"])[0]
        )
        node_ids, node_indices = np.unique(nodes, return_inverse=True)
        roots = np.arange(len(node_ids))
        rows = np.arange(len(batch))
        lag = 1
        bucket_ends = np.searchsorted(bands, bands, "right")
        while len(rows := rows[rows + lag < bucket_ends[rows]]):
            unconnected = rows[
                roots[node_indices[rows]] != roots[node_indices[rows + lag]]
            ]
            candidates = unconnected[
                minhash.may_match(
                    signatures[unconnected], signatures[unconnected + lag]
                )
            ]
            if len(candidates):
                roots = find_min_reachable_nodes(
                    roots[node_indices[[candidates, candidates + lag]]], len(node_ids)
                )[roots]
            lag += 1
        non_root_mask = node_ids != node_ids[roots]
        yield pa.record_batch(
            {"a": node_ids[non_root_mask], "b": node_ids[roots[non_root_mask]]}
        )
