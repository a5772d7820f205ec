"""Merge sorted capture runs from multiple archives into one index, ordered by URL key and time.

Captures are range-partitioned into partitions of bounded size. Each task does a k-way merge of the
run slices in its range using a loser tree (Knuth, volume 3, section 5.4.1), at one comparison per
tree level per capture. A URL's captures may span partitions, so a hot URL cannot skew a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from isopleth.llm.frames import materialize
from isopleth.llm.kernels.arrays import mark_run_starts
from isopleth.operators.joins import null_safe_join

SORT_COLUMNS = ["url_key", "captured_at", "record_id"]
# A run holds the captures of one ``archive``, numbered by ``place`` in ``SORT_COLUMNS`` order.
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, record_id string, page_id long, sha1 string, "
    "archive string, offset long, length long, place long"
)
_BUFFERED_KEYS = 256


def merge_runs(runs_df: DataFrame, captures_per_task: int = 200_000) -> DataFrame:
    """Merge sorted runs, adding each capture's global ``position`` and per-URL ``capture_no``.

    Both are 1-based, and timestamp ties are broken by record id, then archive. ``runs_df`` may be a
    union of runs from several crawls. The index is stored sorted, so a filter on ``url_key`` can
    skip most of the data.
    """
    n_partitions = (
        runs_df.count() // captures_per_task
        + runs_df.sparkSession.sparkContext.defaultParallelism
    )
    slices_df = runs_df.repartitionByRange(
        n_partitions, *SORT_COLUMNS
    ).sortWithinPartitions("archive", "place")
    merged_df = slices_df.mapInArrow(_merge_slices, runs_df.schema)
    merged_df = materialize(
        merged_df.withColumn("range", spark_partition_id()), "index"
    )

    offset = F.sum("count").over(Window.orderBy("range")) - col(
        "count"
    )  # One row per partition.
    offsets_df = (
        merged_df.groupBy("range").count().select("range", offset.alias("before"))
    )
    index_df = merged_df.join(offsets_df, "range").withColumn(
        "position", expr("before + place + 1")
    )
    first_positions_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first")
    )
    return (
        null_safe_join(index_df, first_positions_df, "url_key")
        .withColumn("capture_no", expr("position - first + 1"))
        .drop("range", "before", "place", "first")
    )


def loser_tree_merge(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs using a loser tree.

    Each node stores the loser of its comparison, so a new item updates only one leaf-to-root path.
    """
    cursors = list(map(iter, runs))
    heads = [next(cursor, None) for cursor in cursors]
    n_runs = len(cursors)

    def sorts_before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if sorts_before(a, b) else (b, a)
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(cursors[winner], None), n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_sort_keys(start: int, end: int) -> Iterator[tuple]:
        for offset in range(start, end, _BUFFERED_KEYS):
            block = table.slice(offset, min(_BUFFERED_KEYS, end - offset))
            yield from zip(
                *(block[name].to_pylist() for name in SORT_COLUMNS), range(offset, end)
            )

    for first_batch in batches:
        table = pa.concat_batches(list(chain([first_batch], batches)))
        archive_ids = pc.dictionary_encode(table["archive"]).indices.to_numpy()
        run_starts = np.flatnonzero(mark_run_starts(archive_ids)).tolist()
        merged_keys = loser_tree_merge(
            map(iter_sort_keys, run_starts, [*run_starts[1:], len(table)])
        )
        for chunk in batched(enumerate(key[-1] for key in merged_keys), 10_000):
            positions, row_indices = np.array(chunk).T
            yield table.take(row_indices).set_column(
                table.column_names.index("place"), "place", positions
            )
