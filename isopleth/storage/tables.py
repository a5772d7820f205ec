"""Parquet tables that support overwrite, append and upsert.

Appends and merges write to a new numbered batch directory, which becomes visible once Spark writes
its success marker. A job that fails midway therefore leaves the table unchanged, and retrying a
batch ID overwrites the earlier attempt instead of duplicating it. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.operators.latest import dedupe_by_key
from isopleth.operators.reshape import union_tagged
from isopleth.session import side_by_side
from isopleth.storage import folders
from isopleth.storage.folders import (
    SUCCESS_MARKER_OPTIONS,
    Draft,
    is_complete,
    list_names,
)

_BUCKET_COLUMN = "key_bucket"


def overwrite_table(
    df: DataFrame, folder: str, name: str, partition_by: Names = ()
) -> DataFrame:
    """Write ``df`` to a staging directory, publish it as table ``name``, and read it back."""
    staging = Draft(df.sparkSession, f"{folder}/{name}")
    df.write.parquet(staging.path, mode="append", partitionBy=as_list(partition_by))
    staging.publish()
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(staging.target)
        .select(*columns(df.columns))
    )


def overwrite_partitions(
    partitions: Mapping[str, DataFrame], folder: str, name: str, partition_col: str
) -> DataFrame:
    """Overwrite the given partitions of table ``name`` and read them back.

    The input is already split by partition, which avoids the sort that a partitioned write needs.
    """
    spark = next(iter(partitions.values())).sparkSession
    write_tasks = {
        value: partial(overwrite_table, df, folder, f"{name}/{partition_col}={value}")
        for value, df in partitions.items()
    }
    with side_by_side(spark, write_tasks) as futures:
        result_df = union_tagged(
            {value: future.result() for value, future in futures.items()}, partition_col
        )
    return result_df.select(partition_col, *columns(result_df.columns[:-1]))


class BatchTable:
    """An append-only table written in numbered batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Names = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = as_list(partition_by)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order.

        Batches are written sequentially, so only the latest can be incomplete.
        """
        split_names = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        batch_ids = sorted(
            int(value) for prefix, _, value in split_names if prefix == "batch"
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        while batch_ids and not is_complete(self.spark, self._folder(batch_ids[-1])):
            batch_ids.pop()
        return batch_ids

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt with the same ID."""
        writer = df.select(*columns(self.schema.names)).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id), mode="overwrite", partitionBy=self._partition_by
        )
        folders.mark_owned(self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        return self.read_parts((batch_id, "") for batch_id in batch_ids)

    def parts(self, before: int | None = None) -> dict[str, list[int]]:
        """Map each partition, such as ``day=3``, to the sorted IDs of its committed batches."""
        committed = set(self.batches(before))
        partition_batches = defaultdict(list)
        for path in (
            folders.glob_paths(self.spark, self.path, "batch=*/*=*")
            if committed
            else ()
        ):
            batch_id, _, partition = path.removeprefix("batch=").partition("/")
            if int(batch_id) in committed:
                partition_batches[partition].append(int(batch_id))
        return {
            partition: sorted(batch_ids)
            for partition, batch_ids in partition_batches.items()
        }

    def read_parts(self, partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given (batch ID, partition) pairs without listing or opening other paths."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = [
            f"{self._folder(batch_id)}/{partition}"
            for batch_id, partition in partitions
        ]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*columns(schema.names))

    def retire(self, partitions: Iterable[tuple[int, str]]) -> None:
        """Delete the given partitions, then empty batches, but only if this process wrote them."""
        for batch_id, partition in partitions:
            folders.retire(self.spark, self._folder(batch_id), partition)
        non_empty = {
            batch_id for batch_ids in self.parts().values() for batch_id in batch_ids
        }
        for batch_id in (
            set(self.batches()[:-1]) - non_empty
        ):  # next_batch() needs the latest.
            folders.retire(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Keys must be non-null and are hashed into ``buckets``, which defaults to the session's shuffle
    partition count when the table is first written. A merge writes only the changed rows, and
    reads apply them on top of each bucket's latest snapshot. A bucket that accumulates
    ``snapshot_every`` batches is compacted into a new snapshot, and its old files are cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Names,
        snapshot_every: int = 16,
        buckets: int | None = None,
    ):
        self.keys = as_list(keys)
        self._names = columns(schema.names)
        self._snapshot_every = snapshot_every
        split_names = (name.partition("-") for name in list_names(spark, path))
        existing_counts = [
            count for count, _, suffix in split_names if suffix == "buckets"
        ]
        self._buckets = int(
            [
                *existing_counts,
                buckets or spark.conf.get("spark.sql.shuffle.partitions"),
            ][0]
        )
        storage_schema = StructType(
            [*schema, StructField(_BUCKET_COLUMN, IntegerType())]
        )
        self._changes, self._snapshots = (
            BatchTable(
                spark,
                f"{path}/{self._buckets}-buckets/{layer}",
                storage_schema,
                _BUCKET_COLUMN,
            )
            for layer in ("changes", "snapshots")
        )

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed merge."""
        return self._changes.next_batch()

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        layers = self._layers(batch_id).items()
        to_compact = {
            bucket: batches
            for bucket, batches in layers
            if len(batches.changes) >= self._snapshot_every
        }
        if to_compact:
            self._write(self._snapshots, self._overlay(to_compact), batch_id - 1)
        self._write(self._changes, df, batch_id)
        if to_compact:
            self._changes.retire(
                (n, bucket) for bucket in to_compact for n in to_compact[bucket].changes
            )
            self._snapshots.retire(
                (n, bucket)
                for bucket in to_compact
                for n in to_compact[bucket].snapshot
            )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest merge."""
        return self._changes.read_batches([batch_id]).select(*self._names)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the latest or next batch.

        ``keys_of`` restricts the result to the keys in another DataFrame. Only their buckets are
        read, and for a small key set Spark filters rows during the scan, so non-matching rows are
        never shuffled.
        """
        layers = self._layers(before)
        if layers and keys_of is not None:
            bucket_ids = keys_of.select(self._bucket()).distinct().collect()
            partitions = {
                f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
            }
            layers = {
                bucket: batches
                for bucket, batches in layers.items()
                if bucket in partitions
            }
        return self._overlay(layers, keys_of)

    def _overlay(
        self, layers: Mapping[str, _BucketBatches], keys_of: DataFrame | None = None
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys_of is None else df.join(keys_of, self.keys, "left_semi")

        # A bucket without a snapshot uses its first batch, usually the largest, as the base.
        snapshots, base_changes, deltas = [], [], []
        for bucket, batches in layers.items():
            changes = [(batch_id, bucket) for batch_id in batches.changes]
            snapshots += [(batch_id, bucket) for batch_id in batches.snapshot]
            base_changes += changes[: 1 - len(batches.snapshot)]
            deltas += changes[1 - len(batches.snapshot) :]
        base_df = self._snapshots.read_parts(snapshots).union(
            self._changes.read_parts(base_changes)
        )
        result_df = filter_by_keys(base_df)
        if deltas:
            updates_df = filter_by_keys(self._changes.read_parts(deltas))
            unchanged_df = result_df.join(updates_df, self.keys, "left_anti")
            if len({batch_id for batch_id, _ in deltas}) > 1:
                updates_df = dedupe_by_key(updates_df, self.keys, "batch", keep="last")
            result_df = unchanged_df.unionByName(updates_df)
        return result_df.select(*self._names)

    def _write(self, layer: BatchTable, df: DataFrame, batch_id: int) -> None:
        layer.write(
            df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            ),
            batch_id,
        )

    def _bucket(self) -> Column:
        key_cols = (
            column(key).cast(self._changes.schema[key].dataType) for key in self.keys
        )
        return pmod(F.hash(*key_cols), lit(self._buckets))

    def _layers(self, before: int | None) -> dict[str, _BucketBatches]:
        snapshots = self._snapshots.parts(before)
        changes = self._changes.parts(before)
        layers = {}
        for bucket in snapshots | changes:
            latest_snapshot = snapshots.get(bucket, [])[-1:]
            layers[bucket] = _BucketBatches(
                latest_snapshot,
                [n for n in changes.get(bucket, []) if [n] > latest_snapshot],
            )
        return layers


class _BucketBatches(NamedTuple):
    """The batch IDs of a bucket's latest snapshot, if any, and of its subsequent changes."""

    snapshot: list[int]
    changes: list[int]
