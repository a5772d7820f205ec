"""Identifying documents, keeping results about them, and joining those results back."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isopleth.functions.columns import columns
from isopleth.session import temporary_settings
from isopleth.storage.folders import discard, stage, staged_tables

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"
MAX_ID = 2**63 - 1

_MAX_BROADCAST_KEYS = 1_000_000
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def document_key() -> dict[str, Column]:
    """Two numbers that identify a document and order it, even if its id is null or repeated."""
    return {
        "key_id": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
        "key_hash": xxhash64("text"),
    }


def temp_column_name() -> str:
    """A name for a working column that no table has."""
    return f"_{uuid.uuid4().hex}"


def select_with_key(docs: DataFrame, *more: str | Column) -> DataFrame:
    """The key of every row, followed by further columns."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()), *more
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", also: Sequence[str] = ()
) -> DataFrame:
    """Join results that hold each key once to the documents, replacing columns of the same name.

    The columns in ``also`` extend the key. Null-safe equality gives both sides a shuffle of their
    own, which lets Spark split a hot key.
    """
    key = document_key() | {name: col(name) for name in also}
    ours, theirs = ({name: temp_column_name() for name in key} for _ in range(2))
    filters = how in ("left_semi", "left_anti")
    added = [] if filters else [name for name in results.columns if name not in key]
    left = docs.withColumns({ours[name]: value for name, value in key.items()}).drop(
        *added
    )
    same = [col(ours[name]).eqNullSafe(col(theirs[name])) for name in key]
    joined = left.join(results.withColumnsRenamed(theirs), same, how)
    return joined.drop(*ours.values(), *theirs.values())


def anti_join_keys(
    docs: DataFrame, unwanted: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """The rows whose key is not in a settled table.

    The keys are counted. Up to a million are broadcast, which leaves all texts where they are, and
    more are joined by a shuffle.
    """
    return join_results(
        docs, _broadcast_keys_if_small(unwanted, also), "left_anti", also
    )


def within(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in a settled table, found in the same way as by ``without``."""
    return join_results(docs, _broadcast_keys_if_small(wanted), "left_semi")


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    holder = temp_column_name()
    held = docs.withColumn(holder, struct)
    others = docs.drop(*held.schema[holder].dataType.names).columns
    return held.select(*columns(others), f"{holder}.*")


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema, for a task that builds its batches from plain values."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def materialize(
    df: DataFrame, label: str, replaces: Sequence[DataFrame] = ()
) -> DataFrame:
    """Compute ``df`` into a table on shared storage, and free the shuffle files that led to it.

    Later steps read the table, so they survive the loss of any executor, and a long job holds the
    shuffle files of only one step at a time. ``replaces`` are settled tables that may now go.
    """
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        table = stage(df, label)
    for earlier in replaces:
        discard(earlier)
    return table


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator ``settle`` its result, and then free all the tables that led to it."""

    @wraps(operator)
    def run(*args, **options) -> DataFrame:
        with staged_tables() as tables:
            result = operator(*args, **options)
        return materialize(result, operator.__name__.strip("_"), replaces=tables)

    return run


def spread(df: DataFrame) -> DataFrame:
    """Deal out a table that is read as fewer parts than there are cores, before costly work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan()
    part_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    small = 2**20 < int(str(plan.stats().sizeInBytes())) < part_bytes
    return df.repartition(cores) if small and len(df.inputFiles()) < cores else df


def _broadcast_keys_if_small(table: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    keys = table.select(*KEY_COLUMNS, *also)
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys
