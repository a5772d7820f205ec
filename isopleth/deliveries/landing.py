"""Incrementally decode deliveries into Parquet so downstream jobs need not parse them again.

Each kind has its own table, partitioned by ``section`` into ``rows``, ``accepted`` and
``rejected``. The last two track processed files. A file's rows and its status entry are committed
atomically, so an interrupted run never loses or duplicates rows. A large backlog is committed in
batches, so only the in-progress batch has to be reprocessed.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from isopleth.deliveries.audit import UNKNOWN_KIND
from isopleth.deliveries.formats import DIAGNOSIS, OK, limit_file_batch_size
from isopleth.deliveries.kinds import KINDS, filter_by_kind, spread
from isopleth.operators.reshape import union_all
from isopleth.session import side_by_side
from isopleth.storage.tables import BatchTable


def with_section(decoded: DataFrame) -> DataFrame:
    """Add the ``section`` partition column, derived from each row's ``status``."""
    status = col("status")
    section = (
        when(status.isNull(), "rows")
        .when(status == OK, "accepted")
        .otherwise("rejected")
    )
    return decoded.withColumn("section", section)


def get_landed_rows(table: DataFrame) -> DataFrame:
    """Return the data rows of a landing table."""
    return table.where(col("section") == "rows").drop("status", "detail", "section")


def land_files(
    files: DataFrame, folder: str, slice_files: int = 20_000
) -> dict[str, DataFrame]:
    """Ingest unprocessed deliveries into ``folder`` and return the landing tables by kind.

    Files of an unrecognized kind are recorded in the ``unknown`` table. Each kind is committed in
    batches of about ``slice_files`` files.
    """
    land_kind = partial(_land_kind, files, folder, slice_files)
    jobs = {kind: partial(land_kind, kind) for kind in [*KINDS, "unknown"]}
    with side_by_side(files.sparkSession, jobs) as futures:
        return {kind: future.result() for kind, future in futures.items()}


def build_landing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``accepted`` flag and stored row count for each processed file."""
    landed = union_all(
        table.select("file_id", "kind", "section") for table in tables.values()
    )
    return landed.groupBy("file_id", "kind").agg(
        bool_or(col("section") == "accepted").alias("accepted"),
        count_if(col("section") == "rows").alias("rows_landed"),
    )


def _land_kind(files: DataFrame, folder: str, slice_files: int, kind: str) -> DataFrame:
    kind_files = (
        filter_by_kind(files, kind)
        if kind in KINDS
        else files.where(~col("kind").isin(*KINDS))
    )
    schema = _decode(kind_files, kind).schema
    table = BatchTable(
        files.sparkSession, f"{folder}/{kind}", schema, partition_by="section"
    )
    pending = kind_files.join(
        table.read().where(col("section") != "rows"), "file_id", "left_anti"
    )
    for start_id, end_id in _compute_id_ranges(pending, slice_files):
        batch_files = pending.where(col("file_id").between(start_id, end_id))
        with limit_file_batch_size(files.sparkSession):
            table.write(_decode(batch_files, kind), table.next_batch())
    return table.read()


def _compute_id_ranges(files: DataFrame, size: int) -> list[tuple[int, int]]:
    """Return inclusive ID ranges of about ``size`` files. Unlike hashes, ranges prune the scan."""
    file_count, min_id, max_id = files.agg(
        count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    if not file_count:
        return []
    start_ids = {min_id}
    if percentiles := [
        rank / file_count for rank in range(size + 1, file_count + 1, size)
    ]:
        start_ids.update(
            files.agg(percentile_approx("file_id", percentiles)).first()[0]
        )
    return [
        (start, next_start - 1)
        for start, next_start in pairwise([*sorted(start_ids), max_id + 1])
    ]


def _decode(files: DataFrame, kind: str) -> DataFrame:
    if kind in KINDS:
        return with_section(
            KINDS[kind].decode(spread(files)).withColumn("kind", lit(kind))
        )
    diagnosis = {name: lit(value) for name, value in UNKNOWN_KIND.items()}
    return with_section(files.withColumns(diagnosis).select(*DIAGNOSIS, "kind"))
