"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from isopleth.deliveries.formats import limit_file_batch_size
from isopleth.deliveries.kinds import KINDS, filter_by_kind, spread
from isopleth.deliveries.landing import with_section
from isopleth.streaming.sinks import run


def ingest(
    files: DataFrame, kind: str, folder: str, every: str | None = None
) -> DataFrame:
    """Decode incoming files of the given kind, append them to a table, and return that table.

    The output is partitioned by ``section``, like a landing table. Spark's file sink commits valid
    and rejected records together, exactly once.
    """
    decoded_df = with_section(KINDS[kind].decode(spread(filter_by_kind(files, kind))))
    path = f"{folder}/{kind}"
    writer = (
        decoded_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy("section")
    )
    with limit_file_batch_size(files.sparkSession):
        run(writer, folder, every)
    return files.sparkSession.read.schema(decoded_df.schema).parquet(path)
