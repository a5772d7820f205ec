"""Helpers for running streaming queries and writing their output to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from isopleth.functions.columns import Names
from isopleth.storage.tables import KeyedTable


def run(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Run a streaming query from the checkpoint in ``folder`` until it catches up or is stopped."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert(
    agg_df: DataFrame, keys: Names, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into a table, and return that table."""
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, keys)
    run(
        agg_df.writeStream.outputMode("update").foreachBatch(table.merge), folder, every
    )
    return table.read()
