"""Per-group counts and sums, maintained incrementally as records are inserted and updated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.incremental.records import CurrentRecords
from isopleth.operators.aggregates import group_sum_count
from isopleth.storage.tables import KeyedTable


class IncrementalSummary:
    """Maintain a count (``events``) and a sum of ``measure`` per group over the latest records.

    Each load adds the contributions of new versions and retracts those of the replaced versions,
    so only groups whose totals change are rewritten and large groups are never re-aggregated.

    ``template_df`` is a batch or streaming DataFrame with the input schema. A record is included
    while it satisfies ``counted`` and none of its ``by`` columns is null.
    """

    def __init__(
        self,
        template_df: DataFrame,
        folder: str,
        keys: Names,
        version: str,
        by: Names,
        measure: str,
        counted: Column | None = None,
    ):
        spark = template_df.sparkSession
        self._keys = as_list(keys)
        self._by = as_list(by)
        self._measure = measure
        self._columns = template_df.columns
        self._counted = lit(True) if counted is None else counted
        self._records = CurrentRecords(
            spark, f"{folder}/records", template_df.schema, keys, version
        )
        summary_df = group_sum_count(template_df, by, measure, "events").withColumn(
            "changed_in", _batch_number_literal(0)
        )
        self._groups = KeyedTable(spark, f"{folder}/summary", summary_df.schema, by)

    def load(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply new and updated records, and return the groups that changed.

        The summary is written last and commits the load. If a run fails before then, the next load
        reuses its batch id and overwrites the partially applied records.
        """
        batch_id = self._groups.next_batch() if batch_id is None else batch_id
        metric_cols = [self._measure, "events"]
        entries_df = self._entries(self._records.load(df, batch_id))
        deltas_df = group_sum_count(entries_df, self._by, metric_cols).where(
            (column(self._measure) != 0) | (col("events") != 0)
        )
        previous_df = self._groups.read(before=batch_id, keys_of=deltas_df).drop(
            "changed_in"
        )
        updated_df = group_sum_count(
            deltas_df.unionByName(previous_df), self._by, metric_cols
        )
        self._groups.merge(
            updated_df.withColumn("changed_in", _batch_number_literal(batch_id)),
            batch_id,
        )
        return self._groups.changes(batch_id)

    def read(self) -> DataFrame:
        """Return the non-empty groups, with the batch that last updated each in ``changed_in``."""
        return self._groups.read().where(col("events") > 0)

    def _entries(self, changes_df: DataFrame) -> DataFrame:
        """Emit a positive delta for each new version and a negative one for the replaced version."""
        replaced = col("replaced")
        old_cols = (
            column(n) if n in self._keys else replaced[n].alias(n)
            for n in self._columns
        )
        versions = array(
            struct(*columns(self._columns), lit(1).alias("events")),
            when(replaced.isNotNull(), struct(*old_cols, lit(-1).alias("events"))),
        )
        return (
            changes_df.select(inline(versions))
            .where(col("events").isNotNull() & self._counted)
            .withColumn(self._measure, column(self._measure) * col("events"))
        )


def _batch_number_literal(batch_id: int) -> Column:
    return lit(batch_id).cast("long")
