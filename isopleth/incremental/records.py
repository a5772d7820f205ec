"""An incrementally updated table that stores the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from isopleth.functions.columns import Names, as_list, column, columns
from isopleth.operators.latest import dedupe_by_key
from isopleth.storage.tables import KeyedTable


class CurrentRecords:
    """Store the row with the highest ``version`` for each key across all loads.

    Replaying or reordering loads results in the same versions. Each row also stores its batch
    number in ``loaded_in`` and its previous values in ``replaced`` (null for a new key).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Names,
        version: str,
    ):
        self._keys, self._version = as_list(keys), version
        self._values = [name for name in schema.names if name not in self._keys]
        replaced_field = StructField(
            "replaced", StructType([schema[name] for name in self._values])
        )
        table_schema = StructType(
            [*schema, replaced_field, StructField("loaded_in", LongType())]
        )
        self._table = KeyedTable(spark, path, table_schema, keys)

    def load(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows and return those inserted or updated. Only changed rows are written.

        Callers that supply their own batch ids can safely retry the last batch after a failure.
        """
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        df = df.select(*columns([*self._keys, *self._values]))
        latest_df = dedupe_by_key(df, self._keys, self._version, keep="last")
        existing_df = self._table.read(before=batch_id, keys_of=latest_df).select(
            *columns(self._keys), struct(*columns(self._values)).alias("replaced")
        )
        existing_version = col("replaced")[self._version]
        upserts_df = latest_df.join(existing_df, self._keys, "left").where(
            existing_version.isNull() | (column(self._version) > existing_version)
        )
        self._table.merge(
            upserts_df.withColumn("loaded_in", lit(batch_id).cast("long")), batch_id
        )
        return self._table.changes(batch_id)

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._table.read()
