"""Validation of delivered files before they are used in a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from isopleth.deliveries.kinds import KINDS, spread
from isopleth.operators.joins import lookup_join

UNKNOWN_KIND = {"status": "unknown", "detail": "no reader for this kind"}


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, size, and whether a newer file at the same path supersedes it.

    All file kinds are validated in a single pass.
    """
    kind, content = col("kind"), col("content")
    # Spark evaluates a Python UDF on every row, so pass null content for files of other kinds.
    diagnoses = (
        when(kind == name, file_format.diagnosis(when(kind == name, content)))
        for name, file_format in KINDS.items()
    )
    fallback = struct(*(lit(text).alias(name) for name, text in UNKNOWN_KIND.items()))
    audited = spread(files).select(
        "file_id",
        "kind",
        "path",
        length(content).cast("long").alias("size_bytes"),
        coalesce(*diagnoses, fallback).alias("diagnosis"),
    )
    latest_ids = files.groupBy("kind", "path").agg(F.max("file_id").alias("newest_id"))
    return lookup_join(audited, latest_ids, ["kind", "path"]).select(
        "file_id",
        "kind",
        "path",
        "diagnosis.status",
        "size_bytes",
        (col("newest_id") > col("file_id")).alias("superseded"),
        "diagnosis.detail",
    )
