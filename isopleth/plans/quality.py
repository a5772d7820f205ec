"""Data quality checks on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from isopleth.analyses import quality
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import VERSION_KEY
from isopleth.storage.folders import list_names, work_folder
from isopleth.storage.tables import overwrite_table


def validate_disasters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split disaster records into valid and quarantined partitions and return rule violations.

    Both are written in one pass, to ``checked_disasters/quarantined=false`` and
    ``.../quarantined=true``. Each partition can be read as a table, even when empty.
    """
    sources = Sources(spark, data_dir)
    output = output or work_folder(spark, "validation")
    validated = quality.validate_disaster_versions(sources.disasters, sources.countries)
    flagged = validated.withColumn("quarantined", size("rules") > 0)
    stored = overwrite_table(
        flagged, output, "checked_disasters", partition_by="quarantined"
    )
    table_dir = f"{output}/checked_disasters"
    for partition in {"quarantined=false", "quarantined=true"} - set(
        list_names(spark, table_dir)
    ):
        overwrite_table(validated.limit(0), table_dir, partition)
    return stored.where("quarantined").select(
        *VERSION_KEY, explode("rules").alias("rule"), "copies"
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries missing from each source and source codes that match no country."""
    sources = Sources(spark, data_dir)
    tables = {name: sources.read(name) for name in quality.CODE_COLUMNS}
    return quality.find_unmatched_codes(tables, sources.countries)


def index_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every index member covers the same countries as the overall score."""
    return quality.check_member_alignment(Sources(spark, data_dir).index_scores)


def mineral_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each production sheet with its published total and shares."""
    return quality.reconcile_sheet_totals(Sources(spark, data_dir).minerals)


def approx_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate economy and cell counts for each development indicator series."""
    return quality.compute_series_coverage(Sources(spark, data_dir).indicators)
