"""Diff report values between refreshes, for review before the charts are updated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, when

from isopleth.functions.columns import column
from isopleth.functions.text import empty_to_null
from isopleth.operators.reshape import union_all, unpivot_measures
from isopleth.reports.publish import REFRESH_REPORTS, Report
from isopleth.session import side_by_side
from isopleth.sources.catalog import Sources
from isopleth.storage.folders import stage, work_folder


def diff_reports(earlier: Sources, later: Sources) -> DataFrame:
    """Return the cells of the refreshed reports that differ between two source snapshots.

    Each cell is identified by ``report``, ``row_key`` (as JSON) and ``figure`` (the column name).
    The ``old`` and ``new`` values are strings, and ``change`` is ``added``, ``removed`` or
    ``revised``.
    """
    jobs = {
        report.name: partial(_changes, report, earlier, later)
        for report in REFRESH_REPORTS
    }
    with side_by_side(later.spark, jobs) as futures:
        return union_all(future.result() for future in futures.values())


def _changes(report: Report, earlier: Sources, later: Sources) -> DataFrame:
    old, new = F.max("old"), F.max("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        union_all(
            [
                _unpivot_report(report, earlier, "old"),
                _unpivot_report(report, later, "new"),
            ]
        )
        .groupBy(lit(report.name).alias("report"), "row_key", "figure")
        .agg(old.alias("old"), new.alias("new"), change_type.alias("change"))
        .where("NOT old <=> new")
        .transform(stage, "changes")
    )


def _unpivot_report(report: Report, sources: Sources, value_col: str) -> DataFrame:
    options = {} if report.shows_key else {"with_key": True}
    df = report.rows(sources, work_folder(sources.spark, "rejected"), **options)
    string_cols = (
        empty_to_null(column(name).cast("string")).alias(name) for name in df.columns
    )
    keyed_df = df.select(to_json(struct(*report.key)).alias("row_key"), *string_cols)
    output_cols = df.columns if report.shows_key else df.drop(*report.key).columns
    return unpivot_measures(keyed_df, "row_key", output_cols, "figure", value_col)
