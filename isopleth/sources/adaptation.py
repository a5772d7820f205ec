"""Climate adaptation index: wide-format archive members in one table, labelled by member path."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isopleth.functions.columns import Names, as_list, require_columns
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.reshape import align_indicators, latest_year_column

_log = logging.getLogger(__name__)

# Index members grouped by archive folder. The overall score comes first.
_FOLDERS = {
    "gain": ("gain",),
    "vulnerability": (
        "vulnerability",
        "water",
        "food",
        "health",
        "ecosystems",
        "infrastructure",
        "habitat",
    ),
    "readiness": ("readiness", "economic", "governance"),
}

MEMBER_PATHS = {
    name: f"resources/{folder}/{name}.csv"
    for folder, names in _FOLDERS.items()
    for name in names
}
BASE_PATH = MEMBER_PATHS["gain"]


def get_latest_scores(index_scores: DataFrame) -> DataFrame:
    """Return the ``score`` for the release's latest year per ``member_path`` and ``iso_code``.

    Tables merged from releases with different latest years provide it as ``newest_score``.
    """
    require_columns(index_scores, ["member_path", "iso3"], "index_scores")
    if "newest_score" in index_scores.columns:
        return index_scores.selectExpr(
            "member_path", "iso3 AS iso_code", "newest_score AS score"
        )
    scores = latest_year_column(index_scores, ["member_path", "iso3"], "score")
    return scores.withColumnRenamed("iso3", "iso_code")


def get_member_scores(index_scores: DataFrame, member: str) -> DataFrame:
    """Return one member's latest scores by ISO code, named after the member, excluding nulls."""
    member_df = get_latest_scores(index_scores).where(
        col("member_path") == MEMBER_PATHS[member]
    )
    return drop_missing(member_df, "score").select(
        "iso_code", col("score").alias(member)
    )


def get_aligned_scores(
    index_scores: DataFrame, members: Names = tuple(MEMBER_PATHS)
) -> DataFrame:
    """Pivot the latest scores to one column per member, for each ISO code in the first member."""
    labels = {MEMBER_PATHS[name]: name for name in as_list(members)}
    return align_indicators(
        get_latest_scores(index_scores), "iso_code", "member_path", "score", labels
    )


def get_complete_scores(index_scores: DataFrame, members: Names) -> DataFrame:
    """Return aligned scores for the ISO codes that have a score in every given member."""
    return drop_missing(get_aligned_scores(index_scores, members), members)


def check_members(index_scores: DataFrame, strict: bool = False) -> list[str]:
    """Validate that every member is present and has the same row count as the overall score.

    Log and return any errors, or raise ``ValueError`` instead if ``strict`` is set.
    """
    members_df = index_scores.where(col("member_path").isin(*MEMBER_PATHS.values()))
    row_counts = dict(members_df.groupBy("member_path").count().collect())
    expected = row_counts.get(BASE_PATH, 0)
    errors = []
    for path in MEMBER_PATHS.values():
        if path not in row_counts:
            errors.append(f"{path} is absent")
        elif row_counts[path] != expected:
            errors.append(f"{path} has {row_counts[path]} rows instead of {expected}")
    if errors:
        message = "index members do not line up: " + "; ".join(errors)
        if strict:
            raise ValueError(message)
        _log.warning(message)
    return errors
