"""Data quality checks for source issues that downstream reports would otherwise mask."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    lower,
    max_by,
    trim,
    when,
    xxhash64,
)

from isopleth.functions.columns import columns
from isopleth.functions.instants import utc_year
from isopleth.functions.numbers import total
from isopleth.operators.joins import lookup_join
from isopleth.operators.reshape import union_all, union_tagged
from isopleth.sources.adaptation import BASE_PATH, MEMBER_PATHS, get_latest_scores
from isopleth.sources.disasters import CLIMATE_HAZARDS, IMPACT_COLUMNS
from isopleth.sources.indicators import observations
from isopleth.sources.minerals import TOTAL_LABEL

# Country code column for each source table.
CODE_COLUMNS = {
    "disasters": "iso_code",
    "indicators": "iso_code",
    "country_panel": "iso_code",
    "index_scores": "iso3",
    "outlook": "iso",
    "income_groups": "code",
    "geometries": "iso_code",
}

_MIN_VALID_YEAR = 1900
_SHARE_TOLERANCE = 0.01

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def validate_disaster_versions(disasters: DataFrame, countries: DataFrame) -> DataFrame:
    """Return distinct disaster record versions with a ``copies`` count and violated ``rules``."""
    versions = disasters.groupBy(*columns(disasters.columns)).agg(
        count("*").alias("copies")
    )
    known_countries = countries.select("iso3", lit(True).alias("known_country"))
    violations = (
        when(condition, rule) for rule, condition in _disaster_rules().items()
    )
    return (
        lookup_join(versions, known_countries, "iso_code", "iso3")
        .withColumn("rules", array_compact(array(*violations)))
        .drop("known_country")
    )


def find_unmatched_codes(
    tables: Mapping[str, DataFrame], countries: DataFrame
) -> DataFrame:
    """Find unmatched join keys between ``countries`` and each source in ``CODE_COLUMNS``.

    A code is ``unknown`` if it is not in ``countries``, and ``absent`` if it is not in the source.
    ``no_code`` counts rows with a null code. All sources are compared in one shuffle.
    """
    codes = {
        name: df.select(CODE_COLUMNS[name]).toDF("code") for name, df in tables.items()
    }
    codes["countries"] = countries.select("iso3").toDF("code")
    counts = (count_if(col("source") == name).alias(name) for name in codes)
    by_code = union_tagged(codes, "source").groupBy("code").agg(*counts)
    by_source = by_code.unpivot(
        ["code", "countries"], list(tables), "source", "row_count"
    )
    is_country = col("countries") > 0
    in_source = col("row_count") > 0
    problem = when(is_country, "absent").when(col("code").isNull(), "no_code")
    return by_source.where(is_country != in_source).select(
        "source", "code", problem.otherwise("unknown").alias("problem"), "row_count"
    )


def check_member_alignment(index_scores: DataFrame) -> DataFrame:
    """Compare each index member's country codes with those of the overall score."""
    scores = get_latest_scores(index_scores)
    base = scores.where(col("member_path") == BASE_PATH)
    joined = lookup_join(
        scores, base.select("iso_code", lit(True).alias("shared")), "iso_code"
    )
    expected_members = index_scores.sparkSession.tvf.explode(
        lit(list(MEMBER_PATHS.values()))
    )
    counts = (
        union_all([joined, expected_members.toDF("member_path")])
        .groupBy("member_path")
        .agg(*(count(name).alias(name) for name in ("iso_code", "shared", "score")))
    )
    row_count = col("iso_code")
    shared_count = col("shared")
    base_count = base.agg(count("*")).scalar()
    return counts.select(
        "member_path",
        row_count.alias("row_count"),
        (row_count == base_count).alias("same_length"),
        (base_count - shared_count).alias("missing_codes"),
        (row_count - shared_count).alias("extra_codes"),
        (row_count - col("score")).alias("empty_scores"),
    )


def reconcile_sheet_totals(minerals: DataFrame) -> DataFrame:
    """Check that each sheet's production sums to its published total and its shares to 100%."""
    is_total = col("country").eqNullSafe(TOTAL_LABEL)
    sheet_totals = minerals.groupBy("workbook_id", "sheet").agg(
        count_if(~is_total).alias("lines"),
        total(when(~is_total, col("production_2020"))).alias("summed"),
        max_by("production_2020", when(is_total, col("seq"))).alias("published"),
        total(when(~is_total, col("share_pct"))).alias("share_sum"),
    )
    shares_within_tolerance = F.abs(col("share_sum") - 100) <= _SHARE_TOLERANCE
    status = (
        when(col("published").isNull(), "no_total")
        .when((col("summed") == col("published")) & shares_within_tolerance, "ok")
        .otherwise("mismatch")
    )
    return sheet_totals.withColumn("status", status)


def compute_series_coverage(indicators: DataFrame) -> DataFrame:
    """Compute each series' year range and approximate distinct ``economies`` and ``cells``."""

    def approx_distinct(*cols: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*cols), _SKETCH_BITS))

    return (
        observations(indicators)
        .groupBy("db_code", "indicator")
        .agg(
            count("*").alias("observations"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            approx_distinct("iso_code").alias("economies"),
            approx_distinct("iso_code", "year").alias("cells"),
        )
    )


def _disaster_rules() -> dict[str, Column]:
    year = col("year")
    hazard = col("disaster_type")
    matches_normalized = lower(trim(hazard)).isin(
        [name.lower() for name in CLIMATE_HAZARDS]
    )
    return {
        "missing_year": year.isNull(),
        "impossible_year": ~year.between(_MIN_VALID_YEAR, utc_year("updated_at")),
        "missing_type": hazard.isNull() | (trim(hazard) == ""),
        "miswritten_type": ~hazard.isin(*CLIMATE_HAZARDS) & matches_normalized,
        "unknown_country": col("known_country").isNull(),
        "negative_impact": least(*IMPACT_COLUMNS) < 0,
    }
