"""Resolve free-text country names to ISO codes.

Names are trimmed and lower-cased, then matched exactly against country codes and short names,
falling back to a regex search with ``name_pattern``. A name resolves only if it matches exactly one
country, so the join never duplicates rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_like,
    sequence,
    struct,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from isopleth.functions.columns import column, with_columns_evaluated_once
from isopleth.functions.patterns import is_valid_pattern, pattern_clues
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.joins import lookup_join

# Maximum number of patterns to inline as a query literal. Above this, it is used as the block size.
MAX_INLINE_PATTERNS = 1_000


def normalize_name(name: str | Column) -> Column:
    """Trim and lower-case a name for matching. Accents and non-breaking spaces are preserved."""
    return lower(trim(column(name)))


def match_names(
    names: DataFrame,
    countries: DataFrame,
    name_col: str = "name",
    max_inline_patterns: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Add ``outcome`` and ``iso_code`` to a table of distinct names.

    The outcome is ``exact``, ``pattern``, ``ambiguous`` or ``unmatched``; the last two have a null
    code. Patterns are only evaluated for names without an exact match.
    """
    match_keys = array_distinct(array(lower("iso3"), lower("name_short")))
    exact_lookup = (
        countries.select("iso3", explode(match_keys).alias("_name"))
        .groupBy("_name")
        .agg(count("*").alias("_equal"), F.min("iso3").alias("_equal_code"))
    )
    exact_results = lookup_join(
        names.withColumn("_name", normalize_name(name_col)), exact_lookup, "_name"
    )
    pattern_input = exact_results.withColumn(
        "_name", when(col("_equal").isNull(), col("_name"))
    )
    match_results = _search_patterns(
        pattern_input, _usable_patterns(countries), max_inline_patterns
    )

    candidate_count = coalesce("_equal", "_found", lit(0))
    outcome = (
        when(candidate_count == 0, "unmatched")
        .when(candidate_count > 1, "ambiguous")
        .when(col("_equal").isNotNull(), "exact")
        .otherwise("pattern")
    )
    code = when(candidate_count == 1, coalesce("_equal_code", "_found_code"))
    output_cols = {"outcome": outcome, "iso_code": code}
    return with_columns_evaluated_once(match_results, output_cols).select(
        *map(column, [*names.columns, *output_cols])
    )


def resolve_country_names(
    df: DataFrame,
    countries: DataFrame,
    name_col: str = "country",
    code_col: str = "iso_code",
) -> DataFrame:
    """Add a country code to each row, or null if its name is unmatched or ambiguous.

    Names are deduplicated before matching, so each is resolved only once.
    """
    names = drop_missing(df, name_col).select(column(name_col).alias("name")).distinct()
    codes = match_names(names, countries).select(
        "name", col("iso_code").alias(code_col)
    )
    return lookup_join(df, codes, name_col, "name")


def _usable_patterns(countries: DataFrame) -> DataFrame:
    pattern = col("name_pattern")
    valid_patterns = countries.where(is_valid_pattern(pattern))
    return valid_patterns.select(
        "iso3", pattern, explode(pattern_clues(pattern)).alias("clue")
    )


def _search_patterns(
    names: DataFrame, patterns: DataFrame, max_inline: int
) -> DataFrame:
    """Regex-match ``_name``, adding the country count (``_found``) and a code (``_found_code``)."""
    # Sorting lets the limit run in one pass; a plain limit would rescan with increasing partitions.
    pattern_rows = patterns.orderBy("iso3").limit(max_inline + 1).collect()
    if len(pattern_rows) > max_inline:
        return _search_in_blocks(names, patterns, max_inline)
    patterns_json = lit(json.dumps([pattern.asDict() for pattern in pattern_rows]))
    codes = _matching_codes(from_json(patterns_json, ArrayType(patterns.schema)))
    return names.withColumn(
        "_codes", when(col("_name").isNotNull(), codes)
    ).withColumns({"_found": array_size("_codes"), "_found_code": get("_codes", 0)})


def _search_in_blocks(
    names: DataFrame, patterns: DataFrame, block_size: int
) -> DataFrame:
    """Join each name to every block of patterns when there are too many patterns to inline.

    There are few blocks, so the join is salted for parallelism: each block is replicated for every
    salt value, and names are assigned a salt by hash.
    """
    salt_count = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_count = patterns.count() // block_size + 1
    blocks = patterns.groupBy(
        pmod(F.hash("iso3"), lit(block_count)).alias("_block")
    ).agg(collect_list(struct(*patterns.columns)).alias("_patterns"))
    blocks = blocks.withColumn("_lane", explode(sequence(lit(0), lit(salt_count - 1))))
    salted_names = (
        drop_missing(names.select("_name"), "_name")
        .distinct()
        .withColumn("_block", explode(sequence(lit(0), lit(block_count - 1))))
        .withColumn("_lane", pmod(F.hash("_name"), lit(salt_count)))
    )
    matches = (
        lookup_join(salted_names, blocks, ["_block", "_lane"], how="inner")
        .select("_name", explode(_matching_codes(col("_patterns"))).alias("iso3"))
        .groupBy("_name")
        .agg(count("*").alias("_found"), F.min("iso3").alias("_found_code"))
    )
    return lookup_join(names, matches, "_name")


def _matching_codes(patterns: Column) -> Column:
    name = col("_name")
    matches = F.filter(
        patterns,
        lambda p: name.contains(p["clue"]) & regexp_like(name, p["name_pattern"]),
    )
    return array_distinct(matches["iso3"])
