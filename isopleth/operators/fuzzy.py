"""An exact edit-distance join that uses signature-based blocking to avoid a cross join.

Any two strings within the maximum distance share at least one signature. Joining on signatures
produces candidate pairs, which are then verified by Levenshtein distance.

* Short strings use their deletion neighbourhood: all variants with up to two characters deleted
  (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each signature
  covers nearly the whole string, so common words such as "Islands" do not create hot keys.
* Long strings would produce too many deletion variants, so they are split into three segments. Two
  edits must leave at least one segment unchanged and near its original position (Li, Deng, Wang and
  Feng, "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    min_by,
    octet_length,
    overlay,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from isopleth.functions.numbers import total
from isopleth.operators.names import match_names, normalize_name
from isopleth.storage.folders import stage

MAX_DISTANCE = 2
_ROW_OVERHEAD_BYTES = 32
_TEXTS_PER_TASK = 1_000


def find_fuzzy_matches(
    texts: DataFrame,
    targets: DataFrame,
    max_broadcast_bytes: int = 32 * 2**20,
    length_threshold: int = 100,
) -> DataFrame:
    """Return all (``text``, ``target``) pairs within two edits, with their ``distance``.

    ``texts`` and ``targets`` must have distinct values in ``text`` and ``target`` respectively.
    Strings of up to ``length_threshold`` characters use deletion signatures; the default is longer
    than any country name.
    """
    text, target = col("text"), col("target")
    target_count, max_target_length = targets.agg(
        count("*"), F.max(F.length(target))
    ).first()
    length_filter = F.length(text) <= (max_target_length or 0) + MAX_DISTANCE
    texts = stage(texts.select(text).where(length_filter), "texts")

    # Spark's size estimates ignore the row explosion from signature generation, so set partition
    # counts explicitly and choose the join strategy from an upper bound on the exploded size.
    signature_bytes = _max_signature_count(text, length_threshold) * (
        octet_length(text) + _ROW_OVERHEAD_BYTES
    )
    text_count, estimated_bytes = texts.agg(count("*"), total(signature_bytes)).first()
    probes = _generate_signatures(
        _repartition_by_row_count(texts, text_count),
        text,
        length_threshold,
        slack=MAX_DISTANCE,
    )
    index = _generate_signatures(
        _repartition_by_row_count(targets.select(target), target_count),
        target,
        length_threshold,
        slack=0,
    )
    return (
        probes.hint("broadcast" if estimated_bytes <= max_broadcast_bytes else "merge")
        .join(index, "signature")
        .select(text, target, levenshtein(text, target, MAX_DISTANCE).alias("distance"))
        .where(col("distance") >= 0)
        .distinct()
    )


def suggest_countries(
    df: DataFrame, countries: DataFrame, name_col: str = "name"
) -> DataFrame:
    """Suggest the closest country within two edits for each unmatched name.

    ``candidates`` counts the countries tied at that distance; ``iso_code`` is their lowest code.
    """
    names = (
        df.select(normalize_name(name_col).alias("name"))
        .where(col("name").isNotNull())
        .distinct()
    )
    unmatched = match_names(names, countries).where(col("outcome") == "unmatched")
    country_names = countries.groupBy(lower("name_short").alias("target")).agg(
        count("*").alias("holders"), F.min("iso3").alias("iso_code")
    )
    return (
        find_fuzzy_matches(unmatched.select(col("name").alias("text")), country_names)
        .join(country_names, "target")
        .groupBy(col("text").alias("name"), "distance")
        .agg(F.min("iso_code").alias("iso_code"), F.sum("holders").alias("candidates"))
        .groupBy("name")
        .agg(
            min_by(struct("iso_code", "distance", "candidates"), "distance").alias(
                "nearest"
            )
        )
        .select("name", "nearest.*")
    )


def _repartition_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(row_count // _TEXTS_PER_TASK + 1, max_partitions))


def _max_signature_count(text: Column, length_threshold: int) -> Column:
    deletion_count = (
        least(F.length(text), lit(length_threshold + MAX_DISTANCE)) + 1
    ) ** 2 / 2
    return deletion_count + 3 * (2 * MAX_DISTANCE + 1) ** 2


def _generate_signatures(
    df: DataFrame, text: Column, length_threshold: int, slack: int
) -> DataFrame:
    """Generate deletion signatures for short strings and segment signatures for long ones.

    Strings within ``slack`` characters of the threshold get both.
    """
    is_short = F.length(text) <= length_threshold + slack
    is_long = F.length(text) > length_threshold - slack
    return _deletion_signatures(df.where(is_short), text).union(
        _segment_signatures(df.where(is_long), text, slack)
    )


def _deletion_signatures(df: DataFrame, text: Column) -> DataFrame:
    """Hash every variant with up to two characters deleted. Position 0 means no deletion."""
    right_pos = col("_later")
    left_pos = col("_earlier")
    return (
        df.withColumn("_later", explode(sequence(lit(0), F.length(text))))
        .withColumn("_once", _delete_char(text, right_pos))
        .withColumn(
            "_earlier", explode(sequence(lit(0), greatest(right_pos - 1, lit(0))))
        )
        .select(text, xxhash64(_delete_char(col("_once"), left_pos)).alias("signature"))
    )


def _delete_char(text: Column, position: Column) -> Column:
    return when(position == 0, text).otherwise(overlay(text, lit(""), position, lit(1)))


def _segment_signatures(df: DataFrame, text: Column, slack: int) -> DataFrame:
    """Hash the string's three segments for every length and position offset within ``slack``."""
    offsets = sequence(lit(-slack), lit(slack))
    length = F.length(text) + col("_growth")
    segment_index = col("_third")
    start, end = (
        floor(length * boundary / 3).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment = substr(text, start + col("_shift") + 1, end - start)
    return (
        df.withColumn("_third", explode(sequence(lit(0), lit(2))))
        .withColumn("_growth", explode(offsets))
        .withColumn("_shift", explode(offsets))
        .select(text, xxhash64(length, segment_index, segment).alias("signature"))
    )
