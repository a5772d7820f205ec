"""Quality filters with adaptive thresholds for each language and source.

Metrics are computed once per text and summarized in logarithmic quantile sketches (Masson, Rim and
Lee, "DDSketch", 2019). These are plain tables of counts: they merge by addition, in any order and
across corpora, and a hot source is reduced to a few hundred rows before any shuffle. Outlier
thresholds (fences) derived from each group's quartiles then replace fixed cutoffs. Unlike a
percentile cutoff, they reject nothing from a group that has no outliers.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from isopleth.llm.frames import (
    KEY_COLUMNS,
    select_with_key,
    materialize,
    spread,
    anti_join_keys,
)
from isopleth.operators.joins import null_safe_join

GROUP_COLUMNS = ["lang", "source"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Adjacent sketch buckets differ by this factor, which bounds a quantile's relative error at 1%.
_BUCKET_GROWTH_FACTOR = 1.02


class Signal(NamedTuple):
    """A non-negative ratio of text metrics whose outliers indicate low-quality text."""

    formula: str
    # Floor on the interquartile range, needed because most good texts score exactly zero.
    # The floor is lowered when nearly all texts in the group fall within a narrower range.
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.6, two_sided=True),
    "symbols_per_word": Signal("n_symbols / n_words", 0.025),
    "duplicate_line_share": Signal("n_dup_lines / n_lines", 0.1),
}


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's key, id, group and text metrics, and whether it fails the base rule.

    Text is split into words on ASCII whitespace, and null text has no words. ``n_lines`` counts
    non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words``
    the words covered by any repeated five-word window. ``base_failed`` flags texts that are too
    short or too repetitive to contribute to their group's statistics.
    """
    text = coalesce("text", lit(""))
    tokenized = select_with_key(
        spread(docs.select("doc_id", "text", *GROUP_COLUMNS)),
        "doc_id",
        *GROUP_COLUMNS,
        array_remove(split(text, r"[\x20\x09-\x0D]"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
    }
    metrics = tokenized.select(
        *KEY_COLUMNS,
        "doc_id",
        *GROUP_COLUMNS,
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.withColumn("base_failed", base_failed)


def build_sketches(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Count the texts that pass the base rule per group, ``signal`` and bucket ``value``."""
    signal_exprs = [
        F.expr(signal.formula).alias(name) for name, signal in signals.items()
    ]
    signal_values = (
        metrics.where(~col("base_failed"))
        .select(*GROUP_COLUMNS, *signal_exprs)
        .unpivot(GROUP_COLUMNS, list(signals), "signal", "value")
    )
    bucket = F.pow(
        lit(_BUCKET_GROWTH_FACTOR), rint(log("value") / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return signal_values.groupBy(
        *GROUP_COLUMNS, "signal", coalesce(bucket, lit(0.0)).alias("value")
    ).count()


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge sketches, such as a union of daily sketches, into one per value of ``group_cols``."""
    return sketches.groupBy(*group_cols, "signal", "value").agg(
        F.sum("count").alias("count")
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    reach: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return each group's ``fences``, a map from signal to its ``low`` and ``high`` thresholds.

    Thresholds lie ``reach`` times the spread beyond the quartiles. The spread is the interquartile
    range. If that is below the signal's ``least_spread``, the range from the 1st to the 99th
    percentile is used instead, capped at ``least_spread`` so that low-quality texts in the tails
    cannot widen the thresholds. If that range is also zero, the sketch provides no scale estimate
    and ``least_spread`` is used.

    Groups with fewer than ``min_docs`` texts fall back to the merged sketch for their language, and
    then to the corpus-wide sketch. A null language or source is treated as a regular value.
    """
    levels = {"own": GROUP_COLUMNS, "language": ["lang"], "corpus": []}
    stats = _compute_quartiles(sketches, GROUP_COLUMNS, "own")
    for level in ("language", "corpus"):
        fallback_stats = _compute_quartiles(sketches, levels[level], level)
        stats = null_safe_join(stats, fallback_stats, [*levels[level], "signal"])
    eligible_stats = (
        when(col(level)["docs"] >= min_docs, col(level)) for level in levels
    )
    quartiles = coalesce(*eligible_stats, "corpus")

    def get_signal_setting(field: str) -> Column:
        values = [getattr(signal, field) for signal in signals.values()]
        return map_from_arrays(lit(list(signals)), lit(values))[col("signal")]

    percentile_range = quartiles["top"] - quartiles["bottom"]
    min_spread = least(
        when(percentile_range > 0, percentile_range), get_signal_setting("least_spread")
    )
    margin = reach * greatest(quartiles["upper"] - quartiles["lower"], min_spread)
    bounds = struct(
        when(get_signal_setting("two_sided"), quartiles["lower"] - margin)
        .otherwise(0.0)
        .alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )
    thresholds = map_from_entries(collect_list(struct("signal", bounds)))
    return stats.groupBy(*GROUP_COLUMNS).agg(thresholds.alias("fences"))


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    reach: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return the ``measure`` output plus ``outliers`` (out-of-bounds signals) and a ``kept`` flag.

    There is one row per input row, and every row counts towards its group's thresholds. The bounds
    are inclusive.
    """
    metrics = materialize(measure(docs), "measures")
    sketches = materialize(build_sketches(metrics, signals), "sketches")
    thresholds = materialize(
        compute_thresholds(sketches, signals, reach, min_docs), "fences"
    )

    def label_outlier(name: str) -> Column:
        bounds = col("fences")[name]
        value = when(~col("base_failed"), F.expr(signals[name].formula))
        return when(~value.between(bounds["low"], bounds["high"]), name)

    return (
        null_safe_join(metrics, thresholds, GROUP_COLUMNS, how="left")
        .withColumn("outliers", array_compact(array(*map(label_outlier, signals))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("fences")
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = (
        evaluate_quality(docs, **options)
        .where(~col("kept"))
        .select(*KEY_COLUMNS, *GROUP_COLUMNS)
    )
    return anti_join_keys(
        docs, materialize(rejected.distinct(), "rejected"), also=GROUP_COLUMNS
    )


def _compute_quartiles(
    sketches: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    sketch_window = Window.partitionBy(
        *group_cols, "signal"
    )  # Only one row per sketch bucket.
    cumulative_share = F.sum("count").over(sketch_window.orderBy("value")) / F.sum(
        "count"
    ).over(sketch_window)
    summary = struct(
        F.sum("count").alias("docs"),
        F.min(when(col("share") >= 0.01, col("value"))).alias("bottom"),
        F.min(when(col("share") >= 0.25, col("value"))).alias("lower"),
        F.min(when(col("share") >= 0.75, col("value"))).alias("upper"),
        F.min(when(col("share") >= 0.99, col("value"))).alias("top"),
    )
    cdf = merge_sketches(sketches, group_cols).withColumn("share", cumulative_share)
    return cdf.groupBy(*group_cols, "signal").agg(summary.alias(output_col))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting window hashes to avoid quadratic time."""

    def hash_window(start: Column) -> Column:
        return xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW)))

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            _evaluate_once(
                _evaluate_once(sort_array(windows), find_repeat_starts),
                count_covered_words,
            ),
        )

    hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_window)
    return coalesce(
        when(size(words) > REPEAT_WINDOW, _evaluate_once(hashes, count_from_hashes)),
        lit(0),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Referencing the expression directly inside a lambda would re-evaluate it for every element.
    """
    return transform(array(value), func)[0]
