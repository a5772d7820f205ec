"""Helpers for columns that contain regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    try_reflect,
    when,
)

# Regex syntax treated as non-literal: simple escapes, character classes, groups and quantifiers.
_WILDCARDS = (
    r"\\[bBdDsSwW\W]",
    r"\[\^?+[^\[\]\\]+\]",
    r"\((?!\?[a-zA-Z-])[^()\[\\]*\)",
    r"[^()\[\\|](?:[?*+]|\{[0-9,]*\})+",
)


def is_valid_pattern(pattern: Column) -> Column:
    """Check that a pattern is non-empty and compiles. ``rlike`` fails the job on invalid regex."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return (pattern != "") & compiled.isNotNull()


def pattern_clues(pattern: Column) -> Column:
    """Extract literal substrings for prefiltering; every match contains at least one of them.

    ``congo.*dem|zaire`` returns ``congo`` and ``zaire``. A substring search is much cheaper than
    evaluating the regex. Unsupported patterns, such as those with flags or nested groups, produce
    an empty string, which filters out nothing.
    """
    for wildcard in _WILDCARDS:
        pattern = regexp_replace(pattern, wildcard, ".")

    def get_longest_literal(alternative: Column) -> Column:
        literals = split(alternative, r"[.^$]")
        candidates = transform(
            literals, lambda text: struct(length(text), text.alias("text"))
        )
        return array_max(candidates)["text"]

    simplified = when(pattern.rlike(r"[\\()\[{?*+]"), "").otherwise(pattern)
    return transform(split(simplified, r"\|"), get_longest_literal)
