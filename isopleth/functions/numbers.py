"""Column expressions for numeric parsing, rounding and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    rint,
    trim,
    try_divide,
    when,
)

from isopleth.functions.columns import column

THOUSAND, MILLION, BILLION = 1e3, 1e6, 1e9

# Validate against these patterns first, as a plain cast would also accept "1d", "nan" and "inf".
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def parse_decimal(text: str | Column) -> Column:
    """Parse a decimal string (sign and exponent allowed) as a double; null if invalid."""
    text = column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: str | Column, dtype: str = "int") -> Column:
    """Parse digits with an optional sign as an integer; null if invalid or out of range."""
    text = column(text)
    return when(text.rlike(_INTEGER), text.try_cast(dtype))


def parse_as(text: str | Column, dtype: str) -> Column:
    """Parse a string as ``dtype``; null if invalid."""
    if dtype in ("int", "bigint"):
        return parse_integer(text, dtype)
    return parse_decimal(text) if dtype == "double" else column(text).try_cast(dtype)


def parse_whole_number(text: str | Column, dtype: str = "bigint") -> Column:
    """Parse an integer from a spreadsheet cell, which may store 1500 as ``1500.0`` or ``1.5E3``."""
    return coalesce(
        parse_integer(text, dtype), cast_integer(parse_decimal(text), dtype)
    )


def parse_number_lenient(text: str | Column, strip_minus: bool = False) -> Column:
    """Parse a number with thousands separators and padding; null if malformed (e.g. ``n/a``).

    ``strip_minus`` removes every hyphen first. This suits levels such as GDP, where a hyphen is
    only ever a placeholder, but it drops the sign of rates and balances.
    """
    return parse_decimal(_remove_characters(text, ",-" if strip_minus else ","))


def is_malformed_number(text: str | Column) -> Column:
    """Check whether a value is non-blank but cannot be parsed as a number. Never returns null."""
    is_populated = coalesce(_remove_characters(text, ",") != "", lit(False))
    return is_populated & parse_number_lenient(text).isNull()


def parse_number_strict(text: str | Column) -> Column:
    """Parse a number with thousands separators, returning null for blanks.

    A malformed value fails the job with an error that quotes the value.
    """
    message = concat(lit("not a number: '"), column(text), lit("'"))
    return when(is_malformed_number(text), raise_error(message)).otherwise(
        parse_number_lenient(text)
    )


def round_half_even(value: str | Column, places: int = 0) -> Column:
    """Scale, round half to even and scale back, matching NumPy (1.015 rounds to 1.01).

    ``bround`` rounds the decimal representation instead, which would change published figures.
    """
    scale = 10.0 ** abs(places)
    if places < 0:
        return rint(column(value) / scale) * scale
    return rint(column(value) * scale) / scale


def rescale(value: str | Column, unit: float = 1.0, to: float = 1.0) -> Column:
    """Convert an amount from ``unit`` (e.g. ``THOUSAND``) to the target unit ``to``."""
    return column(value) * (unit / to) if unit >= to else column(value) / (to / unit)


def cast_integer(value: str | Column, dtype: str = "bigint") -> Column:
    """Cast to an integer, truncating towards zero; null if the value is null or out of range."""
    return column(value).try_cast(dtype)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """Return ``part / whole * 100``, or null if ``whole`` is zero or null."""
    return try_divide(column(part), column(whole)) * 100


def share_of_parts(part: str | Column, rest: str | Column) -> Column:
    """Return ``part`` as a percentage of ``part + rest``."""
    return percent_of(part, column(rest) + column(part))


def percent_change(start: str | Column, end: str | Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null if ``start`` is zero or null."""
    return percent_of(column(end) - column(start), start)


def total(value: str | Column) -> Column:
    """Sum a column, treating nulls as zero."""
    return coalesce(F.sum(column(value)), lit(0))


def _remove_characters(text: str | Column, characters: str) -> Column:
    cleaned = column(text)
    for character in characters:
        cleaned = replace(cleaned, lit(character))
    return trim(cleaned)
