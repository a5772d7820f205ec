"""Column expressions for decoding and cleaning strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    startswith,
    substr,
    try_validate_utf8,
    when,
)


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping any byte order mark (BOM); null if invalid."""
    has_bom = startswith(content, lit(b"\xef\xbb\xbf"))
    body = when(has_bom, substr(content, lit(4))).otherwise(content)
    return try_validate_utf8(body.cast("string"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
