"""Cutting byte spans out of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Half-open ranges of UTF-8 bytes, ordered and apart.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_spans_from_bytes(text: str | Column, spans: str | Column) -> Column:
    """Exactly the bytes that no span covers. A null text has none, and null spans cover none."""

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_uncovered_segments(texts, removed)), pa.binary()
        )

    return arrow_udf(cut, "binary")(text, spans)


def remove_spans_from_text(text: str | Column, spans: str | Column) -> Column:
    """The text that no span covers. A character that lost some of its bytes goes altogether."""

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = _iter_uncovered_segments(texts, removed)
        joined = [
            "".join(part.decode(errors="ignore") for part in parts) for parts in kept
        ]
        return pa.array(
            joined, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    # Marked like this, the cut is not repeated inside each later filter on the text.
    return arrow_udf(cut, "string").asNondeterministic()(text, spans)


def _iter_uncovered_segments(texts: pa.Array, removed: pa.Array):
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    for text, spans in zip(raw, removed.to_pylist(), strict=True):
        edges = [
            0,
            *(edge for span in spans or () for edge in span.values()),
            len(text),
        ]
        yield [
            text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
        ]
