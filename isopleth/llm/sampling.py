"""Size-limited sampling of labelled texts for training the small classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from isopleth.llm.frames import materialize
from isopleth.operators.joins import lookup_join


def collect_balanced_sample(
    docs: DataFrame, labels: DataFrame | None, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct (``text``, ``label``) pairs, within ``max_bytes`` of text.

    Labels are joined from ``labels`` on ``doc_id``, or read from ``docs`` if ``labels`` is None.
    Classes are sampled about equally until they run out of examples, and texts are never truncated.
    ``population`` holds the class size before sampling. Selection is by text hash, so the sample
    and its order are independent of ids and partitioning. Unlabelled rows are dropped, and null
    text is treated as empty.
    """
    text = coalesce("text", lit(""))
    text_hash = xxhash64(text).alias("draw")
    n_bytes = octet_length(text).alias("bytes")
    if labels is None:
        candidates = docs.select(text_hash, n_bytes, "label")
    else:
        candidates = lookup_join(
            docs.select(text_hash, n_bytes, "doc_id"), labels, "doc_id", how="inner"
        )
    candidates = (
        candidates.select("draw", "bytes", "label")
        .dropna()
        .where(col("bytes") <= max_bytes)
    )
    candidates = materialize(candidates.distinct(), "examples")

    label_counts = candidates.groupBy("label").agg(count("*").alias("population"))
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("population")
    ranked = lookup_join(candidates, label_counts, "label").orderBy(
        approx_rank, "draw", "label"
    )
    ranked = ranked.limit(max_rows).toArrow()
    selected = ranked.slice(
        0, np.searchsorted(np.cumsum(ranked["bytes"]), max_bytes, "right")
    )
    selected = broadcast(docs.sparkSession.createDataFrame(selected))
    sample = (
        docs.select(text_hash, text.alias("text"))
        .join(selected, "draw")
        .distinct()
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")])
