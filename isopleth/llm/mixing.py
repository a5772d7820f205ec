"""Interleave sources so that every prefix of the mix matches the target weights.

Each source is shuffled into a stream and split into equal-sized blocks. Under proportionate-fair
scheduling (Baruah, Cohen, Plaxton and Varvel, 1996), block ``j`` of a source with weight ``w`` is
released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Assigning each slot
to the released block with the earliest deadline meets all deadlines, so after any ``t`` slots the
source is less than one block away from ``w * t``.

Weights are converted to integer shares, so the schedule is periodic, with a period equal to the sum
of the shares. It is computed for one period or the length of the mix, whichever is shorter, and
documents are mapped to slots with arithmetic and a join.
This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from isopleth.llm.frames import KEY_COLUMNS, join_results, select_with_key, materialize
from isopleth.operators.joins import null_safe_join

MAX_PERIOD = 100_000

_SLOTS_PER_FRAME = 62  # Slots that are assigned together, tracked in a single bitmask.
_FRAMES_PER_SEGMENT = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_size: int = 32_768,
    total_size: int | None = None,
    size: Column | None = None,
    exponent: float = 0.7,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row per document occurrence in the mix. Sort by ``slot`` and ``stream_offset``.

    ``weights`` need not be normalized, and sources without a weight are excluded. By default, each
    source is weighted by its size raised to ``exponent``. ``total_size`` is the size of the mix and
    defaults to the corpus size. Sources with too little data are repeated, with ``epoch`` counting
    from 0, and those with too much are randomly downsampled. ``size`` is the document size
    expression and defaults to the text length in bytes.

    Documents are never split: each belongs to the ``block`` in which it starts. The output includes
    that block's ``release`` and ``deadline`` and the source's ``target_weight``. Null or empty text
    has size 1, a null source is treated as a regular source, and duplicate rows share one offset.
    With ``keep_unused``, rows not selected for the mix are also returned, with a null slot.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    size = octet_length("text") if size is None else size
    doc_sizes = select_with_key(
        docs, "source", greatest(size.cast("long"), lit(1)).alias("size")
    )
    streams = _assign_stream_offsets(
        doc_sizes.groupBy(*KEY_COLUMNS, "source").agg(F.sum("size").alias("size")), seed
    )
    source_lengths = streams.groupBy("source").agg(F.sum("size").alias("length"))
    if weights is None:
        shares = _compute_temperature_shares(source_lengths, exponent)
    else:
        shares = null_safe_join(
            source_lengths, _compute_exact_shares(docs.sparkSession, weights), "source"
        )
    shares = materialize(shares, "shares")

    period, corpus_size = (
        n or 1 for n in shares.agg(F.sum("share"), F.sum("length")).first()
    )
    if weights is not None and period > MAX_PERIOD:
        raise ValueError(
            f"the weights repeat only after {period} slots; round or group them"
        )
    n_slots = -(-(corpus_size if total_size is None else total_size) // block_size)

    schedule = materialize(
        build_schedule(shares, period, max(min(period, n_slots), 1)), "timetable"
    )
    max_stream_length = f"(({n_slots}BD * share) DIV {period} + 1) * {block_size}"
    blocks = (
        null_safe_join(streams, shares, "source")
        .withColumn(
            "epoch", explode(expr(f"sequence(0L, ({max_stream_length}) DIV length)"))
        )
        .withColumn("stream_offset", expr("epoch * length + start"))
        .withColumn("block", expr(f"stream_offset DIV {block_size}"))
        .withColumn("turn", expr("block % share"))
    )
    scheduled = null_safe_join(blocks, schedule, ["source", "turn"]).selectExpr(
        *KEY_COLUMNS,
        "source",
        f"try_add(try_multiply(block DIV share, {period}), slot) AS slot",
        "stream_offset",
        "epoch",
        "block",
        *_release_and_deadline("block", period),
        f"share / {period} AS target_weight",
    )
    how = "left" if keep_unused else "inner"
    return join_results(
        docs, scheduled.where(col("slot") < n_slots), how, also=["source"]
    )


def build_schedule(shares: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Assign a ``source`` and ``turn`` to each ``slot`` below ``n_slots``, earliest deadline first.

    Ties are broken by descending share, then by ascending source name. Slots are processed in
    segments, with pending blocks carried over to the next segment, so no row holds more than one
    segment plus about one block per source.
    """
    spark = shares.sparkSession
    n_sources = max(shares.count(), 1)
    rank = row_number().over(Window.orderBy(desc("share"), "source")) - 1
    ranked = shares.select("source", "share", rank.alias("rank"))
    turn_expr = f"explode(sequence(0L, ({n_slots}BD * share - 1) DIV {period})) AS turn"
    blocks = (
        ranked.selectExpr("rank", "share", turn_expr)
        .selectExpr(
            "rank",
            f"turn * {n_sources} + rank id",
            *_release_and_deadline("turn", period),
        )
        .selectExpr(
            f"release DIV {_SLOTS_PER_FRAME} frame",
            "struct(deadline, rank, release, id) block",
        )
    )
    n_frames = -(-n_slots // _SLOTS_PER_FRAME)
    frames = blocks.unionByName(
        spark.range(n_frames).toDF("frame"), allowMissingColumns=True
    )
    frames = materialize(
        frames.groupBy("frame").agg(collect_list("block").alias("new")), "frames"
    )

    segments = []
    pending = frames.where("frame = 0").select(F.slice("new", 1, 0).alias("waiting"))
    initial_state = struct("waiting", array().cast("array<long>").alias("log"))
    for first_frame in range(0, n_frames, _FRAMES_PER_SEGMENT):
        segment = frames.where(
            col("frame").between(first_frame, first_frame + _FRAMES_PER_SEGMENT - 1)
        )
        segment = segment.agg(
            sort_array(collect_list(struct("frame", "new"))).alias("frames")
        )
        segment = segment.crossJoin(pending).select(
            aggregate("frames", initial_state, _assign_frame_slots).alias("state")
        )
        segment = materialize(segment, "leg")
        pending = segment.select("state.waiting")
        slot_log = segment.select(posexplode("state.log").alias("slot", "id"))
        segments.append(
            slot_log.selectExpr(
                f"slot + {first_frame * _SLOTS_PER_FRAME}L AS slot", "id"
            )
        )
    assignments = reduce(DataFrame.union, segments).where(col("slot") < n_slots)
    assignments = assignments.selectExpr(
        f"id % {n_sources} AS rank", f"id DIV {n_sources} AS turn", "slot"
    )
    return assignments.join(ranked, "rank").select("source", "turn", "slot")


def _release_and_deadline(block_col: str, period: int) -> list[str]:
    """Return release and deadline SQL expressions, using decimals to avoid 64-bit overflow."""
    return [
        f"{block_col} * {period}BD DIV share AS release",
        f"(({block_col} + 1) * {period}BD + share - 1) DIV share AS deadline",
    ]


def _assign_frame_slots(state: Column, frame: Column) -> Column:
    """Assign blocks, in deadline order, to the frame's first free slot at or after their release."""

    def assign_slot(acc: Column, block: Column) -> Column:
        release_offset = greatest(
            block["release"] - frame["frame"] * _SLOTS_PER_FRAME, lit(0)
        ).cast("int")
        eligible_mask = acc["free"].bitwiseAND(
            call_function("shiftleft", expr("-1L"), release_offset)
        )
        slot_bit = eligible_mask.bitwiseAND(-eligible_mask)
        updated = struct(
            (acc["free"] - slot_bit).alias("free"),
            array_append(acc["bits"], slot_bit).alias("bits"),
            array_append(acc["ids"], block["id"]).alias("ids"),
        )
        return when(eligible_mask != 0, updated).otherwise(acc)

    def build_next_state(acc: Column) -> Column:
        released = concat(state["waiting"], frame["new"])
        pending = F.filter(
            released, lambda block: ~array_contains(acc["ids"], block["id"])
        )
        assigned = sort_array(map_entries(map_from_arrays(acc["bits"], acc["ids"])))
        slot_log = concat(state["log"], assigned["value"])
        return struct(sort_array(pending).alias("waiting"), slot_log.alias("log"))

    # All pending blocks are already released, so only the first _SLOTS_PER_FRAME can get a slot.
    queue = sort_array(
        concat(F.slice(state["waiting"], 1, _SLOTS_PER_FRAME), frame["new"])
    )
    empty_array = array().cast("array<long>")
    initial_acc = struct(
        lit(2**_SLOTS_PER_FRAME - 1).alias("free"),
        empty_array.alias("bits"),
        empty_array.alias("ids"),
    )
    return aggregate(queue, initial_acc, assign_slot, build_next_state)


def _assign_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Order each source by a hash and compute each document's ``start`` offset in that stream.

    The running total is computed within narrow hash ranges and added to the total of the preceding
    ranges, so no task holds a whole source. The result does not depend on the number of ranges.
    """
    range_bits = (
        int(
            doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 2
    )
    hashed = doc_sizes.withColumn("draw", xxhash64(*KEY_COLUMNS, lit(seed)))
    hashed = materialize(
        hashed.withColumn("range", shiftright("draw", 64 - range_bits)), "draws"
    )

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("size")

    range_totals = hashed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_offsets = range_totals.select(
        "source", "range", sum_preceding_sizes(["source"], ["range"]).alias("base")
    )
    local_offsets = hashed.withColumn(
        "within", sum_preceding_sizes(["source", "range"], ["draw", *KEY_COLUMNS])
    )
    offsets = null_safe_join(local_offsets, range_offsets, ["source", "range"])
    return materialize(
        offsets.selectExpr(*KEY_COLUMNS, "source", "size", "base + within AS start"),
        "streams",
    )


def _compute_temperature_shares(
    source_lengths: DataFrame, exponent: float
) -> DataFrame:
    """Compute shares as precisely as a 64-bit sum allows, so the smallest source keeps its weight."""
    weight = F.pow("length", lit(exponent))
    scale = source_lengths.agg(2**62 / count("*") / F.max(weight)).scalar()
    return source_lengths.withColumn("share", ceil(weight * scale))


def _compute_exact_shares(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Convert weights to the smallest integer shares with the same ratios."""
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("weights must not be negative, and one must be positive")
    total = sum(weights.values())
    ratios = {
        name: Fraction(w / total).limit_denominator(10**7)
        for name, w in weights.items()
        if w
    }
    scale = math.lcm(*(ratio.denominator for ratio in ratios.values()))
    rows = (
        struct(lit(name).cast("string"), lit(int(ratio * scale)).cast("long"))
        for name, ratio in ratios.items()
    )
    return spark.range(1).select(inline(array(*rows))).toDF("source", "share")
