"""Tests for source mixing order and how closely each prefix matches the target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import explode, expr, lit

from isopleth.llm import queries
from isopleth.llm.mixing import mix_sources
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, settings


def test_every_prefix_is_within_one_block_of_target_weights(table):
    # With these shares, sorting by deadline alone would let the first source run two blocks ahead.
    shares = {"a": 12, "b": 3, "c": 2, **dict.fromkeys("defghi", 1)}
    rows = [
        dict(doc_id=n, text=name, source=name)
        for name in [*shares, "unused"]
        for n in range(9)
    ]
    weights = {name: share / 7 for name, share in shares.items()}
    mixed_df = mix_sources(
        table(DOCUMENT_SCHEMA, rows), weights, block_size=1, total_size=60
    )
    schedule = mixed_df.orderBy("slot").collect()
    assert [row.source for row in schedule] == brute_force.earliest_deadline_first(
        shares, 60
    )
    source_counts = Counter()
    for n_slots, row in enumerate(schedule, 1):
        assert (
            row.release <= row.slot < row.deadline
            and row.epoch == source_counts[row.source] // 9
        )
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[s] - Fraction(share * n_slots, 23)) < 1
            for s, share in shares.items()
        )
    assert len({(row.source, row.epoch, row.doc_id) for row in schedule}) == 60


def test_long_tail_sources_follow_default_weights(table):
    sizes = {
        "large": 40_000,
        "medium": 25_000,
        **{f"small{n}": 1 + n % 3 for n in range(300)},
    }
    rows = [dict(doc_id=n, source=name, text="x") for name, n in sizes.items()]
    docs = table(DOCUMENT_SCHEMA, rows).withColumn(
        "doc_id", explode(expr("sequence(1, doc_id)"))
    )
    schedule = mix_sources(docs, block_size=1).orderBy("slot").collect()
    total = sum(size**0.7 for size in sizes.values())
    weights = {name: size**0.7 / total for name, size in sizes.items()}
    assert {row.source: row.target_weight for row in schedule} == pytest.approx(
        weights, rel=1e-9
    )
    assert [row.slot for row in schedule] == list(range(sum(sizes.values())))
    source_counts = Counter()
    for row in schedule:
        assert row.release <= row.slot < row.deadline
        assert weights[row.source] * row.slot - source_counts[row.source] < 1
        source_counts[row.source] += 1
        assert source_counts[row.source] - weights[row.source] * (row.slot + 1) < 1
    assert all(
        abs(source_counts[name] - weights[name] * len(schedule)) < 1 for name in sizes
    )


def test_equal_weight_sources_are_scheduled_round_robin(table):
    names = [f"{n:03}" for n in range(200)]
    docs = table(
        DOCUMENT_SCHEMA, [dict(doc_id=1, text="x", source=name) for name in names]
    )
    mixed_df = mix_sources(docs, block_size=1, total_size=500)
    assert_rows_equal(
        mixed_df.select("slot", "source"), [(n, names[n % 200]) for n in range(500)]
    )


def test_stream_offsets_are_contiguous_regardless_of_partitioning(
    spark, sample_dir, sample_texts
):
    mixed_rows = collect_rows(
        queries.source_mix(spark, sample_dir).select(
            "source", "stream_offset", "doc_id"
        )
    )
    assert {doc_id for *_, doc_id in mixed_rows} == set(sample_texts)
    next_offsets = Counter()
    for source, offset, doc_id in sorted(
        row for row in mixed_rows if row[1] is not None
    ):
        assert offset == next_offsets[source]
        next_offsets[source] += len(sample_texts[doc_id].encode())
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        single_partition_df = queries.source_mix(spark, sample_dir).select(
            "source", "stream_offset", "doc_id"
        )
        assert_rows_equal(single_partition_df, mixed_rows)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(table):
    rows = [
        {},
        dict(doc_id=1, text=""),
        *[dict(doc_id=2, text="x" * 10**6, source="s")] * 2,
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)),
        block_size=2,
        size=lit(1),
    )
    expected = [(None, None, 0), (1, None, 0), (2, "s", 1), (2, "s", 1)]
    assert_rows_equal(
        mixed_df.select("doc_id", "source", "slot", "size"),
        [(*r, "mine") for r in expected],
    )


def test_empty_input_returns_no_rows(table):
    assert collect_rows(mix_sources(table(DOCUMENT_SCHEMA, []))) == []


@pytest.mark.parametrize("weights", [{}, {"a": -1, "b": 2}, {"a": 1, "b": 10**6}])
def test_rejects_invalid_weights(table, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(
            table(DOCUMENT_SCHEMA, [dict(source="a"), dict(source="b")]), weights
        )
