"""Tests that a decoding task's memory usage stays bounded regardless of file or record count."""

import tracemalloc

import pyarrow as pa
import pytest

from isopleth.deliveries import decoding, delimited, readers
from isopleth.deliveries.formats import YEAR_HEADER_PATTERN
from tests.files import deliveries


@pytest.mark.parametrize(
    ("record", "count"),
    [('"Niger"' + ",1.5" * 60, 12_000), ("NER", 40_000)],
    ids=["full", "short"],
)
def test_wide_csv_is_parsed_in_bounded_memory(record, count):
    content = "\n".join(
        [",".join(["code", *map(str, range(1960, 2020))]), *[record] * count]
    )
    chunks = delimited.read_csv(
        content.encode(),
        delimited.ColumnSelection({"code": 0}, wide=YEAR_HEADER_PATTERN),
    )
    tracemalloc.start()
    try:
        row_numbers = [chunk["row_no"] for chunk in chunks]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pa.concat_arrays(row_numbers).to_pylist() == list(range(1, count + 1))
    assert peak_bytes < 2**23


def test_task_receives_files_in_bounded_batches(spark, table, monkeypatch):
    oversized_batches = spark.sparkContext.accumulator(0)
    original_decode = decoding.decode_batches

    def track_batch_size(batch):
        oversized_batches.add(int(batch.nbytes > 2**22))
        return batch

    def decode_with_tracking(batches, **options):
        return original_decode(map(track_batch_size, batches), **options)

    monkeypatch.setattr(decoding, "decode_batches", decode_with_tracking)
    monkeypatch.setattr(readers, "spread", lambda files: files.coalesce(1))
    content = b"Year,HadCRUT5 (degC),Note\n2020,0.9," + b"x" * 200_000
    files = table("source_files", deliveries("temperature_csv", *[content] * 50))
    assert readers.read_kind(files, "temperature_csv").rows.count() == 50
    assert oversized_batches.value == 0
