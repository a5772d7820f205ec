"""Fuzz tests: corrupt files must not fail a job or parse differently from the reference readers."""

import io
from random import Random
from zipfile import ZipFile

import pytest

from isopleth.deliveries import delimited
from isopleth.deliveries.formats import get_data_rows, get_diagnoses
from isopleth.deliveries.kinds import KINDS
from tests import plain_readers
from tests.files import (
    archive,
    deliveries,
    build_disaster_workbook,
    build_index_archive,
)
from tests.support import assert_rows_equal, collect_rows


def corrupt_bytes(content, rng, alphabet):
    corrupted = bytearray(content)
    for _ in range(rng.randint(1, 4)):
        offset = rng.randint(0, len(corrupted))
        corrupted[offset : offset + rng.randint(0, 1)] = rng.choice(alphabet)
    return bytes(corrupted)


@pytest.mark.parametrize(
    ("kind", "content", "alphabet"),
    [
        (
            "panel_csv",
            b'iso_code,country,year,co2,co2_per_capita\nA,"B, ""C""",2000,1.5,2\r\n'
            + b"D,E,1,,3\n" * 9,
            [
                b"",
                b'"',
                b'""',
                b",",
                b"\n",
                b"\r",
                b" ",
                b"\\",
                b"e",
                b"\0",
                b"\xc2\x85",
                b"\xe9",
            ],
        ),
        (
            "geometry_json",
            b'[["g", "c"],\n ["shape one", "AAA"], [null, "BBB"]]',
            [
                b"",
                b'"',
                b",",
                b" ",
                b"\n",
                b"\\",
                b"]",
                b"'",
                b"/",
                b"\t",
                b"\xe9",
                b"\xc3\xa9",
            ],
        ),
    ],
    ids=["csv", "json"],
)
def test_corrupt_text_parsing_matches_standard_library(table, kind, content, alphabet):
    rng = Random(0)
    files = deliveries(
        kind, *(corrupt_bytes(content, rng, alphabet) for _ in range(3000))
    )
    expected = {
        file["file_id"]: plain_readers.read(kind, file["content"]) for file in files
    }
    decoded_df = KINDS[kind].decode(table("source_files", files))
    expected_statuses = [(file_id, status) for file_id, (status, _) in expected.items()]
    assert_rows_equal(
        get_diagnoses(decoded_df).select("file_id", "status"), expected_statuses
    )
    expected_rows = [
        (file_id, *row) for file_id, (_, rows) in expected.items() for row in rows
    ]
    assert_rows_equal(get_data_rows(decoded_df).drop("path"), expected_rows)


@pytest.mark.parametrize(
    ("kind", "content"),
    [
        ("index_zip", build_index_archive()),
        ("disaster_xlsx", build_disaster_workbook([2020, "Flood", "NER", 5])),
    ],
    ids=["archive", "workbook"],
)
def test_reports_status_for_every_corrupt_archive_and_workbook(table, kind, content):
    rng = Random(0)
    original_zip = ZipFile(io.BytesIO(content))
    members = {name: original_zip.read(name) for name in original_zip.namelist()}
    contents = [
        corrupt_bytes(content, rng, [bytes([n]) for n in range(256)])
        for _ in range(2000)
    ]
    for name in rng.choices(list(members), k=2000):
        corrupt_member = corrupt_bytes(
            members[name], rng, [b"", b"9" * 12, b"-", b"x", b" ", b"\xff"]
        )
        contents.append(archive(members | {name: corrupt_member}))
    decoded_df = KINDS[kind].decode(table("source_files", deliveries(kind, *contents)))
    statuses = [row[2] for row in collect_rows(decoded_df) if row[2]]
    assert len(statuses) == len(contents) and {"ok", "damaged"} <= set(statuses)


@pytest.mark.parametrize("block_size", [1, 7])
def test_parsing_is_independent_of_chunk_boundaries(monkeypatch, block_size):
    monkeypatch.setattr(delimited, "CHUNK_BYTES", block_size)
    rng = Random(0)
    selection = delimited.ColumnSelection({"b": "b"})

    def collect_cells(chunks, index_col):
        return [
            pair
            for c in chunks
            for pair in zip(c[index_col].to_pylist(), c["b"].to_pylist())
        ]

    for _ in range(300):
        text = "a,b\r\n" + "".join(rng.choices([*'x,,"\r\n', "\r\n"], k=40))
        records = plain_readers.records(text.encode())[1:]
        expected = [
            (n, [*record, ""][1] or None) for n, record in enumerate(records, 1)
        ]
        assert (
            collect_cells(delimited.read_csv(text.encode(), selection), "row_no")
            == expected
        )
        lines = enumerate((line.split(",") for line in text.split("\r\n")[1:]), 2)
        expected = [(n, fields[1] or None) for n, fields in lines if len(fields) == 2]
        assert (
            collect_cells(
                delimited.read_lines(text.encode(), selection, ",", "\r\n"), "line_no"
            )
            == expected
        )
