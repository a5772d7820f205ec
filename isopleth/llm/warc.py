"""Write web pages to WARC 1.1 archives (ISO 28500) and read them back through an index.

Each record is a separate gzip member, so it can be fetched by offset. Payloads are deduplicated:
the page with the smallest id is written as a ``response`` record and the rest as ``revisit``
records. Each task writes its archives directly to shared storage and emits one sorted run of
captures per archive, which ``captures.merge_runs`` merges into a single index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    expr,
    isnull,
    lit,
    md5,
    sha1,
    struct,
    timestamp_add,
    unix_seconds,
)

from isopleth.llm.captures import CAPTURE_SCHEMA, SORT_COLUMNS
from isopleth.llm.frames import arrow_schema, materialize
from isopleth.llm.kernels.arrays import split_by_bytes
from isopleth.llm.urls import url_key
from isopleth.operators.joins import null_safe_join
from isopleth.storage.folders import list_names, qualify_path

Batches = Iterator[pa.RecordBatch]

_GZIP_WBITS = 31  # The zlib wbits value that selects the gzip format.
_DOUBLE_CRLF = b"\r\n\r\n"
_URI_SAFE_CHARS = "%!#$&'()*+,/:;=?@[]"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_CHUNK_BYTES = 2**23
_RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_id string, record_type string, "
    "original_id string, payload binary, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` to a new or empty folder and return the capture runs.

    ``captured_at`` names a timestamp column; omitted or null timestamps default to the Unix epoch.
    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Rows are deduplicated on these four columns. Payloads smaller than ``min_revisit_bytes`` are
    always stored in full. Executors access the folder through PyArrow filesystems.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    epoch_seconds = (
        coalesce(unix_seconds(captured_at), lit(0)) if captured_at else lit(0)
    )
    timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    records = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", sha1("payload"))
    record_key = concat_ws(
        " ", "sha1", "captured_at", expr("nvl(string(page_id), '')"), "url"
    )
    records = records.withColumn("record_id", md5(record_key))

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_partition = partial(
        _write, folder=qualify_path(spark, folder), limit=archive_bytes
    )
    runs = (
        records.repartition(n_partitions, "record_id")
        .join(_find_revisits(records, min_revisit_bytes), "record_id", "left")
        .sortWithinPartitions("record_id")
        .withColumn("url_key", url_key("url"))
        .mapInArrow(
            partial(write_partition, fields=arrow_schema(CAPTURE_SCHEMA)),
            CAPTURE_SCHEMA,
        )
    )
    return materialize(runs, "runs")


def read_records(captures: DataFrame) -> DataFrame:
    """Read the WARC records for the given index rows, e.g. all captures of one URL.

    All columns are read from the archives. Response records include a ``payload``, and the read
    fails if it does not match the stored digest. Revisit records have a null payload and reference
    their response through ``original_id``.
    """
    chunk_id = expr(f"offset DIV {_MAX_CHUNK_BYTES}")
    locations = captures.select("archive", "offset", "length")
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = locations.repartition(
        n_partitions, "archive", chunk_id
    ).sortWithinPartitions("archive", "offset")
    return locations.mapInArrow(
        partial(_read_record_batches, fields=arrow_schema(_RECORD_SCHEMA)),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, value_col: str = "payload") -> DataFrame:
    """Fill each revisit's ``value_col`` from its response, and add that page's id as ``refers_to``."""
    records = materialize(records, "records")
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("stored_in"),
        col("page_id").alias("refers_to"),
        col(value_col),
    )
    keyed = records.drop(value_col).withColumn(
        "stored_in", coalesce("original_id", "record_id")
    )
    resolved = null_safe_join(keyed, responses, "stored_in", how="left").drop(
        "stored_in"
    )
    return resolved.withColumn("refers_to", expr("nvl2(original_id, refers_to, NULL)"))


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each record with a duplicate payload of at least ``min_bytes`` to its ``original``."""
    eligible = materialize(
        records.where(F.length("payload") >= min_bytes).drop("payload"), "digests"
    )
    capture = struct(isnull("page_id"), "page_id", "captured_at", "url", "record_id")
    originals = eligible.groupBy("sha1").agg(
        F.min(capture).alias("original"), count("*").alias("n")
    )
    revisits = null_safe_join(eligible, originals.where("n > 1"), "sha1")
    revisits = revisits.where("record_id != original.record_id").select(
        "record_id", "original"
    )
    return materialize(revisits.distinct(), "revisits")


def _write(batches: Batches, folder: str, limit: int, fields: pa.Schema) -> Batches:
    """Write a partition to WARC files and yield a sorted run of captures for each file.

    The files depend only on the task's rows, so retries overwrite them idempotently.
    """
    filesystem, directory = FileSystem.from_uri(folder)
    rows = (
        row
        for chunk in split_by_bytes(batches, "payload", _MAX_CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    records = (next(group) for _, group in groupby(rows, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        filename = f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        temp_path, run = f"{directory}/.{filename}.{uuid.uuid4().hex}", []
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as out:
            offset = out.write(_encode_warcinfo(filename, first_record["captured_at"]))
            for record in chain([first_record], records):
                length = out.write(_encode_record(record))
                run.append(
                    record | {"payload": None, "offset": offset, "length": length}
                )
                if (offset := offset + length) >= limit:
                    break
        filesystem.move(temp_path, f"{directory}/{filename}")
        run.sort(key=itemgetter(*SORT_COLUMNS))
        index_rows = [
            row | {"archive": f"{folder}/{filename}", "place": n}
            for n, row in enumerate(run)
        ]
        yield pa.RecordBatch.from_pylist(index_rows, fields)


def _encode_warcinfo(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename + date).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: isopleth\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(record: dict) -> bytes:
    payload = record["payload"]
    original = record["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.UUID(record['record_id']).urn}>",
        "WARC-Date": record["captured_at"],
        "WARC-Target-URI": quote(record["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["sha1"])).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if record["page_id"] is not None:
        headers["Page-ID"] = record["page_id"]
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": f"<{uuid.UUID(original['record_id']).urn}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _build_gzip_member(
        headers,
        http_header % len(payload) + _DOUBLE_CRLF + (b"" if original else payload),
    )


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _DOUBLE_CRLF + block + _DOUBLE_CRLF, 4, _GZIP_WBITS
    )


def _read_record_batches(batches: Batches, fields: pa.Schema) -> Batches:
    locations = (row for batch in batches for row in batch.to_pylist())
    chunks = groupby(
        locations,
        lambda location: (location["archive"], location["offset"] // _MAX_CHUNK_BYTES),
    )
    for (archive, _), (*chunk,) in chunks:
        start, end = chunk[0]["offset"], chunk[-1]["offset"] + chunk[-1]["length"]
        filesystem, path = FileSystem.from_uri(archive)
        with filesystem.open_input_file(path) as file:
            data = memoryview(file.read_at(end - start, start))
        members = (
            data[location["offset"] - start :][: location["length"]]
            for location in chunk
        )
        yield pa.RecordBatch.from_pylist(list(map(_decode_record, members)), fields)


def _decode_record(member: memoryview) -> dict:
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_DOUBLE_CRLF)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(_DOUBLE_CRLF)[2]
        if hashlib.sha1(payload).digest() != base64.b32decode(digest):
            raise ValueError(f"{headers['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "original_id": headers.get("WARC-Refers-To"),
        "payload": payload,
        "payload_digest": digest,
    }
