"""Write web pages to WARC archives with payload deduplication, and read them back.

Each task writes its own files. Spark commits a manifest table listing the files from successful
task attempts, and readers load only those files, so task retries never duplicate records.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    regexp_replace,
    sha2,
    struct,
    substr,
    timestamp_add,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fantally.llm.batches import Batches, encode_utf8
from fantally.llm.warc_records import decode_records, encode_record, http_payload
from fantally.sources import storage
from fantally.sources.task_files import resolve_uri, new_file, make_unique_uri

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_LISTING_SCHEMA = "file string, records bigint, bytes bigint"
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 64
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    ``response`` and the rest are ``revisit`` records that refer to it. Smaller payloads are always
    responses. Output rolls over to a new file at ``file_bytes``, and payloads are never truncated.

    Null html becomes an empty payload, a null URL ``about:blank``, and a null timestamp the Unix
    epoch. Spaces and control characters in URLs are percent-encoded. Null ids sort lowest, and ties
    go to the greater URL, then timestamp. Duplicate rows are all written, as identical records.
    Other columns are ignored. Empty input produces no archives. Writing fails if the folder already
    contains archives.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, folder)
    storage.make_folder(spark, folder)
    micros = zeroifnull(unix_micros(captured_at))
    utc_time = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
    )
    payload = encode_utf8("html")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    with storage.saved_steps(spark, "warc") as save:
        originals = save(
            captures.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("capture").alias("original"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        records = captures.join(originals, "content", "left")
        records = records.select("capture", "original", "payload")
        write_partition = partial(_write_files, folder=folder, file_bytes=file_bytes)
        return storage.materialize_iteration(
            records.mapInArrow(write_partition, _LISTING_SCHEMA), f"{folder}/listing"
        )


def _write_files(batches: Batches, folder: str, file_bytes: int) -> Batches:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for first_row in rows:
        uri = make_unique_uri(folder, ".warc.gz")
        num_records = 0
        num_bytes = 0
        with new_file(uri) as stream:
            for row in itertools.chain([first_row], rows):
                num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                    _record(**row)
                )
                if num_bytes >= file_bytes:
                    break
        manifest_entry = {
            "file": uri.rpartition("/")[2],
            "records": num_records,
            "bytes": num_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a record's id, URI and date. The id is content-derived, so any task can compute it."""
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, repr([*capture.values(), digest]))
    uri = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), capture["url"])
    return f"<{record_uuid.urn}>", uri, capture["date"]


def _record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original not in (None, capture)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _record_identity(capture, digest),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not is_revisit:
        return encode_record(fields, _HTTP_HEAD % len(payload) + payload)
    refers_to_fields = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    fields.update(zip(refers_to_fields, _record_identity(original, digest)))
    return encode_record(
        fields | {"WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}, _HTTP_HEAD % len(payload)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records that ``write_archives`` wrote to a folder.

    The columns are ``file``, ``offset``, ``length``, ``record_type``, ``record_id``,
    ``refers_to_record``, ``url``, ``captured_at``, ``page_id`` and ``payload``, which is null for
    revisit records. A corrupt file fails the job.
    """
    folder = storage.qualify_path(spark, folder)
    return _read_listed_files(
        spark.read.schema(_LISTING_SCHEMA).parquet(f"{folder}/listing"), folder
    )


def read_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc.gz`` files under a folder, from any crawler, like ``read_archives``.

    Each record must be a separate gzip member, as is standard. ``file`` is the path relative to the
    folder, and ``page_id`` is null unless the record has that field. The result is empty if no
    files match.
    """
    folder = storage.qualify_path(spark, folder)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    relative_path = substr("path", lit(len(folder) + 2)).alias("file")
    records = _read_listed_files(
        reader.load(folder, "binaryFile").select(relative_path), folder
    )
    # Some WARC 1.0 writers wrap the URI in angle brackets.
    return records.withColumn("url", regexp_replace("url", r"\A<(.*)>\z", "$1"))


def _read_listed_files(manifest: DataFrame, folder: str) -> DataFrame:
    files = manifest.select("file").repartitionByRange(max(manifest.count(), 1), "file")
    records = files.mapInArrow(
        partial(_read_files, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
    )
    types = {"captured_at": "timestamp", "page_id": "bigint"}
    return records.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def _read_files(batches: Batches, folder: str) -> Batches:
    records, num_bytes = [], 0
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        for record in _read_file(folder, name):
            records.append(record)
            num_bytes += record["length"] + len(record["payload"] or b"")
            if num_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, num_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_file(folder: str, name: str) -> Iterator[dict]:
    file_system, path = resolve_uri(f"{folder}/{name}")
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for offset, length, fields, block in decode_records(stream):
            if (record_type := fields.get("warc-type")) in ("response", "revisit"):
                yield {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_type": record_type,
                    "record_id": fields.get("warc-record-id"),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "url": fields.get("warc-target-uri"),
                    "captured_at": fields.get("warc-date"),
                    "page_id": fields.get("page-id"),
                    "payload": (
                        http_payload(block) if record_type == "response" else None
                    ),
                }
