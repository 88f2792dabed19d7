"""Read, write and deduplicate web archives (WARC 1.1), replacing duplicate payloads with revisit records.

Records are DataFrames that follow `RECORD_SCHEMA`, so existing archives can be read, deduplicated and rewritten.
Only headers are shuffled by digest; payloads are never shuffled for comparison with their duplicates.
"""

import base64
import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.errors import InputError
from hearthline.llm.batches import SLICE_BYTES, slice_batches
from hearthline.llm.corpus import deduplicate_by_id, to_utf8_bytes
from hearthline.operators.skew import MAX_BROADCAST_ROWS
from hearthline.sources import folders

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "original_url": pa.string(),
        "original_date": pa.string(),
        "content_type": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

# Maps columns to WARC header fields. WARC-Page-ID is specific to this library; readers ignore unknown fields.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SUFFIX = ".warc.gz"
_PART_FILE_GLOB = "part-*.txt"
_IDS_PER_FILTER_WORD = 4


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each page, dated `captured_at` or now, with the full UTF-8 `html` as its payload.

    Null `html` is treated as empty, and a missing `url` defaults to a URN based on the page id. Null and duplicate
    `page_id` values are handled by `deduplicate_by_id`. Empty input returns no records. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    unique_pages = deduplicate_by_id(pages, "page_id", "html").select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html")
    )
    columns = {
        "record_type": lit("response"),
        "record_id": _generate_record_id(col("page_id")),
        "date": lit(date),
        "url": expr("coalesce(nullif(url, ''), 'urn:page:' || page_id)"),
        "payload_digest": sha1("html"),
        **dict.fromkeys(
            ["original_id", "original_url", "original_date"], lit(None).cast("string")
        ),
        "content_type": lit("application/http; msgtype=response"),
        "http_headers": concat(
            lit(_HTTP_HEADERS), F.length("html"), lit(_BLANK_LINE.decode())
        ).cast("binary"),
        "payload": col("html"),
    }
    return unique_pages.withColumns(columns).select(*RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_bytes: int = 1_000) -> DataFrame:
    """Convert responses with a duplicate payload of at least `min_bytes` bytes into revisit records.

    The response with the largest `page_id`, then `record_id`, is kept. A revisit gets a new id, keeps its HTTP
    headers and drops its payload. Payloads are compared by SHA-256, since SHA-1 is vulnerable to collision attacks.
    Other record types and responses referenced by an existing revisit are left unchanged.

    A Bloom filter limits the join to candidate revisits, so other payloads are not shuffled.
    """
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    content_hash = when(is_eligible, unhex(sha2("payload", 256))).alias("content")
    headers = records.select(
        content_hash, "page_id", "record_id", "url", "date", "original_id"
    )
    with folders.Scratch(records.sparkSession, "headers") as scratch:
        headers = scratch.table(headers, "headers")
        responses = headers.where("content IS NOT NULL")
        original = F.max(struct("page_id", "record_id", "url", "date")).alias(
            "original"
        )
        duplicate_groups = (
            responses.groupBy("content")
            .agg(original, count("*").alias("copies"))
            .where("copies > 1")
        )
        referenced_ids = (
            headers.selectExpr("original_id AS record_id").dropna().distinct()
        )
        revisits = folders.materialize(
            responses.join(scratch.table(duplicate_groups, "originals"), "content")
            .where("record_id != original.record_id")
            .join(referenced_ids, "record_id", "left_anti")
            .groupBy("record_id")
            .agg(F.max("original").alias("original")),
            "revisits",
        )
    revisit_columns = {
        "record_type": lit("revisit"),
        "record_id": _generate_record_id(col("record_id")),
        "payload_digest": sha1("payload"),
        "original_id": col("original.record_id"),
        "original_url": col("original.url"),
        "original_date": col("original.date"),
        "payload": lit(b""),
    }
    is_revisit = col("original").isNotNull()
    updates = {
        name: when(is_revisit, value).otherwise(col(name))
        for name, value in revisit_columns.items()
    }
    flagged = _with_bloom_filter_flag(records.select(*RECORD_SCHEMA.names), revisits)
    joined = (
        flagged.where("is_possible")
        .join(revisits, "record_id", "left")
        .withColumns(updates)
    )
    return (
        flagged.where("NOT is_possible")
        .select(*RECORD_SCHEMA.names)
        .union(joined.select(*RECORD_SCHEMA.names))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit headers with the full payload size and the page that each revisit references.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url` and `record_id`.
    If a revisit's original response is missing from `records`, its `payload_bytes` and `refers_to` are null.
    """
    captures = records.where("record_type IN ('response', 'revisit')")
    captures_with_size = captures.withColumn("size", F.length("payload").cast("long"))
    header_columns = [
        "page_id",
        "size",
        "payload_digest",
        "record_type",
        "url",
        "record_id",
        "original_id",
    ]
    headers = folders.materialize(
        captures_with_size.select(*header_columns), "archive-headers"
    )
    return _with_original(headers, ["page_id", "size"]).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.size, size) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        "record_id",
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Restore each revisit's payload from its original response, or set it to null if that response is missing."""
    payload = expr("if(record_type = 'revisit', original.payload, payload)")
    return (
        _with_original(records, ["payload"])
        .withColumn("payload", payload)
        .drop("original")
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000, level: int = 3
) -> None:
    """Write `*.warc.gz` files to a directory that must not already exist, compressing each record separately.

    Uses Spark's built-in writer, so any file system is supported and task retries leave no duplicate output.
    Executors then rename the part files; the driver does so only on file systems that Arrow cannot access.
    Control characters and spaces in URLs are percent-encoded.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            members = [
                _gzip_without_last_byte(_serialize_record(record), level)
                for record in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    block_columns = {
        name: coalesce(name, lit(b"")) for name in ("http_headers", "payload")
    }
    members = (
        records.select(*RECORD_SCHEMA.names)
        .withColumns(block_columns)
        .mapInArrow(compress, "member binary")
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    spark = records.sparkSession
    part_files = spark.read.load(
        output_dir, "binaryFile", pathGlobFilter=_PART_FILE_GLOB
    ).select("_metadata.file_path")
    # Materialize the file listing so that a retried task does not look for files under their old names.
    with folders.materialized(part_files, "archive-files") as files:
        renamed = files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
            _rename_part_files, files.schema
        )
        renamed.write.format("noop").mode("append").save()
    for part_path in folders.glob_paths(spark, f"{output_dir}/{_PART_FILE_GLOB}"):
        folders.rename(spark, part_path, _archive_name(part_path))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from the `*.warc.gz` files in a directory.

    Files are streamed, so a task buffers only a few records at a time. Header fields without a column are dropped.
    A corrupt or truncated file fails the job with an error naming the file. Raises `InputError` if a write to the
    directory is in progress or was interrupted.
    """
    if folders.glob_paths(spark, f"{input_dir}/{{_temporary,{_PART_FILE_GLOB}}}"):
        raise InputError(f"the archives in {input_dir} are incomplete")

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        buffer, buffered_bytes = [], 0
        for path, file_rows in groupby(rows, itemgetter(0)):
            for record in _parse_records(map(itemgetter(1), file_rows), path):
                buffer.append(record)
                buffered_bytes += len(record["payload"]) + 1_000
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    chunks = spark.read.text(
        input_dir, lineSep=_BLANK_LINE.decode(), pathGlobFilter=f"*{_SUFFIX}"
    )
    chunks_with_path = chunks.select("_metadata.file_path", col("value").cast("binary"))
    return chunks_with_path.mapInArrow(parse, from_arrow_schema(RECORD_SCHEMA))


def _with_bloom_filter_flag(records: DataFrame, lookup_ids: DataFrame) -> DataFrame:
    """Add a Bloom filter flag, `is_possible`, that is true for every id in `lookup_ids` and a few false positives.

    Each id sets three bits in one word of the filter. The word count is capped, so the filter can always be broadcast.
    """
    num_words = min(lookup_ids.count() // _IDS_PER_FILTER_WORD + 1, MAX_BROADCAST_ROWS)
    word_index = expr(f"pmod(xxhash64(record_id), {num_words}) AS word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash(record_id, {seed}))" for seed in range(3)
    )
    bloom_filter = lookup_ids.groupBy(word_index).agg(
        expr(f"bit_or({bitmask_sql}) AS known")
    )
    joined = records.select("*", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    return joined.selectExpr(
        *records.columns, f"({bitmask_sql}) & ~nvl(known, 0) = 0 AS is_possible"
    )


def _rename_part_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename part files to `*.warc.gz`, leaving any failures for `write_archives` to retry on the driver."""
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            with suppress(OSError, pa.ArrowException):
                file_system, path = FileSystem.from_uri(uri)
                file_system.move(path, _archive_name(path))
        yield batch


def _archive_name(part_path: str) -> str:
    return part_path.removesuffix(".txt") + _SUFFIX


def _with_original(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an `original` struct with the given columns of the response that each revisit references."""
    revisits = records.where("record_type = 'revisit'")
    referenced_ids = revisits.selectExpr("original_id AS record_id").distinct()
    responses = records.where("record_type = 'response'").join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = (
        responses.groupBy("record_id")
        .agg(F.max(struct(*columns)))
        .toDF("original_id", "original")
    )
    # AQE can split a skewed partition of revisits only if the other side of the join is a plain table.
    resolved = revisits.join(
        folders.materialize(originals, "originals"), "original_id", "left"
    )
    return records.where("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _generate_record_id(key: Column) -> Column:
    """Generate a record id that is unique across runs and stable across task retries."""
    hex_digest = md5(concat(lit(uuid.uuid4().hex), key.cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(record: dict) -> bytes:
    if record["url"]:
        record["url"] = _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), record["url"]
        )
    if record["payload_digest"]:
        record["payload_digest"] = (
            "sha1:" + base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
        )
    lines = [
        f"{field}: {record[column]}"
        for column, field in _FIELDS.items()
        if record[column] is not None
    ]
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    block = record["http_headers"] + record["payload"]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as its line separator.

    That byte is the most significant byte of the uncompressed length. It is nonzero for records of 16 MB or more,
    so an empty gzip member is appended to those first.
    """
    member = gzip.compress(record, level, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _parse_records(chunks: Iterator[bytes], path: str) -> Iterator[dict]:
    """Parse WARC records from file content that has been split on blank lines."""
    for header in chunks:
        if not header.strip():
            continue
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace").strip()
        ).split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"{path} has a damaged record header")
        block = bytearray()
        length = int(fields["content-length"])
        while len(block) < length and (chunk := next(chunks, None)) is not None:
            block += chunk + _BLANK_LINE
        if len(block) < length or block[length:].strip():
            raise ValueError(
                f"{path} has a record that is not as long as its header says"
            )
        yield _build_record(
            {column: fields.get(field.lower()) for column, field in _FIELDS.items()},
            bytes(block[:length]),
        )


def _build_record(fields: dict, block: bytes) -> dict:
    is_http = (fields["content_type"] or "").startswith("application/http")
    *http_headers, payload = block.partition(_BLANK_LINE) if is_http else [block]
    algorithm, _, digest = (fields["payload_digest"] or "").partition(":")
    if algorithm.lower() == "sha1":
        fields["payload_digest"] = (
            base64.b32decode(digest, True).hex()
            if len(digest) == 32
            else digest.lower()
        )
    else:
        fields["payload_digest"] = None
    page_id = int(fields["page_id"]) if fields["page_id"] else None
    return fields | {
        "page_id": page_id,
        "http_headers": b"".join(http_headers),
        "payload": payload,
    }
