"""Streaming exact deduplication, with on-disk keyed state that never expires.

For each digest, the state stores the id and location (file and row) of the first document seen, but not its text.
When a digest recurs, both texts are fetched by location and compared in full, so even a hash collision cannot cause
a document to be dropped.

The state is a streaming aggregation backed by RocksDB. Duplicates are combined within each task before the shuffle.

A large batch has digest matches in nearly every earlier file, so a catch-up run fetches texts once for all batches,
while a long-running stream fetches after each batch. The id filter is pushed down to the scan of the matching files.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from hearthline.llm.corpus import deduplicate_by_id, exclude_by_ids
from hearthline.operators.lookup import filter_by_keys
from hearthline.operators.skew import salted_join
from hearthline.sources.folders import (
    Scratch,
    new_temp_path,
    materialize,
    get_stream_source_path,
)
from hearthline.sources.store import VersionedTable
from hearthline.streaming.runner import (
    SINGLE_BATCH,
    CATCH_UP,
    TriggerConfig,
    for_each_update,
    run_stream,
)

# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Maximum number of matching files to read by explicit path. Above this, listing the whole source is cheaper.
MAX_NAMED_FILES = 10_000

# `variant` is empty if the text equals that of the digest's first document. On a hash collision it holds the text.
_RESULT_SCHEMA = "doc_id long, digest binary, variant array<string>"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicate_groups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Stream the Parquet file or directory `source` and group documents with identical text.

    Texts are compared in full after collapsing each run of ASCII whitespace to one space; null text counts as empty.
    Returns each document's `doc_id`, `keep_id` (the minimum id in its group), `group_size`, `kept` flag and `digest`.
    The result does not depend on arrival order. A rerun with the same `output` processes only new files, but the
    earlier files must still exist at their original paths.

    Rows with a null id are dropped, and rows with the same id and text count once. An id with several distinct texts
    gets one row per text. Empty input returns no rows. Other columns are ignored.
    """
    output = output or new_temp_path(spark, "exact-copies")
    results_table = VersionedTable(
        spark, f"{output}/verdicts", StructType.fromDDL(_RESULT_SCHEMA)
    )
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    state = _build_dedup_state(
        _with_row_location(reader.parquet(get_stream_source_path(spark, source))),
        digest,
    )
    batches_table = VersionedTable(spark, f"{output}/batches", state.schema)

    def verify_pending_batches() -> None:
        last_id = results_table.last_version()
        if pending_ids := [
            batch_id
            for batch_id in batches_table.versions()
            if last_id is None or batch_id > last_id
        ]:
            with Scratch(spark, "digest-hits") as scratch:
                new_results = _verdicts(
                    batches_table.read(pending_ids),
                    spark.read.schema(schema),
                    source,
                    scratch,
                )
                results_table.write(new_results, pending_ids[-1])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        batches_table.write(updates, batch_id)
        if pace.every:
            verify_pending_batches()

    run_stream(spark, for_each_update(state, write_batch, batches_table), output, pace)
    verify_pending_batches()
    results = results_table.read()
    groups = results.groupBy("digest", "variant").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return salted_join(results, groups, ["digest", "variant"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id`, then return the full rows of the documents kept by `find_exact_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    with Scratch(docs.sparkSession, "texts") as scratch:
        source = scratch.folder("texts")
        docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).write.parquet(source)
        duplicate_ids = (
            find_exact_duplicate_groups(docs.sparkSession, source, pace=SINGLE_BATCH)
            .filter("NOT kept")
            .select("doc_id")
        )
        return exclude_by_ids(docs, materialize(duplicate_ids, "exact-copy-ids"))


def _normalize_whitespace(text: Column) -> Column:
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _with_row_location(rows: DataFrame) -> DataFrame:
    return rows.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
        coalesce("text", lit("")).alias("text"),
    )


def _build_dedup_state(
    arrivals: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Track the first occurrence of each digest (null `member`) and of each (digest, document) pair.

    A batch therefore updates the rows for its own documents and for the first document seen with each of their digests.
    """
    occurrence = struct(
        current_timestamp().alias("batch_time"), "doc_id", "file", "row"
    )
    key = digest(_normalize_whitespace(col("text"))).cast("binary")
    hashed = arrivals.select(key.alias("digest"), occurrence.alias("arrival"))
    keyed = hashed.select(
        "*", explode(array(lit(None), "arrival.doc_id")).alias("member")
    )
    return keyed.groupBy("digest", "member").agg(
        F.min("arrival").alias("first"), F.max("arrival.batch_time").alias("last_time")
    )


def _verdicts(
    updates: DataFrame, reader: DataFrameReader, source: str, scratch: Scratch
) -> DataFrame:
    """Verify digest matches by comparing each new document's text with the first text seen for that digest."""
    first_docs = updates.filter("member IS NULL").selectExpr(
        "digest", "first.doc_id", "first.file", "first.row"
    )
    new_docs = updates.filter(
        "member IS NOT NULL AND first.batch_time = last_time"
    ).select("digest", "first.*")
    hits = new_docs.join(first_docs, ["digest", "doc_id"], "left_anti").drop(
        "batch_time"
    )
    matched_first_docs = first_docs.join(
        hits.select("digest").distinct(), "digest"
    ).distinct()
    to_fetch = hits.withColumn("is_hit", lit(True)).unionByName(
        matched_first_docs.withColumn("is_hit", lit(False))
    )
    locations = scratch.table(to_fetch, "locators")

    files = locations.select("file").distinct().limit(MAX_NAMED_FILES + 1).collect()
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(row.file)) for row in files]
    source_docs = _with_row_location(
        reader.parquet(*paths if 0 < len(paths) <= MAX_NAMED_FILES else [source])
    )
    fetched = locations.join(
        filter_by_keys(source_docs, locations.select("doc_id")),
        ["file", "row", "doc_id"],
        "left",
    )
    missing_doc_error = raise_error(concat(lit("a document is no longer in "), "file"))
    text = _normalize_whitespace(coalesce("text", missing_doc_error))
    texts = scratch.table(
        fetched.select("doc_id", "digest", "is_hit", text.alias("text")), "texts"
    )

    originals = texts.filter("NOT is_hit").selectExpr("digest", "text AS original")
    collisions = (
        texts.filter("is_hit").join(originals, "digest").filter("text != original")
    )
    return new_docs.join(collisions, ["digest", "doc_id"], "left").selectExpr(
        "doc_id", "digest", "array_compact(array(text)) AS variant"
    )
