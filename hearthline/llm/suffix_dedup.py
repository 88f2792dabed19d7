"""Exact substring deduplication using suffix sorting over a prefix-free parse.

1. Detect exact duplicate documents by digest.
2. Parse the texts and shuffle only their trigger hashes. A phrase with a unique trigger cannot have a duplicate.
3. Partition the remaining phrases by trigger and sort their suffixes, breaking ties by corpus position.
   Adjacent suffixes with equal windows are duplicates of the earliest one. This compares bytes, never hashes.

Identical phrases are deduplicated before the shuffle. To limit skew, the suffixes of a hot trigger are partitioned
by the hash of their full window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sha2, unhex

from hearthline.errors import InputError
from hearthline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    hash_bytes,
    expand_ranges,
    slice_batches,
    split_last_group,
)
from hearthline.llm.corpus import select_id_and_text_bytes, deduplicate_by_id
from hearthline.llm.hot_keys import find_hot_keys
from hearthline.llm.prefix_free import PrefixFreeParser
from hearthline.llm.spans import SPAN_SCHEMA, remove_spans
from hearthline.sources.folders import materialize

_PHRASES_PER_STEP = 2**14
_HOT_PHRASES_PER_STEP = 2**9

# A null context marks a phrase that is already known to duplicate an earlier one.
_PHRASE_SCHEMA = (
    "bucket long, doc_id long, start long, length long, lead long, context binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, trigger_bytes: int = 32, modulus: int = 64
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. `trigger_bytes` and `modulus` tune
    the parse and do not affect the result.

    Returns each document's `doc_id`, `n_bytes`, `n_removed`, removed `spans` and `kept` bytes. Texts are processed
    as UTF-8 bytes, so a span boundary may split a character. Null text is treated as empty, and long texts are never
    truncated. Null and duplicate ids are handled by `deduplicate_by_id`. Empty input returns no rows. Other columns
    are ignored.
    """
    if not 1 <= trigger_bytes <= min_bytes or modulus < 1:
        raise InputError(
            "a trigger must have 1 to min_bytes bytes, and the modulus must be positive"
        )
    parser = PrefixFreeParser(min_bytes, trigger_bytes, modulus)
    texts = select_id_and_text_bytes(deduplicate_by_id(docs))
    duplicate_doc_spans = _exact_duplicate_spans(texts, min_bytes)
    unique_texts = texts.join(duplicate_doc_spans.hint("merge"), "doc_id", "left_anti")

    hot_triggers = find_hot_keys(
        texts,
        lambda sample: _trigger_counts(sample, parser, np.empty(0, np.int64)),
        "trigger",
    )
    shared_triggers = (
        _trigger_counts(unique_texts, parser, hot_triggers)
        .withColumn("total", F.sum("count").over(Window.partitionBy("trigger")))
        .filter("total > 1")
        .groupBy("doc_id")
        .agg(collect_list("trigger").alias("triggers"))
    )
    # A deterministic row order ensures that a retried task deduplicates the same phrases.
    texts_with_triggers = unique_texts.join(
        shared_triggers, "doc_id", "left"
    ).sortWithinPartitions("doc_id")
    substring_spans = _find_duplicate_spans(
        _shared_phrases(texts_with_triggers, parser, hot_triggers), parser
    )
    return remove_spans(texts, substring_spans.unionByName(duplicate_doc_spans))


def _exact_duplicate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return a full-length span for each text of at least `min_bytes` bytes that duplicates an earlier one."""
    long_texts = texts.filter(F.length("text") >= min_bytes)
    digests = materialize(
        long_texts.select(
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            F.length("text").alias("stop"),
        ),
        "digests",
    )
    first_occurrences = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return digests.join(first_occurrences, "doc_id", "left_anti").selectExpr(
        "doc_id", "0L AS start", "bigint(stop) AS stop"
    )


def _trigger_counts(
    texts: DataFrame, parser: PrefixFreeParser, excluded_triggers: np.ndarray
) -> DataFrame:
    """Count phrases by document and ending trigger, skipping `excluded_triggers`."""

    def count_triggers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            phrases = parser.parse(data, offsets)
            phrases = phrases.take(~np.isin(phrases.trigger, excluded_triggers))
            doc_ids = batch["doc_id"].take(
                np.searchsorted(offsets, phrases.start, "right") - 1
            )
            groups = pa.table({"doc_id": doc_ids, "trigger": phrases.trigger}).group_by(
                ["doc_id", "trigger"], False
            )
            yield from groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            ).to_batches()

    return texts.mapInArrow(count_triggers, "doc_id long, trigger long, count long")


def _shared_phrases(
    texts_with_triggers: DataFrame, parser: PrefixFreeParser, hot_triggers: np.ndarray
) -> DataFrame:
    """Extract the phrases that end with a shared or hot trigger and assign each to a shuffle bucket."""

    def extract_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            parsed = parser.parse(data, offsets)
            candidate_triggers = pa.concat_arrays(
                [batch["triggers"].flatten(), pa.array(hot_triggers)]
            )
            parsed = parsed.take(
                pc.is_in(parsed.trigger, candidate_triggers).to_numpy(
                    zero_copy_only=False
                )
            )
            for chunk_start in range(0, len(parsed.start), _PHRASES_PER_STEP):
                start, count, lead, trigger = parsed.take(
                    slice(chunk_start, chunk_start + _PHRASES_PER_STEP)
                )
                row_indices = np.searchsorted(offsets, start, "right") - 1
                length = count + parser.window - 1
                context = to_binary_array(data[expand_ranges(start, length)], length)
                phrases = _build_phrase_batch(
                    trigger,
                    batch["doc_id"].take(row_indices),
                    start - offsets[row_indices],
                    lead,
                    context,
                )
                yield from _route_phrases(phrases, parser, hot_triggers)

    return texts_with_triggers.mapInArrow(extract_phrases, _PHRASE_SCHEMA)


def _route_phrases(
    phrases: pa.RecordBatch, parser: PrefixFreeParser, hot_triggers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Deduplicate phrases before the shuffle and explode those with hot triggers into individual windows."""
    phrases, duplicates = _split_first_occurrences(phrases)
    yield _settled(duplicates)
    is_hot = np.isin(phrases["bucket"].to_numpy(), hot_triggers)
    yield phrases.filter(~is_hot)
    hot_phrases = phrases.filter(is_hot)
    for chunk_start in range(0, hot_phrases.num_rows, _HOT_PHRASES_PER_STEP):
        windows, duplicates = _split_first_occurrences(
            _explode_windows(
                hot_phrases.slice(chunk_start, _HOT_PHRASES_PER_STEP), parser.window
            )
        )
        yield windows
        yield _settled(duplicates)


def _find_duplicate_spans(phrases: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the spans of windows that duplicate an earlier window."""

    def sort_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            yield _full_phrase_spans(batch.filter(batch["context"].is_null()))
            buffered = pa.concat_batches([*pending, batch.drop_null()])
            if buffered.num_rows:
                # Deduplicate incrementally so that a bucket only buffers its distinct phrases.
                distinct, duplicates = _split_first_occurrences(buffered)
                yield _full_phrase_spans(duplicates)
                complete_buckets, last_bucket = split_last_group(
                    distinct.sort_by("bucket"), "bucket"
                )
                yield _duplicate_spans_in_batch(complete_buckets, parser)
                pending = [last_bucket]
        for last_bucket in pending:
            yield _duplicate_spans_in_batch(last_bucket, parser)

    return (
        phrases.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_suffixes, SPAN_SCHEMA)
    )


def _duplicate_spans_in_batch(
    phrases: pa.RecordBatch, parser: PrefixFreeParser
) -> pa.RecordBatch:
    phrases = _sort_by_corpus_position(phrases)
    is_duplicate = parser.repeated_windows(
        phrases["context"], phrases["lead"].to_numpy()
    )
    row_indices, window_offsets = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    boundaries = phrases["start"].to_numpy()[row_indices] + window_offsets
    return pa.record_batch(
        {
            "doc_id": phrases["doc_id"].take(row_indices[::2]),
            "start": boundaries[::2],
            "stop": boundaries[1::2] + parser.window - 1,
        }
    )


def _split_first_occurrences(
    phrases: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split phrases into the first occurrence of each context and the later duplicates."""
    phrases = _sort_by_corpus_position(phrases)
    codes = phrases["context"].dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return phrases.filter(is_first), phrases.filter(~is_first)


def _explode_windows(phrases: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(phrases["context"])
    counts = np.diff(offsets) - window_size + 1
    row_indices = np.repeat(np.arange(len(counts)), counts)
    window_offsets = expand_ranges(np.zeros_like(counts), counts)
    lengths = np.full(len(row_indices), window_size)
    context = to_binary_array(
        data[expand_ranges(offsets[row_indices] + window_offsets, lengths)], lengths
    )
    start = phrases["start"].to_numpy()[row_indices] + window_offsets
    lead = phrases["lead"].to_numpy()[row_indices] - window_offsets
    return _build_phrase_batch(
        hash_bytes(context).view(np.int64),
        phrases["doc_id"].take(row_indices),
        start,
        lead,
        context,
    )


def _build_phrase_batch(
    bucket: np.ndarray,
    doc_id: pa.Array,
    start: np.ndarray,
    lead: np.ndarray,
    context: pa.Array,
) -> pa.RecordBatch:
    length = pc.binary_length(context).cast(pa.int64())
    return pa.record_batch(
        {
            "bucket": bucket,
            "doc_id": doc_id,
            "start": start,
            "length": length,
            "lead": lead,
            "context": context,
        }
    )


def _settled(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Bucket known duplicates by document instead of trigger, and null their context to avoid shuffling it."""
    columns = dict(zip(duplicates.column_names, duplicates.columns))
    return pa.record_batch(
        columns
        | {
            "bucket": duplicates["doc_id"],
            "context": pa.nulls(duplicates.num_rows, pa.binary()),
        }
    )


def _full_phrase_spans(phrases: pa.RecordBatch) -> pa.RecordBatch:
    stop = pc.add(phrases["start"], phrases["length"])
    return pa.record_batch(
        {"doc_id": phrases["doc_id"], "start": phrases["start"], "stop": stop}
    )


def _sort_by_corpus_position(phrases: pa.RecordBatch) -> pa.RecordBatch:
    return phrases.sort_by([("doc_id", "ascending"), ("start", "ascending")])
