"""Detect passages that are near-duplicates of a passage in an earlier document, using `compact_windows`.

1. Match each compact window to the first window in the corpus with the same min-hash.
2. Where matches against one document overlap for enough hash functions, compare the two passages in full. This
   resolves most duplicates, and is sufficient for a min-hash shared by only two windows.
3. For a *high-collision* min-hash (more than two windows), the first occurrence may share less than a full passage
   and mask the true source. These runs are passed to `further_sources`. A run with exactly the same tokens as an
   earlier run belongs to the same equivalence class and is not passed on.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.errors import InputError
from hearthline.llm.batches import (
    lengths_to_offsets,
    find_run_boundaries,
    slice_batches,
)
from hearthline.llm.compact_windows import (
    PassageSearchConfig,
    sliding_counts,
    generate_windows,
)
from hearthline.llm.corpus import select_id_and_text_bytes, deduplicate_by_id
from hearthline.llm.further_sources import find_additional_passages
from hearthline.llm.hot_keys import find_hot_keys, with_key_totals
from hearthline.llm.run_matching import find_candidate_runs, find_repeated_chains
from hearthline.llm.spans import remove_spans
from hearthline.llm.words import (
    Words,
    distinct,
    isin_sorted,
    shingle_hashes,
    meets_jaccard_threshold,
    split_words,
)
from hearthline.operators.skew import MAX_BROADCAST_ROWS
from hearthline.sources.folders import Scratch, materialize

# Byte offsets: the start of a window's first run, and the start and end of its last run.
_POSITION_FIELDS = ("start", "last_start", "stop")

# Passage rows set `stop` and `source_id`. Segment rows set `text`, plus the last two columns if any run is unresolved.
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "stop", "source_id"], pa.int64())
    | dict.fromkeys(["text", "open", "settled"], pa.binary())
)


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `start`, `stop` and `source_id` for passages similar to one in a document with a smaller id.

    Positions are UTF-8 byte offsets at word boundaries, and passages may overlap. Every passage is verified. Edited
    passages are found with high probability, no matter how many earlier documents contain fragments of them, and no
    run of `min_words` words remains outside the passages in two documents. Repeats within a document are ignored.

    Null, empty and short texts have no passages, and texts are never truncated. Null and duplicate ids are handled
    by `deduplicate_by_id`. Empty input returns no rows. Other columns are ignored.
    """
    return _find_repeated_passages(
        select_id_and_text_bytes(deduplicate_by_id(docs)), config
    )


def remove_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages`.

    Returns `doc_id`, `n_bytes`, `n_removed`, `spans` and `text` for each document.
    """
    texts = select_id_and_text_bytes(deduplicate_by_id(docs))
    spans = _find_repeated_passages(texts, config)
    cleaned = remove_spans(
        texts, broadcast(spans) if spans.count() <= MAX_BROADCAST_ROWS else spans
    )
    return cleaned.withColumn("text", col("kept").cast("string")).drop("kept")


def _find_repeated_passages(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    if not (
        1 <= config.shingle_words <= config.min_words
        and 1 <= config.min_hashes <= config.hashes
    ):
        raise InputError(f"no passage can satisfy {config}")
    with Scratch(texts.sparkSession, "passage-search") as scratch:
        matches = scratch.table(_find_window_matches(texts, config), "window-matches")
        results = scratch.table(
            _verify_candidates(
                _build_candidate_documents(texts, matches, config), config
            ),
            "verified",
        )
        confirmed = results.where("text IS NULL").select(
            "doc_id", "start", "stop", "source_id"
        )
        additional = find_additional_passages(
            results.where("text IS NOT NULL").drop("stop", "source_id"), config, scratch
        )
        return materialize(
            reduce(DataFrame.unionByName, additional, confirmed), "passages"
        )


def _build_candidate_documents(
    texts: DataFrame, matches: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Join texts to their candidate passages (`candidates`) and their windows with a non-unique min-hash (`shared`)."""
    source_passage = expr(
        "substring(text, source_start + 1, source_stop - source_start) AS source"
    )
    # Use the same column names for `texts` in every join so that it is shuffled only once.
    candidates = (
        _find_candidate_passages(matches, config.min_hashes)
        .withColumns({"suspect_id": col("doc_id"), "doc_id": col("source_id")})
        .join(texts, "doc_id")
        .groupBy(col("suspect_id").alias("doc_id"))
        .agg(
            collect_list(struct("start", "stop", "source_id", source_passage)).alias(
                "candidates"
            )
        )
    )
    matched_windows = matches.selectExpr(
        "doc_id", "start", "last_start", "is_crowded", "source_id < doc_id AS is_later"
    )
    source_windows = matches.select(
        "min_hash", "source_id", "source_start", "source_last_start", "is_crowded"
    ).distinct()
    shared_windows = (
        matched_windows.union(
            source_windows.drop("min_hash").withColumn("is_later", lit(False))
        )
        .groupBy("doc_id")
        .agg(collect_list(struct(*matched_windows.columns[1:])).alias("shared"))
        .where(
            f"size(shared) >= {config.min_hashes} AND (array_max(shared.is_later) OR array_max(shared.is_crowded))"
        )
    )
    return texts.join(shared_windows, "doc_id").join(candidates, "doc_id", "left")


def _build_compact_windows(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each window's `min_hash`, `doc_id` and bit-packed `_POSITION_FIELDS`.

    `lower` holds the low 16 bits of each position and `upper` the high 16 bits, which are usually 0.
    """

    def build_window_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            for windows in generate_windows(
                words, shingle_hashes(words.hashes, config.shingle_words), config
            ):
                stops = words.stops[windows.lasts + config.min_words - 1]
                positions = np.stack(
                    [words.starts[windows.firsts], words.starts[windows.lasts], stops]
                )
                upper, lower = (
                    half[0] << 32 | half[1] << 16 | half[2]
                    for half in np.divmod(positions, 2**16)
                )
                doc_ids = batch["doc_id"].take(
                    np.searchsorted(words.bounds, windows.roots, "right") - 1
                )
                min_hashes = windows.min_hashes.view(np.int64)
                yield pa.record_batch(
                    {
                        "min_hash": min_hashes,
                        "lower": lower,
                        "doc_id": doc_ids,
                        "upper": upper,
                    }
                )

    return texts.mapInArrow(
        build_window_batches, "min_hash long, lower long, doc_id long, upper long"
    )


def _unpack_position_sql(struct_col: str, field: str) -> str:
    shift = 16 * (2 - _POSITION_FIELDS.index(field))
    return f"shiftleft(shiftright({struct_col}.upper, {shift}) & 65535, 16) + (shiftright({struct_col}.lower, {shift}) & 65535)"


def _find_window_matches(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each window that repeats an earlier min-hash, with the location of that min-hash's first occurrence."""
    hot_keys = find_hot_keys(
        texts, lambda sample: _build_compact_windows(sample, config), "min_hash"
    )
    location = struct("doc_id", "upper", "lower")
    aggregations = {"source": F.min(location), "holders": count("*")}
    windows = with_key_totals(
        _build_compact_windows(texts, config), "min_hash", hot_keys, aggregations
    )
    return (
        windows.withColumn("own", location)
        .where("source < own")
        .selectExpr(
            "min_hash",
            "holders > 2 AS is_crowded",
            "doc_id",
            *(
                f"{_unpack_position_sql('own', field)} AS {field}"
                for field in _POSITION_FIELDS
            ),
            "source.doc_id AS source_id",
            *(
                f"{_unpack_position_sql('source', field)} AS source_{field}"
                for field in _POSITION_FIELDS
            ),
        )
    )


def _find_candidate_passages(matches: DataFrame, min_hashes: int) -> DataFrame:
    """Merge matches that overlap in both documents, and keep passages where at least `min_hashes` hashes agree."""
    pair_keys = ["doc_id", "source_id"]
    df = matches.where("source_id < doc_id").repartition("doc_id")
    df = _with_overlap_group(
        df, pair_keys, "source_start", "source_stop", "source_passage"
    )
    df = _with_overlap_group(
        df, [*pair_keys, "source_passage"], "start", "stop", "passage"
    )
    passages = df.groupBy(*pair_keys, "source_passage", "passage").agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("stop", "source_stop")),
        sort_array(collect_list("start")).alias("opens"),
        sort_array(collect_list("last_start")).alias("closes"),
    )
    # Intervals from one hash function are disjoint, so overlapping intervals must come from different hash functions.
    return passages.where(
        f"size(filter(closes, (close, i) -> get(opens, i + {min_hashes - 1}) <= close)) > 0"
    )


def _with_overlap_group(
    df: DataFrame, keys: list[str], start_col: str, stop_col: str, group_col: str
) -> DataFrame:
    """Assign a group id to each chain of overlapping intervals, partitioned by `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_stop = F.max(stop_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(group_col, col(start_col) > prev_max_stop).withColumn(
        group_col, count_if(group_col).over(window_spec)
    )


def _verify_candidates(
    candidate_docs: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return confirmed passages, plus segments of high-collision runs that are first in their equivalence class."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            records = []
            is_covered, is_duplicate = np.zeros((2, len(words.hashes)), bool)
            for row, first, last, source_id, duplicate_runs in _iter_confirmed_passages(
                batch, words, config
            ):
                is_covered[first : last + 1] = is_duplicate[duplicate_runs] = True
                span = {"start": words.starts[first], "stop": words.stops[last]}
                records.append({"doc_id": doc_ids[row], "source_id": source_id} | span)
            records += _iter_high_collision_segments(
                batch, words, is_covered, is_duplicate, config
            )
            yield pa.RecordBatch.from_pylist(records, _RESULT_SCHEMA)

    return candidate_docs.mapInArrow(verify_batches, from_arrow_schema(_RESULT_SCHEMA))


def _iter_high_collision_segments(
    batch: pa.RecordBatch,
    words: Words,
    is_covered: np.ndarray,
    is_duplicate: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[dict]:
    """Yield one segment per chain of high-collision runs.

    `is_covered` marks words inside confirmed passages, and `is_duplicate` marks runs that also occur in a source.
    """
    shared_counts, high_collision_counts, earlier_match_counts = _count_windows(
        batch["shared"], words
    )
    is_high_collision = (
        (shared_counts >= config.min_hashes)
        & (high_collision_counts > 0)
        & ~is_duplicate
    )
    runs = np.flatnonzero(is_high_collision)
    is_unresolved = is_high_collision & (earlier_match_counts >= config.min_hashes)
    is_unresolved[runs] &= (
        sliding_counts(~is_covered, config.min_words)[runs] > config.slack
    )
    rows = np.searchsorted(words.bounds, runs, "right") - 1
    is_boundary = np.ones(len(runs) + 1, bool)
    is_boundary[1:-1] = (np.diff(runs) > config.min_words) | (np.diff(rows) > 0)
    for row, first, last in zip(
        rows[is_boundary[:-1]], runs[is_boundary[:-1]], runs[is_boundary[1:]]
    ):
        stop = last + config.min_words
        unresolved_mask = is_unresolved[first : last + 1]
        text = (
            batch["text"][row]
            .as_buffer()[words.starts[first] : words.stops[stop - 1]]
            .to_pybytes()
        )
        state = (
            {
                "open": unresolved_mask.tobytes(),
                "settled": is_covered[first:stop].tobytes(),
            }
            if unresolved_mask.any()
            else {}
        )
        yield {
            "doc_id": batch["doc_id"][row].as_py(),
            "start": words.starts[first],
            "text": text,
        } | state


def _iter_confirmed_passages(
    batch: pa.RecordBatch, words: Words, config: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield (row, first word, last word, source id, shared runs) for each candidate part similar to its source."""
    candidates = batch["candidates"].flatten()
    rows = np.repeat(
        np.arange(batch.num_rows),
        batch["candidates"].value_lengths().fill_null(0).to_numpy(),
    )
    starts, stops = _byte_offsets_to_word_indices(
        words, rows, candidates.field("start"), candidates.field("stop")
    )
    source_words = split_words(candidates.field("source"))
    tokens, source_tokens = (
        shingle_hashes(side.hashes, config.shingle_words)
        for side in (words, source_words)
    )
    shingle_overlap = config.shingle_words - 1
    for i, source_id in enumerate(candidates.field("source_id").to_pylist()):
        source = source_tokens[
            source_words.bounds[i] : source_words.bounds[i + 1] - shingle_overlap
        ]
        offset = starts[i]
        for first, last, duplicate_runs in _find_repeated_parts(
            tokens[offset : stops[i] - shingle_overlap], source, config
        ):
            yield rows[
                i
            ], offset + first, offset + last + shingle_overlap, source_id, offset + first + duplicate_runs


def _find_repeated_parts(
    tokens: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield the ranges from `_find_similar_parts`, plus any similar runs outside them.

    Each range includes the offsets of its runs that also occur in the source.
    """
    parts = list(_find_similar_parts(tokens, source, config))
    is_uncovered = np.ones(len(tokens), bool)
    for first, last in parts:
        is_uncovered[first : last + 1] = False
    if is_uncovered.any():
        is_candidate = find_candidate_runs(isin_sorted(tokens, np.sort(source)), config)
        parts += find_repeated_chains(
            tokens,
            is_candidate & (sliding_counts(is_uncovered, config.min_tokens) > 0),
            source,
            config,
        )
    for first, last in parts:
        part_hashes, source_hashes = (
            _hash_run_classes(side, config.min_tokens)
            for side in (tokens[first : last + 1], source)
        )
        yield first, last, np.flatnonzero(
            isin_sorted(part_hashes, np.sort(source_hashes))
        )


def _hash_run_classes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each run by its first token and the multiset of its remaining tokens."""
    prefix_sums = np.cumsum(tokens)
    num_runs = len(tokens) - width + 1
    return prefix_sums[width - 1 :] - prefix_sums[:num_runs] - tokens[:num_runs]


def _find_similar_parts(
    tokens: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    """Trim both passages to their shared tokens. If they are not similar, split at the widest gap and try again."""
    order = np.argsort(source)
    group_starts = find_run_boundaries(source[order])[:-1]
    vocab, first_seen, last_seen = source[order[group_starts]], *(
        ufunc.reduceat(order, group_starts) for ufunc in (np.minimum, np.maximum)
    )
    vocab_ids = np.minimum(vocab.searchsorted(tokens), len(vocab) - 1)
    stack = [np.flatnonzero(vocab[vocab_ids] == tokens)]
    while stack:
        shared_positions = stack.pop()
        if (
            not len(shared_positions)
            or shared_positions[-1] - shared_positions[0] + 1 < config.min_tokens
        ):
            continue
        first, last = shared_positions[0], shared_positions[-1]
        part = tokens[first : last + 1]
        shared_ids = vocab_ids[shared_positions]
        source_part = source[
            first_seen[shared_ids].min() : last_seen[shared_ids].max() + 1
        ]
        if np.array_equal(part, source_part) or meets_jaccard_threshold(
            distinct(part), distinct(source_part), config.percent
        ):
            yield first, last
        elif last - first >= len(shared_positions):
            gaps = np.diff(shared_positions)
            widest_gaps = np.flatnonzero(gaps == gaps.max())
            stack += np.split(
                shared_positions, [widest_gaps[len(widest_gaps) // 2] + 1]
            )
        elif len(source) >= config.min_tokens:
            # Every token occurs in the source, but not contiguously, so fall back to exact run matches.
            source_runs = np.sort(shingle_hashes(source, config.min_tokens))
            is_exact_match = isin_sorted(
                shingle_hashes(tokens[first : last + 1], config.min_tokens), source_runs
            )
            yield from (
                (start, start + config.min_tokens - 1)
                for start in first + np.flatnonzero(is_exact_match)
            )


def _count_windows(shared_windows: pa.ListArray, words: Words) -> Iterator[np.ndarray]:
    """Yield window counts for the run starting at each word: shared, high-collision, and in an earlier document."""
    windows = shared_windows.flatten()
    rows = np.repeat(
        np.arange(len(shared_windows)), shared_windows.value_lengths().to_numpy()
    )
    endpoints = _byte_offsets_to_word_indices(
        words, rows, windows.field("start"), windows.field("last_start")
    )
    for selector in (
        slice(None),
        *(np.asarray(windows.field(name)) for name in ("is_crowded", "is_later")),
    ):
        start_counts, end_counts = (
            np.bincount(runs[selector], minlength=len(words.hashes))
            for runs in endpoints
        )
        yield lengths_to_offsets(start_counts - end_counts)[1:] + end_counts


def _byte_offsets_to_word_indices(
    words: Words, rows: np.ndarray, *byte_offsets: pa.Array
) -> np.ndarray:
    """Return the index of the first word that starts at or after each byte offset in the corresponding row's text."""
    word_rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return np.searchsorted(
        word_rows << 32 | words.starts, rows << 32 | np.stack(byte_offsets)
    )
