"""Detect and collapse periodic runs: word sequences that repeat consecutively within a text.

Typical causes are looping text generators, keyword stuffing and broken page templates. A run never spans
documents, so each task processes its own rows and no shuffle is needed. See `lyndon` for the algorithm.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from hearthline.errors import InputError
from hearthline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
    slice_batches,
)
from hearthline.llm.corpus import select_id_and_text_bytes
from hearthline.llm.lyndon import find_runs

_RUN_FIELDS = ("start", "length", "period")
_OUTPUT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"

# Short texts are batched into searches of about this many words, which is small enough to fit in the CPU cache.
_WORDS_PER_SEARCH = 2**9


def find_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `runs` and `collapsed` text, with runs reduced to their first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    `min_words` words and at least `min_repeats` times its smallest period. Its `start`, `length` and `period` are
    measured in words. Runs may overlap or nest, and are sorted by start, then period. A word is dropped if it falls
    after the first period of any run that contains it; the remaining words are joined with single spaces.

    Null and empty texts have no words and no runs, and texts are never truncated. Each input row produces one output
    row, including duplicates and rows with a null id, so empty input returns no rows. Other columns are ignored.
    """
    if min_repeats < 2:
        raise InputError(f"a run has at least two periods, not {min_repeats}")

    def find_runs_in_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, offsets = _split_words(batch["text"])
            starts, lengths, periods = _find_word_runs(
                words, offsets, min_words, min_repeats
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            runs = pa.StructArray.from_arrays(
                [starts - offsets[rows], lengths, periods], _RUN_FIELDS
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "runs": to_list_array(
                        runs, np.bincount(rows, minlength=batch.num_rows)
                    ),
                    "collapsed": _remove_word_ranges(
                        words, offsets, starts + periods, starts + lengths
                    ),
                }
            )

    return (
        select_id_and_text_bytes(docs)
        .mapInArrow(find_runs_in_batches, _OUTPUT_SCHEMA)
        .withColumn("collapsed", col("collapsed").cast("string"))
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the offsets that delimit each text's words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def _find_word_runs(
    words: pa.Array, offsets: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Apply `find_runs` to the texts, separated by unique sentinels. Run starts index into the flat word array."""
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        offsets,
        -1 - np.arange(len(offsets)),
    )
    separators = offsets + np.arange(len(offsets))
    run_chunks = []
    for first, last in pairwise(
        separators[find_run_boundaries(separators[:-1] // _WORDS_PER_SEARCH)]
    ):
        runs = find_runs(symbols[first : last + 1], min_words, min_repeats)
        runs[0] += first - np.searchsorted(separators, first + runs[0])
        run_chunks.append(runs)
    return np.concatenate(run_chunks, axis=1)


def _remove_word_ranges(
    words: pa.Array, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Drop the words in the given ranges and join each text's remaining words with spaces."""
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(words) + 1)
        for endpoints in (starts, stops)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    return pc.binary_join(
        to_list_array(
            words.filter(keep_mask), np.diff(lengths_to_offsets(keep_mask)[offsets])
        ),
        pa.scalar(b" "),
    )
