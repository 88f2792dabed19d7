"""Byte- and word-level likelihood features from hashed n-gram counts of the high-quality texts in a labelled sample.

Three models are used: a byte given the previous two, a word's first byte given the previous word's last byte, and a
word given the previous word. Gibberish scores low under the first model, and shuffled text under the other two.
"""

import random
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.llm.batches import flatten_bytes, lengths_to_offsets, slice_batches
from hearthline.llm.words import split_words

# Number of hashed (contexts, symbols) for each model.
_MODEL_SHAPES = ((2**11, 2**8), (2**8, 2**8), (2**9, 2**9))
_CELL_OFFSETS = lengths_to_offsets(
    [contexts * symbols for contexts, symbols in _MODEL_SHAPES]
)

# Pseudo-count that smooths each context's distribution toward the unigram distribution.
_SMOOTHING = 200

# Each text is scored as if it had this many extra average symbols (about 50 words), to reduce noise on short texts.
_TYPICAL_SYMBOL_COUNTS = (350, 50, 50)

# Log scores are quantized to multiples of this step so that their sums do not depend on how texts are batched.
_QUANTIZATION_STEP = 2**-10

NUM_LIKELIHOOD_FEATURES = 2 * len(_MODEL_SHAPES)


@dataclass(frozen=True)
class NgramModel:
    """Mean-centered unigram log probability and pointwise mutual information for each (context, symbol) pair."""

    logs: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean of each of the two log scores per text and model. Typical and empty texts score 0."""
        means = []
        for (cells, bounds), pseudo_count in zip(
            _iter_cell_indices(texts), _TYPICAL_SYMBOL_COUNTS
        ):
            non_empty = np.flatnonzero(np.diff(bounds))
            for log_scores in self.logs:
                sums = np.zeros(len(texts))
                sums[non_empty] = np.add.reduceat(
                    log_scores[cells], bounds[non_empty], dtype=int
                )
                means.append(sums / (np.diff(bounds) + pseudo_count))
        return _QUANTIZATION_STEP * np.column_stack(means)


def fit_ngram_model(texts: DataFrame) -> NgramModel:
    """Fit the models on the `text` column. Counts are pre-aggregated per task, so little is shuffled or collected."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELL_OFFSETS[-1], np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                np.concatenate(
                    [cells for cells, _ in _iter_cell_indices(batch["text"])]
                ),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), _CELL_OFFSETS[-1]
    )
    centered_scores = []
    for shape, table in zip(_MODEL_SHAPES, np.split(counts, _CELL_OFFSETS[1:-1])):
        table = table.reshape(shape)
        unigram_probs = (table.sum(axis=0) + 1) / (table.sum() + shape[1])
        conditional_probs = (table + _SMOOTHING * unigram_probs) / (
            table.sum(axis=1, keepdims=True) + _SMOOTHING
        )
        log_scores = np.log(
            [
                np.tile(unigram_probs, shape[0]),
                (conditional_probs / unigram_probs).ravel(),
            ]
        )
        centered_scores.append(
            log_scores
            - (log_scores * table.ravel()).sum(axis=1, keepdims=True)
            / max(table.sum(), 1)
        )
    return NgramModel(
        np.round(np.concatenate(centered_scores, axis=1) / _QUANTIZATION_STEP).astype(
            np.int16
        )
    )


def randomize_letters(text: bytes) -> bytes:
    """Replace each lowercase ASCII letter with a random one. Deterministic for a given text."""
    data = np.frombuffer(text, np.uint8)
    letters = np.frombuffer(string.ascii_lowercase.encode(), np.uint8)
    replacements = np.random.default_rng(zlib.crc32(text)).choice(letters, len(data))
    return np.where(
        (data >= letters[0]) & (data <= letters[-1]), replacements, data
    ).tobytes()


def shuffle_words(text: bytes) -> bytes:
    """Shuffle the words, preserving the word count of each line. Deterministic for a given text."""
    words = text.split()
    random.Random(zlib.crc32(text)).shuffle(words)
    return b"\n".join(
        b" ".join(words.pop() for _ in line.split()) for line in text.split(b"\n")
    )


def _iter_cell_indices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each model, yield the flat table index of every (context, symbol) occurrence and the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    text_starts = np.repeat(offsets[:-1], np.diff(words.bounds))
    prev_bytes = _lag_within_text(data.astype(np.uint32), offsets)
    word_buckets = (words.hashes % np.uint64(_MODEL_SHAPES[2][1])).astype(np.int64)
    model_inputs = (
        (
            (_lag_within_text(prev_bytes, offsets) << 8 | prev_bytes)
            * np.uint32(0x9E3779B1)
            >> 21,
            data,
            offsets,
        ),
        (
            _lag_within_text(data[text_starts + words.stops - 1], words.bounds),
            data[text_starts + words.starts],
            words.bounds,
        ),
        (_lag_within_text(word_buckets, words.bounds), word_buckets, words.bounds),
    )
    for (contexts, symbols, bounds), (_, num_symbols), cell_offset in zip(
        model_inputs, _MODEL_SHAPES, _CELL_OFFSETS
    ):
        yield contexts.astype(np.int32) * num_symbols + symbols + int(
            cell_offset
        ), bounds


def _lag_within_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag values by one position within each text, using 0 at the start of a text."""
    shifted = np.insert(values, 0, 0)
    shifted[bounds] = 0
    return shifted[:-1]
