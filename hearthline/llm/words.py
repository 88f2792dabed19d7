"""Tokenize a batch of texts and compute 64-bit word and shingle hashes.

Words are delimited by ASCII whitespace. Only the letters A to Z are lowercased before hashing.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hearthline.llm.batches import flatten_bytes, find_run_boundaries

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch as flat arrays. Text `i` maps to the slice `bounds[i]:bounds[i + 1]`.

    `starts` and `stops` are byte offsets relative to the text that contains the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(
        _hash_words(data, starts, stops),
        starts - text_starts,
        stops - text_starts,
        bounds,
    )


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, indexed by start position."""
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + num_shingles]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    return shingles


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    shingles = shingle_hashes(words.hashes, width)
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else shingle_hashes(words.hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]]


def isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `hashes` found in `sorted_hashes`, which must be sorted and non-empty."""
    return sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip") == hashes


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    """Return whether two sorted, non-empty sets have a Jaccard similarity of at least `threshold_percent`."""
    intersection_size = np.count_nonzero(isin_sorted(left, right))
    return 100 * intersection_size >= threshold_percent * (
        len(left) + len(right) - intersection_size
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word.

    Words of up to 16 bytes are fully determined by their length and their first and last eight bytes,
    which are read as integers for vectorized hashing. Longer words fall back to xxHash.
    """
    lowercased = data.tobytes().lower() + bytes(8)
    lengths = (stops - starts).astype(np.uint64)
    windows = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for part in (
        windows[starts] << 64 - 8 * np.minimum(lengths, 8),
        windows[np.maximum(stops - 8, 0)] * (lengths > 8),
    ):
        hashes += part
        for _ in range(2):
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
        hashes ^= (hashes >> np.uint64(29)) + lengths
    long_idx = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_idx].tolist(), stops[long_idx].tolist())
    hashes[long_idx] = np.array(
        [xxhash.xxh3_64_intdigest(lowercased[start:stop]) for start, stop in spans],
        np.uint64,
    )
    return hashes
