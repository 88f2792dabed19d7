"""Compact windows: compute the min-hashes of all runs in a text from a few nodes of its Cartesian trees.

The method is from Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (SIGMOD 2023). Tokens are word shingles. For a given hash function, each node of a text's
Cartesian tree is a *compact window*: its token is the min-hash of every subsequence in its range that contains it.
In a text of n tokens, only about 2n/t nodes span a subsequence of t tokens, called a *run* here.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthline.llm.batches import generate_odd_multipliers, lengths_to_offsets
from hearthline.llm.words import Words

# Break ties by hashed position so the tree stays shallow when a text repeats a single word.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))
_HIGH_32_BITS_MASK = np.uint64(2**64 - 2**32)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and MinHash settings for the repeated passage search.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Words per token. Longer shingles reduce chance matches in a very large corpus.
        percent: Minimum Jaccard similarity between the tokens of two passages, as a percentage.
        hashes: Number of hash functions.
        min_hashes: Number of min-hashes a run of `min_words` words must match before the passages are compared.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 5
    min_hashes: int = 2

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum number of a run's tokens that can be missing from a similar run."""
        return self.min_tokens * (100 - self.percent) // (100 + self.percent)


class CompactWindows(NamedTuple):
    """Each window's min-hash, root token position, and the start positions of its first and last runs."""

    min_hashes: np.ndarray
    roots: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def generate_windows(
    words: Words, tokens: np.ndarray, config: PassageSearchConfig
) -> Iterator[CompactWindows]:
    """Yield the compact windows of a text batch for each hash function. Positions are batch-wide word offsets."""
    token_stops = words.bounds[1:] - config.shingle_words + 1
    width = config.min_tokens
    for multiplier in generate_odd_multipliers(config.hashes, "passage"):
        hashes = tokens * multiplier
        starts, roots, stops = find_cartesian_nodes(
            hashes, words.bounds[:-1], token_stops, width
        )
        yield CompactWindows(
            hashes[roots],
            roots,
            np.maximum(starts, roots - width + 1),
            np.minimum(roots, stops - width),
        )


def find_cartesian_nodes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Find nodes spanning at least `min_tokens` positions in the Cartesian tree of each [start, stop) range.

    Returns three rows: each node's range start, minimum hash position and range end. All trees are built together,
    one level at a time.
    """
    keys = np.append(
        hashes & _HIGH_32_BITS_MASK
        | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    nodes = [np.empty((3, 0), np.int64)]
    while (is_long_enough := stops - starts >= min_tokens).any():
        starts = starts[is_long_enough]
        stops = stops[is_long_enough]
        min_keys = np.minimum.reduceat(keys, np.column_stack([starts, stops]).ravel())[
            ::2
        ]
        roots = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        nodes.append(np.stack([starts, roots, stops]))
        starts = np.column_stack([starts, roots + 1]).ravel()
        stops = np.column_stack([roots, stops]).ravel()
    return np.concatenate(nodes, axis=1)


def sliding_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the true flags in each sliding window of size `width`."""
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[:-width]
