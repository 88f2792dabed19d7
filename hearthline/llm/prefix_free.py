"""Prefix-free parsing and the suffix ordering derived from it.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects trigger
strings, and each trigger ends a phrase. No phrase suffix is then a prefix of another, so the suffixes of the
corpus sort first by the remainder of their phrase, then by the parse that follows it.

Only the leading bytes of a suffix, its *window*, are compared here. Suffixes with equal windows have the same
trigger at the same offset, so suffixes can be partitioned by trigger and sorted independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    generate_odd_multipliers,
    expand_ranges,
    find_run_boundaries,
)

_BLOCK_SIZE = 2**15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Phrases(NamedTuple):
    """Phrase occurrences. `count` windows begin in each; the first is at `start`, `lead` bytes before the trigger."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    trigger: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Phrases":
        return Phrases(*(values[selector] for values in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into phrases.

    Attributes:
        window: The number of leading bytes used to compare suffixes.
        trigger_length: The number of bytes covered by the rolling hash.
        modulus: On average, one in this many strings is a trigger. A window with no trigger falls back to the string
            with the minimum hash, which bounds the phrase length for any input.
    """

    window: int
    trigger_length: int
    modulus: int

    @property
    def reach(self) -> int:
        """The number of bytes in a window, excluding its trigger."""
        return self.window - self.trigger_length

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts at `offsets` in `data` into phrases. Each window within a text is in exactly one phrase."""
        (base,) = generate_odd_multipliers(1, "trigger")
        powers = np.full(_BLOCK_SIZE + self.window, base).cumprod() * base
        inverse_powers = np.full(
            _BLOCK_SIZE + self.window, pow(int(base), -1, 2**64), np.uint64
        ).cumprod()
        text_bounds = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        phrase_blocks = [np.empty((4, 0), np.int64)]
        for block_start in range(0, len(data) - self.window + 1, _BLOCK_SIZE):
            hashes = self._rolling_hashes(
                data[block_start : block_start + _BLOCK_SIZE + self.window - 1],
                powers,
                inverse_powers,
            )
            triggers = self._first_triggers(hashes)
            split_points = (
                text_bounds[
                    slice(
                        *np.searchsorted(
                            text_bounds, [block_start, block_start + len(triggers)]
                        )
                    )
                ]
                - block_start
            )
            bounds = np.sort(
                np.concatenate([find_run_boundaries(triggers), split_points])
            )
            starts = bounds[:-1]
            trigger_starts = triggers[starts]
            phrase_blocks.append(
                np.stack(
                    [
                        starts + block_start,
                        np.diff(bounds),
                        trigger_starts - starts,
                        hashes[trigger_starts].view(np.int64),
                    ]
                )
            )
        phrases = Phrases(*np.concatenate(phrase_blocks, axis=1))
        text_stops = offsets[np.searchsorted(offsets, phrases.start, "right")]
        return phrases.take(
            (phrases.count > 0) & (phrases.start + self.window <= text_stops)
        )

    def repeated_windows(
        self, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> np.ndarray:
        """Given phrases in corpus order, return a boolean matrix marking the windows that duplicate an earlier one.

        A phrase's context is the bytes covered by its windows: the phrase plus the start of the parse that follows.
        """
        data, offsets = flatten_bytes(contexts)
        window_counts = np.diff(offsets) - self.window + 1
        phrase_lengths = trigger_offsets + self.trigger_length
        parse = to_binary_array(
            data[expand_ranges(offsets[:-1], phrase_lengths)], phrase_lengths
        ).dictionary_encode()
        phrase_ids = parse.indices.to_numpy()
        parse_order, lcp = _sort_strings_with_lcp(
            data, offsets[:-1] + phrase_lengths, offsets[1:], self.reach
        )
        max_distances = trigger_offsets[parse_order]
        min_distances = (trigger_offsets - window_counts + 1)[parse_order]

        is_duplicate = np.zeros((len(trigger_offsets), self.reach + 1), bool)
        for distance, suffix_ranks in enumerate(
            self._dictionary_ranks(parse.dictionary)
        ):
            # Sort suffixes that start `distance` bytes before their trigger by dictionary order, then parse order.
            positions = np.flatnonzero(
                (min_distances <= distance) & (distance <= max_distances)
            )
            ranks, positions = np.divmod(
                np.sort(
                    suffix_ranks[phrase_ids[parse_order[positions]]] << 32 | positions
                ),
                2**32,
            )
            continuation_ranks = np.cumsum(lcp < self.reach - distance)[positions]
            group_bounds = find_run_boundaries(ranks << 32 | continuation_ranks)
            rows = parse_order[positions]
            duplicate_rows = rows[
                rows
                > np.repeat(
                    np.minimum.reduceat(rows, group_bounds[:-1]), np.diff(group_bounds)
                )
            ]
            is_duplicate[duplicate_rows, trigger_offsets[duplicate_rows] - distance] = (
                True
            )
        return is_duplicate

    def _dictionary_ranks(self, dictionary: pa.Array) -> Iterator[np.ndarray]:
        """Yield the dictionary's suffix array as per-phrase suffix ranks, one array per suffix length.

        The shortest suffixes are the triggers. Each later order is induced from the previous one by prepending a byte.
        """
        data, offsets = flatten_bytes(dictionary)
        trigger_starts = offsets[1:] - self.trigger_length
        order, lcp = _sort_strings_with_lcp(
            data, trigger_starts, offsets[1:], self.trigger_length
        )
        ranks = np.zeros(len(order), np.int64)
        ranks[order] = np.cumsum(lcp < self.trigger_length)
        yield ranks
        for distance in range(1, self.reach + 1):
            order = order[trigger_starts[order] - distance >= offsets[order]]
            first_bytes = data[trigger_starts[order] - distance]
            byte_order = np.argsort(first_bytes, kind="stable")
            order = order[byte_order]
            bounds = find_run_boundaries(ranks[order] << 8 | first_bytes[byte_order])
            ranks[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            yield ranks

    def _rolling_hashes(
        self, block: np.ndarray, powers: np.ndarray, inverse_powers: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[self.trigger_length :] - prefix_sums[: -self.trigger_length]
        )
        hashes *= inverse_powers[: len(hashes)]
        return hashes

    def _first_triggers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's first trigger, using a sliding minimum in which all triggers tie."""
        minima = np.maximum(hashes, np.uint64((2**64 - 1) // self.modulus))
        minima &= ~_LOW_32_BITS_MASK
        minima |= np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & _LOW_32_BITS_MASK).view(np.int64)


def _sort_strings_with_lcp(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the strings, zero-padded to `width` bytes."""
    padded = np.zeros((len(starts), width + 1), np.uint8)
    padded[np.arange(width + 1) < (stops - starts)[:, None]] = data[
        expand_ranges(starts, stops - starts)
    ]
    order = np.argsort(padded.view(f"S{width + 1}").ravel())
    padded = padded[order]
    is_mismatch = np.ones(padded.shape, bool)
    is_mismatch[1:, :width] = padded[1:, :width] != padded[:-1, :width]
    return order, is_mismatch.argmax(axis=1)
