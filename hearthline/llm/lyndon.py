"""Find the runs (maximal repetitions) in a numeric sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its proper suffixes. By Bannai et al., "The 'Runs' Theorem"
(SIAM J. Comput. 2017), under one of two opposite alphabet orders, some rotation of a run's period is the longest
Lyndon word starting at its position. These lengths are a by-product of the first phase of the algorithm in Baier,
"Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (CPM 2016); its second phase is not needed.
"""

from itertools import pairwise

import numpy as np

from hearthline.llm.batches import find_run_boundaries


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group id shared by equal words.

    The suffixes in a group start with the same Lyndon word, their context, which is initially one symbol. Groups are
    processed in descending order of context. Each member's context is appended to the preceding context, whose
    suffix moves to a new group directly above its old one. No symbols are compared after the initial sort.
    """
    order = np.argsort(symbols, kind="stable")
    bounds = find_run_boundaries(symbols[order])
    num_groups = len(bounds) - 1
    positions = order.tolist()
    initial_groups = np.empty(len(symbols), np.int64)
    initial_groups[order] = np.repeat(np.arange(num_groups), np.diff(bounds))

    group_ids = initial_groups.tolist()
    members = [positions[start:stop] for start, stop in pairwise(bounds.tolist())]
    next_lower = list(range(-1, num_groups - 1))
    next_higher = list(range(1, num_groups + 1))
    # For each position, the start of the preceding context and the exclusive end of its own context.
    prev_starts = list(range(-1, len(symbols)))
    stops = list(range(1, len(symbols) + 1))
    group = num_groups - 1
    while group >= 0:
        first_new_group = num_groups
        for position in members[group]:
            if group_ids[position] != group:
                continue
            stop = stops[position]
            prev_start = prev_starts[stop] = prev_starts[position]
            if prev_start < 0:
                continue
            stops[prev_start] = stop
            old_group = group_ids[prev_start]
            higher_group = next_higher[old_group]
            if higher_group >= first_new_group:
                group_ids[prev_start] = higher_group
                members[higher_group].append(prev_start)
            else:
                group_ids[prev_start] = next_lower[higher_group] = next_higher[
                    old_group
                ] = num_groups
                members.append([prev_start])
                next_lower.append(old_group)
                next_higher.append(higher_group)
                num_groups += 1
        group = next_lower[group]
    return np.array(stops, np.int64) - np.arange(len(symbols)), np.array(
        group_ids, np.int64
    )


def longest_common_extensions(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the number of consecutive matching symbols from each pair of distinct positions, in `direction` (1 or -1).

    The first and last symbols must be unique. All pairs are compared together, in blocks that double in size.
    """
    lengths = np.zeros(len(left_starts), np.int64)
    pending, block_size = np.arange(len(left_starts)), 1
    while len(pending):
        offsets = direction * (np.arange(block_size) + block_size - 1)
        left, right = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        match_lengths = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[pending] += match_lengths
        pending, block_size = pending[match_lengths == block_size], 2 * block_size
    return lengths


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Find the runs with at least `min_length` symbols and `min_repeats` repetitions.

    Returns an array with three rows (start, length and period), sorted by start and then by period.
    The first and last symbols must be unique, and `min_repeats` must be at least 2.
    """
    candidates = []
    for symbol_ranks in (symbols, -symbols):
        starts, stops, periods = _find_lyndon_root_chains(
            *compute_lyndon_groups(symbol_ranks), min_repeats - 1
        )
        starts = starts - longest_common_extensions(
            symbols, starts - 1, starts - 1 + periods, -1
        )
        stops = stops + longest_common_extensions(symbols, stops, stops - periods, 1)
        candidates.append(np.stack([starts, stops - starts, periods]))
    runs = np.concatenate(candidates, axis=1)
    runs = runs[:, runs[1] >= np.maximum(min_length, min_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_lyndon_root_chains(
    lengths: np.ndarray, groups: np.ndarray, min_roots: int
) -> np.ndarray:
    """Return the start, stop and period of each maximal chain of equal Lyndon words. Each run contains exactly one."""
    stops = np.arange(len(lengths)) + lengths
    has_next = np.append(groups, -1)[stops] == groups
    has_prev = np.zeros(len(lengths), bool)
    has_prev[stops[has_next]] = True
    in_chain = has_next | has_prev | (min_roots == 1)
    # Chains in the same group do not overlap, so their first and last roots can be paired in order.
    heads, tails = (
        np.flatnonzero(in_chain & ~has_neighbor)
        for has_neighbor in (has_prev, has_next)
    )
    heads, tails = (
        endpoints[np.argsort(groups[endpoints], kind="stable")]
        for endpoints in (heads, tails)
    )
    chains = np.stack([heads, stops[tails], lengths[heads]])
    return chains[
        :,
        (heads > 0)
        & (chains[1] < len(lengths))
        & (chains[1] - heads >= min_roots * chains[2]),
    ]
