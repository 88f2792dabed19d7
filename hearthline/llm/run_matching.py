"""Verify individual token windows against a source to find matches that passage-level comparison misses."""

from functools import cache

import numpy as np

from hearthline.llm.compact_windows import PassageSearchConfig, sliding_counts


def find_candidate_runs(
    is_known: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return a mask of the windows with known first and last tokens and at most `config.slack` unknown tokens."""
    within_slack = sliding_counts(~is_known, config.min_tokens) <= config.slack
    return (
        within_slack & is_known[: len(within_slack)] & is_known[config.min_tokens - 1 :]
    )


def find_repeated_chains(
    tokens: np.ndarray,
    is_candidate: np.ndarray,
    source: np.ndarray,
    config: PassageSearchConfig,
) -> list[tuple]:
    """Return the first and last token index of each chain of consecutive candidate windows that match the source.

    A window matches a source passage with the same first and last tokens and a Jaccard similarity of at least
    `config.percent` percent.
    """
    if not is_candidate.any():
        return []
    width = config.min_tokens
    percent = config.percent
    sort_order = np.argsort(source)

    @cache
    def get_passages_starting_with(token: int) -> set[tuple[int, ...]]:
        low, high = (
            source.searchsorted(np.uint64(token), side, sort_order)
            for side in ("left", "right")
        )
        return {
            tuple(source[start : start + 100 * width // percent].tolist())
            for start in sort_order[low:high]
        }

    @cache
    def matches_source(window: tuple[int, ...]) -> bool:
        window_set = set(window)
        passages = get_passages_starting_with(window[0])
        prefix_sets = (
            set(passage[:stop])
            for passage in passages
            for stop, token in enumerate(passage, 1)
            if token == window[-1]
        )
        return any(
            (100 + percent) * len(window_set & prefix)
            >= percent * (len(window_set) + len(prefix))
            for prefix in prefix_sets
        )

    chains = []
    for start in np.flatnonzero(is_candidate).tolist():
        if matches_source(tuple(tokens[start : start + width].tolist())):
            extends_chain = chains and chains[-1][1] == start + width - 2
            chains.append(
                (chains.pop()[0] if extends_chain else start, start + width - 1)
            )
    return chains
