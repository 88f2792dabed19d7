"""Search for passage sources beyond the first occurrence of each min-hash, in waves with early stopping per run.

A *segment* is a chain of runs whose min-hashes are shared by three or more windows. A run is *open* while more than
a few of its words are not covered by a confirmed passage. Each wave compares an open run with exponentially more of
the earlier segments that contain its min-hashes, until it is covered or none remain. In a large duplicate cluster a
few attempts cover a run, so the number of comparisons is linear rather than quadratic in the cluster size.

Runs with no match would still be compared with every source, so two lossless filters are applied first. A run is
closed if too many of its tokens appear in no earlier segment. And when a source must contain one of the run's rare
tokens, segments that share its min-hashes but lack those tokens are never fetched.

Candidates are hash-partitioned into *tiles* of bounded size, and a source is shuffled once to each tile that needs it.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.llm.batches import expand_ranges, slice_batches
from hearthline.llm.compact_windows import (
    PassageSearchConfig,
    sliding_counts,
    generate_windows,
)
from hearthline.llm.hot_keys import find_hot_keys, with_key_totals
from hearthline.llm.run_matching import find_candidate_runs, find_repeated_chains
from hearthline.llm.words import (
    distinct,
    isin_sorted,
    shingle_hashes,
    shingle_sets,
    split_words,
)
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.sources.folders import Scratch

log = logging.getLogger(__name__)

# The first wave tries about this many sources per token, and each later wave grows by the same factor.
WAVE_GROWTH_FACTOR = 16
TILE_BYTES = 2**17

_SEGMENT_KEYS = ["doc_id", "start"]
_RUNS_PER_STEP = 2**12

# `open` has one byte per run and `settled` one per word. `holders` has each token's frequency (the number of segments
# containing it), or 0 if it appears in no earlier document.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "text": pa.binary(),
        "open": pa.binary(),
        "settled": pa.binary(),
        "holders": pa.binary(),
        "wanted": pa.list_(pa.int64()),
        "passages": pa.list_(
            pa.struct(dict.fromkeys(["start", "stop", "source_id"], pa.int64()))
        ),
        "comparisons": pa.int64(),
    }
)


def find_additional_passages(
    segments: DataFrame, config: PassageSearchConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the passages confirmed in each wave.

    `segments` is a materialized table with `doc_id`, `start`, `text`, `open` and `settled` columns.
    """
    postings = scratch.table(_build_postings(segments, config), "postings")
    candidates = scratch.table(
        _find_initial_candidates(segments, postings, config), "suspects"
    )
    for wave in count(1):
        pending = candidates.where("size(wanted) > 0").drop("passages", "comparisons")
        total_bytes, num_lookups = pending.agg(
            F.sum(length("text")), F.sum(size("wanted"))
        ).first()
        if not total_bytes:
            return
        rank_range = (
            WAVE_GROWTH_FACTOR ** (wave - 1) if wave > 1 else 0,
            WAVE_GROWTH_FACTOR**wave,
        )
        tiled = pending.withColumn(
            "tile",
            pmod(
                xxhash64(*_SEGMENT_KEYS, lit(wave)), lit(1 + total_bytes // TILE_BYTES)
            ),
        )
        lookups = tiled.select("tile", "doc_id", explode("wanted").alias("token"))
        lookups = lookups.groupBy("token", "tile").agg(F.max("doc_id").alias("latest"))
        wave_postings = postings.where(
            (col("seat") >= rank_range[0]) & (col("seat") < rank_range[1])
        )
        source_keys = broadcast_or_salted_join(
            wave_postings, lookups, ["token"], "inner", num_lookups
        ).where("doc_id < latest")
        source_keys = scratch.table(
            source_keys.select(*_SEGMENT_KEYS, "tile").distinct(), "picks"
        )
        sources = broadcast_or_salted_join(
            segments.select(*_SEGMENT_KEYS, "text"),
            source_keys,
            _SEGMENT_KEYS,
            "inner",
            source_keys.count(),
        )
        candidates = scratch.table(
            _compare_with_sources(tiled, sources, config, rank_range[1]), "suspects"
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "wave %d: %d comparisons",
                wave,
                candidates.agg(F.sum("comparisons")).first()[0],
            )
        yield candidates.select("doc_id", inline("passages"))


class _Segment:
    """A parsed segment row: its tokens, word byte offsets, and each run's `min_hashes` and their token positions."""

    def __init__(
        self,
        row: dict,
        tokens: np.ndarray,
        edges: np.ndarray,
        min_hashes: np.ndarray,
        roots: np.ndarray,
    ):
        self.row = row
        self.tokens = tokens
        self.edges = edges
        self.min_hashes = min_hashes
        self.roots = roots

    @cached_property
    def token_set(self) -> np.ndarray:
        return distinct(self.tokens)

    @cached_property
    def window_set(self) -> np.ndarray:
        return distinct(self.min_hashes.ravel())


class _CandidateSegment:
    """A segment with open runs, and the passages found for it in the current wave."""

    def __init__(
        self, segment: _Segment, holders: np.ndarray, config: PassageSearchConfig
    ) -> None:
        self._stretch = segment
        self._holders = holders
        self._search = config
        self._settled = np.frombuffer(segment.row["settled"], bool).copy()
        self._open = np.frombuffer(segment.row["open"], bool) & find_candidate_runs(
            holders > 0, config
        )
        self._passages = []
        self._comparisons = 0
        self.doc_id = segment.row["doc_id"]
        self.is_open = self._open.any()

    def compare(self, source: _Segment) -> None:
        """Verify candidate runs against `source` if it shares enough min-hashes with an open run."""
        config = self._search
        tokens = self._stretch.tokens
        self._comparisons += 1
        is_match = self._open & (
            isin_sorted(self._stretch.min_hashes, source.window_set).sum(axis=0)
            >= config.min_hashes
        )
        is_candidate = (
            find_candidate_runs(isin_sorted(tokens, source.token_set), config)
            if is_match.any()
            else is_match
        )
        if not (is_match & is_candidate).any():
            return
        has_uncovered_words, (starts, stops) = (
            sliding_counts(~self._settled, config.min_words) > 0,
            self._stretch.edges,
        )
        for first, last in find_repeated_chains(
            tokens, is_candidate & has_uncovered_words, source.tokens, config
        ):
            self._settled[first : last + config.shingle_words] = True
            self._passages.append(
                (
                    starts[first],
                    stops[last + config.shingle_words - 1],
                    source.row["doc_id"],
                )
            )
        self._open &= sliding_counts(~self._settled, config.min_words) > config.slack
        self.is_open = self._open.any()

    def row(self, rank_limit: int) -> dict:
        """Serialize the candidate for the next wave, listing the lookup tokens that still have untried sources."""
        positions = self._places_to_look_up()
        lookup_tokens = distinct(
            self._stretch.tokens[positions[self._holders[positions] > rank_limit]]
        ).view(np.int64)
        state = {"open": self._open, "settled": self._settled, "holders": self._holders}
        result = {
            "wanted": lookup_tokens,
            "passages": self._passages,
            "comparisons": self._comparisons,
        }
        if not len(lookup_tokens):
            return {"doc_id": self.doc_id} | result
        return (
            self._stretch.row
            | {name: values.tobytes() for name, values in state.items()}
            | result
        )

    def _places_to_look_up(self) -> np.ndarray:
        """Return the positions of each open run's lookup tokens. Any matching source contains at least one of them.

        By the pigeonhole principle, all but the most frequent few of the run's min-hashes suffice. If those are common
        too, its rarer endpoint or its rarest few tokens are used instead, provided that this prunes most sources.
        """
        config, frequencies = self._search, self._holders

        def select_rarest(positions: np.ndarray, k: int) -> np.ndarray:
            return np.take_along_axis(
                positions,
                np.argsort(frequencies[positions], kind="stable")[:, :k],
                axis=1,
            )

        selected = [np.empty(0, np.int64)]
        open_runs = np.flatnonzero(self._open)
        for offset in range(0, len(open_runs), _RUNS_PER_STEP):
            runs = open_runs[offset : offset + _RUNS_PER_STEP]
            positions = runs[:, None] + np.arange(config.min_tokens)
            roots = select_rarest(
                self._stretch.roots[:, runs].T, config.hashes - config.min_hashes + 1
            )
            strategies = [
                roots,
                select_rarest(positions[:, [0, -1]], 1),
                select_rarest(positions, config.slack + 1),
            ]
            costs = np.stack(
                [frequencies[strategy[:, -1]] for strategy in strategies]
            ) * [[1], [2], [2]]
            cheapest = np.maximum(costs, WAVE_GROWTH_FACTOR).argmin(axis=0)
            selected += [
                strategy[cheapest == i].ravel() for i, strategy in enumerate(strategies)
            ]
        return np.concatenate(selected)


def _parse_segments(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[_Segment]:
    words = split_words(batch["text"])
    tokens = shingle_hashes(words.hashes, config.shingle_words)
    word_offsets = np.stack([words.starts, words.stops])
    min_hashes, roots = (
        np.zeros((config.hashes, len(tokens)), dtype) for dtype in (np.uint64, np.int64)
    )
    for i, windows in enumerate(generate_windows(words, tokens, config)):
        sizes = windows.lasts - windows.firsts + 1
        runs = expand_ranges(windows.firsts, sizes)
        min_hashes[i, runs], roots[i, runs] = windows.min_hashes.repeat(
            sizes
        ), windows.roots.repeat(sizes)
    for row, (start, stop) in zip(batch.to_pylist(), pairwise(words.bounds)):
        row_tokens = tokens[start : stop - config.shingle_words + 1]
        runs = slice(start, stop - config.min_words + 1)
        yield _Segment(
            row,
            row_tokens,
            word_offsets[:, start:stop] + row["start"],
            min_hashes[:, runs],
            roots[:, runs] - start,
        )


def _build_postings(segments: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Build an inverted index of shared tokens, with token frequency (`holders`) and segment rank (`seat`).

    Ranks are hash-based and uniform from 0 up to the frequency. A segment has the same relative rank for every token.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = shingle_sets(batch["text"], config.shingle_words)
            exploded = batch.drop_columns("text").take(
                np.repeat(np.arange(len(tokens)), [*map(len, tokens)])
            )
            yield exploded.append_column(
                "token", pa.array(np.concatenate(tokens).view(np.int64))
            )

    def explode_tokens(rows: DataFrame) -> DataFrame:
        flagged = rows.selectExpr(
            *_SEGMENT_KEYS, "open IS NOT NULL AS is_suspect", "text"
        )
        return flagged.mapInArrow(
            tokenize_batches, "doc_id long, start long, is_suspect boolean, token long"
        )

    aggregates = {"earliest": F.min("doc_id"), "holders": F.count("*")}
    tokens = with_key_totals(
        explode_tokens(segments),
        "token",
        find_hot_keys(segments, explode_tokens, "token"),
        aggregates,
    )
    rank_expr = (
        f"bigint(holders * (pmod(xxhash64(doc_id, start), {2**40}) / {2**40})) AS seat"
    )
    is_seen_expr = "is_suspect AND earliest < doc_id AS is_seen"
    return tokens.where("holders > 1").selectExpr(
        "token", *_SEGMENT_KEYS, "holders", rank_expr, is_seen_expr
    )


def _find_initial_candidates(
    segments: DataFrame, postings: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the segments with an open run that shares enough tokens with earlier documents."""

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for segment, seen in zip(
                _parse_segments(batch.drop_columns("seen"), config), batch["seen"]
            ):
                tokens, (seen_tokens, counts) = segment.tokens.view(np.int64), map(
                    np.asarray, seen.values.flatten()
                )
                frequencies = counts.take(
                    seen_tokens.searchsorted(tokens), mode="clip"
                ) * isin_sorted(tokens, seen_tokens)
                if (
                    candidate := _CandidateSegment(segment, frequencies, config)
                ).is_open:
                    rows.append(candidate.row(0))
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)

    seen_agg = sort_array(collect_list(struct("token", "holders"))).alias("seen")
    seen_by_segment = (
        postings.where("is_seen")
        .repartition(*_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS)
        .agg(seen_agg)
    )
    return (
        segments.where("open IS NOT NULL")
        .join(seen_by_segment, _SEGMENT_KEYS)
        .mapInArrow(filter_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )


def _compare_with_sources(
    candidates: DataFrame,
    sources: DataFrame,
    config: PassageSearchConfig,
    rank_limit: int,
) -> DataFrame:
    """Buffer each tile's candidates, then stream its sources and compare the pairs that share a lookup token."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment
            for batch in slice_batches(batches)
            for segment in _parse_segments(batch, config)
        )
        for _, tile in groupby(segments, lambda segment: segment.row["tile"]):
            buffered, candidates_by_token = [], defaultdict(set)
            for segment in tile:
                if segment.row["wanted"]:
                    buffered.append(
                        _CandidateSegment(
                            segment,
                            np.frombuffer(segment.row["holders"], np.int64),
                            config,
                        )
                    )
                    for token in segment.row["wanted"]:
                        candidates_by_token[token].add(buffered[-1])
                    continue
                shared_tokens = (
                    candidates_by_token.keys() & segment.tokens.view(np.int64).tolist()
                )
                for candidate in set().union(
                    *map(candidates_by_token.get, shared_tokens)
                ):
                    if candidate.is_open and segment.row["doc_id"] < candidate.doc_id:
                        candidate.compare(segment)
            yield pa.RecordBatch.from_pylist(
                [candidate.row(rank_limit) for candidate in buffered], _CANDIDATE_SCHEMA
            )

    tiles = candidates.unionByName(sources, allowMissingColumns=True).repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", isnull("wanted"), *_SEGMENT_KEYS)
    return sorted_tiles.mapInArrow(compare_tiles, from_arrow_schema(_CANDIDATE_SCHEMA))
