"""Exact self-join on texts within an edit distance of two, without an all-pairs comparison.

This extends the segment filter of Li et al., "Pass-Join" (VLDB 2011). The shorter text is split into segments.
Two edits affect at most two of them, so the rest appear unchanged in the longer text. Segments before the
first edited segment align at the start, those after the second align at the end, and those in between are
shifted by at most one position. Each pair of segments therefore yields a signature, and only texts that
share a signature are compared.

Texts that differ in only one substring, such as a placeholder name with a serial number, would all share one
signature. These hot signatures are split by applying the method recursively to the two excluded segments.

Each text has a dozen or more signatures, so texts are partitioned by block before signatures are generated.
Signatures are shuffled only for blocks that are too large for a single task.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    levenshtein,
    when,
)

from hearthline.operators.skew import MAX_HOT_KEYS, partition_and_split_hot_keys
from hearthline.sources.folders import Scratch

MAX_EDITS = 2

# Segments per text, keyed by minimum block size. More segments mean more signatures per text, but each
# signature covers more of the text, which keeps false positives rare in large blocks.
SEGMENTS_BY_BLOCK_SIZE = {2: 3, 500: 4, 20_000: 5, 2_000_000: 7}

# Split a signature once about this many texts share it, estimated by sampling one in `_SAMPLE_INTERVAL` texts.
CROWD_SIZE = 2_048
_SAMPLE_INTERVAL = 32

_TEXTS_PER_TASK = 50_000

_UNSHIFTED = "growth = 0 AND shift = 0"
_SIGNATURE = """
    xxhash64(
        scope, short_length, first_cut, second_cut,
        left(piece, head_end),
        substring(piece, middle_start + shift + 1, middle_end - middle_start),
        right(piece, short_length - tail_start)
    ) AS signature
"""
_REMAINDER_EXPR = """
    concat(
        substring(piece, head_end + 1, middle_start + shift - head_end),
        substring(piece, middle_end + shift + 1, tail_start + growth - middle_end - shift)
    ) AS cut_out
"""
_CAN_SPLIT = f"""
    middle_start - head_end + tail_start - middle_end BETWEEN {MAX_EDITS + 1} AND short_length - 1 AS can_split
"""


def edit_distance_self_join(
    rows: DataFrame, block: str, text: str, scratch: Scratch
) -> DataFrame:
    """Return pairs of distinct texts in the same block with an edit distance of at most two.

    Each pair appears once, with columns `block`, `text_a`, `text_b` and `distance`. An edit inserts, deletes
    or replaces one code point. The result depends on intermediate tables in `scratch`.
    """
    texts = rows.selectExpr(f"{block} AS block", f"{text} AS text").dropna()
    colocated_df, hot_df = (
        df.distinct()
        for df in partition_and_split_hot_keys(texts, "block", _TEXTS_PER_TASK)
    )
    hot_blocks = hot_df.groupBy("block").agg(
        _segment_count(count("*")).alias("segments")
    )
    pieces = (
        colocated_df.withColumn(
            "segments", _segment_count(count("*").over(Window.partitionBy("block")))
        )
        .unionByName(hot_df.join(broadcast(hot_blocks), "block"))
        .dropna()
    )
    return (
        _generate_candidate_pairs(
            pieces.selectExpr("*", "xxhash64(block) AS scope", "text AS piece"), scratch
        )
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance > 0")
        .distinct()
        .withColumnRenamed("block", block)
    )


def _segment_count(block_size: Column) -> Column:
    """Return the segment count for `block_size`, or null for a single-text block, which has no pairs."""
    cases = [
        when(block_size >= min_size, num_segments)
        for min_size, num_segments in SEGMENTS_BY_BLOCK_SIZE.items()
    ]
    return coalesce(*reversed(cases))


def _generate_candidate_pairs(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a superset of the text pairs whose `piece` values share a `scope` and are within two edits."""
    pieces = scratch.table(pieces, "pieces")
    colocated_df, hot_df = (
        _generate_signatures(df)
        for df in partition_and_split_hot_keys(pieces, "block", _TEXTS_PER_TASK)
    )
    hot_signatures = scratch.table(_find_hot_signatures(pieces), "crowded")
    if hot_signatures.isEmpty():
        return _join_on_signatures_colocated(colocated_df).unionByName(
            _join_on_signatures(hot_df)
        )
    remainders = (
        _generate_signatures(pieces)
        .join(broadcast(hot_signatures), "signature", "left_semi")
        .selectExpr(
            "block", "text", "segments", "signature AS scope", "cut_out AS piece"
        )
    )
    colocated_df, hot_df = (
        df.join(broadcast(hot_signatures), "signature", "left_anti")
        for df in (colocated_df, hot_df)
    )
    return (
        _join_on_signatures_colocated(colocated_df)
        .unionByName(_join_on_signatures(hot_df))
        .unionByName(_generate_candidate_pairs(remainders, scratch))
    )


def _find_hot_signatures(pieces: DataFrame) -> DataFrame:
    """Find the most frequent splittable signatures in a sample. Missed ones fall back to pairwise comparison."""
    return (
        _generate_signatures(
            pieces.filter(f"pmod(xxhash64(text), {_SAMPLE_INTERVAL}) = 0")
        )
        .filter(f"{_UNSHIFTED} AND can_split")
        .groupBy("signature")
        .count()
        .filter(col("count") * _SAMPLE_INTERVAL >= CROWD_SIZE)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )


def _join_on_signatures(signatures: DataFrame) -> DataFrame:
    shorter = signatures.filter(_UNSHIFTED).selectExpr(
        "signature", "block", "text AS text_a"
    )
    longer = signatures.selectExpr("signature", "block", "text AS text_b", "growth")
    # The optimizer's size estimate ignores the signature fan-out, so force a sort-merge join to prevent a broadcast.
    pairs = longer.join(shorter.hint("merge"), ["signature", "block"])
    return pairs.filter("growth > 0 OR text_a < text_b").select(
        "block", "text_a", "text_b"
    )


def _join_on_signatures_colocated(signatures: DataFrame) -> DataFrame:
    """Return the same pairs as `_join_on_signatures`, without a shuffle if the input is partitioned by block."""
    shorter = collect_list(expr(f"if({_UNSHIFTED}, text, NULL)")).over(
        Window.partitionBy("signature", "block")
    )
    pairs = signatures.withColumn("shorter", shorter).selectExpr(
        "*", "explode(shorter) AS text_a", "text AS text_b"
    )
    return pairs.filter("growth > 0 OR text_a < text_b").select(
        "block", "text_a", "text_b"
    )


def _generate_signatures(pieces: DataFrame) -> DataFrame:
    """Generate every signature on which a `piece` could match another that is up to two code points shorter."""
    when_clauses = " ".join(
        f"WHEN {num_segments} THEN array({', '.join(f'struct{edit}' for edit in _enumerate_edit_positions(num_segments))})"
        for num_segments in SEGMENTS_BY_BLOCK_SIZE.values()
    )
    boundaries = {
        "head_end": "first_cut",
        "middle_start": "first_cut + 1",
        "middle_end": "second_cut",
        "tail_start": "second_cut + 1",
    }
    return (
        pieces.selectExpr(
            "*",
            f"inline(CASE segments {when_clauses} END) AS (first_cut, second_cut, growth, shift)",
        )
        .selectExpr("*", "length(piece) - growth AS short_length")
        .filter("short_length >= 0")
        .selectExpr(
            "*",
            *(
                f"int(({idx}) * short_length DIV segments) AS {name}"
                for name, idx in boundaries.items()
            ),
        )
        .selectExpr(
            "block",
            "text",
            "segments",
            "growth",
            "shift",
            _SIGNATURE,
            _REMAINDER_EXPR,
            _CAN_SPLIT,
        )
    )


def _enumerate_edit_positions(num_segments: int) -> list[tuple[int, int, int, int]]:
    """List all placements of two edits as (first segment, second segment, length difference, middle shift)."""
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(num_segments), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
    ]
