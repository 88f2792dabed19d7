"""Look up rows by key in Parquet files, using predicate pushdown to avoid a full scan.

A join pushes no key predicate to the scan, and a long IN list is checked against Parquet statistics using only its
minimum and maximum. Keys are therefore pushed down as ranges. When the files are sorted by key, the statistics
prune every row group and page that falls between two ranges.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull

from hearthline.operators.skew import MAX_BROADCAST_ROWS, salted_join

MAX_RANGES = 1_024

# Number of ranges at which scanning the unpruned rows takes about twice as long.
_DOUBLING_RANGES = 256


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Return the rows of `df` that match `keys`, which must have a single integer column.

    A key set too large to broadcast touches nearly every page, so only its minimum and maximum are pushed down.
    """
    (key,) = keys.columns
    distinct_keys = keys.filter(isnotnull(key)).distinct()
    values = np.sort(
        distinct_keys.limit(MAX_BROADCAST_ROWS + 1).toArrow()[key].to_numpy()
    ).astype(np.int64)
    if not len(values):
        return df.limit(0)
    if len(values) > MAX_BROADCAST_ROWS:
        in_key_range = col(key).between(
            *distinct_keys.agg(F.min(key), F.max(key)).first()
        )
        return salted_join(
            df.filter(in_key_range), distinct_keys, [key], "left_semi"
        ).select(df.columns)
    pruned_df = df.filter(
        _build_range_predicate(
            key, covering_ranges(values, min(max_ranges, MAX_RANGES))
        )
    )
    # Null-safe equality stops the optimizer from also applying the range predicate to the broadcast keys.
    return pruned_df.join(
        broadcast(distinct_keys.toDF("_wanted")),
        col(key).eqNullSafe(col("_wanted")),
        "left_semi",
    )


def covering_ranges(values: np.ndarray, max_ranges: int) -> list[tuple[int, int]]:
    """Return at most `max_ranges` ranges that cover the sorted `values`, splitting at the widest gaps.

    Returns fewer when extra ranges would prune too little to justify their cost, as with many evenly spread values.
    """
    gaps = np.diff(values).view(np.uint64).astype(float)
    gap_order = np.argsort(-gaps, kind="stable")
    coverage = np.append(np.cumsum(gaps[gap_order][::-1])[::-1], 0)[:max_ranges] + len(
        values
    )
    splits = np.sort(
        gap_order[
            : np.argmin(coverage * (1 + np.arange(len(coverage)) / _DOUBLING_RANGES))
        ]
    )
    return list(
        zip(
            values[np.append(0, splits + 1)].tolist(),
            values[np.append(splits, -1)].tolist(),
        )
    )


def _build_range_predicate(key: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate for `ranges`, nested as a binary search to reduce comparisons per row."""

    def build_gap_predicate(start: int, stop: int) -> str:
        if stop - start == 1:
            return ""
        mid = (start + stop) // 2
        left_predicate = (
            f"{key} <= {ranges[mid - 1][1]}L{build_gap_predicate(start, mid)}"
        )
        return f" AND ({left_predicate} OR {key} >= {ranges[mid][0]}L{build_gap_predicate(mid, stop)})"

    return f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L{build_gap_predicate(0, len(ranges))}"
