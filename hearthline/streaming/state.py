"""Two operators built on Spark's arbitrary stateful processing, for logic that streaming aggregations cannot express.

A batch accesses only the state entries that hold its own keys, and the state per key is bounded. Before the
shuffle, every task reduces a key's rows to two, so even a hot key with a third of all rows does not cause skew.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Pickle this module by value, so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Days are grouped into spans of 2 ** 6, so each span fits in one 64-bit mask.
SPAN_BITS = 6

# One Python call per state entry costs as much as processing hundreds of events, so a span's keys are hashed into
# this many entries. Entries are never shared across spans, which leaves those of past spans untouched.
_ENTRIES_PER_SPAN = 512

# 2 ** 6 consecutive keys share one state entry, to amortize the Python call overhead.
_NEIGHBOR_BITS = 6

# (group key, state rows, input rows) -> (new state rows, output rows)
StateUpdateFn = Callable[
    [tuple, list[tuple], Iterable[tuple]], tuple[list[tuple], list[tuple]]
]


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Track each key's latest value and emit, per batch, the net change (`gain`) in the number of keys per `value`.

    `changes` is a stream with integer columns `key`, `time` and `serial`, and a nullable string `value`. The latest
    change is chosen by time, with serial as the tiebreaker, so stale or redelivered changes have no effect.
    """

    def update_state(
        _: tuple, state_rows: list[tuple], input_rows: Iterable[tuple]
    ) -> tuple[list[tuple], list[tuple]]:
        latest_by_key = {change[0]: change for change in state_rows}
        for change in input_rows:
            if change[:3] > latest_by_key.get(change[0], ())[:3]:
                latest_by_key[change[0]] = change
        deltas = Counter(change[3] for change in latest_by_key.values())
        deltas.subtract(change[3] for change in state_rows)
        return list(latest_by_key.values()), [
            (value, delta)
            for value, delta in deltas.items()
            if delta and value is not None
        ]

    reduced_df = get_first_and_last_per_task(
        changes.select("key", "time", "serial", "value"), ["key"], ["time", "serial"]
    )
    bucketed_df = reduced_df.selectExpr(
        f"shiftright(key, {_NEIGHBOR_BITS}) AS neighbors", "*"
    )
    return _apply_with_state(
        bucketed_df, ["neighbors"], update_state, "value string, gain long"
    )


def find_newly_covered_days(events: DataFrame, window_days: int) -> DataFrame:
    """Emit each key's newly covered days, for the first two distinct owners that cover each day.

    `events` is a stream with integer columns `key`, `day` and `owner`. Each event covers the following `window_days`
    days for its key. The result has `key`, `span`, `owner` and `days`, a bitmask with one bit per day of the span.
    Two owners are enough to determine whether a day is covered by an owner other than a given one, regardless of
    how many events the key has.
    """
    span_days = 1 << SPAN_BITS

    def update_state(
        group_key: tuple, state_rows: list[tuple], input_rows: Iterable[tuple]
    ) -> tuple[list[tuple], list[tuple]]:
        candidates_by_key, coverage_by_key, new_coverage = (
            defaultdict(list),
            defaultdict(list),
            [],
        )
        for key, owner, mask in input_rows:
            candidates_by_key[key].append((owner, mask))
        for key, owner, mask in state_rows:
            coverage_by_key[key].append((owner, mask))
        for key, candidates in candidates_by_key.items():
            # Process the candidates that cover the most days first, so that fewer of the others need a row.
            candidates.sort(
                key=lambda candidate: (candidate[1] % (1 << span_days)).bit_count(),
                reverse=True,
            )
            new_coverage += [
                (key, *coverage)
                for coverage in _iter_new_coverage(coverage_by_key[key], candidates)
            ]
        return state_rows + new_coverage, [
            (int(group_key[0]), *coverage) for coverage in new_coverage
        ]

    reduced_df = get_first_and_last_per_task(
        events.select("key", "day", "owner"), ["key", "day"], ["owner"]
    )
    spans_expr = f"explode(sequence(shiftright(day + 1, {SPAN_BITS}), shiftright(day + {window_days}, {SPAN_BITS})))"
    start_mask = f"shiftleft(-1L, greatest(day + 1 - span * {span_days}, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest((span + 1) * {span_days} - 1 - day - {window_days}, 0))"
    coverage_df = reduced_df.selectExpr("key", f"{spans_expr} AS span", "owner", "day")
    coverage_df = coverage_df.selectExpr(
        "key", "span", "owner", f"{start_mask} & {end_mask} AS days"
    )
    bucketed_df = coverage_df.selectExpr(
        "*", f"pmod(xxhash64(key), {_ENTRIES_PER_SPAN}) AS entry"
    )
    return _apply_with_state(
        bucketed_df,
        ["span", "entry"],
        update_state,
        "span int, key long, owner long, days long",
    )


def get_first_and_last_per_task(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return each key's first and last row by `order` within each Arrow batch of a task. Keys must not be null."""

    def keep_first_and_last(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(column, "ascending") for column in (*keys, *order)])
            key_values = np.stack([batch[key].to_numpy() for key in keys])
            is_boundary = np.ones(batch.num_rows + 1, bool)
            is_boundary[1:-1] = (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
            yield batch.filter(is_boundary[:-1] | is_boundary[1:])

    return df.mapInArrow(keep_first_and_last, df.schema)


def _iter_new_coverage(
    existing: list[tuple], candidates: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield `(owner, mask)` for the days of each candidate that neither its owner nor two others already cover."""
    mask_by_owner = {}
    covered_once = 0
    covered_twice = 0
    for index, (owner, mask) in enumerate(existing + candidates):
        if new_mask := mask & ~covered_twice & ~mask_by_owner.get(owner, 0):
            mask_by_owner[owner] = mask_by_owner.get(owner, 0) | new_mask
            covered_once, covered_twice = (
                covered_once | new_mask,
                covered_twice | covered_once & new_mask,
            )
            if index >= len(existing):
                yield owner, new_mask


def _apply_with_state(
    df: DataFrame, keys: list[str], update_fn: StateUpdateFn, output_schema: str
) -> DataFrame:
    """Apply `update_fn` to each group in each batch, passing rows as tuples of the non-key columns."""
    row_schema = df.drop(*keys).schema
    output_columns = StructType.fromDDL(output_schema).names

    def process_group(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        input_rows = (
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in row_schema.names))
        )
        state_rows, output_rows = update_fn(
            key,
            [tuple(row) for row in state.get[0]] if state.exists else [],
            input_rows,
        )
        state.update((state_rows,))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_columns)

    state_schema = f"kept array<{row_schema.simpleString()}>"
    return df.groupBy(*keys).applyInPandasWithState(
        process_group,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
