"""Skew-aware aggregation by text hash, where a few hot keys may appear in a third of all documents."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from hearthline.functions.columns import alias_columns
from hearthline.sources.folders import materialized

# Maximum number of hot keys. A key excluded by this limit has at most about 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000
MAX_ROWS_PER_KEY = 100_000

# Row counts per key are estimated from a 1-in-PROBE_EVERY document sample. Counts too small to be reliable are ignored.
PROBE_EVERY = 32
MIN_PROBED_ROWS = 32


def find_hot_keys(
    docs: DataFrame, build_keyed_rows: Callable[[DataFrame], DataFrame], key: str
) -> np.ndarray:
    """Return the values of `key` in `build_keyed_rows(docs)` that have too many rows or would fill half a partition.

    Counts are estimated from a sample. The estimate affects only partitioning, never results.
    """
    sample_df = build_keyed_rows(
        docs.filter(pmod(xxhash64("doc_id"), lit(PROBE_EVERY)) == 0)
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with materialized(sample_df.select(key), "probed-keys") as keys:
        min_count = max(
            MIN_PROBED_ROWS,
            min(MAX_ROWS_PER_KEY // PROBE_EVERY, keys.count() // (2 * num_partitions)),
        )
        key_counts = keys.groupBy(key).count().filter(col("count") >= min_count)
        hot_key_rows = (
            key_counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).collect()
        )
    return np.array([row[key] for row in hot_key_rows], np.int64)


def with_key_total(
    rows: DataFrame, key: str, hot_keys: np.ndarray, name: str, total: Column
) -> DataFrame:
    """Add a single per-key aggregate column. See `with_key_totals`."""
    return with_key_totals(rows, key, hot_keys, {name: total})


def with_key_totals(
    rows: DataFrame, key: str, hot_keys: np.ndarray, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregate columns in a single shuffle, salting `hot_keys` by `doc_id`.

    Hot keys are pre-aggregated and their totals broadcast, which evaluates `rows` a second time.
    The repartition is explicit so that the aggregate inputs are computed after it and are not shuffled.
    """
    if not len(hot_keys):
        return rows.repartition(key).withColumns(
            {name: aggs[name].over(Window.partitionBy(key)) for name in aggs}
        )
    hot_keys_df = broadcast(
        rows.sparkSession.createDataFrame(pa.table({key: hot_keys}))
    )
    hot_totals = broadcast(
        rows.join(hot_keys_df, key, "left_semi").groupBy(key).agg(*alias_columns(aggs))
    )
    salt = when(isnotnull(next(iter(aggs))), col("doc_id"))
    salted_df = (
        rows.join(hot_totals, key, "left")
        .withColumn("_salt", salt)
        .repartition(key, "_salt")
    )
    total_cols = {
        name: coalesce(name, total.over(Window.partitionBy(key, "_salt")))
        for name, total in aggs.items()
    }
    return salted_df.withColumns(total_cols).drop("_salt")
