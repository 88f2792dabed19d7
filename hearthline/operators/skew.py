"""Skew-aware joins and partitioning that avoid shuffling all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr, xxhash64

MAX_BROADCAST_ROWS = 1_000_000

# Caps the broadcast list of hot keys. A key beyond the cap holds at most about 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 8_192
ROWS_PER_SALT = 256

# A key with up to about this many rows can be processed in a single task.
MAX_GATHERED_ROWS = 20_000

# Row counts per key are estimated by sampling one row in this many.
_SAMPLE_INTERVAL = 32


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute `rows.join(lookup, keys, how)`, spreading the distinct `rows` of each hot key over many tasks.

    Rows with a hot key are salted and their lookup rows are replicated once per salt; other keys join as usual.
    The salt is a hash of the row, so partitioning is deterministic across task retries. `how` must be inner,
    left, left_semi or left_anti.

    Adaptive query execution is not enough: it does not split a join whose other side is aggregated on the join key.
    """
    keys = list(keys)
    hot_keys = broadcast(_estimate_hot_keys(rows, keys))
    # Null join keys never match, but without a salt their rows would all hash to one partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    num_salts = f"if({has_null_key}, {MAX_SALTS}, _salts)"
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", expr(f"nvl(pmod(xxhash64(*), {num_salts}), 0)")
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, size: int
) -> DataFrame:
    """Join a narrow lookup table of at most `size` rows, broadcasting it if small and salting otherwise."""
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def partition_and_split_hot_keys(
    rows: DataFrame, key: str, rows_per_task: int, hot_key_threshold: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-hot keys, repartitioned by `key`, and the rows of hot keys, unshuffled.

    Windows and aggregates whose keys include `key` need no further shuffle on the first DataFrame. A key is hot at
    about `hot_key_threshold` rows or more (default `MAX_GATHERED_ROWS`), up to a limit of `MAX_HOT_KEYS` keys.
    Row counts are estimated, which only affects which DataFrame a key's rows end up in.
    """
    key_sizes = (
        rows.select(xxhash64(key).alias("digest"))
        .sample(1 / _SAMPLE_INTERVAL, seed=0)
        .rollup("digest")
        .agg((count("*") * _SAMPLE_INTERVAL).alias("size"))
        .filter(f"digest IS NULL OR size >= {hot_key_threshold or MAX_GATHERED_ROWS}")
    )
    hot_sizes = dict(key_sizes.orderBy(desc("size")).limit(MAX_HOT_KEYS + 1).collect())
    num_partitions = max(
        hot_sizes.pop(None, 0) // rows_per_task + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = expr(
        f"xxhash64({key}) IN ({', '.join(f'{digest}L' for digest in hot_sizes)})"
        if hot_sizes
        else "false"
    )
    return rows.filter(~is_hot).repartition(num_partitions, key), rows.filter(is_hot)


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every row whose keys appear in `lookup`. False positives are possible.

    `rows` is checked against a broadcast Bloom filter of at most `MAX_BROADCAST_ROWS` words and is not shuffled.
    """
    num_words = max(min(lookup.count() // 2, MAX_BROADCAST_ROWS), 1)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _seen")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        flag_col, expr(f"(({bitmask}) & ~nvl(_seen, 0L)) = 0")
    ).drop("_word", "_seen")


def _estimate_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the most frequent keys and their salt counts. This affects only partitioning, never the result."""
    num_salts = expr(
        f"least(count(*) * {_SAMPLE_INTERVAL} DIV {ROWS_PER_SALT}, {MAX_SALTS}) AS _salts"
    )
    return (
        rows.withColumn("_probe", expr(f"pmod(xxhash64(*), {_SAMPLE_INTERVAL}) = 0"))
        .filter("_probe")
        .groupBy(*keys)
        .agg(num_salts)
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
