"""Helpers for running streaming queries and making batch replays idempotent."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, floor, rand
from pyspark.sql.streaming import DataStreamWriter

from hearthline.session import is_local_mode
from hearthline.sources.store import SnapshotTable, VersionedTable

_DEDUP_SALT_BUCKETS = 256
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()

# State never expires, so it must stay off the executor heap. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates 4 MB of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Spark rejects some chains of stateful operators because a watermark could drop rows. No job here sets one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        files_per_batch: The maximum number of input files per batch.
        every: A processing-time interval, such as "1 minute", at which to poll for new files until stopped.
            If unset, the job processes the available files and then returns.
    """

    files_per_batch: int = 1_000
    every: str | None = None


CATCH_UP = TriggerConfig()

# Process all available files in one batch. State is unloaded from executor memory on commit.
SINGLE_BATCH = TriggerConfig(files_per_batch=2**31 - 1)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: TriggerConfig
) -> None:
    """Run a streaming query from its checkpoint under `output` until it has caught up or is stopped."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _temporary_stream_settings(spark, pace):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output}/checkpoint")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_update(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    output_table: VersionedTable,
    mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that calls `on_batch` with the new or updated rows and the ID of each batch of a stateful stream.

    `on_batch` evaluates the rows once to write a version of `output_table`, or not at all if that version is already
    committed. Such a replayed batch is written to a noop sink here, because evaluating it is what updates the state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_table.folder_of(batch_id):
            batch_df.write.format("noop").mode("append").save()
        on_batch(batch_df, batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def deduplicate_by_aggregation(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch in which it first appears. For use with `for_each_update`.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a row that is repeated
    millions of times does not cause skew. The timestamp is fixed per batch and stays the same on replay.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_before_join(stream: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Like `deduplicate_by_aggregation`, but for a stream that feeds a join, which cannot follow an aggregation.

    Rows are deduplicated on `keys`, or on all columns by default. To avoid skew, duplicates are first salted
    across many tasks and reduced to one row per salt bucket.
    """
    keys = list(keys or stream.columns)
    salted = stream.withColumn("_salt", floor(rand(0) * _DEDUP_SALT_BUCKETS))
    return salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(keys)


class RunningTotals:
    """A small table of running totals, written as a new snapshot after each batch and versioned by batch ID.

    `agg_exprs` are the aggregates that combine a key's rows, each aliased to the name of its input column.
    """

    def __init__(
        self, table: SnapshotTable, keys: Sequence[str], agg_exprs: Sequence[Column]
    ) -> None:
        self.table = table
        self._keys = keys
        self._merges = agg_exprs

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Merge a batch's deltas into the totals from the previous batch."""
        combined_df = (
            deltas.unionByName(self.table.read([batch_id - 1])) if batch_id else deltas
        )
        self.table.write(combined_df.groupBy(*self._keys).agg(*self._merges), batch_id)

    def current(self) -> DataFrame:
        return self.table.latest()


@contextmanager
def _temporary_stream_settings(
    spark: SparkSession, pace: TriggerConfig
) -> Iterator[None]:
    """Apply the state store settings while the query starts and copies them, then restore the previous values."""
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        if pace == SINGLE_BATCH:
            settings["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
        if is_local_mode(spark):
            # Every shuffle partition has its own state stores, which adaptive query execution cannot coalesce.
            settings[_SHUFFLE_PARTITIONS_SETTING] = min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                spark.sparkContext.defaultParallelism,
            )
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
