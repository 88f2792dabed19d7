"""Helpers for measuring bytes read and shuffled. These rely on the test session running in local mode."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes across all jobs in the session."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()
