"""Lag, lead and running sums over skewed keys that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, spark_partition_id, when

from hearthline.functions.columns import nulls_last
from hearthline.sources.folders import materialize


@dataclass(frozen=True)
class BlockedOrder:
    """A per-key row ordering, split into consecutive blocks that are processed in parallel.

    `order` must uniquely identify rows within a key, and sorts ascending with nulls last. `block` must be a
    non-null column that is non-decreasing in that order, such as the day. Only one or two rows per block
    enter the window that spans the whole key.
    """

    key: str
    block: str
    order: Sequence[str]

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the lead of `value` within each key; null on the key's last row."""
        return self._with_neighbor(df, output_col, value, lead, "_closes_block")

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the lag of `value` within each key; null on the key's first row."""
        return self._with_neighbor(df, output_col, value, lag, "_opens_block")

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of `value` within each key, including the current row."""
        key_window = Window.partitionBy(self.key).orderBy(self.block)
        offsets = (
            df.groupBy(self.key, self.block)
            .agg(F.sum(value).alias("_total"))
            .select(
                self.key,
                self.block,
                (F.sum("_total").over(key_window) - col("_total")).alias("_offset"),
            )
        )
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.join(offsets, [self.key, self.block])
            .withColumn(output_col, col("_offset") + F.sum(value).over(running_window))
            .drop("_offset")
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(self.key, self.block).orderBy(
            *nulls_last(*self.order)
        )

    def _with_neighbor(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        shift: Callable[[Column], Column],
        boundary_col: str,
    ) -> DataFrame:
        block_window = self._within_block()
        flagged = df.withColumns(
            {
                output_col: shift(value).over(block_window),
                "_opens_block": lag(self.block).over(block_window).isNull(),
                "_closes_block": lead(self.block).over(block_window).isNull(),
            }
        )
        # A key's block boundary rows share one window partition. Interior rows stay partitioned by block.
        interior_block = when(~expr("_opens_block OR _closes_block"), col(self.block))
        boundary_window = Window.partitionBy(self.key, interior_block).orderBy(
            *nulls_last(*self.order)
        )
        neighbor = when(
            col(boundary_col), shift(value).over(boundary_window)
        ).otherwise(col(output_col))
        return flagged.withColumn(output_col, neighbor).drop(
            "_opens_block", "_closes_block"
        )


def with_range_blocks(df: DataFrame, ordering: BlockedOrder) -> DataFrame:
    """Add a block column by range partitioning, for an ordering that has no natural one.

    Blocks are equal-sized ranges of (key, order), so they stay small regardless of skew. Range boundaries
    are sampled, so the result is materialized to keep block assignments stable.
    """
    partitioned = df.repartitionByRange(ordering.key, *nulls_last(*ordering.order))
    return materialize(
        partitioned.withColumn(ordering.block, spark_partition_id()), "blocks"
    )
