"""Top-N selection per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from hearthline.errors import InputError

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_PRESELECTION_SLICES = 256


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest values in `order`."""
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("best"))
    return max_rows.selectExpr(
        *(column if column in keys else f"best.{column}" for column in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`. Expects distinct rows.

    Spark pushes a small row-number limit down before the shuffle, so each task shuffles at most `limit`
    rows per group. Limits above the optimizer's threshold use a salted first pass instead.
    """
    if limit < 1:
        raise InputError(f"the number of rows to keep must be positive, not {limit}")

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted = rows.withColumn(
            "_slice", expr(f"pmod(xxhash64(*), {_PRESELECTION_SLICES})")
        )
        rows = rank_and_limit(salted, [*keys, "_slice"]).drop("_slice", rank_col)
    return rank_and_limit(rows, keys)
