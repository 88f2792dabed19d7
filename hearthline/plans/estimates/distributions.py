"""Frequent items and approximate quantiles computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx

from hearthline.functions.enrollment import closing_date, days_enrolled
from hearthline.plans.common import distinct_stays, filter_not_null
from hearthline.sources.tables import InputTables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values in each column that occur in at least `min_share` of all rows, with their row counts.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The
    second pass counts only those candidates, which avoids shuffling the long tail of rare values.
    """
    string_values = df.select(*(col(column).cast("string") for column in columns))
    candidates = (
        string_values.stat.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "frequent")
        .selectExpr("column_name", "explode(frequent) AS value", "true AS is_candidate")
    )
    counts = (
        string_values.unpivot([], list(columns), "column_name", "value")
        # Safe to broadcast: there are at most 2 / min_share candidates per column.
        .join(broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", expr("if(is_candidate, value, NULL) AS key_value"))
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "all_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
    )
    return (
        filter_not_null(counts, "key_value")
        .filter(col("approx_rows") / col("all_rows") >= min_share)
        .drop("all_rows")
    )


def approx_shared_case_numbers(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Detect placeholder case numbers and family names, whose high row counts distort history and household rules."""
    return find_heavy_hitters(
        InputTables(spark, data_dir).shelter, ["case_number", "family_name"], share
    )


def stay_quantiles(
    stays: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each program's exact count of closed stays and approximate length-of-stay percentiles in days."""
    lengths = percentile_approx(
        days_enrolled(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    percentile_exprs = [
        f"lengths[{index}] AS p{percentile}_days"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        stays.filter(closing_date().isNotNull())
        .groupBy("program_name")
        .agg(count("*").alias("stays"), lengths.alias("lengths"))
        .selectExpr("program_name", "stays", *percentile_exprs)
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of stay for every shelter program."""
    return stay_quantiles(distinct_stays(InputTables(spark, data_dir).shelter))
