"""Time-to-housing percentiles and survival curves.

Both results are exact. They are computed from a histogram of whole days, which avoids sorting each group's raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, desc, expr, product, trunc

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.enrollment import (
    HOUSED,
    closing_date,
    days_enrolled,
    ends_in,
    last_day_observed,
    outcome_is,
    starts_in,
)
from hearthline.functions.months import Period
from hearthline.operators.timeline import MONTH
from hearthline.plans.common import filter_not_null
from hearthline.plans.reports.enrollments import load_enrollments
from hearthline.plans.reports.profiles import POOL, Profile
from hearthline.sources.tables import InputTables

PERCENTS = (25, 50, 75, 90)


def housing_percentiles(
    enrollments: DataFrame, period: Period, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute the mean and percentiles of days to housing per month and household type, without interpolation."""
    window = Window.partitionBy(MONTH, "household_type")

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days) FILTER (WHERE 100 * at_most >= {percent} * total) AS p{percent}_days"
        )

    return (
        filter_not_null(enrollments, "start_date")
        .filter(outcome_is(HOUSED) & ends_in(period))
        .groupBy(
            trunc("end_date", "month").alias(MONTH),
            "household_type",
            days_enrolled().alias("days"),
        )
        .agg(count("*").alias("placed"))
        .withColumns(
            {
                "at_most": F.sum("placed").over(window.orderBy("days")),
                "total": F.sum("placed").over(window),
            }
        )
        .groupBy(MONTH, "household_type")
        .agg(
            F.sum("placed").alias("placements"),
            expr("sum(days * placed) / sum(placed) AS avg_days"),
            *map(percentile, percents),
        )
    )


def days_to_housing_percentiles(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = POOL,
) -> DataFrame:
    """Compute time-to-housing percentiles to show variation that the monthly mean does not capture."""
    return housing_percentiles(
        load_enrollments(InputTables(spark, data_dir), profile), period
    )


def time_to_housing_survival(enrollments: DataFrame, period: Period) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to housing per household type for enrollments starting in the period.

    Enrollments that end with another outcome, or are still active at period end, are right-censored at that point.
    """
    is_housed = outcome_is(HOUSED) & (closing_date() <= period.last_day)
    days_waited = datediff(last_day_observed(period.last_day), "start_date").alias(
        "days_waited"
    )
    window = Window.partitionBy("household_type")
    return (
        enrollments.filter(starts_in(period))
        .groupBy("household_type", days_waited)
        .agg(count("*").alias("ended"), count_if(is_housed).alias("housed"))
        .withColumn("at_risk", F.sum("ended").over(window.orderBy(desc("days_waited"))))
        .filter("housed > 0")
        .select(
            "household_type",
            "days_waited",
            "at_risk",
            "housed",
            product(expr("1 - housed / at_risk"))
            .over(window.orderBy("days_waited"))
            .alias("unhoused_share"),
        )
    )


def time_to_housing_curve(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = POOL,
) -> DataFrame:
    """Estimate the share still unhoused by days waited, accounting for clients who are still waiting."""
    return time_to_housing_survival(
        load_enrollments(InputTables(spark, data_dir), profile), period
    )
