"""Analyze clients who re-enroll after an exit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    datediff,
    desc,
    expr,
    isnull,
    when,
)

from hearthline.defaults import COHORT_PERIOD
from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import (
    HOUSED,
    ends_in,
    is_open,
    outcome_is,
    ranked_exit,
)
from hearthline.functions.months import Period
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.sources.tables import InputTables


def entry_origins(enrollments: DataFrame) -> DataFrame:
    """Classify the entry origin for each client and start date based on the client's prior enrollments.

    `enrollments` must have an `exit_outcome` column. The origin is new, still_active, from_housing,
    from_inactive or from_other; the last three include the prior exit date.
    """
    prior_window = (
        Window.partitionBy("case_number")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    still_active = expr("left_open OR prior_exit.day > start_date")
    origin_conditions = {
        "new": isnull("left_open"),
        "still_active": still_active,
        "from_housing": col("prior_exit.housed"),
        "from_inactive": col("prior_exit.inactive"),
    }
    return (
        filter_not_null(enrollments, "case_number", "start_date")
        .groupBy("case_number", "start_date")
        .agg(
            bool_or(is_open()).alias("any_open"),
            F.max(ranked_exit()).alias("last_exit"),
        )
        .withColumns(
            {
                "left_open": bool_or("any_open").over(prior_window),
                "prior_exit": F.max("last_exit").over(prior_window),
            }
        )
        .select(
            "case_number",
            "start_date",
            first_matching_label(origin_conditions, "from_other").alias("origin"),
            when(~still_active, col("prior_exit.day")).alias("prior_exit_date"),
        )
        .withColumn("days_away", datediff("start_date", "prior_exit_date"))
    )


def inflow_by_prior_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pool entry by origin, such as new, returning from housing or returning from inactivity."""
    tables = InputTables(spark, data_dir)
    return entry_origins(with_outcome(tables.pool, tables.reasons, "pool"))


def return_rates(placements: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the distinct placements per program that were followed by one of `entries` within 90 and 180 days.

    A window over each client's placements and entries, in descending date order, finds the next start date.
    Placements sort first on ties, so an entry on the day of a placement does not count as a return.
    """
    events = (
        filter_not_null(placements, "case_number", "program_name")
        .selectExpr("case_number", "end_date AS day", "program_name")
        .unionByName(
            filter_not_null(entries, "case_number", "start_date").selectExpr(
                "case_number", "start_date AS day"
            ),
            allowMissingColumns=True,
        )
        .distinct()
    )
    descending_window = Window.partitionBy("case_number").orderBy(
        desc("day"), asc_nulls_last("program_name")
    )
    next_start = F.min(when(isnull("program_name"), col("day"))).over(descending_window)
    return (
        filter_not_null(
            events.withColumn("days", datediff(next_start, "day")), "program_name"
        )
        .groupBy("program_name")
        .agg(
            count("*").alias("placements"),
            expr("count_if(days <= 90) AS returned_90"),
            expr("count_if(days <= 180) AS returned_180"),
            expr("avg(days) FILTER (WHERE days <= 180) AS avg_days_to_return"),
        )
    )


def returns_after_housing(
    spark: SparkSession, data_dir: str, period: Period = COHORT_PERIOD
) -> DataFrame:
    """Count, per shelter program, the housed clients who return to any service within six months."""
    tables = InputTables(spark, data_dir)
    placements = with_outcome(tables.shelter, tables.reasons, "shelter").filter(
        outcome_is(HOUSED) & ends_in(period)
    )
    entry_columns = ("case_number", "start_date")
    return return_rates(
        placements,
        tables.shelter.select(*entry_columns).unionByName(
            tables.pool.select(*entry_columns)
        ),
    )
