"""Monthly time series of distinct people and families, deduplicated across enrollments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.enrollment import HOUSED, closing_date, is_child, outcome_is
from hearthline.functions.months import Period
from hearthline.operators.timeline import (
    MONTH,
    Event,
    carry_forward,
    month_bucket,
    monthly_series,
    presence_delta,
    aggregate_events,
)
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.plans.reports.enrollments import valid_enrollments
from hearthline.plans.reports.profiles import STRICT_POOL, Profile
from hearthline.sources.tables import InputTables


def client_flows(enrollments: DataFrame, period: Period) -> DataFrame:
    """Count the clients active at each month end, and those who entered or exited since the previous month end.

    `enrollments` must have an `exit_outcome` column. The change in active clients equals the two inflows minus
    the two outflows.
    """
    deltas = (
        _client_months(enrollments, period, placement=outcome_is(HOUSED))
        .groupBy(MONTH)
        .agg(
            F.sum("change").alias("active_clients"),
            expr(f"count_if(change = 1 AND {MONTH} = first_month) AS new_clients"),
            expr(f"count_if(change = 1 AND {MONTH} > first_month) AS returned_clients"),
            expr("count_if(change = -1 AND placements > 0) AS left_housed"),
            expr("count_if(change = -1 AND placements = 0) AS left_other"),
        )
    )
    return monthly_series(deltas, period, stocks=["active_clients"])


def person_level_flows(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count people rather than enrollments entering and leaving the pool's active list each month."""
    tables = InputTables(spark, data_dir)
    return client_flows(with_outcome(tables.pool, tables.reasons, "pool"), period)


def household_level_flows(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count the households entering and leaving the shelters each month, since housing is allocated per household.

    A household is identified by `family_id` and is active while any member is active. Rows with a null
    `family_id` are excluded.
    """
    tables = InputTables(spark, data_dir)
    by_household = tables.shelter.withColumn("case_number", col("family_id"))
    flows = client_flows(with_outcome(by_household, tables.reasons, "shelter"), period)
    return flows.toDF(
        *(column.replace("_clients", "_households") for column in flows.columns)
    )


def cohort_retention(enrollments: DataFrame, period: Period) -> DataFrame:
    """Count active and ever-housed clients per month for each cohort, defined by month of first enrollment."""
    first_placement = F.min(when(col("placements") > 0, col(MONTH))).over(
        Window.partitionBy("case_number")
    )
    deltas = (
        _client_months(
            enrollments,
            period,
            placement=outcome_is(HOUSED) & closing_date().isNotNull(),
        )
        .withColumn("housed_month", first_placement)
        .filter(col("first_month").between(period.first_day, col(MONTH)))
        .groupBy("first_month", MONTH)
        .agg(
            expr(f"count_if({MONTH} = first_month) AS cohort_clients"),
            F.sum("change").alias("active_clients"),
            expr(f"count_if({MONTH} = housed_month) AS ever_housed"),
        )
    )
    stock_columns = ["cohort_clients", "active_clients", "ever_housed"]
    return carry_forward(deltas, period, ["first_month"], stock_columns).selectExpr(
        "first_month AS cohort_month",
        f"int(months_between({MONTH}, first_month)) AS months_since",
        *stock_columns,
    )


def entry_cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Track retention for each monthly cohort of newly identified pool clients through the end of the period."""
    tables = InputTables(spark, data_dir)
    return cohort_retention(with_outcome(tables.pool, tables.reasons, "pool"), period)


def family_series(
    enrollments: DataFrame, period: Period, profile: Profile
) -> DataFrame:
    """Count active child enrollments, distinct children, families and families with children at each month end.

    The three distinct counts are computed in a single pass by unpivoting each enrollment to one row per
    applicable metric, keyed by the child's case number or the family name.
    """
    in_family = col("household_type") == profile.family_type
    metric_keys = {
        "distinct_children": when(is_child(), col("case_number").cast("string")),
        "active_families": when(in_family, col("family_name")),
        "families_with_children": when(in_family & is_child(), col("family_name")),
    }
    unpivoted = enrollments.withColumns(metric_keys).unpivot(
        ["start_date", "end_date"], list(metric_keys), "kind", "member"
    )
    events = [
        Event(month_bucket(period, "start_date"), {"step": 1}),
        Event(month_bucket(period, closing_date()), {"step": -1}),
    ]
    deltas = (
        aggregate_events(
            filter_not_null(unpivoted, "member"), ["kind", "member"], MONTH, events
        )
        .withColumn("change", presence_delta("step", ["kind", "member"], MONTH))
        .groupBy(MONTH)
        .agg(
            expr(
                "sum(step) FILTER (WHERE kind = 'distinct_children') AS active_children"
            ),
            *(
                expr(f"sum(change) FILTER (WHERE kind = '{metric}') AS {metric}")
                for metric in metric_keys
            ),
        )
    )
    return monthly_series(deltas, period, stocks=["active_children", *metric_keys])


def families_and_children_by_month(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count the families and children on the pool's active list at every month end."""
    tables = InputTables(spark, data_dir)
    return family_series(
        valid_enrollments(tables.pool, tables.programs, STRICT_POOL),
        period,
        STRICT_POOL,
    )


def _client_months(
    enrollments: DataFrame, period: Period, placement: Column
) -> DataFrame:
    """Return one row per client and month in which one of their enrollments starts or ends.

    `change` is 1 if the client enters the active list that month and -1 if they leave it. `first_month` is
    the month of their first start. Duplicate rows affect neither column, so no deduplication is needed.
    """
    events = [
        Event(month_bucket(period, "start_date"), {"step": 1, "starts": 1}),
        Event(
            month_bucket(period, "end_date"),
            {"step": when(closing_date().isNotNull(), -1), "placements": placement},
        ),
    ]
    first_month = F.min(when(col("starts") > 0, col(MONTH))).over(
        Window.partitionBy("case_number")
    )
    return aggregate_events(
        filter_not_null(enrollments, "case_number", "start_date"),
        ["case_number"],
        MONTH,
        events,
    ).withColumns(
        {
            "change": presence_delta("step", ["case_number"], MONTH),
            "first_month": first_month,
        }
    )
