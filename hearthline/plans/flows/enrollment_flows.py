"""Monthly time series of enrollment-level counts, consistent with the monthly report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lag,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.columns import (
    all_matching_labels,
    first_matching_label,
    alias_columns,
    sum_columns,
)
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    INELIGIBLE,
    closing_date,
    days_enrolled,
    is_inflow,
    outcome_is,
)
from hearthline.functions.months import Period
from hearthline.operators.timeline import (
    MONTH,
    Event,
    month_bucket,
    monthly_series,
    aggregate_events,
)
from hearthline.plans.common import filter_not_null, label_table
from hearthline.plans.reports.enrollments import load_enrollments
from hearthline.plans.reports.history import count_returns_by_day
from hearthline.plans.reports.metrics import segments
from hearthline.plans.reports.profiles import POOL, SHELTER, Profile
from hearthline.sources.tables import InputTables


def metrics_series(
    enrollments: DataFrame, period: Period, profile: Profile
) -> DataFrame:
    """Compute the main report metrics for every month. Each row matches a standalone run for that month."""
    start_event, end_event = _report_events(period, profile)
    days = when(outcome_is(HOUSED), days_enrolled())
    end_with_duration = Event(
        end_event.at,
        {
            **end_event.amounts,
            "days_to_housing": days,
            "timed_placements": days.isNotNull(),
        },
    )
    return_event = Event(
        trunc("return_date", "month"), {"returned_to_active": col("returns")}
    )
    deltas = aggregate_events(
        enrollments, [], MONTH, [start_event, end_with_duration]
    ).unionByName(
        aggregate_events(
            count_returns_by_day(enrollments, period, profile),
            [],
            MONTH,
            [return_event],
        ),
        allowMissingColumns=True,
    )
    return monthly_series(deltas, period, stocks=["actively_homeless"]).selectExpr(
        MONTH,
        "actively_homeless",
        "newly_identified",
        "returned_to_active",
        "housing_placements",
        "moved_to_inactive",
        "ineligible AS ineligible_all",
        "try_divide(days_to_housing, timed_placements) AS avg_days_to_housing",
    )


def metrics_by_month(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = POOL,
) -> DataFrame:
    """Report the flow metrics for every month of the period in a single run."""
    return metrics_series(
        load_enrollments(InputTables(spark, data_dir), profile), period, profile
    )


def segment_series(
    enrollments: DataFrame, period: Period, profile: Profile
) -> DataFrame:
    """Compute monthly active counts, inflow and exits per subpopulation. Membership is evaluated per row."""
    conditions = segments(profile)
    flagged = enrollments.withColumn("member_of", struct(*alias_columns(conditions)))
    deltas_by_membership = aggregate_events(
        flagged, ["member_of"], MONTH, _report_events(period, profile)
    )
    counters = deltas_by_membership.drop("member_of", MONTH).columns
    segment = explode(
        all_matching_labels({name: col("member_of")[name] for name in conditions})
    )
    deltas = (
        deltas_by_membership.withColumn("segment", segment)
        .groupBy(MONTH, "segment")
        .agg(*sum_columns(*counters))
    )
    groups = label_table(enrollments.sparkSession, "segment", list(conditions))
    return monthly_series(deltas, period, ["actively_homeless"], groups)


def subpopulation_flows_by_month(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = SHELTER,
) -> DataFrame:
    """Report monthly active counts, inflow and exits for the seven reporting subpopulations."""
    return segment_series(
        load_enrollments(InputTables(spark, data_dir), profile), period, profile
    )


def backlog_series(
    enrollments: DataFrame, period: Period, profile: Profile, months: int
) -> DataFrame:
    """Compute monthly active counts per subpopulation, with rolling mean inflow and placements over `months` months.

    `months_to_clear` is the time needed to house the active list at that placement rate, assuming no new inflow.
    It is null if the window has no placements.
    """
    series = segment_series(
        enrollments, Period(period.first.plus(1 - months), period.last), profile
    )
    rolling_window = (
        Window.partitionBy("segment")
        .orderBy(MONTH)
        .rowsBetween(1 - months, Window.currentRow)
    )
    return (
        series.select(
            MONTH,
            "segment",
            "actively_homeless",
            avg("newly_identified").over(rolling_window).alias("mean_inflow"),
            avg("housing_placements").over(rolling_window).alias("mean_placements"),
        )
        .withColumn(
            "months_to_clear", try_divide("actively_homeless", "mean_placements")
        )
        .filter(col(MONTH) >= period.first_day)
    )


def housing_backlog_by_month(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = POOL,
    months: int = 6,
) -> DataFrame:
    """Estimate the months needed to house each subpopulation's active list at its recent placement rate."""
    return backlog_series(
        load_enrollments(InputTables(spark, data_dir), profile), period, profile, months
    )


def reconcile(enrollments: DataFrame, period: Period) -> DataFrame:
    """Reconcile each month: opening balance + starts - the four exit categories = closing balance.

    The monthly report's metrics do not balance because it also counts exits that have no start date or precede it.
    These are reported separately as `exits_unbalanced`. Both balances are accumulated from the enrollment
    intervals rather than derived from the flows, so the equation is an independent check.
    """
    is_closed = closing_date().isNotNull()
    outcomes = {
        "exits_housed": outcome_is(HOUSED),
        "exits_inactive": outcome_is(INACTIVE),
        "exits_ineligible": outcome_is(INELIGIBLE),
    }
    outcomes["exits_other"] = first_matching_label(outcomes).isNull()
    exits = {
        **{name: is_closed & outcome for name, outcome in outcomes.items()},
        "exits_unbalanced": ~is_closed,
    }
    exit_delta = when(is_closed, -1)
    events = [
        Event(
            month_bucket(period, "start_date"),
            {"closing_active": 1, "stock_change": 1, "starts": 1},
        ),
        Event(
            month_bucket(period, "end_date"),
            {"closing_active": exit_delta, "stock_change": exit_delta, **exits},
        ),
    ]
    series = monthly_series(
        aggregate_events(enrollments, [], MONTH, events),
        period,
        stocks=["closing_active"],
    )
    return series.selectExpr(
        MONTH,
        "closing_active - stock_change AS opening_active",
        "starts",
        *exits,
        "closing_active"
    )


def flow_reconciliation(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    profile: Profile = POOL,
) -> DataFrame:
    """Reconcile each month's opening and closing active counts with its starts and exits."""
    return reconcile(load_enrollments(InputTables(spark, data_dir), profile), period)


def flow_trends(
    enrollments: DataFrame, household_types: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly starts and placements per household type, with trend metrics.

    Includes three-month rolling means, the year-over-year change in starts and year-to-date placements.
    The rolling and year-over-year metrics are null where they would need months before the period.
    """
    events = [
        Event(month_bucket(period, "start_date"), {"starts": 1}),
        Event(month_bucket(period, "end_date"), {"placements": outcome_is(HOUSED)}),
    ]
    series = monthly_series(
        aggregate_events(enrollments, ["household_type"], MONTH, events),
        period,
        groups=household_types,
    )
    monthly_window = Window.partitionBy("household_type").orderBy(MONTH)
    ytd_window = Window.partitionBy("household_type", year(MONTH)).orderBy(MONTH)

    def rolling_mean_3m(column: str) -> Column:
        return (
            col(column)
            + lag(column, 1).over(monthly_window)
            + lag(column, 2).over(monthly_window)
        ) / 3

    return series.withColumns(
        {
            "starts_mean_3m": rolling_mean_3m("starts"),
            "placements_mean_3m": rolling_mean_3m("placements"),
            "starts_year_change": col("starts")
            - lag("starts", 12).over(monthly_window),
            "placements_year_to_date": F.sum("placements").over(ytd_window),
        }
    )


def rolling_flow_trends(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare the pool's placement and inflow trends by household type."""
    tables = InputTables(spark, data_dir)
    household_types = (
        filter_not_null(tables.programs, "pool_type")
        .selectExpr("pool_type AS household_type")
        .distinct()
    )
    return flow_trends(load_enrollments(tables, POOL), household_types, period)


def _report_events(period: Period, profile: Profile) -> tuple[Event, Event]:
    """Return the start and end events that define an enrollment's contribution to the monthly metrics."""
    inflow = is_inflow().cast("int")
    if profile.inflow_includes_exits:
        inflow += (
            trunc("end_date", "month")
            .eqNullSafe(trunc("start_date", "month"))
            .cast("int")
        )
    exits = {
        "actively_homeless": when(closing_date().isNotNull(), -1),
        "housing_placements": outcome_is(HOUSED),
        "moved_to_inactive": outcome_is(INACTIVE),
        "ineligible": outcome_is(INELIGIBLE),
    }
    return (
        Event(
            month_bucket(period, "start_date"),
            {"actively_homeless": 1, "newly_identified": inflow},
        ),
        Event(month_bucket(period, "end_date"), exits),
    )
