"""Roster audits for undercounting caused by per-client deduplication, and for look-ahead bias."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    when,
)

from hearthline.defaults import REPORT_MONTH, REPORT_YEAR
from hearthline.functions.columns import alias_columns
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    INELIGIBLE,
    is_active_on,
    ends_in,
    is_on_roster,
    outcome_is,
    starts_in,
)
from hearthline.functions.months import Month
from hearthline.plans.reports.enrollments import load_enrollments
from hearthline.plans.reports.history import with_history
from hearthline.plans.reports.profiles import POOL, SHELTER, Profile
from hearthline.plans.reports.roster import get_earliest_per_client
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables


def metric_gaps(enrollments: DataFrame, month: Month, profile: Profile) -> DataFrame:
    """Compare each main metric counted over all enrollments with the same metric over one row per client.

    The roster keeps each client's earliest row, so `hidden` mostly counts second enrollments and returns in the
    same month as an exit.
    """
    is_active = is_active_on(month.last_day)
    has_exited = ends_in(month)
    metrics = {
        "actively_homeless": is_active,
        "newly_identified": is_active & starts_in(month),
        "returned_to_active": is_active & starts_in(month) & isnotnull("return_date"),
        "housing_placements": has_exited & outcome_is(HOUSED),
        "moved_to_inactive": has_exited & outcome_is(INACTIVE),
        "ineligible_all": has_exited & outcome_is(INELIGIBLE),
    }

    def compute_metrics(df: DataFrame, value_column: str) -> DataFrame:
        totals = df.agg(
            *(count_if(condition).alias(name) for name, condition in metrics.items())
        )
        return totals.unpivot([], list(metrics), "metric", value_column)

    roster_enrollments = materialize(
        with_history(enrollments, profile, wanted=is_on_roster(month)), "listed"
    )
    return (
        compute_metrics(roster_enrollments, "from_enrollments")
        .join(
            compute_metrics(
                get_earliest_per_client(roster_enrollments, month), "from_roster"
            ),
            "metric",
        )
        .withColumn("hidden", expr("from_enrollments - from_roster"))
    )


def roster_metric_gaps(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    profile: Profile = SHELTER,
) -> DataFrame:
    """Reconcile counts from the one-row-per-client roster with the higher monthly metrics."""
    report_month = Month(year, month)
    return metric_gaps(
        load_enrollments(InputTables(spark, data_dir), profile), report_month, profile
    )


def find_lookahead_in_history(enrollments: DataFrame, month: Month) -> DataFrame:
    """Find clients on the month's roster whose history fields depend on events after that month.

    Each field is returned both as shown on the roster and as of month end.
    """

    def max_as_of_month_end(column: str) -> Column:
        return F.max(when(col(column) <= month.last_day, col(column)))

    is_after_month = coalesce("start_date", "end_date") > month.last_day
    history_fields = {
        "enrollments": (count("*"), count("*") - count_if(is_after_month)),
        "last_move_in_date": (
            F.max("move_in_date"),
            max_as_of_month_end("move_in_date"),
        ),
        "last_inactive_date": (
            F.max("inactive_date"),
            max_as_of_month_end("inactive_date"),
        ),
    }
    aggregates = {"listed": bool_or(is_on_roster(month))}
    for name, (roster_value, month_end_value) in history_fields.items():
        aggregates.update({name: roster_value, f"{name}_then": month_end_value})
    return (
        enrollments.groupBy("case_number")
        .agg(*alias_columns(aggregates))
        .filter("listed")
        .filter(
            " OR ".join(
                f"{name} IS DISTINCT FROM {name}_then" for name in history_fields
            )
        )
        .drop("listed")
    )


def roster_hindsight_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    profile: Profile = POOL,
) -> DataFrame:
    """Explain why client histories in a rebuilt roster differ from those in the roster originally sent."""
    report_month = Month(year, month)
    return find_lookahead_in_history(
        load_enrollments(InputTables(spark, data_dir), profile), report_month
    )
