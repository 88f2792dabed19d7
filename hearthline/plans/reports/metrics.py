"""Monthly flow metrics. These count enrollments, even when the roster has one row per client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from hearthline.functions.columns import alias_columns
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    INELIGIBLE,
    SINGLE_ADULTS,
    YES,
    YOUTH,
    is_active_on,
    days_enrolled,
    ends_in,
    is_child,
    is_veteran,
    is_on_roster,
    outcome_is,
    starts_in,
)
from hearthline.functions.months import Month
from hearthline.plans.reports.history import count_returns_by_day
from hearthline.plans.reports.profiles import Profile


def segments(profile: Profile) -> dict[str, Column]:
    """Return filters for the seven reporting subpopulations. They overlap, so their counts do not sum to `all`."""
    household_type = col("household_type")
    is_chronic = col("chronic_status") == YES
    return {
        "all": lit(True),
        "singles": household_type == SINGLE_ADULTS,
        "youth": household_type == YOUTH,
        "families": household_type == profile.family_type,
        "veterans": is_veteran(),
        "chronic": is_chronic,
        "chronic_veterans": is_chronic & is_veteran(),
    }


def compute_monthly_metrics(
    enrollments: DataFrame,
    month: Month,
    profile: Profile,
    off_roster_df: DataFrame | None = None,
) -> DataFrame:
    """Compute one row of metrics: active count, inflow, returns, exits by outcome and ineligible exits by subpopulation.

    Returns are a subset of the inflow. Exits without a mapped reason are excluded from all outcome counts.
    Average days to housing includes negative durations, and is null for a month without placements.

    Enrollments outside the month's roster only contribute each client's household types and earliest start
    dates. Pass those as `off_roster_df` if they are available more cheaply.
    """
    is_active = is_active_on(month.last_day)
    has_exited = ends_in(month)
    has_started = starts_in(month)
    is_housed = has_exited & outcome_is(HOUSED)
    is_ineligible = has_exited & outcome_is(INELIGIBLE)
    segment_filters = segments(profile)
    metrics = {
        "actively_homeless": count_if(is_active),
        "newly_identified": count_if(is_active & has_started),
        "returned_to_active": coalesce(F.sum("returns"), lit(0)),
        "housing_placements": count_if(is_housed),
        "moved_to_inactive": count_if(has_exited & outcome_is(INACTIVE)),
        "avg_days_to_housing": avg(when(is_housed, days_enrolled())),
        **{
            f"ineligible_{name}": count_if(is_ineligible & in_segment)
            for name, in_segment in segment_filters.items()
        },
    }
    if profile.inflow_includes_exits:
        metrics["newly_identified"] += count_if(has_exited & has_started)
    if profile.counts_families:
        metrics["active_children"] = count_if(is_active & is_child())
        metrics["active_families"] = count_distinct(
            when(is_active & segment_filters["families"], col("family_name"))
        )
    on_roster_df = enrollments.filter(is_on_roster(month))
    if off_roster_df is None:
        off_roster_df = enrollments.filter(~is_on_roster(month))
    return_counts = count_returns_by_day(
        on_roster_df.unionByName(off_roster_df, allowMissingColumns=True),
        month,
        profile,
    )
    # The return count rows have null start and end dates, so they do not affect the other metrics.
    return on_roster_df.unionByName(return_counts, allowMissingColumns=True).agg(
        *alias_columns(metrics)
    )
