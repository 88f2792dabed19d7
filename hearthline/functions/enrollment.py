"""Business rules for enrollment dates and codes.

These expressions assume the standard column names. They may evaluate to null on missing values, which filters
and `count_if` treat as false.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnotnull,
    last_day,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from hearthline.functions.months import Month, Period

# Exit outcomes, household types and codes. Spellings match the case management system and the aggregator.
HOUSED = "Housed"
INACTIVE = "Inactive"
INELIGIBLE = "No longer meets population criteria"
SINGLE_ADULTS = "Single Adults"
FAMILY = "Family"
FAMILIES = "Families"
YOUTH = "Youth"
HEAD_OF_HOUSEHOLD = "Self/Head of Household"
CHILD = "Child"
CHRONIC = "CH"
NOT_CHRONIC = "Not CH"
YES = "Yes"
NO = "No"

ADULT_AGE = 18
MAX_YOUTH_AGE = 24
RETURN_WINDOW_DAYS = 180
MAX_SCORES = {"family_score": 80, "single_score": 60}

STAY_COLUMNS = ("case_number", "program_name", "start_date", "end_date")
ENROLLMENT_FIELDS = (
    "case_number",
    "veteran_status",
    "program_name",
    "start_date",
    "end_date",
    "dismissal_reason",
)


def closing_date() -> Column:
    """Return the date an enrollment closed, or null if it is still open.

    An end date before the start date is a data-entry error and does not close the enrollment.
    """
    return expr("CASE WHEN end_date >= start_date THEN end_date END")


def is_open() -> Column:
    """Check whether the enrollment has a start date and no valid closing date."""
    return isnotnull("start_date") & closing_date().isNull()


def is_active_on(as_of_date: date | Column) -> Column:
    """Check whether the enrollment had started and not yet closed as of `as_of_date`."""
    return (col("start_date") <= as_of_date) & coalesce(
        closing_date() > as_of_date, lit(True)
    )


def starts_in(period: Month | Period) -> Column:
    return col("start_date").between(period.first_day, period.last_day)


def ends_in(period: Month | Period) -> Column:
    """Check whether the end date falls within `period`, regardless of start date or exit reason."""
    return col("end_date").between(period.first_day, period.last_day)


def is_on_roster(month: Month) -> Column:
    """Check whether the enrollment is active at month end or exited during the month. Never null, so safe to negate."""
    exited = ends_in(month)
    # Logically redundant, but simple enough to push down to the scan for data skipping.
    pushdown_filter = (col("start_date") <= month.last_day) | exited
    return pushdown_filter & (is_active_on(month.last_day) | exited).eqNullSafe(True)


def is_inflow() -> Column:
    """Check whether the enrollment counts as inflow, meaning it is still active at the end of its start month."""
    return is_active_on(last_day("start_date"))


def last_day_observed(cutoff_date: date) -> Column:
    """Return the closing date, or `cutoff_date` if the enrollment is still active on that date."""
    return least(closing_date(), lit(cutoff_date))


def days_enrolled() -> Column:
    """Return the number of days from start to end, which is negative if the dates are inverted."""
    return datediff("end_date", "start_date")


def day_number(date_col: Column | str) -> Column:
    """Convert a date to days since the Unix epoch, mapping null to a sentinel that sorts after all dates."""
    return coalesce(unix_date(date_col).cast("bigint"), lit(2**31))


def valid_score(score_col: str) -> Column:
    """Return the needs assessment score, or null if it is out of range (e.g. the placeholder 999)."""
    return when(col(score_col).between(0, MAX_SCORES[score_col]), col(score_col))


def outcome_is(outcome: str) -> Column:
    return col("exit_outcome") == outcome


def is_veteran() -> Column:
    return col("veteran_status") == YES


def is_child() -> Column:
    return col("relationship") == CHILD


def is_coded_chronic() -> Column:
    return col("chronic_code") == CHRONIC


def is_young_head() -> Column:
    """Check whether the client is a head of household aged 18 to 24."""
    return col("age").between(ADULT_AGE, MAX_YOUTH_AGE) & (
        col("relationship") == HEAD_OF_HOUSEHOLD
    )


def ranked_exit() -> Column:
    """Return the exit as a sortable struct (day, housed, inactive), or null if the enrollment is not closed.

    The maximum is the latest exit. Ties on date are broken by outcome: housed, then inactive, then
    any other outcome.
    """
    outcome = col("exit_outcome")
    sort_key = struct(
        col("end_date").alias("day"),
        outcome.eqNullSafe(HOUSED).alias("housed"),
        outcome.eqNullSafe(INACTIVE).alias("inactive"),
    )
    return when(closing_date().isNotNull(), sort_key)
