"""Build the monthly roster of clients who were active at month end or exited during the month."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import explode

from hearthline.functions.columns import (
    all_matching_labels,
    first_matching_label,
    nulls_last,
    quote_identifier,
)
from hearthline.functions.enrollment import (
    ENROLLMENT_FIELDS,
    is_active_on,
    ends_in,
    is_on_roster,
)
from hearthline.functions.months import Month
from hearthline.operators.ranking import top_n_per_key
from hearthline.plans.reports.history import (
    HISTORY_COLUMNS,
    with_history,
    with_history_for_selected_rows,
)
from hearthline.plans.reports.profiles import Profile
from hearthline.sources.csv_files import build_csv_writer
from hearthline.sources.schemas import EXPORT_HEADERS
from hearthline.sources.store import SnapshotTable

ACTIVE = "active"
EXITED = "exited"

# The headers that the aggregator expects. Its "Dismissal Reason" is the mapped outcome, not the raw reason text.
ROSTER_HEADERS = {
    **EXPORT_HEADERS,
    "cohort": "Cohort",
    "case_number": "Client ID",
    "veteran_status": "Veteran Status",
    "start_date": "Date of Identification",
    "dismissal_reason": "Recorded Dismissal Reason",
    "exit_outcome": "Dismissal Reason",
    "household_size": "Household Size",
    "oldest_age": "Oldest Household Member",
    "household_type": "Household Type",
    "chronic_status": "Chronic Status",
    "move_in_date": "Housing Move-In Date",
    "inactive_date": "Inactive Date",
    "client_enrollments": "Client ID Counter",
    "client_type_enrollments": "Client ID Household Counter",
    "first_identified_date": "1stDateofID",
    "return_date": "Return to Active Date",
    "last_move_in_date": "Most Recent Move-In Date",
    "last_inactive_date": "Most Recent Inactive Date",
}

# Sort order for deduplicating by client: earliest start first, then tie-breakers for a deterministic result.
_CLIENT_ROW_ORDER = (
    "start_date",
    "cohort",
    "end_date",
    "program_name",
    "dismissal_reason",
    "age",
    "relationship",
    "veteran_status",
    "chronic_code",
    "family_name",
    "family_id",
)
_DERIVED_COLUMNS = (
    "household_size",
    "oldest_age",
    "household_type",
    "chronic_status",
    "exit_outcome",
    "move_in_date",
    "inactive_date",
    *HISTORY_COLUMNS,
)


def build_cohort_filters(month: Month) -> dict[str, Column]:
    """Return a filter per roster cohort. An enrollment that ends in the month but before its start matches both."""
    return {ACTIVE: is_active_on(month.last_day), EXITED: ends_in(month)}


def get_earliest_per_client(on_roster_df: DataFrame, month: Month) -> DataFrame:
    """Return each client's earliest roster row with its `cohort`. A client who exited and re-enrolled shows as exited."""
    df = on_roster_df.withColumn(
        "cohort", first_matching_label(build_cohort_filters(month))
    )
    sort_columns = [
        column
        for column in _get_input_columns(df, _CLIENT_ROW_ORDER)
        if column != "case_number"
    ]
    return top_n_per_key(
        df, ["case_number"], nulls_last(*sort_columns), 1, "_position"
    ).drop("_position")


def build_monthly_roster(
    enrollments: DataFrame, month: Month, profile: Profile
) -> DataFrame:
    """Build the month's roster, with one row per enrollment and `cohort` or one per client, depending on the profile."""
    if profile.one_row_per_client:
        selected_df = get_earliest_per_client(
            enrollments.filter(is_on_roster(month)), month
        )
        joined_df = with_history_for_selected_rows(
            selected_df, enrollments, profile, is_on_roster(month)
        )
        return _reorder_columns(
            joined_df, ("case_number", "cohort", *_CLIENT_ROW_ORDER)
        )
    on_roster_df = with_history(enrollments, profile, wanted=is_on_roster(month))
    return _reorder_columns(
        on_roster_df.withColumn(
            "cohort", explode(all_matching_labels(build_cohort_filters(month)))
        ),
        ("cohort", *ENROLLMENT_FIELDS),
    )


def enrich_enrollments(enrollments: DataFrame, profile: Profile) -> DataFrame:
    """Add client history to every classified enrollment, producing the base table for any month's roster."""
    return _reorder_columns(with_history(enrollments, profile), ENROLLMENT_FIELDS)


def write_roster_csv(roster: DataFrame, path: str, profile: Profile) -> str:
    """Write a roster as CSV with the aggregator's headers, and return the output directory."""
    return SnapshotTable(roster.sparkSession, path).save(
        build_roster_writer(roster, profile)
    )


def build_roster_writer(roster: DataFrame, profile: Profile) -> DataFrameWriter:
    """Build the roster's CSV writer, sorting by start date if the roster has one row per client."""
    if profile.one_row_per_client:
        roster = roster.orderBy(*nulls_last("start_date", "case_number"))
    return build_csv_writer(roster, ROSTER_HEADERS)


def _reorder_columns(df: DataFrame, leading_columns: tuple[str, ...]) -> DataFrame:
    """Put the input columns before the derived ones, and drop `chronic_code`, which `chronic_status` replaces."""
    columns = [
        column
        for column in _get_input_columns(df, leading_columns)
        if column != "chronic_code"
    ]
    columns += [column for column in _DERIVED_COLUMNS if column in df.columns]
    return df.select(*map(quote_identifier, columns))


def _get_input_columns(df: DataFrame, leading_columns: tuple[str, ...]) -> list[str]:
    """Return the `leading_columns` present in `df`, followed by its remaining non-derived columns."""
    input_columns = [column for column in df.columns if column not in _DERIVED_COLUMNS]
    return [
        column
        for column in dict.fromkeys([*leading_columns, *input_columns])
        if column in input_columns
    ]
