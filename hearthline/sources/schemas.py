"""Input table schemas and their CSV export headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hearthline.errors import MissingColumnsError

_CLIENT_FIELDS = {"case_number": "bigint", "client_name": "string"}
_DEMOGRAPHIC_FIELDS = {"gender": "string", "race": "string", "ethnicity": "string"}
_STAY_FIELDS = {
    "program_name": "string",
    "start_date": "date",
    "end_date": "date",
    "dismissal_reason": "string",
}
_ENROLLMENT_FIELDS = {"veteran_status": "string", **_STAY_FIELDS}

SCHEMAS = {
    "shelter_extract": {
        **_CLIENT_FIELDS,
        "family_name": "string",
        "family_id": "bigint",
        "relationship": "string",
        "gender": "string",
        "race_ethnicity": "string",
        "dob": "date",
        "age": "int",
        "veteran_status": "string",
        "chronic_code": "string",
        **_STAY_FIELDS,
    },
    "pool_extract": {
        **_CLIENT_FIELDS,
        "family_name": "string",
        "relationship": "string",
        **_DEMOGRAPHIC_FIELDS,
        **_ENROLLMENT_FIELDS,
    },
    "assessment_extract": {
        **_CLIENT_FIELDS,
        "participant_site_id": "bigint",
        "program_unique_id": "bigint",
        "family_score": "int",
        "single_score": "int",
        **_DEMOGRAPHIC_FIELDS,
        **_ENROLLMENT_FIELDS,
    },
    "chronic_extract": {
        "case_number": "bigint",
        "chronic_code": "string",
        "reviewed_on": "date",
        "review_note": "string",
    },
    "enrollment_changes": {
        "change_id": "bigint",
        "enrollment_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "case_number": "bigint",
        **_ENROLLMENT_FIELDS,
    },
    "extract_files": {
        "file_id": "bigint",
        "file_name": "string",
        "layout": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "program_types": {
        "program_name": "string",
        "provider": "string",
        "pool_type": "string",
        "shelter_type": "string",
        "chronic_program": "boolean",
    },
    "exit_reasons": {
        "dismissal_reason": "string",
        "pool_outcome": "string",
        "shelter_outcome": "string",
    },
    "pending_reasons": {"dismissal_reason": "string", "provider": "string"},
}

EXTRACTS = ("pool_extract", "shelter_extract", "assessment_extract")

# SQL type of every column that can appear in an export.
EXPORT_TYPES = {
    column: sql_type
    for table in (*EXTRACTS, "chronic_extract")
    for column, sql_type in SCHEMAS[table].items()
}

# Maps column names to the headers used in case system exports.
EXPORT_HEADERS = {
    "case_number": "Case Number",
    "client_name": "Name",
    "family_name": "Family Name",
    "family_id": "Family Enterprise Identifier",
    "participant_site_id": "Participant Site Identifier",
    "program_unique_id": "Program Unique Identifier",
    "family_score": "Family Full SPDAT Total:_2052",
    "single_score": "Total Single SPDAT:_2167",
    "relationship": "Relationship",
    "gender": "Gender (HUD)",
    "race": "Race (HUD)",
    "ethnicity": "Ethnicity (HUD)",
    "race_ethnicity": "Race and Ethnicity (HUD)",
    "dob": "DOB",
    "age": "Age",
    "veteran_status": "Veteran Status (HUD)",
    "chronic_code": "CH",
    "program_name": "Program Name",
    "start_date": "Program Start Date",
    "end_date": "Program End Date",
    "dismissal_reason": "Dismissal Reason",
}
REVIEW_HEADERS = {"case_number": "Case Number", "chronic_code": "CH/Not CH"}
OPTIONAL_REVIEW_HEADERS = {"reviewed_on": "Reviewed On", "review_note": "Review Note"}


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `MissingColumnsError` listing any `columns` that are missing from `df`."""
    present_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in present_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s): {', '.join(missing_columns)}"
        )
