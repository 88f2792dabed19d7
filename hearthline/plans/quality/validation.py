"""Validate shelter enrollments to find rows that would break or distort the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from hearthline.functions.columns import first_matching_label, concat_matching_labels
from hearthline.functions.enrollment import STAY_COLUMNS
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.plans.reports.enrollments import (
    raise_on_rejects,
    reject_checks,
    drop_identifiers,
)
from hearthline.plans.reports.households import with_household_type_by_program
from hearthline.plans.reports.profiles import SHELTER, Profile
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

# Data quality issues that distort a metric but do not cause the row to be rejected.
WARNINGS = {
    "missing_start": "start_date IS NULL",
    "end_before_start": "end_date < start_date",
    "exit_without_reason": "end_date IS NOT NULL AND dismissal_reason IS NULL",
    "reason_without_exit": "end_date IS NULL AND dismissal_reason IS NOT NULL",
    "unmapped_reason": "dismissal_reason IS NOT NULL AND exit_outcome IS NULL",
}


def validate(
    extract: DataFrame, programs: DataFrame, reasons: DataFrame, profile: Profile
) -> DataFrame:
    """Return each distinct row with all its `problems` (null if none) and a `verdict` of valid or rejected."""
    deduplicated = drop_identifiers(extract, profile).distinct()
    enriched = with_outcome(
        with_household_type_by_program(deduplicated, programs, profile),
        reasons,
        profile.source,
    )
    errors = reject_checks(profile)
    warnings = {name: expr(condition) for name, condition in WARNINGS.items()}
    return enriched.withColumns(
        {
            "problems": concat_matching_labels({**errors, **warnings}),
            "verdict": when(first_matching_label(errors).isNull(), "valid").otherwise(
                "rejected"
            ),
        }
    ).drop("household_type", "exit_outcome")


def enrollment_validation(
    spark: SparkSession,
    data_dir: str,
    profile: Profile = SHELTER,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the enrollments with validation errors or warnings, along with the checks they failed.

    All distinct rows are written to `<output>/validated`, partitioned by `verdict`.
    With `strict`, the job fails after the write if any row was rejected.
    """
    tables = InputTables(spark, data_dir)
    validated = validate(
        tables.read(profile.table), tables.programs, tables.reasons, profile
    )
    published = publish(
        validated,
        f"{output or new_temp_path(spark, 'validation')}/validated",
        ["verdict"],
    )
    is_rejected = col("verdict") == "rejected"
    if strict:
        raise_on_rejects(published.filter(is_rejected), "problems")
    return filter_not_null(published, "problems").select(
        *STAY_COLUMNS, "dismissal_reason", "problems", is_rejected.alias("rejected")
    )
