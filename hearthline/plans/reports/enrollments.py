"""Clean and classify an extract. These are the first steps of every report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructField

from hearthline.errors import RejectedRowsError
from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    NO,
    YES,
    is_coded_chronic,
    outcome_is,
)
from hearthline.functions.nested import to_comparable
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.plans.reports.households import (
    build_household_table,
    with_household_type_by_composition,
    with_household_type_by_program,
)
from hearthline.plans.reports.profiles import ChronicRule, HouseholdRule, Profile
from hearthline.sources.schemas import SCHEMAS, require_columns
from hearthline.sources.tables import InputTables


def drop_identifiers(extract: DataFrame, profile: Profile) -> DataFrame:
    """Validate that the extract has the profile's required columns, then drop the identifying columns."""
    require_columns(
        extract, profile.required_columns, f"the extract for the {profile} report"
    )
    return extract.drop(*profile.dropped)


def alias_extra_columns(
    extract: DataFrame, profile: Profile
) -> tuple[DataFrame, dict[str, StructField]]:
    """Alias site-specific extra columns to avoid name collisions, and normalize them with `to_comparable`.

    Returns the aliased extract and a mapping from each alias to its original field (name and type).
    """
    known_columns = {*SCHEMAS[profile.table], *profile.required_columns}
    aliases = [
        name if name in known_columns else f"_further_{index}"
        for index, name in enumerate(extract.columns)
    ]
    extra_fields = {
        name: field
        for name, field in zip(aliases, extract.schema)
        if name not in known_columns
    }
    normalized_columns = {
        name: to_comparable(col(name), field.dataType)
        for name, field in extra_fields.items()
    }
    return extract.toDF(*aliases).withColumns(normalized_columns), extra_fields


def valid_enrollments(
    extract: DataFrame,
    programs: DataFrame | None,
    profile: Profile,
    households: DataFrame | None = None,
) -> DataFrame:
    """Return the valid, deduplicated enrollments with their `household_type`.

    Deduplication runs after the identifying columns are dropped and before any recoding. Rows that differ
    only in the spelling of a name are therefore duplicates, while rows with different reasons for the same
    outcome are not. Pass `households` to reuse the result of `build_household_table` for this extract.
    """
    df = filter_not_null(drop_identifiers(extract, profile), "case_number")
    if profile.household_rule is HouseholdRule.COMPOSITION:
        return with_household_type_by_composition(
            df.distinct(), profile, households or build_household_table(df)
        )
    return filter_not_null(
        with_household_type_by_program(df.distinct(), programs, profile),
        "household_type",
    )


def earliest_start_candidates(
    extract: DataFrame,
    programs: DataFrame | None,
    profile: Profile,
    condition: Column,
    households: DataFrame | None = None,
) -> DataFrame:
    """Return at least the earliest start per client and household type, from valid rows matching `condition`.

    This reads few columns and skips deduplication, so it is much cheaper than `valid_enrollments`.
    """
    df = filter_not_null(extract, "case_number")
    if profile.household_rule is HouseholdRule.COMPOSITION:
        earliest_starts = (
            df.filter(condition)
            .groupBy("case_number", "family_name")
            .agg(F.min("start_date").alias("start_date"))
        )
        classified_df = with_household_type_by_composition(
            earliest_starts, profile, households or build_household_table(df)
        )
    else:
        classified_df = filter_not_null(
            with_household_type_by_program(df.filter(condition), programs, profile),
            "household_type",
        )
    return classified_df.select("case_number", "household_type", "start_date")


def reject_checks(profile: Profile) -> dict[str, Column]:
    """Return the conditions that exclude a row from the report, keyed by reject reason."""
    checks = {"missing_client": isnull("case_number")}
    if profile.household_rule is not HouseholdRule.COMPOSITION:
        checks["no_household_type"] = isnull("household_type")
    return checks


def rejected_enrollments(
    extract: DataFrame, programs: DataFrame | None, profile: Profile
) -> DataFrame:
    """Return the distinct rows that `valid_enrollments` filters out, with a `reject_reason`."""
    df = drop_identifiers(extract, profile)
    if profile.household_rule is not HouseholdRule.COMPOSITION:
        df = with_household_type_by_program(df, programs, profile)
    flagged_df = df.withColumn(
        "reject_reason", first_matching_label(reject_checks(profile))
    ).drop("household_type")
    return filter_not_null(flagged_df, "reject_reason").distinct()


def raise_on_rejects(
    rejected_df: DataFrame, reason_column: str = "reject_reason"
) -> None:
    """Raise `RejectedRowsError` with the row count per reason if any rows were rejected."""
    counts = sorted(rejected_df.groupBy(reason_column).count().collect())
    if counts:
        raise RejectedRowsError(
            "rows were rejected: "
            + "; ".join(f"{reason} ({count})" for reason, count in counts)
        )


def classified_enrollments(
    extract: DataFrame,
    programs: DataFrame | None,
    reasons: DataFrame,
    profile: Profile,
    households: DataFrame | None = None,
) -> DataFrame:
    """Return the valid enrollments with `chronic_status`, `exit_outcome`, `move_in_date` and `inactive_date`."""
    df = with_chronic_status(
        valid_enrollments(extract, programs, profile, households),
        programs,
        profile.chronic_rule,
    )
    return with_outcome_dates(with_outcome(df, reasons, profile.source))


def with_outcome_dates(df: DataFrame) -> DataFrame:
    """Add the end date as `move_in_date` or `inactive_date`, depending on the exit outcome."""
    return df.withColumns(
        {
            "move_in_date": when(outcome_is(HOUSED), col("end_date")),
            "inactive_date": when(outcome_is(INACTIVE), col("end_date")),
        }
    )


def load_enrollments(tables: InputTables, profile: Profile) -> DataFrame:
    """Read the profile's extract and return its classified enrollments."""
    extract, _ = alias_extra_columns(tables.read_whole(profile.table), profile)
    return classified_enrollments(extract, tables.programs, tables.reasons, profile)


def with_chronic_status(
    df: DataFrame, programs: DataFrame | None, rule: ChronicRule
) -> DataFrame:
    """Add `chronic_status`. Program rules exclude veterans, as chronic programs also admit non-chronic veterans."""
    if rule is ChronicRule.CODE:
        return df.withColumn("chronic_status", when(is_coded_chronic(), YES))
    veteran_status = col("veteran_status")
    is_non_veteran = (
        veteran_status == NO
        if rule is ChronicRule.PROGRAM_IF_NOT_VETERAN
        else ~veteran_status.eqNullSafe(YES)
    )
    return (
        df.join(
            programs.select("program_name", "chronic_program"), "program_name", "left"
        )
        .withColumn(
            "chronic_status", when(col("chronic_program") & is_non_veteran, YES)
        )
        .drop("chronic_program")
    )
