"""Consistency checks for duplicate enrollments and conflicting client attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hearthline.functions.columns import concat_matching_labels
from hearthline.functions.enrollment import ENROLLMENT_FIELDS
from hearthline.plans.common import filter_not_null
from hearthline.sources.tables import InputTables

FIXED_ATTRIBUTES = ("dob", "gender", "veteran_status")


def find_duplicate_enrollments(extract: DataFrame) -> DataFrame:
    """Return duplicated enrollments and the non-key columns that differ between their rows."""
    non_key_columns = sorted(set(extract.columns) - set(ENROLLMENT_FIELDS))

    def has_conflict(column: str) -> Column:
        return expr(
            f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        )

    return (
        extract.groupBy(*extract.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*ENROLLMENT_FIELDS)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("distinct_copies"),
            concat_matching_labels(
                {column: has_conflict(column) for column in non_key_columns}
            ).alias("differing_columns"),
        )
        .filter("copies > 1")
    )


def duplicate_enrollment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which pool enrollments were exported more than once, and which dropped columns differed."""
    return find_duplicate_enrollments(InputTables(spark, data_dir).pool)


def find_attribute_conflicts(
    extract: DataFrame, attributes: Sequence[str] = FIXED_ATTRIBUTES
) -> DataFrame:
    """Return clients with conflicting values for an attribute, along with the latest value by start date.

    Values are compared as strings. A null start date sorts as the oldest, and ties resolve to the smallest value.
    """
    string_attributes = filter_not_null(extract, "case_number").select(
        "case_number",
        "start_date",
        *(col(attribute).cast("string") for attribute in attributes),
    )
    values = string_attributes.unpivot(
        ["case_number", "start_date"], list(attributes), "attribute_name", "value"
    )
    latest_first_key = expr("struct(last_used IS NULL, -unix_date(last_used), value)")
    return (
        filter_not_null(values, "value")
        .groupBy("case_number", "attribute_name", "value")
        .agg(F.max("start_date").alias("last_used"))
        .groupBy("case_number", "attribute_name")
        .agg(
            count("*").alias("distinct_values"),
            F.min(latest_first_key)["value"].alias("latest_value"),
        )
        .filter("distinct_values > 1")
    )


def client_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shelter clients with conflicting values for birth date, gender or veteran status."""
    return find_attribute_conflicts(InputTables(spark, data_dir).shelter)
