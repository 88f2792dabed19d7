"""Value frequency and completeness profiles for sanity-checking a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, isnull, row_number, trim

from hearthline.plans.common import filter_not_null
from hearthline.plans.reports.enrollments import load_enrollments
from hearthline.plans.reports.history import CLIENT_AND_TYPE
from hearthline.plans.reports.profiles import SHELTER, Profile
from hearthline.sources.tables import InputTables

REPORTED_FIELDS = (
    "case_number",
    "client_name",
    "family_name",
    "relationship",
    "dob",
    "age",
    "veteran_status",
    "chronic_code",
    "start_date",
)
_CATEGORIES = ["household_type", "chronic_status", "exit_outcome"]


def category_frequencies(enrollments: DataFrame) -> DataFrame:
    """Count classified enrollments per value of each derived category, ranked by descending frequency.

    The per-client count does not need to be joined back: a client with n rows of a type contributes n
    rows with the value n. The ranking window only covers distinct values, at most about sqrt(2 * row count).
    """
    category_counts = (
        enrollments.groupBy(*_CATEGORIES)
        .agg(count("*").alias("enrollments"))
        .unpivot("enrollments", _CATEGORIES, "attribute_name", "attribute_value")
    )
    client_counts = (
        enrollments.groupBy(*CLIENT_AND_TYPE)
        .agg(count("*").alias("enrollments"))
        .selectExpr(
            "enrollments",
            "'client_type_enrollments' AS attribute_name",
            "string(enrollments) AS attribute_value",
        )
    )
    rank_window = Window.partitionBy("attribute_name").orderBy(
        desc("enrollments"), "attribute_value"
    )
    return (
        filter_not_null(category_counts.unionByName(client_counts), "attribute_value")
        .groupBy("attribute_name", "attribute_value")
        .agg(F.sum("enrollments").alias("enrollments"))
        .withColumn("frequency_rank", row_number().over(rank_window).cast("bigint"))
    )


def value_frequencies(
    spark: SparkSession, data_dir: str, profile: Profile = SHELTER
) -> DataFrame:
    """Tabulate a report's household types, per-client enrollment counts, chronic status and outcomes."""
    return category_frequencies(load_enrollments(InputTables(spark, data_dir), profile))


def completeness(
    extract: DataFrame, columns: Sequence[str] = REPORTED_FIELDS
) -> DataFrame:
    """Count null or blank values per program and column. Placeholder values count as populated."""
    dtypes = dict(extract.dtypes)

    def is_missing(column: str) -> Column:
        return (
            isnull(column) | (trim(column) == "")
            if dtypes[column] == "string"
            else isnull(column)
        )

    return (
        extract.groupBy("program_name")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(is_missing(column)).alias(column) for column in columns)
        )
        .unpivot(
            ["program_name", "total_rows"], list(columns), "column_name", "missing_rows"
        )
        .selectExpr(
            "program_name",
            "column_name",
            "total_rows",
            "missing_rows",
            "missing_rows / total_rows AS missing_share",
        )
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the fields that reports depend on, per shelter program."""
    return completeness(InputTables(spark, data_dir).shelter)
