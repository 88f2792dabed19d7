"""Client-level histories and summaries derived from the enrollment extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from hearthline.functions.enrollment import (
    MAX_YOUTH_AGE,
    STAY_COLUMNS,
    YOUTH,
    day_number,
)
from hearthline.operators.ordered import BlockedOrder
from hearthline.plans.common import Source, filter_not_null, with_outcome
from hearthline.plans.reports.enrollments import valid_enrollments
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.tables import InputTables

_HISTORY_ORDERING = BlockedOrder(
    "case_number",
    "start_day",
    ("start_date", "end_date", "extract_name", "program_name", "dismissal_reason"),
)


def first_identifications(extract: DataFrame) -> DataFrame:
    """Return each client's earliest start date and its program, breaking ties by ascending program name."""
    sort_key = expr(
        "if(start_date IS NULL, NULL, struct(start_date, program_name IS NULL, program_name))"
    )
    return (
        filter_not_null(extract, "case_number")
        .groupBy("case_number")
        .agg(F.min(sort_key).alias("first"))
        .selectExpr(
            "case_number",
            "first.start_date AS first_identified_date",
            "first.program_name AS first_program",
        )
    )


def client_first_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shelter client's first identification date and the program that identified them."""
    return first_identifications(InputTables(spark, data_dir).shelter)


def client_history(
    pool: DataFrame, shelter: DataFrame, reasons: DataFrame, case_number: int | None
) -> DataFrame:
    """Return one client's deduplicated enrollments from both extracts with their outcomes, numbered chronologically."""

    def get_client_enrollments(extract: DataFrame, source: Source) -> DataFrame:
        enrollments = extract.filter(col("case_number") == case_number).select(
            *STAY_COLUMNS, "dismissal_reason"
        )
        return with_outcome(enrollments, reasons, source).withColumn(
            "extract_name", lit(source)
        )

    history = (
        get_client_enrollments(pool, "pool")
        .unionByName(get_client_enrollments(shelter, "shelter"))
        .distinct()
    )
    history = history.withColumn("start_day", day_number("start_date"))
    return _HISTORY_ORDERING.with_running_sum(history, "entry_number", lit(1)).select(
        "case_number",
        "entry_number",
        "extract_name",
        "program_name",
        "start_date",
        "end_date",
        "dismissal_reason",
        "exit_outcome",
    )


def client_history_lookup(
    spark: SparkSession, data_dir: str, case_number: int | None = None
) -> DataFrame:
    """Fetch one client's full history for a case review. Defaults to the lowest case number shared by both extracts."""
    tables = InputTables(spark, data_dir)
    if case_number is None:
        case_number = _min_shared_case_number(tables.pool, tables.shelter)
    return client_history(tables.pool, tables.shelter, tables.reasons, case_number)


def youth_who_returned_as_adults(enrollments: DataFrame) -> DataFrame:
    """Return clients whose first enrollment as an adult over 24 started after their first youth enrollment."""
    is_youth = col("household_type") == YOUTH
    is_adult = ~is_youth & (col("age") > MAX_YOUTH_AGE)
    return (
        filter_not_null(enrollments, "start_date")
        .filter(is_youth | is_adult)
        .groupBy("case_number")
        .agg(
            F.min(when(is_youth, col("start_date"))).alias("first_youth_date"),
            F.min(when(is_adult, struct("start_date", "household_type"))).alias(
                "first_adult"
            ),
            count_if(is_youth).alias("youth_enrollments"),
            count_if(is_adult).alias("adult_enrollments"),
        )
        .filter("first_adult.start_date > first_youth_date")
        .selectExpr(
            "case_number",
            "first_youth_date",
            "first_adult.start_date AS first_adult_date",
            "first_adult.household_type AS adult_type",
            "youth_enrollments",
            "adult_enrollments",
        )
    )


def youth_aging_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shelter clients first served as youth who later returned as adults."""
    tables = InputTables(spark, data_dir)
    return youth_who_returned_as_adults(
        valid_enrollments(tables.shelter, tables.programs, SHELTER)
    )


def _min_shared_case_number(pool: DataFrame, shelter: DataFrame) -> int | None:
    case_sources = pool.selectExpr("case_number", "true AS in_pool").union(
        shelter.selectExpr("case_number", "false")
    )
    shared = (
        case_sources.groupBy("case_number")
        .agg(expr("min(in_pool) <> max(in_pool) AS in_both"))
        .filter("in_both")
    )
    return shared.agg(F.min("case_number")).first()[0]
