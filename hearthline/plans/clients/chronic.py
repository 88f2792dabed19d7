"""Chronic status derived from the separate chronic review extract."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, expr, last, lit

from hearthline.functions.enrollment import (
    CHRONIC,
    ENROLLMENT_FIELDS,
    NOT_CHRONIC,
    STAY_COLUMNS,
    YES,
    is_coded_chronic,
)
from hearthline.operators.skew import salted_join
from hearthline.plans.common import distinct_stays, filter_not_null
from hearthline.plans.reports.enrollments import with_chronic_status
from hearthline.plans.reports.profiles import POOL
from hearthline.sources.folders import new_temp_path
from hearthline.sources.schemas import require_columns
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)

ASSESSMENT_IDENTIFIERS = (
    "client_name",
    "participant_site_id",
    "program_unique_id",
    "family_score",
    "single_score",
    "gender",
    "race",
    "ethnicity",
)


def chronic_clients(reviews: DataFrame) -> DataFrame:
    """Return the distinct clients marked chronic by at least one review, regardless of their other reviews."""
    clients = (
        filter_not_null(reviews, "case_number")
        .filter(is_coded_chronic())
        .select("case_number")
        .distinct()
    )
    return clients.withColumn("chronic_status", lit(YES))


def overlay_chronic_status(assessments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop identifiers and scores, deduplicate the enrollments, and add each client's `chronic_status`."""
    require_columns(assessments, ENROLLMENT_FIELDS, "the assessment extract")
    enrollments = assessments.drop(*ASSESSMENT_IDENTIFIERS).distinct()
    return salted_join(enrollments, chronic_clients(reviews), ["case_number"])


def write_overlay(overlay: DataFrame, output: str) -> DataFrame:
    """Store an overlay as `enrollments`, its flagged rows as `chronic_enrollments`, and a `summary` of both."""
    published = publish(overlay, f"{output}/enrollments")
    publish(
        filter_not_null(published, "chronic_status"), f"{output}/chronic_enrollments"
    )
    counts = published.selectExpr(
        "count(chronic_status) AS flagged", "count(*) AS enrollments"
    )
    log.info(
        "flagged %d of %d enrollments as chronic",
        *publish(counts, f"{output}/summary").first(),
    )
    return published


def chronic_overlay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag assessed enrollments as chronic based on the reviews, regardless of review date."""
    tables = InputTables(spark, data_dir)
    overlay = overlay_chronic_status(tables.assessments, tables.reviews)
    return write_overlay(overlay, output or new_temp_path(spark, "overlay"))


def chronic_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assessed enrollments of clients marked chronic by any review."""
    tables = InputTables(spark, data_dir)
    return filter_not_null(
        overlay_chronic_status(tables.assessments, tables.reviews), "chronic_status"
    ).drop("chronic_status")


def with_review_as_of_start(stays: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the client's latest conclusive review as of each start date (inclusive), and an `ever_chronic` flag.

    Starts and reviews are aggregated to one row per client and day. This bounds the forward-fill window by the
    number of calendar days, and including the date in the join key limits skew when joining back to the stays.
    """
    is_conclusive = col("chronic_code").isin(CHRONIC, NOT_CHRONIC)
    review_days = (
        filter_not_null(reviews, "case_number")
        .filter(is_conclusive)
        .select(
            "case_number",
            col("reviewed_on").alias("day"),
            is_coded_chronic().alias("chronic"),
        )
    )
    start_days = stays.selectExpr("case_number", "start_date AS day")
    client_window = Window.partitionBy("case_number")
    review = expr(
        "if(day IS NOT NULL AND chronic IS NOT NULL, struct(day, chronic), NULL)"
    )
    timeline = (
        review_days.unionByName(start_days, allowMissingColumns=True)
        .groupBy("case_number", "day")
        .agg(bool_or("chronic").alias("chronic"))
        .select(
            "case_number",
            col("day").alias("start_date"),
            last(review, ignorenulls=True)
            .over(client_window.orderBy("day"))
            .alias("review"),
            bool_or("chronic").over(client_window).alias("ever_chronic"),
        )
        .filter("review IS NOT NULL OR ever_chronic")
    )
    return stays.join(timeline, ["case_number", "start_date"], "left").selectExpr(
        *STAY_COLUMNS,
        "review.day AS reviewed_on",
        "review.chronic AS chronic_at_entry",
        "ever_chronic IS TRUE AS ever_chronic",
    )


def chronic_status_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shelter stay to the chronic review in effect on its start date."""
    tables = InputTables(spark, data_dir)
    return with_review_as_of_start(distinct_stays(tables.shelter), tables.reviews)


def count_chronic_status_combinations(
    pool: DataFrame, shelter: DataFrame, reviews: DataFrame, programs: DataFrame
) -> DataFrame:
    """Count clients by chronic status (yes, no or absent) according to pool programs, shelter codes and reviews."""

    def select_chronic_flag(df: DataFrame, name: str, is_chronic: Column) -> DataFrame:
        return filter_not_null(df, "case_number").select(
            "case_number", is_chronic.eqNullSafe(True).alias(name)
        )

    def aggregate_status(name: str) -> Column:
        return expr(
            f"CASE bool_or({name}) WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'absent' END AS {name}"
        )

    sources = ("by_program", "by_code", "by_review")
    flagged_pool = with_chronic_status(pool, programs, POOL.chronic_rule)
    return (
        select_chronic_flag(flagged_pool, "by_program", col("chronic_status") == YES)
        .unionByName(
            select_chronic_flag(shelter, "by_code", is_coded_chronic()),
            allowMissingColumns=True,
        )
        .unionByName(
            select_chronic_flag(reviews, "by_review", is_coded_chronic()),
            allowMissingColumns=True,
        )
        .groupBy("case_number")
        .agg(*map(aggregate_status, sources))
        .groupBy(*sources)
        .agg(count("*").alias("clients"))
    )


def chronic_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure client-level agreement between the three sources of chronic status."""
    tables = InputTables(spark, data_dir)
    return count_chronic_status_combinations(
        tables.pool, tables.shelter, tables.reviews, tables.programs
    )
