"""Lists of clients active on a given date, for outreach and case conferences."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from hearthline.defaults import REPORT_DATE, REPORT_MONTH, REPORT_YEAR
from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import ENROLLMENT_FIELDS, is_active_on, is_veteran
from hearthline.functions.months import Month
from hearthline.operators.ranking import top_n_per_key
from hearthline.plans.clients.chronic import chronic_clients
from hearthline.plans.common import filter_not_null, filter_source_programs
from hearthline.sources.tables import InputTables


def get_active_clients(
    pool: DataFrame, shelter: DataFrame, reviews: DataFrame, day: date
) -> DataFrame:
    """Return one row per client with an active enrollment, labeled by source extract: pool, shelter or both."""
    source_label = first_matching_label(
        {"pool": bool_and("in_pool"), "both": bool_or("in_pool")}, "shelter"
    )
    return (
        _union_extracts(pool, shelter)
        .filter(is_active_on(day))
        .groupBy("case_number")
        .agg(
            source_label.alias("found_in"),
            F.min("start_date").alias("active_since"),
            count_distinct("program_name").alias("active_programs"),
            (count_if(is_veteran()) > 0).alias("veteran"),
        )
        .join(chronic_clients(reviews), "case_number", "left")
        .withColumn("chronic", isnotnull("chronic_status"))
        .drop("chronic_status")
    )


def combined_active_list(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Combine pool and shelter into one list of actively homeless clients, showing who is missing from either."""
    tables = InputTables(spark, data_dir)
    return get_active_clients(tables.pool, tables.shelter, tables.reviews, day)


def find_clients_without_recent_contact(
    pool: DataFrame, shelter: DataFrame, day: date, threshold_days: int
) -> DataFrame:
    """Return clients active in the pool but not in a shelter whose last contact was over `threshold_days` days ago.

    A contact is any enrollment start or the end of a shelter stay. Pool exits are administrative and do not count.
    """
    is_active = is_active_on(day)
    in_pool = col("in_pool")
    contact_date = when(~in_pool & ~is_active, col("end_date")).otherwise(
        col("start_date")
    )
    return (
        _union_extracts(pool, shelter)
        .filter(col("start_date") <= day)
        .groupBy("case_number")
        .agg(
            F.min(when(in_pool & is_active, col("start_date"))).alias("active_since"),
            F.max(contact_date).alias("last_contact"),
            bool_or(~in_pool & is_active).alias("sheltered"),
        )
        .withColumn("days_silent", datediff(lit(day), "last_contact"))
        .filter(
            expr("active_since IS NOT NULL AND NOT sheltered")
            & (col("days_silent") > threshold_days)
        )
        .drop("sheltered")
    )


def stale_open_enrollments(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE, silent_days: int = 90
) -> DataFrame:
    """Find clients still active in the pool who have had no service contact for over `silent_days` days."""
    tables = InputTables(spark, data_dir)
    return find_clients_without_recent_contact(
        tables.pool, tables.shelter, day, silent_days
    )


def longest_waits(enrollments: DataFrame, day: date, count: int) -> DataFrame:
    """Return the `count` active clients with the earliest start dates per program; ties go to the lower case number."""
    waiting = (
        filter_not_null(enrollments, "case_number")
        .filter(is_active_on(day))
        .groupBy("program_name", "case_number")
        .agg(F.min("start_date").alias("waiting_since"))
    )
    return top_n_per_key(
        waiting,
        ["program_name"],
        ["waiting_since", "case_number"],
        count,
        "list_position",
    ).select(
        "program_name",
        "list_position",
        "case_number",
        "waiting_since",
        datediff(lit(day), "waiting_since").alias("days_waiting"),
    )


def longest_waiting_clients(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE, count: int = 5
) -> DataFrame:
    """List the clients who have waited longest in each pool program."""
    tables = InputTables(spark, data_dir)
    return longest_waits(
        filter_source_programs(tables.pool, tables.programs, "pool"), day, count
    )


def program_changes(extract: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return clients whose active programs differ between two dates, with each set as a `|`-delimited string."""

    def concat_active_programs(flag_col: str) -> Column:
        names = sort_array(collect_list(when(col(flag_col), col("program_name"))))
        return when(bool_or(flag_col), array_join(names, "|"))

    diff_conditions = {
        "joined": isnull("previous_programs"),
        "left": isnull("current_programs"),
    }
    return (
        filter_not_null(extract, "case_number", "program_name")
        .filter(is_active_on(old_date) | is_active_on(new_date))
        .groupBy("case_number", "program_name")
        .agg(
            bool_or(is_active_on(old_date)).alias("was_active"),
            bool_or(is_active_on(new_date)).alias("is_active"),
        )
        .groupBy("case_number")
        .agg(
            concat_active_programs("was_active").alias("previous_programs"),
            concat_active_programs("is_active").alias("current_programs"),
            expr("bool_or(was_active <> is_active) AS differs"),
        )
        .filter("differs")
        .select(
            "case_number",
            first_matching_label(diff_conditions, "moved").alias("difference"),
            "previous_programs",
            "current_programs",
        )
    )


def roster_month_changes(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """List the clients who joined, left or changed programs on the pool's active list since the previous month."""
    report_month = Month(year, month)
    return program_changes(
        InputTables(spark, data_dir).pool,
        report_month.plus(-1).last_day,
        report_month.last_day,
    )


def _union_extracts(pool: DataFrame, shelter: DataFrame) -> DataFrame:
    combined = pool.selectExpr(*ENROLLMENT_FIELDS, "true AS in_pool").unionByName(
        shelter.selectExpr(*ENROLLMENT_FIELDS, "false AS in_pool")
    )
    return filter_not_null(combined, "case_number")
