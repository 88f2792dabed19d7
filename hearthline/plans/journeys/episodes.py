"""Detect overlapping and consecutive enrollments and merge them into episodes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from hearthline.defaults import EXTRACT_DATE, REPORT_DATE
from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import (
    STAY_COLUMNS,
    closing_date,
    day_number,
    last_day_observed,
)
from hearthline.operators.timeline import Event, aggregate_events
from hearthline.plans.clients.chronic import chronic_clients
from hearthline.plans.common import distinct_stays
from hearthline.sources.tables import InputTables

LONG_TERM_DAYS = 365
RECURRING_EPISODES = 4
LOOK_BACK_MONTHS = 36


def build_episodes(stays: DataFrame, as_of_date: date) -> DataFrame:
    """Merge each client's stays into continuous episodes (gaps and islands), up to `as_of_date`.

    End dates are inclusive, and a stay that starts the day after another ends continues the same episode.
    """
    client_window = Window.partitionBy("case_number").orderBy("start_date")
    max_prior_end = F.max("last_day").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stays.filter(col("start_date") <= as_of_date)
        .groupBy("case_number", "start_date")
        .agg(
            F.max(last_day_observed(as_of_date)).alias("last_day"),
            count("*").alias("stays"),
        )
        .withColumn("gap", datediff("start_date", max_prior_end) - 1)
        .withColumn(
            "episode_number",
            expr("count_if(gap IS NULL OR gap > 0)").over(client_window),
        )
        .groupBy("case_number", "episode_number")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("last_day").alias("last_day"),
            (datediff(F.max("last_day"), F.min("start_date")) + 1).alias(
                "days_homeless"
            ),
            F.sum("stays").alias("stays"),
            expr("max(gap) FILTER (WHERE gap > 0) AS gap_days"),
        )
    )


def load_all_stays(tables: InputTables) -> DataFrame:
    """Return the deduplicated union of pool and shelter stays."""
    return distinct_stays(
        tables.pool.select(*STAY_COLUMNS).unionByName(
            tables.shelter.select(*STAY_COLUMNS)
        )
    )


def homeless_episodes(
    spark: SparkSession, data_dir: str, as_of_date: date = EXTRACT_DATE
) -> DataFrame:
    """Merge each client's pool and shelter enrollments into continuous episodes of homelessness."""
    return build_episodes(load_all_stays(InputTables(spark, data_dir)), as_of_date)


def long_term_clients(
    stays: DataFrame, reviews: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the clients homeless on `as_of_date` who meet the duration criteria for chronic homelessness.

    Clients qualify after a year of homelessness, either continuous or across at least four episodes within
    three years. `reviewed_chronic` indicates whether any review has confirmed the status.
    """
    lookback_start = date_add(add_months(lit(as_of_date), -LOOK_BACK_MONTHS), 1)
    criteria = {
        "continuous": col("current_days") >= LONG_TERM_DAYS,
        "recurring": (col("recent_episodes") >= RECURRING_EPISODES)
        & (col("recent_days") >= LONG_TERM_DAYS),
    }
    return (
        build_episodes(stays, as_of_date)
        .filter(col("last_day") >= lookback_start)
        .groupBy("case_number")
        .agg(
            F.max(when(col("last_day") == as_of_date, col("days_homeless"))).alias(
                "current_days"
            ),
            count("*").alias("recent_episodes"),
            F.sum(
                datediff("last_day", greatest("first_day", lookback_start)) + 1
            ).alias("recent_days"),
        )
        .withColumn("basis", first_matching_label(criteria))
        .filter("current_days IS NOT NULL AND basis IS NOT NULL")
        .join(chronic_clients(reviews), "case_number", "left")
        .withColumn("reviewed_chronic", isnotnull("chronic_status"))
        .drop("chronic_status")
    )


def chronic_review_candidates(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORT_DATE
) -> DataFrame:
    """Find clients who meet the chronic duration criteria and indicate whether a review has flagged them yet."""
    tables = InputTables(spark, data_dir)
    return long_term_clients(load_all_stays(tables), tables.reviews, as_of_date)


def count_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the stays that share an active day with other stays of the same client, with overlap counts.

    Overlaps are computed from cumulative counts rather than by enumerating pairs: the stays that started before
    this one closed, minus those closed by its start date, minus the stay itself.
    """
    bounds = {"opens": day_number("start_date"), "closes": day_number(closing_date())}
    intervals = stays.withColumns(bounds).filter("opens < closes")
    client_keys = ["case_number"]
    program_keys = ["case_number", "program_name"]
    events = [Event(col("opens"), {"opened": 1}), Event(col("closes"), {"closed": 1})]
    running_counts = {
        "running": F.sum(col("opened") - col("closed")).over(
            Window.partitionBy(*client_keys).orderBy("day")
        )
    }
    for scope, keys in (("any", client_keys), ("same", program_keys)):
        window = Window.partitionBy(*keys).orderBy("day")
        running_counts[f"{scope}_opened"] = F.sum("opened").over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        running_counts[f"{scope}_closed"] = F.sum("closed").over(window)
    timeline = (
        aggregate_events(intervals, program_keys, "day", events)
        .withColumns(running_counts)
        .withColumn(
            "most_at_once", F.max("running").over(Window.partitionBy(*client_keys))
        )
        .filter("most_at_once > 1")
    )
    counts_at_open = timeline.filter("opened > 0").selectExpr(
        *program_keys, "day AS opens", "any_closed", "same_closed"
    )
    counts_at_close = timeline.filter("closed > 0").selectExpr(
        *program_keys, "day AS closes", "any_opened", "same_opened"
    )
    return (
        intervals.join(counts_at_open, [*program_keys, "opens"])
        .join(counts_at_close, [*program_keys, "closes"])
        .selectExpr(
            *STAY_COLUMNS,
            "any_opened - any_closed - 1 AS overlapping_stays",
            "same_opened - same_closed - 1 AS same_program_stays",
        )
        .filter("overlapping_stays > 0")
    )


def overlapping_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping shelter stays for the same client, which inflate the active count."""
    return count_overlapping_stays(distinct_stays(InputTables(spark, data_dir).shelter))
