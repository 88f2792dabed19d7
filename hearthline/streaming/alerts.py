"""Alerts for outreach staff. Each is emitted once, regardless of which of its two triggering events arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright, unix_date

from hearthline.functions.enrollment import (
    HOUSED,
    RETURN_WINDOW_DAYS,
    is_coded_chronic,
    is_open,
    outcome_is,
)
from hearthline.plans.changes.current import is_delete
from hearthline.plans.common import filter_not_null, filter_complete_stays, with_outcome
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import VersionedTable
from hearthline.sources.tables import InputTables
from hearthline.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_update,
    run_stream,
    deduplicate_before_join,
)
from hearthline.streaming.state import (
    SPAN_BITS,
    get_first_and_last_per_task,
    find_newly_covered_days,
)

_RETURN_ALERT_COLUMNS = (
    "change_id",
    "enrollment_id",
    "case_number",
    "program_name",
    "start_date",
)


def build_chronic_alerts(assessments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the open enrollments of clients coded as chronic in any review. Both inputs may be streams."""
    open_enrollments = (
        filter_complete_stays(assessments)
        .filter(is_open())
        .select("case_number", "program_name", "start_date")
    )
    chronic_clients = (
        filter_not_null(reviews, "case_number")
        .filter(is_coded_chronic())
        .select("case_number")
    )
    return deduplicate_before_join(open_enrollments).join(
        deduplicate_before_join(chronic_clients), "case_number"
    )


def stream_chronic_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append an alert to `<output>/alerts` for each open enrollment of a chronic client."""
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "chronic-alerts")
    alerts = build_chronic_alerts(
        tables.stream("assessment_extract", pace.files_per_batch),
        tables.stream("chronic_extract", pace.files_per_batch),
    )
    run_stream(
        spark,
        alerts.writeStream.format("parquet").option("path", f"{output}/alerts"),
        output,
        pace,
    )
    return spark.read.schema(alerts.schema).parquet(f"{output}/alerts")


def build_return_alerts(changes: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return the inserts in a change stream that start 1 to 180 days after a move-in on another enrollment.

    Inserts are not joined to move-ins directly. They are buffered in the join state and matched against the days
    newly covered by move-ins, which reference at most two enrollments per client and day.
    """
    classified = with_outcome(
        filter_not_null(changes, "case_number"), reasons, "shelter"
    )
    move_ins = filter_not_null(classified, "end_date").filter(
        ~is_delete() & outcome_is(HOUSED)
    )
    events = move_ins.selectExpr(
        "case_number AS key", "unix_date(end_date) AS day", "enrollment_id AS owner"
    )
    covered_days = find_newly_covered_days(
        events, RETURN_WINDOW_DAYS
    ).withColumnRenamed("key", "case_number")
    inserts = (
        filter_not_null(changes, "case_number", "start_date")
        .filter("change_kind = 'insert'")
        .select(*_RETURN_ALERT_COLUMNS)
    )
    candidates = get_first_and_last_per_task(inserts, ["change_id"]).withColumn(
        "day", unix_date("start_date")
    )
    return (
        candidates.withColumn("span", shiftright("day", SPAN_BITS))
        .join(covered_days, ["case_number", "span"])
        .filter(
            f"getbit(days, pmod(day, {1 << SPAN_BITS})) = 1 AND owner <> enrollment_id"
        )
        .select(*_RETURN_ALERT_COLUMNS)
        .dropDuplicates(["change_id"])
    )


def stream_return_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append an alert to `<output>/alerts` when a client housed in the last six months is enrolled again.

    Data from earlier batches is held in streaming state, so a batch does not read a history table. Later
    corrections do not retract alerts.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "return-alerts")
    alerts = build_return_alerts(
        tables.stream("enrollment_changes", pace.files_per_batch), tables.reasons
    )
    alerts_table = VersionedTable(spark, f"{output}/alerts", alerts.schema)
    run_stream(
        spark,
        for_each_update(alerts, alerts_table.write, alerts_table, "append"),
        output,
        pace,
    )
    return alerts_table.read()
