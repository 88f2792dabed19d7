"""Streaming jobs that maintain running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    trunc,
    when,
)

from hearthline.functions.columns import sum_columns
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    INELIGIBLE,
    is_open,
    is_veteran,
    outcome_is,
)
from hearthline.operators.timeline import MONTH, Event, aggregate_events
from hearthline.plans.changes.current import is_delete
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.plans.reports.enrollments import drop_identifiers
from hearthline.plans.reports.households import with_household_type_by_program
from hearthline.plans.reports.profiles import POOL
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import SnapshotTable
from hearthline.sources.tables import InputTables
from hearthline.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    RunningTotals,
    deduplicate_by_aggregation,
    for_each_update,
    run_stream,
)
from hearthline.streaming.state import compute_net_changes

LATE_AFTER_SECONDS = 86_400

_EXIT_COUNTERS = {
    "housing_placements": HOUSED,
    "moved_to_inactive": INACTIVE,
    "ineligible": INELIGIBLE,
}


def count_starts_and_exits(enrollments: DataFrame) -> DataFrame:
    """Count starts, exits and exits by outcome per household type and month, omitting months with no events."""
    outcomes = {name: outcome_is(outcome) for name, outcome in _EXIT_COUNTERS.items()}
    events = [
        Event(trunc("start_date", "month"), {"starts": 1}),
        Event(trunc("end_date", "month"), {"exits": 1, **outcomes}),
    ]
    return aggregate_events(enrollments, ["household_type"], MONTH, events)


def stream_monthly_flows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the pool's monthly starts and exits by household type in `<output>/flows`, ignoring duplicates."""
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "monthly-flows")
    totals = RunningTotals(
        SnapshotTable(spark, f"{output}/flows"),
        [MONTH, "household_type"],
        sum_columns("starts", "exits", *_EXIT_COUNTERS),
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(count_starts_and_exits(batch_df), batch_id)

    enrollments = filter_not_null(
        drop_identifiers(tables.stream(POOL.table, pace.files_per_batch), POOL),
        "case_number",
    )
    valid_df = filter_not_null(
        with_household_type_by_program(
            deduplicate_by_aggregation(enrollments), tables.programs, POOL
        ),
        "household_type",
    )
    classified = with_outcome(valid_df, tables.reasons, POOL.source)
    run_stream(
        spark, for_each_update(classified, update_totals, totals.table), output, pace
    )
    return totals.current()


def stream_daily_change_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Count the feed's changes by day of edit and kind in `<output>/change_counts`, and how late they came.

    A change counts once, on its own day, however often and however late it is delivered.
    """
    output = output or new_temp_path(spark, "change-counts")
    totals = RunningTotals(
        SnapshotTable(spark, f"{output}/change_counts"),
        ["change_date", "change_kind"],
        [
            *sum_columns("changes", "late_changes"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        ],
    )
    changes = (
        InputTables(spark, data_dir)
        .stream("enrollment_changes", pace.files_per_batch)
        .selectExpr(
            "change_id",
            "to_date(changed_at) AS change_date",
            "change_kind",
            "CAST(received_at - changed_at AS BIGINT) AS max_delay_seconds",
        )
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("max_delay_seconds") > LATE_AFTER_SECONDS
        deltas = batch_df.withColumns(
            {"changes": lit(1), "late_changes": is_late.cast("int")}
        )
        totals.add(deltas.drop("change_id"), batch_id)

    run_stream(
        spark,
        for_each_update(
            deduplicate_by_aggregation(changes), update_totals, totals.table
        ),
        output,
        pace,
    )
    return totals.current()


def compute_caseload_deltas(changes: DataFrame) -> DataFrame:
    """Compute per-batch deltas to each program's open enrollment and veteran counts from a change stream."""
    caseload_group = to_json(struct("program_name", is_veteran().alias("is_veteran")))
    states = changes.select(
        col("enrollment_id").alias("key"),
        expr(
            "bigint(CAST(changed_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * 1000000) AS time"
        ),
        col("change_id").alias("serial"),
        when(~is_delete() & is_open(), caseload_group).alias("value"),
    )
    deltas = compute_net_changes(states).select(
        from_json("value", "program_name string, is_veteran boolean"), "gain"
    )
    return deltas.toDF("place", "open_enrollments").selectExpr(
        "place.program_name",
        "open_enrollments",
        "if(place.is_veteran, open_enrollments, 0) AS open_veterans",
    )


def stream_active_caseload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each program's open enrollment and veteran counts in `<output>/caseload` from the change feed.

    Streaming state tracks the group in which each enrollment is currently counted. A batch increments the new group
    and decrements the previous one, which retracts enrollments that were closed, moved or deleted.
    """
    output = output or new_temp_path(spark, "caseload")
    deltas = compute_caseload_deltas(
        InputTables(spark, data_dir).stream("enrollment_changes", pace.files_per_batch)
    )
    totals = RunningTotals(
        SnapshotTable(spark, f"{output}/caseload"),
        ["program_name"],
        sum_columns("open_enrollments", "open_veterans"),
    )
    run_stream(
        spark, for_each_update(deltas, totals.add, totals.table, "append"), output, pace
    )
    return totals.current().filter("open_enrollments > 0")
