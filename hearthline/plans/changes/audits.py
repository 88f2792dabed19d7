"""Point-in-time audits: snapshot diffs, restated metrics and data entry lag."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.columns import first_matching_label, concat_matching_labels
from hearthline.functions.enrollment import (
    ENROLLMENT_FIELDS,
    HOUSED,
    closing_date,
    outcome_is,
)
from hearthline.functions.months import Period
from hearthline.operators.timeline import (
    MONTH,
    Event,
    month_bucket,
    monthly_series,
    aggregate_events,
)
from hearthline.plans.changes.current import (
    CHANGE_ORDER,
    fields_after_change,
    is_delete,
)
from hearthline.plans.common import with_outcome
from hearthline.sources.tables import InputTables


def snapshot_differences(changes: DataFrame, old: date, new: date) -> DataFrame:
    """Return the enrollments that differ between snapshots of the changes received before `old` and before `new`."""

    def get_state_before(cutoff: date) -> Column:
        received_change = when(
            _received_before(cutoff),
            struct(*CHANGE_ORDER, fields_after_change().alias("fields")),
        )
        return F.max(received_change)["fields"]

    diff_conditions = {"added": isnull("old"), "removed": isnull("new")}
    field_diffs = {
        field: expr(f"old.{field} IS DISTINCT FROM new.{field}")
        for field in sorted(ENROLLMENT_FIELDS)
    }
    return (
        changes.filter(_received_before(max(old, new)))
        .groupBy("enrollment_id")
        .agg(get_state_before(old).alias("old"), get_state_before(new).alias("new"))
        .filter("old IS DISTINCT FROM new")
        .withColumn("difference", first_matching_label(diff_conditions, "changed"))
        .select(
            "enrollment_id",
            "difference",
            when(
                col("difference") == "changed", concat_matching_labels(field_diffs)
            ).alias("changed_fields"),
            coalesce("new", "old")["case_number"].alias("case_number"),
        )
    )


def extract_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: date = date(2023, 7, 1),
    new: date = date(2023, 8, 1),
) -> DataFrame:
    """Report which enrollments were added, removed or corrected between two extract dates."""
    return snapshot_differences(InputTables(spark, data_dir).changes, old, new)


def restated_metrics(
    changes: DataFrame, reasons: DataFrame, period: Period
) -> DataFrame:
    """Count each month's active enrollments and placements, both as of month end and after all changes.

    This avoids building a snapshot per month. Each enrollment state has a range of months in which it is the
    latest known state and a range in which it is active. It is reported as active where the two overlap.
    """
    states = _monthly_known_states(changes, reasons, period)
    is_final = isnull("known_until")
    reported_from = greatest("known_from", "active_from")
    reported_until = least("known_until", "active_until")
    is_reported = reported_from < reported_until
    is_placement_known = expr(
        "placed_in >= known_from AND (known_until IS NULL OR placed_in < known_until)"
    )
    events = [
        Event(reported_from, {"reported_active": is_reported}),
        Event(reported_until, {"reported_active": when(is_reported, -1)}),
        Event(col("active_from"), {"final_active": is_final}),
        Event(col("active_until"), {"final_active": when(is_final, -1)}),
        Event(
            col("placed_in"),
            {"reported_placements": is_placement_known, "final_placements": is_final},
        ),
    ]
    deltas = aggregate_events(states, [], MONTH, events).filter(
        col(MONTH) <= period.last_day
    )
    return monthly_series(deltas, period, stocks=["reported_active", "final_active"])


def monthly_metrics_restatement(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare metrics as of each month end with their restated values after all late entries and corrections."""
    tables = InputTables(spark, data_dir)
    return restated_metrics(tables.changes, tables.reasons, period)


def entry_lags(changes: DataFrame) -> DataFrame:
    """Summarize, per program, the days between an enrollment's start and the receipt of its first record."""
    first_entries = (
        changes.filter(~is_delete())
        .groupBy("enrollment_id")
        .agg(
            F.min(
                struct(*CHANGE_ORDER, "program_name", "start_date", "received_at")
            ).alias("entry")
        )
        .selectExpr(
            "entry.program_name",
            "entry.start_date",
            "to_date(entry.received_at) AS received_on",
        )
        .filter("start_date IS NOT NULL")
    )
    lag_days = datediff("received_on", "start_date")
    return first_entries.groupBy("program_name").agg(
        count("*").alias("enrollments"),
        avg(lag_days).alias("avg_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
        count_if(col("received_on") > last_day("start_date")).alias("missed_month"),
    )


def data_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each program's data entry lag and how many enrollments arrived too late for their month's report."""
    return entry_lags(InputTables(spark, data_dir).changes)


def _received_before(cutoff: date) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def _monthly_known_states(
    changes: DataFrame, reasons: DataFrame, period: Period
) -> DataFrame:
    """Return each enrollment's state at the end of every month in which it received a change.

    Dates are truncated to months, and the month after the period is a sentinel for "later or never".
    Each window partition holds one row per month.
    """
    sentinel_month = lit(period.last.plus(1).first_day)

    def month_or_sentinel(day: Column) -> Column:
        return coalesce(month_bucket(period, day), sentinel_month)

    is_upsert = ~is_delete()
    state = struct(
        *CHANGE_ORDER,
        month_or_sentinel(when(is_upsert, col("start_date"))).alias("active_from"),
        month_or_sentinel(when(is_upsert, closing_date())).alias("active_until"),
        month_bucket(
            period, when(is_upsert & outcome_is(HOUSED), col("end_date"))
        ).alias("placed_in"),
    )
    arrival_window = Window.partitionBy("enrollment_id").orderBy("known_from")
    return (
        with_outcome(changes, reasons, "shelter")
        .groupBy(
            "enrollment_id",
            month_or_sentinel(to_date("received_at")).alias("known_from"),
        )
        .agg(F.max(state).alias("state"))
        .select(
            "known_from",
            lead("known_from").over(arrival_window).alias("known_until"),
            F.max("state").over(arrival_window).alias("state"),
        )
        .select("known_from", "known_until", "state.*")
    )
