"""Stock and flow time series computed from interval endpoints.

Enrollments are never exploded into one row per month or day. Each emits a +1 delta when it starts and a -1
delta when it closes. Deltas are aggregated per point in time before running totals are computed.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    trunc,
    when,
)

from hearthline.functions.columns import sum_columns
from hearthline.functions.months import Period

MONTH = "report_month"


class Event(NamedTuple):
    """A row's increments to named counters at one point in time. True counts as 1, false and null as 0."""

    at: Column
    amounts: Mapping[str, Column | int]


def aggregate_events(
    df: DataFrame, group_cols: Sequence[str], time_col: str, events: Sequence[Event]
) -> DataFrame:
    """Sum event amounts per group and point in time. Events with a null time are ignored."""
    counters = list(dict.fromkeys(name for event in events for name in event.amounts))
    event_cols, event_structs = {}, []
    for index, event in enumerate(events):
        event_cols[f"_at{index}"] = event.at
        event_cols.update(
            {f"_{name}{index}": lit(amount) for name, amount in event.amounts.items()}
        )
        amounts = {name: f"nvl(bigint(_{name}{index}), 0)" for name in event.amounts}
        fields = ", ".join(f"{amounts.get(name, '0L')} AS {name}" for name in counters)
        event_structs.append(f"struct(_at{index} AS {time_col}, {fields})")
    exploded = df.withColumns(event_cols).selectExpr(
        *group_cols, f"inline(array({', '.join(event_structs)}))"
    )
    return (
        exploded.filter(isnotnull(time_col))
        .groupBy(*group_cols, time_col)
        .agg(*sum_columns(*counters))
    )


def day_bucket(period: Period, day: Column | str) -> Column:
    """Return `day` clamped to no earlier than the day before the period, or null if it is after the period."""
    day = col(day) if isinstance(day, str) else day
    return when(
        day <= period.last_day, greatest(day, lit(period.first_day - timedelta(days=1)))
    )


def month_bucket(period: Period, day: Column | str) -> Column:
    """Return `day_bucket` truncated to the first day of its month."""
    return trunc(day_bucket(period, day), "month")


def presence_delta(delta_col: str, group_cols: Sequence[str], time_col: str) -> Column:
    """Return 1 when a group's open interval count becomes positive, -1 when it returns to zero, and 0 otherwise.

    The running sum of the result counts active groups instead of intervals. Expects aggregated deltas, so the
    window holds one row per point in time.
    """
    open_count = F.sum(delta_col).over(
        Window.partitionBy(*group_cols).orderBy(time_col)
    )
    return (open_count > 0).cast("bigint") - (open_count > col(delta_col)).cast(
        "bigint"
    )


def monthly_series(
    deltas: DataFrame,
    period: Period,
    stocks: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Expand monthly deltas into a dense series with one row per month of the period and row of `groups`.

    Counters in `stocks` are cumulative over all history. The others are per-month flows, which are 0 in
    months without events.
    """
    if groups is None:
        groups = deltas.sparkSession.range(0, 1, numPartitions=1).drop("id")
    seed_rows = groups.withColumn(MONTH, lit(period.first_day))
    return carry_forward(
        deltas.unionByName(seed_rows, allowMissingColumns=True),
        period,
        groups.columns,
        stocks,
    )


def carry_forward(
    deltas: DataFrame, period: Period, group_cols: Sequence[str], stocks: Sequence[str]
) -> DataFrame:
    """Build a series like `monthly_series`, but start each group at the month of its first delta.

    Each delta is replicated to all later months, so `deltas` must already be aggregated per group and month.
    """
    counters = [
        column for column in deltas.columns if column not in (MONTH, *group_cols)
    ]
    remaining_months = sequence(
        greatest("_step_month", lit(period.first_day)),
        lit(period.last_day),
        expr("INTERVAL 1 MONTH"),
    )
    exploded = deltas.withColumnRenamed(MONTH, "_step_month").withColumn(
        MONTH, explode(remaining_months)
    )

    def sum_counter(name: str) -> Column:
        filter_clause = (
            "" if name in stocks else f"FILTER (WHERE _step_month = {MONTH})"
        )
        return expr(f"coalesce(sum({name}) {filter_clause}, 0) AS {name}")

    return exploded.groupBy(MONTH, *group_cols).agg(*map(sum_counter, counters))
