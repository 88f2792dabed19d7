"""Daily census of each shelter program."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.columns import sum_columns
from hearthline.functions.enrollment import closing_date
from hearthline.functions.months import Period
from hearthline.operators.timeline import (
    Event,
    day_bucket,
    presence_delta,
    aggregate_events,
)
from hearthline.plans.common import (
    distinct_stays,
    filter_source_programs,
    get_source_programs,
)
from hearthline.sources.tables import InputTables

_DAY = "census_date"
_STOCKS = ("active_stays", "active_clients")
_COUNTERS = (*_STOCKS, "arrivals")


def build_daily_census(
    stays: DataFrame, program_names: DataFrame, period: Period
) -> DataFrame:
    """Count active stays, distinct active clients and arrivals for every program and day."""
    events = [
        Event(day_bucket(period, "start_date"), {"active_stays": 1, "arrivals": 1}),
        Event(day_bucket(period, closing_date()), {"active_stays": -1}),
    ]
    client_keys = ["program_name", "case_number"]
    deltas = aggregate_events(stays, client_keys, _DAY, events).withColumn(
        "active_clients", presence_delta("active_stays", client_keys, _DAY)
    )
    date_spine = program_names.select(
        "program_name",
        explode(sequence(lit(period.first_day), lit(period.last_day))).alias(_DAY),
        *(lit(0).alias(counter) for counter in _COUNTERS),
    )
    cumulative_window = Window.partitionBy("program_name").orderBy(_DAY)
    return (
        deltas.drop("case_number")
        .unionByName(date_spine)
        .groupBy("program_name", _DAY)
        .agg(*sum_columns(*_COUNTERS))
        .withColumns({stock: F.sum(stock).over(cumulative_window) for stock in _STOCKS})
        .filter(col(_DAY) >= period.first_day)
    )


def daily_program_census(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count active enrollments and people for every shelter program on every day of the period."""
    tables = InputTables(spark, data_dir)
    stays = distinct_stays(
        filter_source_programs(tables.shelter, tables.programs, "shelter")
    )
    return build_daily_census(
        stays, get_source_programs(tables.programs, "shelter"), period
    )
