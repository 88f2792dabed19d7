"""Forecast monthly entries per shelter program."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_distinct,
    lit,
    month,
    months_between,
    sin,
    trunc,
    when,
)

from hearthline.defaults import COHORT_PERIOD
from hearthline.errors import InputError
from hearthline.functions.enrollment import starts_in
from hearthline.functions.months import Month, Period
from hearthline.models.regression import Regression
from hearthline.operators.timeline import MONTH, monthly_series
from hearthline.plans.common import (
    filter_source_programs,
    get_source_programs,
    filter_complete_stays,
)
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables

# Each forecast month adds this fraction of the previous month's growth, since trends rarely keep compounding.
TREND_DAMPING = 0.8


def forecast_entries(
    shelter: DataFrame, programs: DataFrame, past: Period, months: int
) -> DataFrame:
    """Train on `past` and return actual and forecast entries per program for the following `months`.

    Entries are modeled as Poisson counts with a level per program. Trend and annual seasonality are shared,
    since a single program has too little data to separate them from noise. This is equivalent to modeling the
    monthly totals and multiplying by each program's historical share, so it scales to any number of programs.

    Raises `InputError` unless `past` is longer than a year, which is needed to separate trend from seasonality.
    """
    if len(past.months) <= 12:
        raise InputError(f"a forecast needs more than 12 months of history, not {past}")
    full_period = Period(past.first, past.last.plus(months))
    entries = (
        filter_source_programs(
            filter_complete_stays(shelter).filter(starts_in(full_period)),
            programs,
            "shelter",
        )
        .groupBy(trunc("start_date", "month").alias(MONTH), "program_name")
        .agg(count_distinct("case_number", "start_date").alias("actual_entries"))
    )
    series = materialize(
        monthly_series(
            entries, full_period, groups=get_source_programs(programs, "shelter")
        ),
        "entries",
    )
    is_historical = col(MONTH) <= past.last_day
    totals = series.groupBy(MONTH).agg(F.sum("actual_entries").alias("entries"))
    model = Regression(
        "poisson", col("entries"), {}, _trend_and_seasonal_features(past.last)
    )
    predicted_totals = model.predict(
        totals.filter(is_historical),
        totals.filter(~is_historical).select(MONTH),
        "total",
    )
    levels = (
        series.filter(is_historical)
        .groupBy("program_name")
        .agg(F.sum("actual_entries").alias("level"))
    )
    program_share = col("level") / (levels.agg(F.sum("level")).first()[0] or 1)
    forecast = (col("total") * program_share).alias("forecast_entries")
    forecast_series = series.join(predicted_totals, MONTH).join(levels, "program_name")
    return forecast_series.select("program_name", MONTH, "actual_entries", forecast)


def inflow_forecast(
    spark: SparkSession, data_dir: str, past: Period = COHORT_PERIOD, months: int = 6
) -> DataFrame:
    """Forecast entries for each shelter program from its history, accounting for trend and seasonality."""
    tables = InputTables(spark, data_dir)
    return forecast_entries(tables.shelter, tables.programs, past, months)


def _trend_and_seasonal_features(last_training_month: Month) -> dict[str, Column]:
    horizon = months_between(MONTH, lit(last_training_month.first_day))
    damped_trend = TREND_DAMPING * (1 - TREND_DAMPING**horizon) / (1 - TREND_DAMPING)
    angle = month(MONTH) * (2 * math.pi / 12)
    return {
        "trend": when(horizon > 0, damped_trend).otherwise(horizon),
        "sine": sin(angle),
        "cosine": cos(angle),
    }
