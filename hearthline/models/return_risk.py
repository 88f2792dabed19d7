"""Predict the probability that a housed client returns to shelter within six months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, last, lit, when

from hearthline.defaults import SCORING_PERIOD
from hearthline.functions.enrollment import (
    HOUSED,
    RETURN_WINDOW_DAYS,
    ends_in,
    is_coded_chronic,
    is_veteran,
    outcome_is,
)
from hearthline.functions.months import Period
from hearthline.models.regression import Regression, bucketize
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables


def build_placement_features(shelter: DataFrame, reasons: DataFrame) -> DataFrame:
    """Build point-in-time features and the `returned` label for each client and placement date.

    Intake attributes are available as of the start date, and exit attributes as of the end date. Both are
    aggregated to one row per client and day, so window partition size is bounded by the number of days.
    """
    enrollments = filter_not_null(shelter, "case_number")
    intakes = filter_not_null(enrollments, "start_date").select(
        "case_number",
        col("start_date").alias("day"),
        lit(True).alias("started"),
        is_coded_chronic().alias("chronic"),
        is_veteran().alias("veteran"),
        "age",
    )
    placements = (
        with_outcome(filter_not_null(enrollments, "end_date"), reasons, "shelter")
        .filter(outcome_is(HOUSED))
        .selectExpr("case_number", "end_date AS day", "true AS placed", "program_name")
    )
    events = intakes.unionByName(placements, allowMissingColumns=True)
    daily_events = events.groupBy("case_number", "day").agg(
        *(
            F.max(column).alias(column)
            for column in events.drop("case_number", "day").columns
        )
    )
    lookback = Window.partitionBy("case_number").orderBy("day")
    lookahead = (
        Window.partitionBy("case_number")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_day = when(col("started"), col("day"))
    return daily_events.select(
        "case_number",
        col("day").alias("end_date"),
        (datediff(F.min(start_day).over(lookahead), "day") <= RETURN_WINDOW_DAYS)
        .eqNullSafe(True)
        .alias("returned"),
        "placed",
        "program_name",
        count("started").over(lookback).alias("entries"),
        count("placed").over(lookback).alias("placements"),
        datediff("day", F.max(start_day).over(lookback)).alias("days_since_entry"),
        F.max("chronic").over(lookback).alias("chronic"),
        F.max("veteran").over(lookback).alias("veteran"),
        last("age", ignorenulls=True).over(lookback).alias("age"),
    ).filter("placed")


def predict_returns(
    shelter: DataFrame, reasons: DataFrame, period: Period
) -> DataFrame:
    """Train on placements before `period` and score those within it."""
    features_df = materialize(build_placement_features(shelter, reasons), "placements")
    model = Regression(
        "binomial",
        col("returned"),
        categories={
            "program": col("program_name"),
            "chronic": col("chronic"),
            "veteran": col("veteran"),
            "entries": bucketize(col("entries"), 2, 3, 4, 6),
            "placements": bucketize(col("placements"), 2, 3),
            "days_since_entry": bucketize(col("days_since_entry"), 7, 30, 90),
            "age": bucketize(col("age"), 18, 25, 50),
        },
    )
    training_df = features_df.filter(col("end_date") < period.first_day)
    predictions = model.predict(
        training_df, features_df.filter(ends_in(period)), "return_probability"
    )
    return predictions.select(
        "case_number", "end_date", "returned", "return_probability"
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, period: Period = SCORING_PERIOD
) -> DataFrame:
    """Predict which housed clients are likely to return to shelter within six months, to target aftercare."""
    tables = InputTables(spark, data_dir)
    return predict_returns(tables.shelter, tables.reasons, period)
