"""Predict the length of a shelter stay at intake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log1p

from hearthline.defaults import SCORING_PERIOD
from hearthline.functions.enrollment import (
    STAY_COLUMNS,
    closing_date,
    days_enrolled,
    is_coded_chronic,
    is_veteran,
    starts_in,
)
from hearthline.functions.months import Period
from hearthline.models.regression import Regression, bucketize
from hearthline.plans.common import filter_complete_stays
from hearthline.sources.tables import InputTables


def predict_lengths(shelter: DataFrame, period: Period) -> DataFrame:
    """Train on stays closed before `period` and predict the length of closed stays that start in it.

    Lengths are heavily skewed, so the model fits ln(1 + days) and predicts a typical length, not the mean.
    """
    stays = (
        filter_complete_stays(shelter)
        .filter(closing_date().isNotNull())
        .groupBy(*STAY_COLUMNS)
        .agg(
            bool_or(is_coded_chronic()).alias("chronic"),
            bool_or(is_veteran()).alias("veteran"),
            F.max("age").alias("age"),
        )
        .withColumn("actual_days", days_enrolled())
    )
    model = Regression(
        "gaussian",
        log1p("actual_days"),
        categories={
            "program": col("program_name"),
            "chronic": col("chronic"),
            "veteran": col("veteran"),
            "age": bucketize(col("age"), 18, 25, 50),
        },
    )
    training_df = stays.filter(col("end_date") < period.first_day)
    predictions = model.predict(
        training_df, stays.filter(starts_in(period)), "log_days"
    )
    return predictions.selectExpr(
        *STAY_COLUMNS, "actual_days", "greatest(expm1(log_days), 0) AS predicted_days"
    )


def length_of_stay_model(
    spark: SparkSession, data_dir: str, period: Period = SCORING_PERIOD
) -> DataFrame:
    """Predict at intake how long a shelter stay will last, for bed planning."""
    return predict_lengths(InputTables(spark, data_dir).shelter, period)
