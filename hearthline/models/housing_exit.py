"""Predict the probability that an assessed enrollment ends in housing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from hearthline.functions.enrollment import (
    HOUSED,
    STAY_COLUMNS,
    MAX_SCORES,
    closing_date,
    is_veteran,
    outcome_is,
    valid_score,
)
from hearthline.models.regression import Regression
from hearthline.plans.common import filter_complete_stays, with_outcome
from hearthline.sources.tables import InputTables


def predict_housing(
    assessments: DataFrame, reasons: DataFrame, cutoff: date
) -> DataFrame:
    """Train on stays closed before `cutoff` and score those closed on or after it.

    The features are need scores, program and veteran status. Names and demographics are not used.
    """
    stays = (
        with_outcome(
            filter_complete_stays(assessments).filter(closing_date().isNotNull()),
            reasons,
            "pool",
        )
        .groupBy(*STAY_COLUMNS)
        .agg(
            (count_if(outcome_is(HOUSED)) > 0).alias("housed"),
            (count_if(is_veteran()) > 0).alias("veteran"),
            *(F.max(valid_score(score)).alias(score) for score in MAX_SCORES),
        )
    )
    model = Regression(
        "binomial",
        col("housed"),
        categories={
            "program": col("program_name"),
            "veteran": col("veteran"),
            **{f"has_{score}": isnotnull(score) for score in MAX_SCORES},
        },
        numbers={
            score: coalesce(col(score) - max_score / 2, lit(0))
            for score, max_score in MAX_SCORES.items()
        },
    )
    before_cutoff = col("end_date") < cutoff
    predictions = model.predict(
        stays.filter(before_cutoff), stays.filter(~before_cutoff), "housing_probability"
    )
    return predictions.select(*STAY_COLUMNS, "housed", "housing_probability")


def housing_exit_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability that an enrollment ends in housing from need scores and intake attributes."""
    tables = InputTables(spark, data_dir)
    return predict_housing(tables.assessments, tables.reasons, cutoff)
