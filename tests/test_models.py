"""Tests that the models are accurate on held-out data, score every row, and do not leak future data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from hearthline import jobs
from hearthline.errors import InputError
from hearthline.functions.months import Period
from hearthline.models.reason_suggestions import OUTCOMES
from hearthline.models.regression import Regression
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.folders import run_on_all_datasets, run_on_datasets
from tests.support.spelling import edit_distance
from tests.support.tables import write_tables

KNOWN_STAY_FILTER = (
    "case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL"
)

# Reference SQL for each model's output, excluding the last column (the prediction).
SCORED_ROWS_SQL = {
    "housing_exit_model": f"""
        SELECT case_number, program_name, start_date, end_date, count(*) FILTER (pool_outcome = 'Housed') > 0
        FROM assessment_extract LEFT JOIN exit_reasons USING (dismissal_reason)
        WHERE {KNOWN_STAY_FILTER} AND end_date >= start_date AND end_date >= '2023-07-01' GROUP BY ALL
    """,
    "return_risk_model": """
        SELECT DISTINCT case_number, end_date, EXISTS (
            FROM shelter_extract WHERE case_number = placed.case_number
                AND start_date - placed.end_date BETWEEN 1 AND 180
        )
        FROM shelter_extract AS placed JOIN exit_reasons USING (dismissal_reason)
        WHERE case_number IS NOT NULL AND shelter_outcome = 'Housed' AND end_date BETWEEN '2023-01-01' AND '2023-06-30'
    """,
    "length_of_stay_model": f"""
        SELECT DISTINCT case_number, program_name, start_date, end_date, end_date - start_date FROM shelter_extract
        WHERE {KNOWN_STAY_FILTER} AND end_date >= start_date AND start_date BETWEEN '2023-01-01' AND '2023-06-30'
    """,
    "inflow_forecast": f"""
        SELECT program_name, month, (
            SELECT count(DISTINCT (case_number, start_date)) FROM shelter_extract
            WHERE {KNOWN_STAY_FILTER} AND program_name = grid.program_name AND date_trunc('month', start_date) = month
        )
        FROM (
            SELECT program_name, make_date(2023, unnest(range(7, 13)), 1) AS month
            FROM program_types WHERE shelter_type IS NOT NULL
        ) AS grid
    """,
    "service_use_clusters": f"""
        SELECT case_number, count(*),
            sum(if(end_date BETWEEN start_date AND '2023-12-31', end_date, DATE '2023-12-31') - start_date)
        FROM (SELECT DISTINCT case_number, program_name, start_date, end_date FROM shelter_extract)
        WHERE {KNOWN_STAY_FILTER} AND start_date <= '2023-12-31' GROUP BY case_number
    """,
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
@run_on_all_datasets
def test_every_row_gets_a_prediction_in_range(spark, name, data_dir):
    rows = collect_sorted_rows(getattr(jobs, name)(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(SCORED_ROWS_SQL[name], data_dir).fetchall()
    )
    upper_bound = {
        "housing_exit_model": 1,
        "return_risk_model": 1,
        "service_use_clusters": 2,
    }.get(name, 10**6)
    assert all(0 <= row[-1] <= upper_bound for row in rows)


@run_on_datasets("sample_dir", "large_dir")
def test_housing_exit_model_meets_auc_threshold(spark, data_dir):
    scored_pdf = jobs.housing_exit_model(spark, data_dir).toPandas()
    assert area_under_curve(scored_pdf.housed, scored_pdf.housing_probability) >= 0.60


@run_on_datasets("sample_dir", "large_dir")
def test_return_risk_model_meets_auc_threshold(spark, data_dir):
    scored_pdf = jobs.return_risk_model(spark, data_dir).toPandas()
    assert area_under_curve(scored_pdf.returned, scored_pdf.return_probability) >= 0.66


@run_on_datasets("sample_dir", "large_dir")
def test_length_of_stay_model_beats_median_baseline(spark, data_dir):
    baseline_sql = f"""
        SELECT median(end_date - start_date)
        FROM (SELECT DISTINCT case_number, program_name, start_date, end_date FROM shelter_extract)
        WHERE {KNOWN_STAY_FILTER} AND end_date >= start_date AND end_date < '2023-01-01'
    """
    ((median,),) = run_sql(baseline_sql, data_dir).fetchall()
    scored_pdf = jobs.length_of_stay_model(spark, data_dir).toPandas()
    actual = np.log1p(scored_pdf.actual_days)
    assert (actual - np.log1p(scored_pdf.predicted_days)).abs().mean() <= 0.9 * (
        actual - np.log1p(median)
    ).abs().mean()


@run_on_datasets("sample_dir", "large_dir")
def test_inflow_forecast_error_is_within_tolerance(spark, data_dir):
    forecast_pdf = jobs.inflow_forecast(spark, data_dir).toPandas()
    total_entries = forecast_pdf.actual_entries.sum()
    total_abs_error = (
        (forecast_pdf.actual_entries - forecast_pdf.forecast_entries).abs().sum()
    )
    assert total_abs_error <= (0.13 if total_entries >= 30_000 else 0.3) * total_entries


@run_on_datasets("sample_dir", "large_dir")
def test_clusters_have_low_inertia_and_are_ordered_by_mean_days(spark, data_dir):
    clients_pdf = jobs.service_use_clusters(spark, data_dir).toPandas()
    log_features = np.log1p(clients_pdf[["stays", "total_days"]])
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(clients_pdf.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2]
    assert clients_pdf.groupby("cluster_id").total_days.mean().is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == clients_pdf.cluster_id).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(clients_pdf)), clients_pdf.cluster_id].sum()
        <= 0.45 * (points**2).to_numpy().sum()
    )


def test_misspelled_reasons_map_to_outcome_of_canonical_reason(spark, sample_dir):
    reason_mappings = run_sql(
        "SELECT dismissal_reason, shelter_outcome FROM exit_reasons", sample_dir
    ).fetchall()
    unmapped_sql = """
        SELECT dismissal_reason, count(*) FROM shelter_extract ANTI JOIN exit_reasons USING (dismissal_reason)
        WHERE dismissal_reason IS NOT NULL GROUP BY dismissal_reason
    """
    suggestions = collect_sorted_rows(jobs.exit_reason_suggestions(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in suggestions], run_sql(unmapped_sql, sample_dir).fetchall()
    )
    for reason, _, suggested_outcome, confidence in suggestions:
        assert suggested_outcome in OUTCOMES and 0 <= confidence <= 1
        for known_reason, outcome in reason_mappings:
            is_normalized_match = known_reason.lower().replace(
                " ", ""
            ) == reason.lower().replace(" ", "")
            is_fuzzy_match = (
                abs(len(known_reason) - len(reason)) <= 2
                and edit_distance(known_reason, reason) <= 2
            )
            if outcome in OUTCOMES and (is_normalized_match or is_fuzzy_match):
                assert suggested_outcome == outcome


def test_paraphrased_reasons_are_classified_by_text(spark, tmp_path):
    expected = {
        "": None,
        "no contact, lost them": "Inactive",
        "x" * 3_000 + " has signed the lease": "Housed",
    }
    data_dir = write_tables(
        tmp_path, shelter_extract=[{"dismissal_reason": reason} for reason in expected]
    )
    suggestions = {
        row.dismissal_reason: row
        for row in jobs.exit_reason_suggestions(spark, data_dir).collect()
    }
    assert all(
        outcome in (None, suggestions[reason].suggested_outcome)
        for reason, outcome in expected.items()
    )


@pytest.mark.parametrize(
    "name", ["inflow_forecast", "return_risk_model", "length_of_stay_model"]
)
def test_future_rows_do_not_leak_into_predictions(
    spark, messy_dir, messy_tables, tmp_path, name
):
    rows = messy_tables["shelter_extract"]
    future_rows = [
        {
            **row,
            "start_date": date(2023, 7, 1) + timedelta(index % 90),
            "end_date": None,
            "chronic_code": "CH",
        }
        for index, row in enumerate(rows)
    ]
    job = getattr(jobs, name)
    before_df = job(spark, messy_dir)
    after_df = job(spark, write_tables(tmp_path, shelter_extract=rows + future_rows))
    label_col = before_df.columns[-2]
    assert_same_rows(before_df.drop(label_col), after_df.drop(label_col))


def test_end_date_and_exit_reason_do_not_leak_into_housing_predictions(
    spark, messy_dir, messy_tables, tmp_path
):
    def perturb_holdout_row(row: dict) -> dict:
        start, end = row["start_date"], row["end_date"]
        if start and end and end >= max(start, date(2023, 7, 1)):
            return {
                **row,
                "end_date": end + timedelta(400),
                "dismissal_reason": "Signed a lease",
            }
        return row

    data_dir = write_tables(
        tmp_path,
        assessment_extract=map(perturb_holdout_row, messy_tables["assessment_extract"]),
    )
    before_df, after_df = (
        jobs.housing_exit_model(spark, input_dir) for input_dir in (messy_dir, data_dir)
    )
    assert_same_rows(
        before_df.drop("end_date", "housed"), after_df.drop("end_date", "housed")
    )


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_regression_recovers_frequent_category_means_with_high_cardinality(
    spark, family
):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 14000, id % 2, id) AS program", "id DIV 2 % 10 AS tenth"
    )
    model = Regression(
        family,
        expr("tenth < if(program = 0, 9, if(program = 1, 3, 6))"),
        {"name": col("program")},
    )
    predictions = dict(
        model.predict(train_df, spark.range(2).toDF("program"), "mean").collect()
    )
    assert predictions == pytest.approx({0: 0.9, 1: 0.3}, abs=0.01)


def test_inflow_forecast_rejects_insufficient_history_for_seasonality(spark, messy_dir):
    with pytest.raises(InputError, match="more than 12 months"):
        jobs.inflow_forecast(spark, messy_dir, Period.of_year(2022))
