"""Tests that estimates stay within their error bounds and that audit sampling is unbiased."""

import bisect
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from hearthline import jobs
from hearthline.plans.estimates.audit_sample import sample_clients
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.folders import run_on_datasets


def index_by_key(rows) -> dict:
    return {tuple(row[:2]): row[2] for row in rows}


@run_on_datasets("messy_dir", "large_dir", "empty_dir")
def test_clients_served(spark, data_dir):
    exact_sql = """
        SELECT program_name, CAST(date_trunc('month', start_date) AS DATE) AS month, count(DISTINCT case_number)
        FROM shelter_extract
        WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND year(start_date) IN (2022, 2023)
        GROUP BY CUBE (program_name, month)
    """
    exact_counts = index_by_key(run_sql(exact_sql, data_dir).fetchall())
    estimates = index_by_key(jobs.approx_clients_served(spark, data_dir).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@run_on_datasets("messy_dir", "large_dir", "empty_dir")
def test_program_overlap(spark, data_dir):
    def get_clients_by_program(source: str) -> list[tuple]:
        clients_sql = f"""
            SELECT program_name, list(case_number) FROM {source}_extract JOIN program_types USING (program_name)
            WHERE {source}_type IS NOT NULL AND case_number IS NOT NULL GROUP BY program_name
        """
        return [
            (program, set(case_numbers))
            for program, case_numbers in run_sql(clients_sql, data_dir).fetchall()
        ]

    pool = get_clients_by_program("pool")
    shelter = get_clients_by_program("shelter")
    estimates = index_by_key(jobs.approx_program_overlap(spark, data_dir).collect())
    assert len(estimates) == len(pool) * len(shelter)
    for pool_program, pool_clients in pool:
        for shelter_program, shelter_clients in shelter:
            assert abs(
                estimates[pool_program, shelter_program]
                - len(pool_clients & shelter_clients)
            ) <= max(2, 0.03 * len(pool_clients | shelter_clients))


@run_on_datasets("messy_dir", "large_dir", "empty_dir")
def test_shared_case_numbers(spark, data_dir):
    exact_sql = " UNION ALL ".join(f"""
        SELECT '{column}', CAST({column} AS VARCHAR), count(*) FROM shelter_extract WHERE {column} IS NOT NULL
        GROUP BY {column} HAVING 500 * count(*) >= (SELECT count(*) FROM shelter_extract)
        """ for column in ("case_number", "family_name"))
    assert collect_sorted_rows(
        jobs.approx_shared_case_numbers(spark, data_dir)
    ) == collect_sorted_rows(run_sql(exact_sql, data_dir).fetchall())


@run_on_datasets("messy_dir", "large_dir", "empty_dir")
def test_stay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT program_name, list_sort(list(end_date - start_date))
        FROM (SELECT DISTINCT case_number, program_name, start_date, end_date FROM shelter_extract)
        WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND end_date >= start_date
        GROUP BY program_name
    """
    stay_lengths = dict(run_sql(exact_sql, data_dir).fetchall())
    estimates = jobs.approx_stay_quantiles(spark, data_dir).collect()
    assert {row.program_name: row.stays for row in estimates} == {
        name: len(days) for name, days in stay_lengths.items()
    }
    for program, stay_count, *quantiles in estimates:
        for probability, days in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect.bisect_left(stay_lengths[program], days) / stay_count
                <= probability + 0.005
            )
            assert (
                bisect.bisect_right(stay_lengths[program], days) / stay_count
                >= probability - 0.005
            )


@run_on_datasets("messy_dir", "large_dir", "empty_dir")
def test_audit_sample_selects_up_to_twenty_eligible_clients_per_program(
    spark, data_dir
):
    eligible_sql = """
        SELECT program_name, list(DISTINCT case_number) FROM shelter_extract JOIN program_types USING (program_name)
        WHERE shelter_type IS NOT NULL AND case_number IS NOT NULL AND start_date <= '2023-06-30'
            AND (end_date IS NULL OR end_date < start_date OR end_date > '2023-06-30')
        GROUP BY program_name
    """
    eligible = dict(run_sql(eligible_sql, data_dir).fetchall())
    sample = jobs.case_audit_sample(spark, data_dir).collect()
    assert sorted(
        (row.program_name, row.draw_number, row.eligible_clients) for row in sample
    ) == sorted(
        (name, draw + 1, len(clients))
        for name, clients in eligible.items()
        for draw in range(min(20, len(clients)))
    )
    assert all(row.case_number in eligible[row.program_name] for row in sample)
    assert len({(row.program_name, row.case_number) for row in sample}) == len(sample)


def test_sampling_is_deterministic_and_unbiased_by_row_count(spark):
    # In each of 200 programs, client 3 has as many rows as the other three combined.
    skewed_df = spark.range(1_200).selectExpr(
        "string(id DIV 6) AS program_name", "least(id % 6, 3) AS case_number"
    )
    assert collect_sorted_rows(sample_clients(skewed_df, 1, 7)) == collect_sorted_rows(
        sample_clients(skewed_df.union(skewed_df).repartition(3), 1, 7)
    )
    samples_df = reduce(
        DataFrame.union, (sample_clients(skewed_df, 1, seed) for seed in range(5))
    )
    selection_counts = Counter(row.case_number for row in samples_df.collect())
    assert selection_counts == pytest.approx(dict.fromkeys(range(4), 250), abs=50)
