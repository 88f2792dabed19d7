"""Tests for long stay chains and edge cases that the shared test datasets do not cover."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from hearthline import jobs
from hearthline.plans.common import distinct_stays
from hearthline.plans.journeys.transfers import with_chain_origin
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.folders import run_on_all_datasets
from tests.support.plans import get_query_plan
from tests.support.tables import WALK_IN, make_df, write_tables

TRANSITIONS_SQL = """
    SELECT program_name,
        CASE WHEN shelter_outcome = 'Housed' THEN 'housing' ELSE lead(program_name) OVER (
            PARTITION BY case_number ORDER BY start_date, end_date, program_name, dismissal_reason
        ) END
    FROM (SELECT DISTINCT case_number, program_name, start_date, end_date, dismissal_reason FROM shelter_extract)
    JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE shelter_type IS NOT NULL AND case_number IS NOT NULL AND start_date IS NOT NULL
    QUALIFY end_date >= start_date
"""


def make_stay(
    case_number: int,
    program: str,
    start: int,
    end: int | None,
    reason: str | None = None,
) -> dict:
    base_date = date(2020, 1, 1)
    dates = {
        "start_date": base_date + timedelta(start),
        "end_date": None if end is None else base_date + timedelta(end),
    }
    return {
        "case_number": case_number,
        "program_name": program,
        "dismissal_reason": reason,
        **dates,
    }


@pytest.mark.parametrize("length", [2, 3, 4, 5, 1_026])
def test_transfer_chain_resolves_to_origin(spark, length):
    rows = [
        make_stay(1, "AB"[step % 2], 2 * step, 2 * step + 2) for step in range(length)
    ]
    result_df = with_chain_origin(
        distinct_stays(make_df(spark, "shelter_extract", rows))
    )
    assert collect_sorted_rows(
        result_df.select("transfers", "origin_program", "origin_start_date")
    ) == [(step, "A", date(2020, 1, 1)) for step in range(length)]


@run_on_all_datasets
def test_housing_probabilities_match_fixed_point_iteration(spark, data_dir):
    transitions = defaultdict(list)
    for program, target in run_sql(TRANSITIONS_SQL, data_dir).fetchall():
        transitions[program].append(target)
    probabilities = {"housing": 1.0}
    for _ in range(300):
        for program, targets in transitions.items():
            probabilities[program] = sum(
                probabilities.get(target, 0.0) for target in targets
            ) / len(targets)
    expected = [
        (program, len(targets), probabilities[program])
        for program, targets in transitions.items()
    ]
    assert_same_rows(jobs.eventual_housing_probability(spark, data_dir), expected)


def test_cycle_without_housing_exit_has_zero_probability(spark, tmp_path):
    rows = [
        make_stay(1, "Day Room", 0, 1),
        make_stay(1, "Day Room", 2, None),
        make_stay(2, "Night Lodge", 0, 1, "Signed a lease"),
    ]
    probabilities_df = jobs.eventual_housing_probability(
        spark, write_tables(tmp_path, shelter_extract=rows)
    )
    assert collect_sorted_rows(probabilities_df) == [
        ("Day Room", 1, 0.0),
        ("Night Lodge", 1, 1.0),
    ]


def test_client_history_lookup_pushes_down_case_number_filter(spark, messy_dir):
    history_df = jobs.client_history_lookup(spark, messy_dir, WALK_IN)
    assert f"EqualTo(case_number,{WALK_IN})" in get_query_plan(history_df)
    entry_numbers, start_dates = zip(
        *collect_sorted_rows(history_df.select("entry_number", "start_date"))
    )
    assert len(entry_numbers) > 300 and entry_numbers == tuple(
        range(1, len(entry_numbers) + 1)
    )
    assert list(start_dates) == sorted(start_dates, key=lambda start: start or date.max)
