"""Tests for the roster backfill and the pseudonymized export."""

import hmac
from pathlib import Path

import pytest

from hearthline import jobs
from hearthline.defaults import REPORT_DATE
from hearthline.functions.months import Period
from hearthline.plans.reports.pseudonyms import pseudonymize
from hearthline.sources.store import PartitionedTable
from hearthline.sources.tables import InputTables
from hearthline.statements import get_sql_statements
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.failures import Stopped, fail_on_call
from tests.support.plans import get_query_plan
from tests.support.tables import add_file, write_tables

# Dummy value for tests only.
SECRET = "not-a-real-secret"

ACTIVE_ROWS_SQL = """
    SELECT case_number, program_name, veteran_status,
        CASE WHEN age > 24 THEN '25+' WHEN age > 17 THEN '18-24' WHEN age >= 0 THEN 'under 18' END,
        CAST(date_trunc('month', start_date) AS DATE), count(*) OVER (PARTITION BY case_number)
    FROM (SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract)
    WHERE case_number IS NOT NULL AND start_date <= '2023-06-30'
        AND (end_date IS NULL OR end_date < start_date OR end_date > '2023-06-30')
"""


def test_backfill_resumes_after_failure_and_overwrites_individual_partitions(
    spark, messy_dir, empty_dir, tmp_path
):
    roster_table = PartitionedTable(spark, f"{tmp_path}/rosters", "report_month")
    with fail_on_call(PartitionedTable, "replace", 2), pytest.raises(Stopped):
        jobs.roster_backfill(spark, messy_dir, output=str(tmp_path))
    first_year_partitions = roster_table.partitions()
    assert len(first_year_partitions) == 12

    resumed_df = jobs.roster_backfill(
        spark, messy_dir, output=str(tmp_path), resume=True
    )
    assert_matches_sql(resumed_df, get_sql_statements()["roster_backfill"], messy_dir)
    assert first_year_partitions.items() <= roster_table.partitions().items()

    assert jobs.roster_backfill(
        spark, empty_dir, Period.parse("2023-06"), str(tmp_path)
    ).isEmpty()
    assert_same_rows(
        roster_table.read().select(resumed_df.columns),
        resumed_df.filter("report_month <> '2023-06-01'"),
    )


def test_resumed_rerun_leaves_no_stale_partitions(spark, messy_tables, tmp_path):
    rows = messy_tables["pool_extract"]
    data_dir = write_tables(tmp_path / "in", pool_extract=rows[:50])
    output_dir = str(tmp_path / "out")
    jobs.roster_backfill(spark, data_dir, output=output_dir)
    add_file(data_dir, "pool_extract", rows[50:100])
    with fail_on_call(PartitionedTable, "replace", 2), pytest.raises(Stopped):
        jobs.roster_backfill(spark, data_dir, output=output_dir)
    resumed_df = jobs.roster_backfill(spark, data_dir, output=output_dir, resume=True)
    assert_matches_sql(resumed_df, get_sql_statements()["roster_backfill"], data_dir)


@pytest.mark.parametrize(
    "secret", [SECRET, SECRET * 5], ids=["short", "longer than a block"]
)
def test_tokens_match_hmac_of_case_number(spark, messy_dir, secret):
    expected = [
        (
            hmac.new(secret.encode(), str(case_number).encode(), "sha256").hexdigest(),
            *rest,
        )
        for case_number, *rest in run_sql(ACTIVE_ROWS_SQL, messy_dir).fetchall()
    ]
    assert_same_rows(
        jobs.pseudonymized_roster_export(spark, messy_dir, secret=secret), expected
    )


def test_secret_does_not_leak_into_output_or_query_plan(spark, messy_dir, tmp_path):
    jobs.pseudonymized_roster_export(
        spark, messy_dir, output=str(tmp_path), secret=SECRET
    )
    files = [path for path in Path(tmp_path).rglob("*") if path.is_file()]
    assert any(
        path.suffix == ".csv" and path.read_text().startswith("client_token,")
        for path in files
    )
    assert not any(SECRET.encode() in path.read_bytes() for path in files)
    plan = get_query_plan(
        pseudonymize(InputTables(spark, messy_dir).shelter, REPORT_DATE, SECRET)
    )
    assert SECRET not in plan and "363636" not in plan


def test_tokens_are_stable_within_process_without_explicit_secret(spark, messy_dir):
    first_run, second_run = (
        collect_sorted_rows(jobs.pseudonymized_roster_export(spark, messy_dir))
        for _ in range(2)
    )
    assert (
        first_run
        == second_run
        != collect_sorted_rows(
            jobs.pseudonymized_roster_export(spark, messy_dir, secret=SECRET)
        )
    )
