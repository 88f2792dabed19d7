"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest

from hearthline import jobs
from tests.support.plans import get_executed_nodes, get_query_plan


@pytest.mark.parametrize("job", [jobs.pool_monthly_roster, jobs.shelter_monthly_roster])
def test_roster_scan_prunes_name_and_demographic_columns(spark, messy_dir, job):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_query_plan(job(spark, messy_dir, write=False)))
    )
    assert "case_number" in read_schemas and not re.search(
        "client_name|gender|race|dob", read_schemas
    )


def test_metrics_push_month_filter_down_to_scan(spark, messy_dir):
    scans = re.findall(
        "PushedFilters: (.*)\nReadSchema: (.*)",
        get_query_plan(jobs.pool_monthly_metrics(spark, messy_dir)),
    )
    enrollment_scan_filters = [
        filters for filters, columns in scans if "veteran_status" in columns
    ]
    june_filter = (
        "Or(LessThanOrEqual(start_date,2023-06-30),"
        "And(GreaterThanOrEqual(end_date,2023-06-01),LessThanOrEqual(end_date,2023-06-30)))"
    )
    assert enrollment_scan_filters and all(
        june_filter in filters for filters in enrollment_scan_filters
    )


def test_code_tables_are_broadcast_when_auto_broadcast_is_disabled(
    spark, messy_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(jobs.flow_reconciliation(spark, messy_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_oversized_code_table_has_no_broadcast_hint(
    spark, messy_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("hearthline.sources.tables.MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_query_plan(jobs.flow_reconciliation(spark, messy_dir))


@pytest.mark.parametrize(
    ("job", "options", "scans", "shuffles"),
    [
        (jobs.shelter_monthly_roster, {"write": False}, 2, 5),
        (jobs.composition_monthly_roster, {}, 2, 6),
        (jobs.composition_monthly_metrics, {}, 3, 6),
    ],
)
def test_report_stays_within_scan_and_shuffle_limits(
    spark, sample_dir, job, options, scans, shuffles
):
    result_df = job(spark, sample_dir, **options)
    result_df.collect()
    nodes = get_executed_nodes(result_df)
    counts = [
        sum(bool(re.match(pattern, node)) for node in nodes)
        for pattern in ("FileScan.*case_number", "Exchange")
    ]
    assert 0 < counts[0] <= scans and 0 < counts[1] <= shuffles, counts
