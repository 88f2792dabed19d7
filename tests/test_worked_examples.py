"""Check jobs against hand-computed results to catch logic errors shared by a job and its reference SQL."""

from datetime import date, datetime

import pytest

from hearthline import jobs
from hearthline.functions.months import Period
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import write_tables

LEASE = "Signed a lease"
MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)
MAY_AND_JUNE = Period.parse("2023-05..2023-06")


def day(text: str | None) -> date | None:
    """Parse a YYYY-MM-DD or MM-DD date, defaulting the year to 2023."""
    return text and date.fromisoformat(text if len(text) == 10 else f"2023-{text}")


def make_stay(
    case_number: int,
    start: str,
    end: str | None = None,
    reason: str | None = None,
    **overrides,
) -> dict:
    dates = {"start_date": day(start), "end_date": day(end)}
    return {
        "case_number": case_number,
        "program_name": "List: Adults",
        **dates,
        "dismissal_reason": reason,
        **overrides,
    }


def make_shelter_stay(*args, **overrides) -> dict:
    return make_stay(*args, **{"program_name": "Day Room", **overrides})


def make_change(
    change_id: int,
    kind: str,
    changed: str,
    fields: dict,
    received: str | None = None,
    enrollment: int = 1,
) -> dict:
    changed_at, received_at = (
        datetime.fromisoformat(f"2023-{text}")
        for text in (changed, received or changed)
    )
    metadata = {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "received_at": received_at,
    }
    return {**fields, **metadata, "enrollment_id": enrollment}


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_tables(tmp_path, **rows_by_table)


def test_episodes_merge_overlapping_or_adjacent_stays_and_count_gap_days(spark, tables):
    data_dir = tables(
        pool_extract=[make_stay(1, "01-01", "01-10"), make_stay(1, "12-30", "02-01")],
        shelter_extract=[
            make_shelter_stay(1, "01-03", "01-04"),
            make_shelter_stay(1, "01-11", "01-15"),
            make_shelter_stay(1, "01-17", "01-17"),
        ],
    )
    assert collect_sorted_rows(jobs.homeless_episodes(spark, data_dir)) == [
        (1, 1, day("01-01"), day("01-15"), 15, 3, None),
        (1, 2, day("01-17"), day("01-17"), 1, 1, 1),
        (1, 3, day("12-30"), day("12-31"), 2, 1, 346),
    ]


def test_stays_overlap_only_on_active_days(spark, tables):
    stays = [
        make_shelter_stay(1, "01-01", "01-10"),
        make_shelter_stay(1, "01-10", "01-20"),
        make_shelter_stay(1, "01-05", "01-05"),
        make_shelter_stay(2, "01-01"),
    ]
    data_dir = tables(
        shelter_extract=[
            *stays,
            make_shelter_stay(1, "01-09", "01-02", program_name="Night Lodge"),
            make_shelter_stay(1, "01-19"),
        ]
    )
    overlaps_df = jobs.overlapping_enrollments(spark, data_dir)
    assert collect_sorted_rows(
        overlaps_df.select("start_date", "overlapping_stays", "same_program_stays")
    ) == [
        (day("01-01"), 1, 0),
        (day("01-09"), 3, 0),
        (day("01-10"), 2, 1),
        (day("01-19"), 2, 1),
    ]


def test_late_arriving_exit_restates_monthly_metrics(spark, tables):
    changes = [
        make_change(1, "insert", "05-02", make_shelter_stay(1, "05-02")),
        make_change(
            2,
            "update",
            "05-21",
            make_shelter_stay(1, "05-02", "05-20", LEASE),
            received="06-01",
        ),
        make_change(3, "insert", "05-03", make_shelter_stay(2, "05-03"), enrollment=2),
        make_change(4, "delete", "07-01", {}, enrollment=2),
    ]
    monthly_rows = collect_sorted_rows(
        jobs.monthly_metrics_restatement(spark, tables(enrollment_changes=changes))
    )
    assert [row for row in monthly_rows if any(row[1:])] == [
        (MAY, 2, 0, 0, 1),
        (JUNE, 1, 0, 0, 0),
    ]


def test_enrollment_versions_skip_no_op_changes(spark, tables):
    kinds = ["insert", "update", "delete", "insert"]
    changes = [
        make_change(change_id, kind, f"01-0{change_id}", make_shelter_stay(1, "01-01"))
        for change_id, kind in enumerate(kinds, 1)
    ]
    changes += [
        changes[0],
        make_change(5, "update", "01-04", make_shelter_stay(2, "01-01")),
    ]
    versions_df = jobs.enrollment_versions(spark, tables(enrollment_changes=changes))
    validity_df = versions_df.selectExpr(
        "version_number", "change_id", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert collect_sorted_rows(validity_df) == [
        (1, 1, 1, 3, False),
        (2, 4, 4, 4, False),
        (3, 5, 4, None, True),
    ]


def test_time_to_housing_curve_censors_unhoused_clients_at_exit(spark, tables):
    housed_stays = [
        make_stay(1, "01-01", "01-11", LEASE),
        make_stay(2, "01-01", "01-31", LEASE),
    ]
    data_dir = tables(
        pool_extract=[
            *housed_stays,
            make_stay(3, "01-01", "01-21", "Lost contact"),
            make_stay(4, "01-01"),
        ]
    )
    expected = [("Single Adults", 10, 4, 1, 0.75), ("Single Adults", 30, 2, 1, 0.375)]
    assert_same_rows(jobs.time_to_housing_curve(spark, data_dir), expected)


def test_hindsight_audit_flags_future_start_even_when_end_precedes_start(spark, tables):
    stays = [
        make_stay(1, "01-01"),
        make_stay(1, "08-01", "03-01"),
        make_stay(2, "01-01", "07-04", LEASE),
        make_stay(3, "01-01"),
    ]
    assert collect_sorted_rows(
        jobs.roster_hindsight_audit(
            spark, tables(pool_extract=[*stays, make_stay(4, "09-01")])
        )
    ) == [
        (1, 2, 1, None, None, None, None),
        (2, 1, 1, day("07-04"), None, None, None),
    ]


def test_roster_omits_return_in_same_month_as_exit(spark, tables):
    data_dir = tables(
        shelter_extract=[
            make_shelter_stay(1, "01-01", "06-05", LEASE),
            make_shelter_stay(1, "06-20"),
            make_shelter_stay(2, "02-01"),
        ]
    )
    gaps = {
        metric: tuple(counts)
        for metric, *counts in jobs.roster_metric_gaps(spark, data_dir).collect()
    }
    assert gaps["actively_homeless"] == (2, 1, 1) and gaps["housing_placements"] == (
        1,
        1,
        0,
    )
    assert gaps["newly_identified"] == gaps["returned_to_active"] == (1, 0, 1)


def test_backlog_is_active_count_divided_by_mean_placements(spark, tables):
    stays = [
        make_stay(1, "01-01", "05-10", LEASE),
        make_stay(2, "01-01"),
        make_stay(3, "05-01"),
        make_stay(4, "06-01"),
    ]
    backlog_df = jobs.housing_backlog_by_month(
        spark, tables(pool_extract=stays), Period.parse("2023-06"), months=2
    )
    assert collect_sorted_rows(backlog_df.filter("segment IN ('all', 'youth')")) == [
        (JUNE, "all", 3, 1.0, 0.5, 6.0),
        (JUNE, "youth", 0, 0.0, 0.0, None),
    ]


def test_chronic_review_candidates_require_365_homeless_days(spark, tables):
    date_ranges = [
        ("2020-08-01", "2020-11-08"),
        ("2021-08-01", "2021-11-08"),
        ("2022-08-01", "2022-11-08"),
        ("04-27", None),
    ]
    data_dir = tables(
        pool_extract=[make_stay(1, "2022-07-01"), make_stay(2, "2022-07-02")],
        shelter_extract=[
            make_shelter_stay(3, *date_range) for date_range in date_ranges
        ],
        chronic_extract=[{"case_number": 3, "chronic_code": "CH"}],
    )
    expected = [
        (1, 365, 1, 365, "continuous", False),
        (3, 65, 4, 365, "recurring", True),
    ]
    assert (
        collect_sorted_rows(jobs.chronic_review_candidates(spark, data_dir)) == expected
    )


def test_household_exits_when_last_member_exits(spark, tables):
    stays = [
        make_shelter_stay(1, "05-01", "05-09", family_id=8),
        make_shelter_stay(2, "05-02", "06-09", LEASE, family_id=8),
        make_shelter_stay(3, "05-01"),
    ]
    flows_df = jobs.household_level_flows(
        spark, tables(shelter_extract=stays), MAY_AND_JUNE
    )
    assert collect_sorted_rows(flows_df) == [
        (MAY, 1, 1, 0, 0, 0),
        (JUNE, 0, 0, 0, 1, 0),
    ]


def test_entity_resolution_detects_returns_and_deduplicates_enrollments(spark, tables):
    # One synthetic person with three case numbers.
    person = {"client_name": "Ames, Jo", "dob": date(1980, 1, 1)}
    stays = [
        make_shelter_stay(1, "05-01", "05-11", LEASE, **person),
        make_shelter_stay(2, "06-03", **person),
        make_shelter_stay(3, "06-03", **person),
    ]
    assert collect_sorted_rows(
        jobs.resolved_person_metrics(spark, tables(shelter_extract=stays), MAY_AND_JUNE)
    ) == [
        (MAY, "case_number", 0, 0, 0, 0, 1, 0, 0, 10.0),
        (MAY, "person", 0, 0, 0, 0, 1, 0, 0, 10.0),
        (JUNE, "case_number", 2, 2, 2, 0, 0, 0, 0, None),
        (JUNE, "person", 1, 1, 1, 1, 0, 0, 0, None),
    ]


def test_snapshot_diff_uses_arrival_time_and_ignores_reverted_changes(spark, tables):
    changes = [
        make_change(i, "insert", "06-01", make_shelter_stay(i, "06-01"), enrollment=i)
        for i in (1, 2, 3)
    ]
    changes += [
        make_change(
            4,
            "update",
            "06-20",
            make_shelter_stay(9, "06-01", "06-19"),
            received="07-02",
            enrollment=1,
        ),
        make_change(5, "delete", "07-03", {}, enrollment=2),
        make_change(6, "update", "07-04", make_shelter_stay(3, "06-02"), enrollment=3),
        make_change(7, "update", "07-05", make_shelter_stay(3, "06-01"), enrollment=3),
        make_change(8, "insert", "07-31", make_shelter_stay(4, "07-31"), enrollment=4),
        make_change(
            9,
            "insert",
            "07-31",
            make_shelter_stay(5, "07-31"),
            received="08-01",
            enrollment=5,
        ),
    ]
    assert collect_sorted_rows(
        jobs.extract_snapshot_diff(spark, tables(enrollment_changes=changes))
    ) == [
        (1, "changed", "case_number,end_date", 9),
        (2, "removed", None, 2),
        (4, "added", None, 4),
    ]


def test_data_entry_lag_uses_first_change(spark, tables):
    changes = [
        make_change(
            1, "insert", "05-30", make_shelter_stay(1, "05-29"), received="06-03"
        ),
        make_change(2, "update", "05-31", make_shelter_stay(1, "01-01")),
        make_change(3, "delete", "06-01", {}, enrollment=2),
        make_change(4, "insert", "06-02", make_shelter_stay(2, "06-04"), enrollment=2),
        make_change(5, "insert", "06-02", make_shelter_stay(3, None), enrollment=3),
    ]
    assert collect_sorted_rows(
        jobs.data_entry_lag(spark, tables(enrollment_changes=changes))
    ) == [("Day Room", 2, 1.5, 5, 1)]


def test_census_counts_distinct_clients_and_excludes_end_date(spark, tables):
    stays = [
        make_shelter_stay(1, "06-01", "06-03"),
        make_shelter_stay(1, "06-01", "06-03"),
        make_shelter_stay(1, "06-02", "06-04"),
        make_shelter_stay(2, "06-02", "06-02"),
    ]
    census_rows = collect_sorted_rows(
        jobs.daily_program_census(spark, tables(shelter_extract=stays))
    )
    assert len(census_rows) == 5 * 730
    assert [row[1:] for row in census_rows if any(row[2:])] == [
        (day("06-01"), 1, 1, 1),
        (day("06-02"), 2, 1, 2),
        (day("06-03"), 1, 1, 0),
    ]


def test_person_flows_classify_entries_and_exits(spark, tables):
    stays = [
        make_stay(1, "09-05", "10-10", LEASE),
        make_stay(1, "11-20"),
        make_stay(2, "09-01", "09-30"),
        make_stay(2, "10-01", "12-01"),
    ]
    flow_rows = collect_sorted_rows(
        jobs.person_level_flows(spark, tables(pool_extract=stays))
    )
    assert len(flow_rows) == 24 and [row for row in flow_rows if any(row[1:])] == [
        (day("09-01"), 1, 1, 0, 0, 0),
        (day("10-01"), 1, 0, 1, 1, 0),
        (day("11-01"), 2, 0, 1, 0, 0),
        (day("12-01"), 1, 0, 0, 0, 1),
    ]


def test_cohort_retention_counts_returning_client_as_both_housed_and_active(
    spark, tables
):
    stays = [
        make_stay(1, "10-05", "11-10", LEASE),
        make_stay(1, "12-20"),
        make_stay(2, "10-31", "10-01", LEASE),
    ]
    stays.append(make_stay(3, "2021-12-31"))
    assert collect_sorted_rows(
        jobs.entry_cohort_retention(spark, tables(pool_extract=stays))
    ) == [
        (day("10-01"), 0, 2, 2, 0),
        (day("10-01"), 1, 2, 1, 1),
        (day("10-01"), 2, 2, 2, 1),
    ]


def test_chronic_status_uses_latest_valid_review_as_of_start_date(spark, tables):
    reviews = [
        (1, "CH", "03-01"),
        (1, "Not CH", "03-01"),
        (1, "Not CH", "05-01"),
        (1, "ch", "05-02"),
        (2, "CH", None),
    ]
    data_dir = tables(
        shelter_extract=[
            make_shelter_stay(1, "02-28"),
            make_shelter_stay(1, "03-01"),
            make_shelter_stay(1, "06-01"),
            make_shelter_stay(2, "06-01"),
            make_shelter_stay(3, "06-01"),
        ],
        chronic_extract=[
            {
                "case_number": case_number,
                "chronic_code": code,
                "reviewed_on": day(reviewed_on),
            }
            for case_number, code, reviewed_on in reviews
        ],
    )
    assert [
        row[4:]
        for row in collect_sorted_rows(jobs.chronic_status_at_entry(spark, data_dir))
    ] == [
        (None, None, True),
        (day("03-01"), True, True),
        (day("05-01"), False, True),
        (None, None, True),
        (None, None, False),
    ]


def test_inflow_uses_latest_exit_and_prefers_housing_over_inactive_on_ties(
    spark, tables
):
    stays = [
        make_stay(1, "01-01", "02-01", LEASE),
        make_stay(1, "01-15", "02-01", "Lost contact"),
    ]
    stays += [
        make_stay(1, "02-11", "03-01", "Lost contact"),
        make_stay(1, "03-01", "03-02"),
        make_stay(1, "03-05"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            jobs.inflow_by_prior_exit(spark, tables(pool_extract=stays))
        )
    ] == [
        (day("01-01"), "new", None, None),
        (day("01-15"), "still_active", None, None),
        (day("02-11"), "from_housing", day("02-01"), 10),
        (day("03-01"), "from_inactive", day("03-01"), 0),
        (day("03-05"), "from_other", day("03-02"), 3),
    ]


def test_return_windows_include_days_90_and_180_and_exclude_exit_day(spark, tables):
    data_dir = tables(
        shelter_extract=[
            make_shelter_stay(case_number, "2022-12-01", "01-01", LEASE)
            for case_number in range(4)
        ],
        pool_extract=[
            make_stay(case_number, start)
            for case_number, start in enumerate(["01-01", "04-01", "06-30", "07-01"])
        ],
    )
    assert collect_sorted_rows(jobs.returns_after_housing(spark, data_dir)) == [
        ("Day Room", 4, 1, 2, 135.0)
    ]


def test_scorecard_counts_distinct_clients_per_provider(spark, tables):
    stays = [
        make_shelter_stay(1, "01-01", "01-11", LEASE),
        make_shelter_stay(2, "02-01", "02-05"),
        make_shelter_stay(3, "2022-01-01", "2022-12-31", LEASE),
    ]
    stays.append(make_shelter_stay(1, "03-01", program_name="Night Lodge"))
    assert collect_sorted_rows(
        jobs.program_scorecard(spark, tables(shelter_extract=stays))
    ) == [
        ("program", "North Trust", "Day Room", 2, 2, 2, 1, 0.5, 10.0),
        ("program", "North Trust", "Night Lodge", 1, 1, 0, 0, None, None),
        ("provider", "North Trust", None, 2, 3, 2, 1, 0.5, 10.0),
        ("system", None, None, 2, 3, 2, 1, 0.5, 10.0),
    ]


def test_days_to_housing_percentiles_are_discrete(spark, tables):
    stays = [
        make_stay(case_number, "06-10", end, LEASE)
        for case_number, end in enumerate(["06-08", "06-12", "06-14", "06-30"])
    ]
    percentiles_df = jobs.days_to_housing_percentiles(
        spark, tables(pool_extract=[*stays, stays[0]])
    )
    assert collect_sorted_rows(percentiles_df) == [
        (JUNE, "Single Adults", 4, 6.0, -2, 2, 4, 20)
    ]
