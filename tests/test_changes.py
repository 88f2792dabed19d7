"""Tests for incremental change feed loads, including failure recovery and replays."""

import random
from datetime import date
from statistics import median

import pytest

from hearthline import jobs
from hearthline.plans.changes.current import EnrollmentTable
from hearthline.sources.loads import Load
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables
from hearthline.statements import get_sql_statements
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.failures import Stopped, fail_on_call
from tests.support.reads import measure_bytes_read
from tests.support.rows import make_change_row
from tests.support.tables import WALK_IN, add_file, write_tables

STATEMENTS = get_sql_statements()


def test_out_of_order_update_does_not_restore_deleted_enrollment(spark, tmp_path):
    changes = [
        make_change_row(1, "insert", 1, 1),
        make_change_row(3, "delete", 3, 3),
        make_change_row(2, "update", 2, 9),
    ]
    data_dir = write_tables(tmp_path / "in", enrollment_changes=changes)
    output_dir = str(tmp_path / "out")
    assert jobs.enrollment_upsert(spark, data_dir, output_dir, loads=2).isEmpty()
    add_file(data_dir, "enrollment_changes", [make_change_row(4, "update", 10, 10)])
    assert (
        jobs.enrollment_upsert(spark, data_dir, output_dir, loads=1).first().change_id
        == 4
    )


def test_reassigning_enrollment_updates_both_clients(spark, tmp_path):
    changes = [
        make_change_row(1, "insert", 1, 1, case_number=10),
        make_change_row(2, "update", 9, 9, case_number=20),
    ]
    clients_df = jobs.client_history_refresh(
        spark, write_tables(tmp_path, enrollment_changes=changes), loads=2
    )
    assert collect_sorted_rows(clients_df.select("case_number", "enrollments")) == [
        (20, 1)
    ]


def test_upsert_resumes_and_ignores_replays(spark, messy_dir, tmp_path):
    changes_df = InputTables(spark, messy_dir).changes
    table = EnrollmentTable(f"{tmp_path}/enrollments", changes_df)
    with fail_on_call(KeyedTable, "upsert", 2), pytest.raises(Stopped):
        jobs.enrollment_upsert(spark, messy_dir, str(tmp_path))
    assert table.last_load() == 1 and not table.current().isEmpty()

    jobs.enrollment_upsert(spark, messy_dir, str(tmp_path), loads=2)
    jobs.enrollment_upsert(spark, messy_dir, str(tmp_path))
    assert table.last_load() == 3

    table.merge(Load(1, changes_df))
    table.merge(Load(table.last_load() + 1, changes_df))
    assert table.last_effect().isEmpty()
    assert_matches_sql(table.current(), STATEMENTS["enrollment_upsert"], messy_dir)


def test_client_table_recovers_from_failure_between_table_writes(
    spark, messy_dir, tmp_path
):
    with fail_on_call(KeyedTable, "upsert", 6), pytest.raises(Stopped):
        jobs.client_history_refresh(spark, messy_dir, str(tmp_path))
    resumed_df = jobs.client_history_refresh(spark, messy_dir, str(tmp_path), loads=1)
    assert_matches_sql(resumed_df, STATEMENTS["client_history_refresh"], messy_dir)


@pytest.mark.parametrize("name", ["enrollment_upsert", "client_history_refresh"])
def test_incremental_run_ingests_rows_received_before_at_and_after_last_load(
    spark, tmp_path, name
):
    data_dir = write_tables(tmp_path / "new feed")
    output_dir = str(tmp_path / "out")
    for batch_index, received_days in enumerate([(1, 9), (8, 9), (10,)]):
        keys_by_day = {day: 100 * batch_index + day for day in received_days}
        changes = [
            make_change_row(key, "insert", 1, day, enrollment_id=key, case_number=day)
            for day, key in keys_by_day.items()
        ]
        add_file(data_dir, "enrollment_changes", changes)
        assert_matches_sql(
            getattr(jobs, name)(spark, data_dir, output_dir, loads=1),
            STATEMENTS[name],
            data_dir,
        )


def test_client_dates_are_recomputed_when_source_enrollment_is_corrected(
    spark, tmp_path
):
    def make_housed_change(
        change_id: int, enrollment_id: int, day: int, start_month: int, end_month: int
    ) -> dict:
        dates = {
            "start_date": date(2022, start_month, 1),
            "end_date": date(2022, end_month, 1),
        }
        fields = {
            "enrollment_id": enrollment_id,
            "case_number": 5,
            "dismissal_reason": "Signed a lease",
            **dates,
        }
        return make_change_row(change_id, "update", day, day, **fields)

    changes = [
        make_housed_change(1, 1, 1, 1, 9),
        make_housed_change(2, 2, 1, 3, 6),
        make_housed_change(3, 3, 1, 3, 4),
        make_housed_change(4, 1, 15, 4, 5),
    ]
    changes.append(make_change_row(5, "delete", 30, 30, enrollment_id=3))
    clients_df = jobs.client_history_refresh(
        spark, write_tables(tmp_path, enrollment_changes=changes)
    )
    assert collect_sorted_rows(clients_df) == [
        (5, 2, date(2022, 3, 1), date(2022, 6, 1), None)
    ]


def test_upsert_read_amplification_is_bounded(spark, tmp_path, record_property):
    data_dir = write_tables(tmp_path / "in")
    rng = random.Random(2)
    bytes_read = []
    for _ in range(20):
        keys = rng.sample(range(2**62), 5_000)
        add_file(
            data_dir,
            "enrollment_changes",
            (make_change_row(key, "insert", 1, 1, enrollment_id=key) for key in keys),
        )
        bytes_read.append(
            measure_bytes_read(
                spark,
                lambda: jobs.enrollment_upsert(spark, data_dir, str(tmp_path), loads=1),
            )
        )
    record_property("bytes read", bytes_read)
    assert (
        median(bytes_read[-5:]) < 1.1 * median(bytes_read[:5])
        and sum(bytes_read) < 3 * 20 * bytes_read[0]
    )


def test_random_key_loads_read_small_stable_fraction_of_stored_data(
    spark, tmp_path, record_property
):
    num_rows, rng = 1_200_000, random.Random(1)
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    # The walk-in case number is a hot key: it has a third of the enrollments, and every load updates one of them.
    spark.range(num_rows).selectExpr(
        "xxhash64(id) AS change_id",
        "id AS enrollment_id",
        "'insert' AS change_kind",
        "TIMESTAMP_NTZ '2022-01-01' + make_dt_interval(0, 0, pmod(hash(id), 500000)) AS changed_at",
        "TIMESTAMP_NTZ '2023-01-01' AS received_at",
        f"if(id % 3 = 0, {WALK_IN}, xxhash64(id, 1)) AS case_number",
        "'No' AS veteran_status",
        "'Day Room' AS program_name",
        "date_add('2020-01-01', pmod(hash(id, 2), 700)) AS start_date",
        "date_add('2022-01-01', pmod(hash(id, 3), 300)) AS end_date",
        "'Signed a lease' AS dismissal_reason",
    ).write.parquet(f"{data_dir}/enrollment_changes.parquet")

    def run_refresh():
        return jobs.client_history_refresh(spark, data_dir, str(output_dir), loads=1)

    run_refresh()
    bytes_stored = sum(file.stat().st_size for file in output_dir.rglob("*.parquet"))
    bytes_read = []
    for load_index in range(20):
        keys = [
            *(3 * rng.randrange(num_rows // 3) + offset for offset in range(3)),
            num_rows + load_index,
        ]
        changes = [
            make_change_row(
                key, "update", 2, 2, enrollment_id=key, case_number=load_index
            )
            for key in keys
        ]
        add_file(data_dir, "enrollment_changes", changes)
        bytes_read.append(measure_bytes_read(spark, run_refresh))
    record_property("bytes stored and read", (bytes_stored, bytes_read))
    assert 0 < max(bytes_read) < bytes_stored / 10 and sum(
        bytes_read[-6:]
    ) < 1.25 * sum(bytes_read[2:8])
    expected = run_sql(
        f"SELECT count(*), sum(enrollments) FROM ({STATEMENTS['client_history_refresh']})",
        data_dir,
    )
    assert (
        run_refresh().selectExpr("count(*)", "sum(enrollments)").collect()
        == expected.fetchall()
    )
