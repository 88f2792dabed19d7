"""Test that streaming jobs match batch results regardless of arrival order and recover from failures."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.errors import StreamingQueryException

from hearthline import jobs
from hearthline.plans.intake.loading import IntakeStore
from hearthline.sources.store import SnapshotTable, VersionedTable
from hearthline.sources.tables import InputTables
from hearthline.statements import get_sql_statements
from hearthline.streaming.alerts import build_return_alerts
from hearthline.streaming.runner import TriggerConfig
from tests.support import csv_reading
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.failures import fail_on_call
from tests.support.reads import measure_bytes_read
from tests.support.rows import make_change_row
from tests.support.tables import MessyTableGenerator, add_file, write_tables

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def append_batches(data_dir, messy_tables, *split_indices: int) -> None:
    for split_index in split_indices:
        for name, rows in messy_tables.items():
            add_file(data_dir, name, rows[split_index::3])


def run_with_failure_and_resume(
    spark, job, messy_tables, base_dir, writes_before_stop: int
):
    """Run the job on two batches, inject a failure after a write, then add a third batch and resume."""
    data_dir = write_tables(base_dir / "in")
    output_dir = str(base_dir / "out")
    append_batches(data_dir, messy_tables, 2, 0)
    injected_failure = fail_on_call(
        VersionedTable, "save", writes_before_stop, after=True
    )
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    append_batches(data_dir, messy_tables, 1)
    return job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), data_dir


@pytest.mark.parametrize(
    ("name", "writes_before_stop"),
    [
        ("stream_monthly_flows", 2),
        ("stream_daily_change_counts", 2),
        ("stream_client_status", 2),
        ("stream_active_caseload", 1),
        ("stream_active_caseload", 2),
        ("stream_return_alerts", 1),
        ("stream_return_alerts", 2),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, messy_tables, tmp_path, name, writes_before_stop
):
    result_df, data_dir = run_with_failure_and_resume(
        spark, getattr(jobs, name), messy_tables, tmp_path, writes_before_stop
    )
    assert_matches_sql(result_df, get_sql_statements()[name], data_dir)


def test_chronic_alerts_are_idempotent_on_batch_replay(spark, messy_tables, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    append_batches(data_dir, messy_tables, 1)
    jobs.stream_chronic_alerts(spark, data_dir, str(output_dir))
    # Delete the commit log entry to simulate a failure just after the alerts were written.
    for commit_file in ("0", ".0.crc"):
        (output_dir / "checkpoint/commits" / commit_file).unlink(missing_ok=True)
    append_batches(data_dir, messy_tables, 0, 2)
    alerts_df = jobs.stream_chronic_alerts(spark, data_dir, str(output_dir))
    assert_matches_sql(
        alerts_df, get_sql_statements()["stream_chronic_alerts"], data_dir
    )


def test_csv_intake_deduplicates_redelivered_files(spark, messy_tables, tmp_path):
    totals_df, data_dir = run_with_failure_and_resume(
        spark, jobs.stream_csv_intake, messy_tables, tmp_path, 3
    )
    files = csv_reading.read_received_files(data_dir)
    distinct_files = {file[1:]: file for file in files}.values()
    accepted, rejected = csv_reading.split_records(distinct_files)
    assert len(accepted) < len(csv_reading.split_records(files)[0])

    groups = defaultdict(list)
    for file_id, layout, _, _, program, start, *_ in accepted:
        groups[layout, program].append((file_id, start))
    expected = []
    for key, records in groups.items():
        file_ids, start_dates = zip(*records)
        expected.append(
            (
                *key,
                len(records),
                len(set(file_ids)),
                max(filter(None, start_dates), default=None),
            )
        )
    assert_same_rows(totals_df, expected)
    store = IntakeStore(spark, f"{tmp_path}/out/intake")
    assert (store.accepted_records().count(), store.rejected_records().count()) == (
        len(accepted),
        len(rejected),
    )


def test_running_stream_ingests_new_files(spark, messy_tables, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    counts_table = SnapshotTable(spark, f"{output_dir}/change_counts")
    changes = messy_tables["enrollment_changes"]
    add_file(data_dir, "enrollment_changes", changes[:100])
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            jobs.stream_daily_change_counts,
            spark,
            data_dir,
            output_dir,
            TriggerConfig(every="1 second"),
        )

        def await_batch(batch_id: int) -> None:
            deadline = time.monotonic() + 120
            while batch_id not in counts_table.versions():
                assert not job_future.done() and time.monotonic() < deadline
                time.sleep(0.2)

        try:
            await_batch(0)
            add_file(data_dir, "enrollment_changes", changes[100:])
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(
        job_future.result(),
        get_sql_statements()["stream_daily_change_counts"],
        data_dir,
    )


def test_stream_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    assert jobs.stream_csv_intake(spark, empty_dir).isEmpty()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["stream_return_alerts", "stream_active_caseload"])
def test_bytes_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, record_property, name
):
    data_dir = write_tables(tmp_path / "in")
    bytes_read = []
    original_write = VersionedTable.write
    for batch_id in range(20):
        rekeyed_changes = (
            {
                **row,
                "change_id": row["change_id"] * 20 + batch_id,
                "enrollment_id": row["enrollment_id"] << batch_id // 2 * 3,
            }
            for row in MessyTableGenerator(seed=batch_id).changes(200)
        )
        add_file(data_dir, "enrollment_changes", rekeyed_changes)

    def instrumented_write(*args) -> None:
        bytes_read.append(measure_bytes_read(spark, lambda: original_write(*args)))

    monkeypatch.setattr(VersionedTable, "write", instrumented_write)
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir, pace=ONE_FILE_PER_BATCH),
        get_sql_statements()[name],
        data_dir,
    )
    record_property("bytes read", bytes_read)
    assert len(bytes_read) == 20 and median(bytes_read[-5:]) < 1.1 * median(
        bytes_read[1:6]
    )


def test_return_alert_requires_different_enrollment_within_180_days(spark, tmp_path):
    move_in_date = date(1969, 12, 1)
    data_dir = write_tables(tmp_path / "in")
    entries = [(1, 2, 0), (2, 2, 1), (3, 2, 180), (4, 2, 181), (5, 1, 30), (6, 1, 190)]
    inserts = [
        make_change_row(
            change_id,
            "insert",
            1,
            1,
            enrollment_id=enrollment_id,
            case_number=5,
            start_date=move_in_date + timedelta(days),
        )
        for change_id, enrollment_id, days in entries
    ]
    housing_exit = make_change_row(
        7,
        "update",
        1,
        1,
        case_number=5,
        end_date=move_in_date,
        dismissal_reason="Signed a lease",
    )
    alert_ids_by_run = []
    for batch in (
        inserts,
        [housing_exit],
        [{**housing_exit, "change_id": 8, "enrollment_id": 3}, *inserts],
    ):
        add_file(data_dir, "enrollment_changes", batch)
        alert_ids_by_run.append(
            [
                row[0]
                for row in collect_sorted_rows(
                    jobs.stream_return_alerts(spark, data_dir, str(tmp_path / "out"))
                )
            ]
        )
    assert alert_ids_by_run == [[], [2, 3], [2, 3, 5]]


def test_return_alerts_limit_python_calls_and_state_rows_per_client(spark, tmp_path):
    num_clients = 4_000
    move_in_date = date(2023, 1, 1)
    data_dir = write_tables(tmp_path / "in")
    exit_fields = {"end_date": move_in_date, "dismissal_reason": "Signed a lease"}
    changes = []
    for i in range(num_clients):
        case_number = i * 1_000_003
        return_date = move_in_date + timedelta(i % 200)
        changes.append(
            make_change_row(
                2 * i,
                "update",
                1,
                1,
                enrollment_id=2 * i,
                case_number=case_number,
                **exit_fields,
            )
        )
        changes.append(
            make_change_row(
                2 * i + 1,
                "insert",
                1,
                1,
                enrollment_id=-1,
                case_number=case_number,
                start_date=return_date,
            )
        )
    add_file(data_dir, "enrollment_changes", changes)

    tables = InputTables(spark, data_dir)
    output_dir = str(tmp_path / "alerts")
    alerts_df = build_return_alerts(
        tables.stream("enrollment_changes", 1), tables.reasons
    )
    query = alerts_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert_matches_sql(
        spark.read.parquet(output_dir),
        get_sql_statements()["stream_return_alerts"],
        data_dir,
    )
    state_rows_updated = {
        operator.operatorName: operator.numRowsUpdated
        for operator in query.recentProgress[0].stateOperators
    }
    assert 0 < state_rows_updated["applyInPandasWithState"] < 0.6 * num_clients
    assert 0 < state_rows_updated["symmetricHashJoin"] <= 5 * num_clients
