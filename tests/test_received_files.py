"""Tests for month-end close, export consolidation, review import and client erasure. All names are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from hearthline import jobs
from hearthline.errors import InputError
from hearthline.functions.csv_values import remove_records
from hearthline.plans.intake.loading import IntakeStore
from hearthline.plans.reports.monthly import Report
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables
from hearthline.statements import get_sql_statements
from tests.support import csv_reading
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.failures import Stopped, fail_on_call
from tests.support.folders import (
    read_csv_records,
    get_current_folder,
    run_on_all_datasets,
)
from tests.support.rows import make_export_csv, make_received_file_row
from tests.support.tables import add_file, write_tables


def test_month_end_close_reconciles_record_counts_and_publishes_atomically(
    spark, tmp_path
):
    client1, client2, client3, client4 = (
        {"Case Number": number} for number in range(1, 5)
    )
    later_csv = make_export_csv(
        "pool",
        {**client1, "Name": "Bry"},
        {**client1, "Bed": 4},
        {**client1, "Bed": "NA"},
        further=("Bed",),
    )
    exited = {**client2, "Program End Date": "2/1/2023"}
    unmapped = {**client3, "Program Name": "Elsewhere"}
    files = [
        make_received_file_row(1, "pool", later_csv, day=2),
        make_received_file_row(
            2,
            "pool",
            make_export_csv(
                "pool", client1, exited, unmapped, unmapped, {"Case Number": "x"}
            ),
        ),
        make_received_file_row(
            3,
            "shelter",
            make_export_csv(
                "shelter", {**client4, "Program Name": "Day Room"}, client1
            ),
        ),
        make_received_file_row(4, "shelter", "Case Number\n1\n2"),
        make_received_file_row(5, "pool", None),
        make_received_file_row(6, "chronic", "Case Number,CH/Not CH\n1,CH"),
    ]
    data_dir = write_tables(tmp_path / "in", extract_files=files)
    output = tmp_path / "out"
    assert collect_sorted_rows(
        jobs.month_end_close(spark, data_dir, output=str(output))
    ) == [
        (1, "pool", 3, 0, 0, 2, 0, 0, 1),
        (2, "pool", 5, 0, 1, 1, 1, 1, 1),
        (3, "shelter", 2, 0, 0, 0, 1, 0, 1),
        (4, "shelter", 2, 2, 0, 0, 0, 0, 0),
        (5, "pool", 0, 0, 0, 0, 0, 0, 0),
    ]
    published_dir = get_current_folder(output / "2023-06")
    roster = read_csv_records(published_dir / "pool/roster_csv")
    assert sorted((row["Client ID"], row["Bed"]) for row in roster) == [
        ("1", ""),
        ("1", "4"),
    ]
    assert "Ames" not in str(roster)
    assert (
        read_csv_records(published_dir / "shelter/metrics_csv")[0]["actively_homeless"]
        == "1"
    )

    with fail_on_call(Report, "metrics", 1), pytest.raises(Stopped):
        jobs.month_end_close(spark, data_dir, output=str(output))
    assert get_current_folder(output / "2023-06") == published_dir


def test_month_end_close_stores_overflow_columns_as_json(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hearthline.plans.intake.closing.MAX_FURTHER_COLUMNS", 1)
    text = make_export_csv(
        "pool",
        {"Case Number": 1, "Bed": 4, "Room": 2, "Desk": 3},
        further=("Room", "Bed", "Desk"),
    )
    data_dir = write_tables(
        tmp_path / "in", extract_files=[make_received_file_row(1, "pool", text)]
    )
    jobs.month_end_close(spark, data_dir, output=str(tmp_path))
    (row,) = read_csv_records(
        get_current_folder(tmp_path / "2023-06") / "pool/roster_csv"
    )
    assert (row["Bed"], row["Other Fields"]) == ("4", '{"Desk":"3","Room":"2"}')


@run_on_all_datasets
def test_month_end_close_record_counts_match_reference_parser(spark, data_dir):
    accepted, rejected = csv_reading.split_records(
        csv_reading.read_received_files(data_dir)
    )
    counts = jobs.month_end_close(spark, data_dir).collect()
    assert all(row.records == sum(row[3:]) and min(row[2:]) >= 0 for row in counts)
    assert sum(row.unreadable for row in counts) == len(rejected)
    assert sum(sum(row[5:]) for row in counts) == len(accepted)


def get_consolidated_rows(data_dir: str) -> set[tuple]:
    received_at_by_file = dict(
        run_sql("SELECT file_id, received_at FROM extract_files", data_dir).fetchall()
    )
    versions_by_key = {}
    for (
        file_id,
        layout,
        client,
        veteran,
        program,
        start,
        end,
        reason,
        *rest,
    ) in csv_reading.split_records(csv_reading.read_received_files(data_dir))[0]:
        version = (received_at_by_file[file_id], file_id), (end, reason, veteran, *rest)
        versions_by_key.setdefault((layout, client, program, start), []).append(version)
    rows = set()
    for key, versions in versions_by_key.items():
        files = [file for file, _ in versions]
        rows |= {
            (*key, *details, file[1], min(files)[0])
            for file, details in versions
            if file == max(files)
        }
    return rows


@run_on_all_datasets
def test_consolidation_keeps_latest_export_per_enrollment(spark, data_dir):
    assert_same_rows(
        jobs.extract_consolidation(spark, data_dir), get_consolidated_rows(data_dir)
    )


def test_consolidation_resumes_after_failure_and_loads_late_arriving_file(
    spark, tmp_path
):
    exited = {"Case Number": 1, "Program End Date": "2023-03-01"}
    files = [
        make_received_file_row(1, "pool", make_export_csv("pool", exited), 5),
        make_received_file_row(
            2, "pool", make_export_csv("pool", {"Case Number": 1}), 9
        ),
    ]
    data_dir = write_tables(tmp_path / "in", extract_files=files)
    output = str(tmp_path / "out")
    with fail_on_call(KeyedTable, "upsert", 2), pytest.raises(Stopped):
        jobs.extract_consolidation(spark, data_dir, output, loads=2)
    add_file(
        data_dir,
        "extract_files",
        [
            make_received_file_row(
                3, "pool", make_export_csv("pool", exited, {"Case Number": 2}), 1
            )
        ],
    )
    history_df = jobs.extract_consolidation(spark, data_dir, output)
    first_received_at = datetime(2023, 7, 1)
    expected = [(1, None, 2, first_received_at), (2, None, 3, first_received_at)]
    assert (
        collect_sorted_rows(
            history_df.select("case_number", "end_date", "file_id", "first_received_at")
        )
        == expected
    )


def test_consolidation_quarantines_record_once_when_source_table_is_rewritten(
    spark, tmp_path
):
    files = [
        make_received_file_row(
            file_id, "pool", make_export_csv("pool", {"Case Number": "x"})
        )
        for file_id in (1, 2)
    ]
    output = str(tmp_path)
    for count in (1, 2):
        jobs.extract_consolidation(
            spark,
            write_tables(tmp_path / str(count), extract_files=files[:count]),
            output,
        )
    assert collect_sorted_rows(
        IntakeStore(spark, f"{output}/intake").rejected_records().select("file_id")
    ) == [(1,), (2,)]


def test_downstream_jobs_match_sql_on_imported_reviews(spark, messy_tables, tmp_path):
    other_tables = {
        name: rows for name, rows in messy_tables.items() if name != "chronic_extract"
    }
    data_dir = write_tables(tmp_path / "imported", **other_tables)
    reviews = [
        row.asDict()
        for row in jobs.csv_chronic_import(spark, data_dir, output=data_dir).collect()
    ]
    reference_dir = write_tables(
        tmp_path / "plain", chronic_extract=reviews, **other_tables
    )
    downstream_statements = {
        name: sql
        for name, sql in get_sql_statements().items()
        if "chronic_extract" in sql
    }
    assert "stream_chronic_alerts" in downstream_statements
    for name, sql in downstream_statements.items():
        assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, reference_dir)


def test_removes_every_third_record_from_large_file(spark):
    records = [f'{number},"Ames,\nJo"\r\n' for number in range(500_000)]
    file_df = spark.createDataFrame(pa.table({"text": ["".join(records)]}))
    (text,) = file_df.select(
        remove_records(col("text"), expr("sequence(1, 499999, 3)"))
    ).first()
    assert text == "".join(
        record for number, record in enumerate(records) if number % 3 != 1
    )


def test_review_import_is_idempotent_and_readable_as_input_table(spark, tmp_path):
    text = 'CH/Not CH,Case Number,Reviewed On,Review Note\nCH,1,6/5/2023,"a, ""b""",more\nch,2,soon\nCH,x\nCH,NA'
    data_dir = write_tables(
        tmp_path / "in",
        extract_files=[
            make_received_file_row(1, "chronic", text),
            make_received_file_row(2, "chronic", "X"),
        ],
    )
    expected = [(1, 1, "CH", date(2023, 6, 5), 'a, "b"'), (1, 2, "ch", None, None)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                jobs.csv_chronic_import(spark, data_dir, output=data_dir)
            )
            == expected
        )
    rejected_records_df = spark.read.parquet(f"{data_dir}/rejected_reviews").select(
        "record_number", "reason"
    )
    assert collect_sorted_rows(rejected_records_df) == [
        (3, "bad_case_number"),
        (4, "missing_case_number"),
    ]
    rejected_files_df = spark.read.parquet(f"{data_dir}/refused_reviews").select(
        "missing_headers"
    )
    assert collect_sorted_rows(rejected_files_df) == [("CH/Not CH|Case Number",)]

    (tmp_path / "july.csv").write_text("Case Number,CH/Not CH\n3,Not CH\n")
    jobs.csv_chronic_import(spark, data_dir, str(tmp_path / "july.csv"), data_dir)
    assert collect_sorted_rows(InputTables(spark, data_dir).reviews) == [
        *(row[1:] for row in expected),
        (3, "Not CH", None, None),
    ]


@run_on_all_datasets
def test_imported_chronic_clients_match_source_files(spark, data_dir):
    chronic_rows = (
        jobs.csv_chronic_import(spark, data_dir).filter("chronic_code = 'CH'").collect()
    )
    files = csv_reading.read_received_files(data_dir)
    assert {
        row.case_number for row in chronic_rows
    } == csv_reading.get_chronic_case_numbers(files)


def test_erasure_removes_only_target_client_from_all_tables(spark, tmp_path):
    erased = {"case_number": 1}
    retained = {"case_number": 2}
    text = '\ufeff\r\nName,Case Number\r\n"Ames,\nJo",1.0\r\nBry,2\n\nAmes,"1",surplus\nCole,11'
    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=[erased, erased, retained, {}],
        pool_extract=[
            {**erased, "dismissal_reason": "Consent withdrawn, file closed"},
            retained,
            retained,
        ],
        assessment_extract=[],
        chronic_extract=[retained],
        enrollment_changes=[
            {**erased, "enrollment_id": 5},
            {**retained, "enrollment_id": 5},
            {**retained, "enrollment_id": 6},
        ],
        extract_files=[
            make_received_file_row(1, "other", text),
            make_received_file_row(2, "pool", "Client\n1"),
            make_received_file_row(3, "pool", None),
        ],
    )
    output = str(tmp_path / "out")
    assert collect_sorted_rows(jobs.client_erasure(spark, data_dir, output=output)) == [
        ("assessment_extract", 0, 0, 0),
        ("chronic_extract", 0, 1, 0),
        ("enrollment_changes", 2, 1, 1),
        ("extract_files", 2, 3, 1),
        ("pool_extract", 1, 2, 1),
        ("shelter_extract", 2, 2, 1),
    ]
    text_by_file = dict(
        InputTables(spark, output).files.select("file_id", "csv_text").collect()
    )
    assert text_by_file == {
        1: "\ufeff\r\nName,Case Number\r\nBry,2\n\nCole,11",
        2: "Client\n1",
        3: None,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/unsearchable_files").select("file_id")
    ) == [(2,), (3,)]
    assert (
        spark.read.parquet(f"{output}/enrollment_changes.parquet").schema
        == InputTables(spark, data_dir).changes.schema
    )

    (tmp_path / "requests.csv").write_text("Case Number\n2\n")
    with pytest.raises(InputError, match="not empty"):
        jobs.client_erasure(spark, data_dir, str(tmp_path / "requests.csv"), output)
