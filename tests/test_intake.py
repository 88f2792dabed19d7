"""Tests for CSV ingestion, using Python's CSV reader as the reference implementation."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from hearthline import jobs
from hearthline.functions.csv_values import try_cast_text
from hearthline.plans.intake.loading import IntakeStore
from hearthline.plans.intake.side_files import parse_review_records
from hearthline.sources.csv_files import publish_csv, read_published_csv
from hearthline.sources.store import read_published
from tests.support import csv_reading
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.folders import run_on_all_datasets
from tests.support.tables import add_file, make_df, write_tables


@run_on_all_datasets
def test_header_audit(spark, data_dir):
    assert_same_rows(
        jobs.csv_header_audit(spark, data_dir),
        csv_reading.audit(csv_reading.read_received_files(data_dir)),
    )


@run_on_all_datasets
def test_accepted_and_rejected_records(spark, data_dir):
    accepted, rejected = csv_reading.split_records(
        csv_reading.read_received_files(data_dir)
    )
    assert_same_rows(jobs.csv_extract_ingest(spark, data_dir), accepted)
    assert_same_rows(jobs.csv_extract_rejects(spark, data_dir), rejected)


@run_on_all_datasets
def test_chronic_clients(spark, data_dir, tmp_path):
    files = csv_reading.read_received_files(data_dir)
    expected = [
        (case_number, "Yes")
        for case_number in csv_reading.get_chronic_case_numbers(files)
    ]
    assert_same_rows(jobs.csv_chronic_clients(spark, data_dir, str(tmp_path)), expected)
    rejected_files = [
        row[:4]
        for row in csv_reading.audit(files)
        if row[1] == "chronic" and row[2] != "ok"
    ]
    assert_same_rows(
        read_published(spark, f"{tmp_path}/refused_files").drop("file_name"),
        rejected_files,
    )


def test_incremental_ingest_loads_each_file_id_once(spark, messy_tables, tmp_path):
    files = messy_tables["extract_files"]
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch in ([], files[:15], files[15:]):
        add_file(data_dir, "extract_files", batch)
        jobs.csv_extract_ingest(spark, data_dir, output_dir)

    received = csv_reading.read_received_files(data_dir)
    accepted, rejected = csv_reading.split_records(received)
    assert_same_rows(jobs.csv_extract_ingest(spark, data_dir, output_dir), accepted)
    store = IntakeStore(spark, f"{output_dir}/intake")
    assert_same_rows(store.rejected_records(), rejected)
    rejected_files = [
        row[:4]
        for row in csv_reading.audit(received)
        if row[1] in ("pool", "shelter") and row[2] != "ok"
    ]
    assert rejected_files
    assert_same_rows(
        store.refused_files().select("file_id", "layout", "status", "missing_headers"),
        rejected_files,
    )


def test_files_on_disk_are_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "tables")
    landing_dir.mkdir()
    (landing_dir / "may.csv").write_text(
        "\ufeffCase Number,CH/Not CH\n1,CH\n", encoding="utf-8"
    )
    assert [
        file.status
        for file in jobs.collect_csv_files(
            spark, data_dir, str(landing_dir), "chronic"
        ).collect()
    ] == ["ok"]
    (landing_dir / "june.CSV").write_text("Case Number,Code\n2,CH\n")
    (new_file,) = jobs.collect_csv_files(
        spark, data_dir, str(landing_dir), "chronic"
    ).collect()
    assert new_file.missing_headers == "CH/Not CH"
    assert collect_sorted_rows(jobs.csv_chronic_clients(spark, data_dir)) == [
        (1, "Yes")
    ]


def test_parser_tolerates_malformed_quotes_and_large_fields(spark):
    # Deliberately corrupted files: an unclosed quote, stray quotes, and a field of half a million quotes.
    bodies = [
        '1,CH,"never closed\n',
        '2,CH,5\'11"\n3,CH,"a"b\n',
        '4,CH,"' + '""x\n' * 250_000 + '"\n5,CH\n',
    ]
    files = [
        {
            "file_id": file_id,
            "layout": "chronic",
            "csv_text": "Case Number,CH/Not CH,Note\n" + body,
        }
        for file_id, body in enumerate(bodies)
    ]
    assert collect_sorted_rows(
        parse_review_records(make_df(spark, "extract_files", files))
    ) == [(case_number, "CH") for case_number in range(1, 6)]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {"007": 7, "-1.0": -1, "2147483647": 2**31 - 1},
            ["2147483648", "1.00", "1e3", "1 ", "١", "-"],
        ),
        (
            "date",
            {"2/29/2024": date(2024, 2, 29), "2023-06-05 23:59:59": date(2023, 6, 5)},
            [
                "2/29/2023",
                "13/1/2023",
                "2023-6-5",
                "2023-06",
                "2023-06-05T10:00:00",
                "2023-06-05 24:00:00",
                "1/1/0000",
            ],
        ),
    ],
)
def test_try_cast_text_parses_valid_values_and_nulls_invalid_values(
    spark, sql_type, readable, unreadable
):
    row = (
        spark.range(1)
        .select(
            *(try_cast_text(lit(text), sql_type) for text in [*readable, *unreadable])
        )
        .first()
    )
    assert list(row) == [*readable.values(), *[None] * len(unreadable)]


def test_csv_report_round_trips_special_characters_and_nulls(spark, tmp_path):
    texts = [None, "", " a ", "a,b", '"', '""', 'say "x", y']
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\\", '\\"', "#", "NA", "é"]
    rows = [
        {"dismissal_reason": text, "provider": text and text[::-1]} for text in texts
    ]
    df = make_df(spark, "pending_reasons", rows).withColumn(
        "day", expr("DATE '0001-01-01'")
    )
    assert_same_rows(
        read_published_csv(spark, publish_csv(df, str(tmp_path)), df.schema), df
    )
