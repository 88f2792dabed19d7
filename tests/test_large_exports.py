"""Tests that reading a CSV file in parallel returns the same rows as Python's reader. All records are synthetic."""

import csv
import io
import random

import pytest

from hearthline.errors import InputError
from hearthline.sources import csv_records
from hearthline.sources.csv_files import read_export, read_reviews
from hearthline.sources.folders import Scratch
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan

SINGLE_LINE_NOTES = ["007", "a, b", 'say "x"', '"', "é", " "]
MULTILINE_NOTES = ["a\nb", "\r\n", '"\n"', 'x\n,"\n\n",y', "1,2,3\n" * 400, "a\rb"]


@pytest.fixture(autouse=True)
def small_blocks(configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})


def write_export_csv(
    path, notes: list[str], weights: list[int] | None = None, ending: str = "\n"
) -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (case_number, *rng.choices(notes, weights, k=2)) for case_number in range(600)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC)
    writer.writerows([("Case Number", "Note", "Bed No."), *rows])
    path.write_bytes(("\ufeff" + buffer.getvalue()).encode())
    return rows


def test_single_line_records_are_partitioned_without_shuffle(spark, tmp_path):
    expected = write_export_csv(
        tmp_path / "export.csv", SINGLE_LINE_NOTES, ending="\r\n"
    )
    df = read_export(
        spark, str(tmp_path / "export.csv"), "pool_extract", ["case_number"]
    ).rows
    assert_same_rows(df, expected)
    assert df.rdd.getNumPartitions() >= 5 and "Exchange" not in get_query_plan(df)


def test_multiline_records_can_span_input_splits(spark, tmp_path):
    expected = write_export_csv(
        tmp_path / "export.csv",
        SINGLE_LINE_NOTES + MULTILINE_NOTES,
        [50] * 10 + [1, 50],
        "\r\n",
    )
    assert any(len(row[1] + row[2]) > 2000 for row in expected)
    export = read_export(
        spark, str(tmp_path / "export.csv"), "pool_extract", ["case_number"]
    )
    assert_same_rows(export.rows, expected)
    assert export.rows.dtypes == [
        ("case_number", "bigint"),
        ("Note", "string"),
        ("Bed No.", "string"),
    ]


def test_unbalanced_quotes_do_not_consume_subsequent_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    # Deliberately corrupted: a stray quote, a quoted field that exceeds MAX_RECORD_LINES, and an unclosed quote.
    (tmp_path / "a.csv").write_text(
        '\nh,i\n1,5\'11"\n2,"a\n\nb"\n\n3,"late\n4\n5\n6"\n7,"never\n8\n'
    )
    (tmp_path / "b.csv").write_text('j\n"c\nd"')
    (tmp_path / "empty.csv").write_text("\n")
    with Scratch(spark, "test") as scratch:
        headers_df, records_df = csv_records.read_records(spark, str(tmp_path), scratch)
        assert collect_sorted_rows(headers_df.select("header")) == [("h,i",), ("j",)]
        actual = [row[1:] for row in collect_sorted_rows(records_df)]
    unmerged_lines = [
        (8, '3,"late'),
        (9, "4"),
        (10, "5"),
        (11, '6"'),
        (12, '7,"never'),
        (13, "8"),
    ]
    assert actual == [
        (3, "1,5'11\""),
        (4, '2,"a\n\nb"'),
        *unmerged_lines,
        (2, '"c\nd"'),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Case Number,CH/Not CH,Note\n1,CH,"a\nb"\n')
    (tmp_path / "b.csv").write_text("Case Number,Note,CH/Not CH\n2,CH,Not CH\n")
    with pytest.raises(InputError, match="different headers"):
        read_reviews(spark, str(tmp_path))


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_renames_blank_and_duplicate_headers_without_leaking_dropped_columns(
    spark, tmp_path, note
):
    header = ",case number,Case Number,Name,Note,Phone,Name,NOTE,Phone,Note,"
    for case_number in (1, 2):
        (tmp_path / f"{case_number}.csv").write_text(
            f'{header}\n0,x,{case_number},Ames,"{note}",555,Ames,b,555,c,\n'
        )
    df = read_export(
        spark, str(tmp_path), "pool_extract", ["case_number"], ["client_name", "Phone"]
    ).rows
    assert df.columns == [
        "Column 1",
        "case number (2)",
        "case_number",
        "Note",
        "NOTE (2)",
        "Note (3)",
        "Column 11",
    ]
    assert collect_sorted_rows(df) == [
        ("0", "x", case_number, note, "b", "c", None) for case_number in (1, 2)
    ]

    (tmp_path / "3.csv").write_text(
        header.replace("Name,Note", "Note,Name") + "\n0,x,3,a,Ames\n"
    )
    with pytest.raises(InputError, match="different headers"):
        read_export(
            spark, str(tmp_path), "pool_extract", ["case_number"], ["client_name"]
        )


def test_unsupported_line_endings_raise_instead_of_returning_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Case Number,CH/Not CH,Note\r1,CH,"a\rb"\r2,CH,c\r'
    )
    with pytest.raises(InputError, match="neither LF nor CRLF"):
        read_reviews(spark, str(tmp_path))
