"""Tests that a site's extra columns of any type affect deduplication and appear in the roster. Data is synthetic."""

import json
from datetime import date

import pytest

from hearthline import jobs
from hearthline.functions.nested import to_csv_field, to_comparable, from_comparable
from hearthline.plans.reports.profiles import POOL
from hearthline.sources.csv_files import publish_csv, read_published_csv
from hearthline.sources.store import read_published
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.folders import read_csv_records, get_current_folder
from tests.support.rows import make_export_csv
from tests.support.tables import make_df, write_tables

# The first two rows are equal apart from map entry order. Each remaining row differs from them in one column.
NESTED_VALUES_SQL = """
    (array('a', 'b'), map('x', 1, 'y', 2), named_struct('bed.no', 1, 'visits', array(map(2, 'm', 1, 'n')))),
    (array('a', 'b'), map('y', 2, 'x', 1), named_struct('bed.no', 1, 'visits', array(map(1, 'n', 2, 'm')))),
    (array('b', 'a'), map('x', 1, 'y', 2), named_struct('bed.no', 1, 'visits', array(map(2, 'm', 1, 'n')))),
    (array('a', 'b'), map('x', 1, 'y', NULL), named_struct('bed.no', 1, 'visits', array(map(2, 'm', 1, 'n')))),
    (array('a', 'b'), map('x', 1, 'y', 2), named_struct('bed.no', NULL, 'visits', NULL)),
    (array('a', 'b'), map('x', 1, 'y', 2), NULL)
"""


def write_nested_tables(spark, data_dir, table: str, program: str) -> str:
    valid_row = {
        "case_number": 1,
        "program_name": program,
        "start_date": date(2023, 6, 5),
    }
    base_df = make_df(spark, table, [valid_row, {"case_number": 2}])
    nested_df = base_df.selectExpr(
        "*", f"inline(array({NESTED_VALUES_SQL})) AS (needs, scores, `the place`)"
    )
    nested_df.write.parquet(f"{data_dir}/{table}.parquet")
    return write_tables(data_dir)


def test_nested_columns_are_used_in_deduplication_and_written_to_csv(spark, tmp_path):
    data_dir = write_nested_tables(
        spark, tmp_path, "assessment_extract", "List: Adults"
    )
    output_dir = tmp_path / "out"
    roster_df = jobs.extra_columns_report(spark, data_dir, output=str(output_dir))
    input_df = spark.read.parquet(f"{data_dir}/assessment_extract.parquet")
    assert set(input_df.dtypes[-3:]) <= set(roster_df.dtypes)
    assert [row.client_enrollments for row in roster_df.collect()] == [5] * 5
    assert (
        read_csv_records(get_current_folder(output_dir / "2023-06/metrics_csv"))[0][
            "actively_homeless"
        ]
        == "5"
    )
    assert [
        row.scores["x"]
        for row in read_published(spark, f"{output_dir}/quarantine").collect()
    ] == [1] * 5

    csv_rows = read_csv_records(get_current_folder(output_dir / "2023-06/roster_csv"))
    assert {row["scores"] for row in csv_rows} == {'{"x":1,"y":2}', '{"x":1,"y":null}'}
    assert {row["needs"] for row in csv_rows} == {'["a","b"]', '["b","a"]'}
    visits = [[{"key": 1, "value": "n"}, {"key": 2, "value": "m"}]]
    places = [
        json.loads(text or "null")
        for text in sorted({row["the place"] for row in csv_rows})
    ]
    assert places == [
        None,
        {"bed.no": 1, "visits": visits},
        {"bed.no": None, "visits": None},
    ]


def test_client_roster_selects_one_row_when_nested_values_differ(spark, tmp_path):
    data_dir = write_nested_tables(spark, tmp_path, "shelter_extract", "Day Room")
    (row,) = jobs.shelter_monthly_roster(spark, data_dir).collect()
    assert (row.client_enrollments, row.needs, row.scores) == (
        5,
        ["a", "b"],
        {"x": 1, "y": None},
    )


def test_nested_values_round_trip_through_csv(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "id",
        "if(id = 0, array('a,\"b\"\\n', NULL, ''), NULL) AS texts",
        "map(DATE '2023-06-05', map('b', 0.5D, 'a', 1e300), DATE '2021-01-01', NULL) AS by_day",
        "named_struct('at', TIMESTAMP_NTZ '2023-03-12 02:30:00.000001', 'seen', timestamp_micros(1)) AS `a.b`",
        "binary(repeat('é', 90)) AS scan",
        "array_repeat(1.50, int(id)) AS amounts",
    )
    assert (
        sorted(
            read_published_csv(
                spark, publish_csv(df, str(tmp_path)), df.schema
            ).collect()
        )
        == df.collect()
    )


def test_csv_timestamps_keep_microsecond_precision_regardless_of_session_time_zone(
    spark, tmp_path
):
    df = spark.sql(
        "SELECT timestamp_micros(1) AS seen, TIMESTAMP_NTZ '2023-03-12 02:30:00.000001' AS entered"
    )
    output_dir = publish_csv(df, str(tmp_path))
    expected = {
        "seen": "1970-01-01T00:00:00.000001Z",
        "entered": "2023-03-12T02:30:00.000001",
    }
    assert read_csv_records(get_current_folder(tmp_path)) == [expected]
    assert read_published_csv(spark, output_dir, df.schema).collect() == df.collect()


def test_variants_are_compared_as_json(spark):
    json_strings = ['{"a": 1, "b": [2]}', '{"b":[2],"a":1}', "3", None]
    df = spark.createDataFrame(zip(json_strings), "text string").selectExpr(
        "array(parse_json(text)) AS notes"
    )
    data_type = df.schema["notes"].dataType
    distinct_df = df.select(
        to_comparable(df.notes, data_type).alias("notes")
    ).distinct()
    assert collect_sorted_rows(
        distinct_df.select(
            to_csv_field(from_comparable(distinct_df.notes, data_type), data_type)
        )
    ) == [
        ("[3]",),
        ("[null]",),
        ('[{"a":1,"b":[2]}]',),
    ]


@pytest.mark.parametrize("table", ["pool_extract", "outreach"])
def test_extra_column_matching_another_layout_stays_string_in_direct_read_and_import(
    spark, tmp_path, table
):
    ages = ["30", "30.0", "18-24", "unknown"]
    csv_path = tmp_path / "export.csv"
    data_dir = write_tables(tmp_path / "in")
    csv_path.write_text(
        make_export_csv(
            "pool",
            *({"Case Number": 1, "Age": age} for age in ages),
            further=("Age", "Start_Date"),
        )
    )
    direct_df = jobs.extra_columns_report(
        spark, data_dir, csv=str(csv_path), drop=POOL.dropped, write=False
    )
    assert sorted(row.Age for row in direct_df.collect()) == sorted(ages)
    jobs.import_csv_export(spark, data_dir, str(csv_path), table)
    imported_df = jobs.extra_columns_report(
        spark, data_dir, table, drop=POOL.dropped, write=False
    )
    assert (
        direct_df.dtypes == imported_df.dtypes
        and ("Start_Date_site", "string") in direct_df.dtypes
    )
    assert_same_rows(direct_df, imported_df)
