"""Tests for date format inference on exports resaved from a spreadsheet. All records are synthetic."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, substring_index

from hearthline import cli, jobs
from hearthline.errors import AmbiguousDatesError, InputError
from hearthline.functions.dates import SPREADSHEET_FORMATS, DateFormat
from hearthline.plans.intake.resaved import import_resaved_files
from hearthline.plans.reports.profiles import POOL, SHELTER
from hearthline.sources.csv_files import read_export
from hearthline.sources.notation import RESAVED, ParseOptions, infer_date_formats
from hearthline.sources.store import read_published
from hearthline.sources.tables import InputTables
from tests.support import csv_reading
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.folders import run_on_all_datasets
from tests.support.rows import make_export_csv
from tests.support.tables import write_tables

JUNE_5 = date(2023, 6, 5)


def stays(layout: str, *date_ranges: tuple[str, str]) -> str:
    program = "List: Adults" if layout == "pool" else "Day Room"
    defaults = {"Program Name": program, "Dismissal Reason": "Signed a lease"}
    headers = ("Case Number", "Program Start Date", "Program End Date")
    return make_export_csv(
        layout,
        *(
            {**defaults, **dict(zip(headers, (case_number, *dates)))}
            for case_number, dates in enumerate(date_ranges, 1)
        ),
    )


@pytest.mark.parametrize(
    ("name", "readable", "unreadable"),
    [
        (
            "iso",
            {"2023-06-05 0:00": JUNE_5, "2023-06-05 23:59:59": JUNE_5},
            ["2023-6-5", "2023-06-05 24:00", "2023"],
        ),
        (
            "month_first",
            {"6/5/2023 7:05": JUNE_5, "06/05/2023": JUNE_5},
            ["6/5/23", "2/29/2023", "1/1/0000", None],
        ),
        (
            "short_year",
            {
                "6/5/23": JUNE_5,
                "1/1/73": date(1973, 1, 1),
                "1/1/72": date(2072, 1, 1),
                "2/29/00": date(2000, 2, 29),
            },
            ["6/5/2023", "13/1/23", "6/5/23\n", "6/5/23 7"],
        ),
        ("day_first", {"5/6/2023": JUNE_5}, ["6/13/2023", "0/6/2023"]),
        ("d.M.yyyy", {"5.6.2023": JUNE_5}, ["5x6x2023"]),
        (
            "d-MMM-yy",
            {"5-Jun-23": JUNE_5, "05-JUN-23": JUNE_5},
            ["5-Jux-23", "31-Jun-23"],
        ),
        (
            "MMMM d, yyyy",
            {"June 5, 2023": JUNE_5, "JUN 05, 2023": JUNE_5},
            ["Junk 5, 2023", "June 5, 2023 1:00 PM"],
        ),
    ],
)
def test_format_parses_only_valid_matching_dates(spark, name, readable, unreadable):
    raw_df = spark.range(1).select(explode(lit([*readable, *unreadable])).alias("text"))
    parsed_dates = [
        day
        for (day,) in raw_df.select(DateFormat.parse(name).read(col("text"))).collect()
    ]
    assert parsed_dates == [*readable.values(), *[None] * len(unreadable)]


@pytest.mark.parametrize("pattern", ["M/yyyy", "d/M/yyy", "d/M/yy HH", "american"])
def test_invalid_pattern_is_rejected(pattern):
    with pytest.raises(InputError, match="needs a year, a month and a day"):
        DateFormat.parse(pattern)


def test_inference_selects_format_with_most_matches_and_reports_ambiguous_ties(spark):
    values_by_file = {
        "settled by one value": ["5/6/2023", "5/6/2023", "13/6/2023", None],
        "tied": ["5/6/2023", "1/1/2023"],
        "tied harmlessly": ["1/1/2023", "7/7/2023"],
        "with repeats": ["6/5/23", "6/5/23", "6/5/23", "2023-06-05", "2023-06-06"],
        "without dates": ["soon"],
        "without values": [None],
    }
    raw_df = spark.createDataFrame(
        [(name, value) for name, values in values_by_file.items() for value in values],
        "f string, d string",
    )
    assert collect_sorted_rows(
        infer_date_formats(raw_df, "f", ["d"], SPREADSHEET_FORMATS).drop("column")
    ) == [
        ("settled by one value", 3, "day_first", 3, []),
        ("tied", 2, "month_first", 2, ["day_first"]),
        ("tied harmlessly", 2, "month_first", 2, []),
        ("with repeats", 5, "short_year", 3, []),
        ("without dates", 1, "iso", 0, []),
    ]


@run_on_all_datasets
def test_resaved_import_matches_python_reference(spark, data_dir, tmp_path):
    accepted, rejected = csv_reading.split_resaved_records(
        csv_reading.read_received_files(data_dir)
    )
    assert_same_rows(
        import_resaved_files(InputTables(spark, data_dir).files, str(tmp_path)),
        accepted,
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/rejected_records").drop("file_name"),
        rejected,
    )


@pytest.mark.parametrize("refuse", [False, True])
def test_format_is_inferred_per_file_and_column(spark, tmp_path, refuse):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "mixed.csv").write_text(
        stays("pool", ("6/5/23", "13/6/2023 0:00"), ("6/5/23", "-"), ("6/5/2023", ""))
    )
    (input_dir / "tied.csv").write_text(stays("pool", ("1/2/2023", "")))
    (input_dir / "renamed.csv").write_text(
        stays("pool", ("6/5/23", "")).replace("Number,Name", "Number,Client")
    )
    parse_options = replace(RESAVED, null_words=["-"], refuse_ambiguous=refuse)
    records_df = jobs.import_resaved_exports(
        spark, str(input_dir), "pool", output_dir, parse_options
    )
    expected = [
        (1, JUNE_5, date(2023, 6, 13), "short_year", "day_first"),
        (2, JUNE_5, None, "short_year", None),
    ]
    expected += [] if refuse else [(1, date(2023, 1, 2), None, "month_first", None)]
    assert_same_rows(
        records_df.select(
            "case_number", "start_date", "end_date", "start_format", "end_format"
        ),
        expected,
    )
    assert "Ames" not in str(records_df.collect())

    def read_output_rows(table: str, *columns: str) -> list[tuple]:
        basename = substring_index("file_name", "/", -1)
        return collect_sorted_rows(
            read_published(spark, f"{output_dir}/{table}").select(basename, *columns)
        )

    assert read_output_rows("rejected_records", "record_number", "reason") == [
        ("mixed.csv", 4, "bad_start_date")
    ]
    assert read_output_rows("ambiguous_columns", "column", "rivals") == [
        ("tied.csv", "start_date", ["day_first"])
    ]
    rejected_files = [
        ("renamed.csv", "missing_headers", "Name"),
        *[("tied.csv", "ambiguous_dates", None)] * refuse,
    ]
    assert (
        read_output_rows("refused_files", "status", "missing_headers") == rejected_files
    )


@pytest.mark.parametrize("profile", [POOL, SHELTER], ids=str)
def test_monthly_report_reads_resaved_files(spark, tmp_path, profile):
    lookup_dir = write_tables(tmp_path / "codes")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        stays(profile.source, ("6/5/23", ""), ("5/6/23", "6/15/2023 0:00"))
    )
    (input_dir / "b.csv").write_text(
        stays(profile.source, ("07/06/2023", ""), ("20/07/2023", ""))
    )
    resaved_profile = replace(profile, notation=ParseOptions(SPREADSHEET_FORMATS))
    metrics = jobs.report_from_csv(
        spark,
        lookup_dir,
        str(input_dir),
        resaved_profile,
        2023,
        6,
        write=False,
        strict=True,
    ).first()
    assert (
        metrics.actively_homeless,
        metrics.newly_identified,
        metrics.avg_days_to_housing,
    ) == (2, 2, 40)

    (input_dir / "c.csv").write_text(stays(profile.source, ("07/06/2023", "")))
    with pytest.raises(
        AmbiguousDatesError,
        match="Program Start Date in .*c.csv may be month_first or day_first",
    ):
        jobs.report_from_csv(
            spark, lookup_dir, str(input_dir), resaved_profile, 2023, 6
        )


@pytest.mark.parametrize("layout", ["pool", "shelter"])
def test_monthly_report_handles_different_column_order_per_file(
    spark, tmp_path, layout
):
    lookup_dir = write_tables(tmp_path / "codes")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "notes.txt").write_text("not an export")
    with pytest.raises(InputError, match="holds no file"):
        jobs.report_from_resaved_exports(
            spark, lookup_dir, str(input_dir), layout, 2023, 6
        )
    (input_dir / "a.csv").write_text(stays(layout, ("5/6/23", "6/15/2023 0:00")))
    reversed_column_lines = (
        ",".join(line.split(",")[::-1])
        for line in stays(layout, ("20/06/2023", "")).splitlines()
    )
    (input_dir / "b.csv").write_text("\r\n".join(reversed_column_lines))
    metrics = jobs.report_from_resaved_exports(
        spark, lookup_dir, str(input_dir), layout, 2023, 6
    ).first()
    assert (
        metrics.actively_homeless,
        metrics.returned_to_active,
        metrics.avg_days_to_housing,
    ) == (1, 1, 40)


def test_dates_round_trip_with_any_date_format_enabled(spark, tmp_path):
    patterns = [
        "%m/%d/%Y %I:%M:%S %p",
        "%m/%d/%y, 1:05\u202fpm",
        "%d/%m/%y",
        "%Y/%m/%d",
        "%Y%m%d",
        "%m-%d-%Y",
    ]
    patterns += [
        "%d-%m-%Y",
        "%d.%m.%Y",
        "%m.%d.%Y",
        "%d-%b-%y",
        "%d-%b-%Y",
        "%B %d, %Y",
        "%b %d, %Y",
        "%d %B %Y",
    ]
    patterns += ["%Y-%m-%dT23:30:00.250-05:00", "%Y-%m-%d 00:00:00 UTC"]
    days = [date(2019, 12, 31) + timedelta(30 * step) for step in range(24)]
    for index, pattern in enumerate(patterns):
        lines = [
            f'{index},"{text}"'
            for text in (*(day.strftime(pattern) for day in days), "soon")
        ]
        (tmp_path / f"{index}.csv").write_text(
            "\n".join(["Case Number,Program Start Date", *lines]), "utf-8"
        )
    columns = ["case_number", "start_date"]
    parse_options = ParseOptions(any_date_format=True)
    valid_df, rejected_df = read_export(
        spark, str(tmp_path), "pool_extract", columns, notation=parse_options
    )
    assert_same_rows(
        valid_df, [(index, day) for index in range(len(patterns)) for day in days]
    )
    assert collect_sorted_rows(rejected_df.select("start_date")) == [("soon",)] * len(
        patterns
    )

    (tmp_path / "tied.csv").write_text(
        "Case Number,Program Start Date\n1,6/5/23 1:00 PM"
    )
    with pytest.raises(
        AmbiguousDatesError, match="tied.csv may be short_year or day_first_short_year"
    ):
        read_export(
            spark, str(tmp_path), "pool_extract", columns, notation=parse_options
        )


def test_explicit_formats_precede_common_formats_without_duplicates():
    names = [
        fmt.name
        for fmt in ParseOptions(
            [DateFormat.parse("day_first")], any_date_format=True
        ).formats
    ]
    assert names[:2] == ["day_first", "iso"] and len(names) == len(set(names))
    assert (
        cli.build_parser()
        .parse_args("import_resaved_exports in pool --any-date-format".split())
        .any_date_format
    )


def test_inference_is_disabled_unless_formats_are_specified(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        stays("pool", ("6/5/23", ""), ("6/5/2023", ""), ("2023-06-05", ""))
    )
    rejected_df = jobs.import_csv_export(
        spark, str(tmp_path), str(tmp_path / "a.csv"), "pool_extract"
    )
    assert collect_sorted_rows(rejected_df.select("start_date", "reject_reason")) == [
        ("6/5/23", "bad_start_date")
    ]
    assert (
        collect_sorted_rows(InputTables(spark, str(tmp_path)).pool.select("start_date"))
        == [(JUNE_5,)] * 2
    )


def test_cli_parses_date_format_and_null_value_options():
    parse_args = cli.build_parser().parse_args
    default_args = parse_args(["import_resaved_exports", "inbox", "pool"])
    assert (default_args.date_formats, default_args.refuse_ambiguous) == (
        SPREADSHEET_FORMATS,
        False,
    )
    custom_args = parse_args(
        "report_from_csv codes a.csv pool 2023 6 --date-formats iso d.M.yy --null-words none".split()
    )
    assert [fmt.pattern for fmt in custom_args.date_formats] == ["yyyy-MM-dd", "d.M.yy"]
    assert (custom_args.null_words, custom_args.refuse_ambiguous) == (["none"], True)
