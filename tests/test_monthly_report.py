"""Tests for the monthly report, using small CSV exports with hand-calculated expected metrics."""

from dataclasses import replace
from datetime import date

import pytest

from hearthline import jobs
from hearthline.errors import InputError, MissingColumnsError, RejectedRowsError
from hearthline.functions.months import Month, Period
from hearthline.plans.flows.enrollment_flows import metrics_series
from hearthline.plans.reports.enrollments import (
    classified_enrollments,
    load_enrollments,
)
from hearthline.plans.reports.metrics import compute_monthly_metrics
from hearthline.plans.reports.profiles import (
    COMPOSITION,
    POOL,
    PROFILES,
    SHELTER,
    STRICT_POOL,
)
from hearthline.plans.reports.roster import enrich_enrollments, build_monthly_roster
from hearthline.sources.code_tables import build_program_table, build_reason_table
from hearthline.sources.csv_files import read_export
from hearthline.sources.store import read_published
from hearthline.sources.tables import InputTables
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.folders import read_csv_records, get_current_folder
from tests.support.tables import HEAD, make_df, write_tables

JUNE = Month(2023, 6)

# Synthetic test data. The Name column also serves as a row label.
POOL_CSV = """\
Name,Case Number,Family Name,Relationship,Gender (HUD),Race (HUD),Ethnicity (HUD),Veteran Status (HUD),\
Program Name,Program Start Date,Program End Date,Dismissal Reason
a01,1,F1,Self/Head of Household,x,x,x,No,List: Adults,2023-01-10,,
a02,1,F1,Self/Head of Household,x,x,x,No,List: Adults,1/10/2023,N/A,
a03,2,F2,Self/Head of Household,x,x,x,No,List: Long-Term,2023-03-01,2023-06-01,Signed a lease
a04,3,F3,Self/Head of Household,x,x,x,,List: Long-Term,2023-02-01,2023-06-30 17:00:00,Passed away
a05,4,F4,Self/Head of Household,x,x,x,Yes,List: Long-Term,2023-04-01,2023-06-15,Passed away
a06,5,F5,Self/Head of Household,x,x,x,No,List: Adults,2022-05-01,2022-08-01,Lost contact
a07,5,F5,Self/Head of Household,x,x,x,No,List: Adults,2023-06-05,,
a08,6,F6,Self/Head of Household,x,x,x,No,List: Youth,2022-01-01,2022-03-01,Signed a lease
a09,6,F6,Self/Head of Household,x,x,x,No,List: Adults,2023-06-30,2023-07-01,Signed a lease
a10,7,F7,Self/Head of Household,x,x,x,No,List: Families,2023-06-02,2023-06-20,Lost contact
a11,8,F8,Self/Head of Household,x,x,x,No,List: Families,2023-06-20,2023-06-10,Moved in with family
a12,9,F9,Self/Head of Household,x,x,x,No,List: Youth,2023-05-01,2023-06-12,Weekly room
a13,10,F10,Child,x,x,x,No,List: Families,2023-05-01,2023-06-25,Passed away
a14,11,F11,Self/Head of Household,x,x,x,No,List: Youth,2022-02-01,2023-06-03,Passed away
a15,11,F11,Self/Head of Household,x,x,x,No,List: Adults,2023-06-04,2023-07-15,Lost contact
a16,11,F11,Self/Head of Household,x,x,x,No,List: Adults,2023-09-01,,
a17,12,F8,Child,x,x,x,No,List: Families,2023-02-15,,Signed a lease
"""
SHELTER_CSV = """\
Name,Case Number,Family Name,Family Enterprise Identifier,Relationship,Gender (HUD),Race and Ethnicity (HUD),DOB,\
Age,Veteran Status (HUD),CH,Program Name,Program Start Date,Program End Date,Dismissal Reason
b01,21,H21,21,Self/Head of Household,x,x,x,18,No,Not CH,Night Lodge,2023-06-01,,
b02,22,H22,22,Self/Head of Household,x,x,x,24,No,Not CH,Family Court,2023-03-01,2023-06-10,"Closed, cause ""other\"""
b03,23,H22,22,Child,x,x,x,3,,,Family Court,2023-03-01,2023-06-10,"Closed, cause ""other\"""
b04,24,H24,24,Self/Head of Household,x,x,x,25,Yes,CH,Day Room,2023-01-01,2023-06-30,Passed away
b05,25,H25,25,Self/Head of Household,x,x,x,17,No,Not CH,Day Room,2023-05-01,2023-06-05,Wrong referral
b06,26,H26,26,Self/Head of Household,x,x,x,50,No,CH,Night Lodge,2023-04-01,2023-06-10,Weekly room
b07,26,H26,26,Self/Head of Household,x,x,x,50,No,CH,Day Room,2023-06-20,,
b08,27,H27,27,Self/Head of Household,x,x,x,40,No,Not CH,Family Court,2023-02-01,,
b09,28,H27,27,Child,x,x,x,19,No,Not CH,Family Court,2023-02-01,,
b10,29,,29,Self/Head of Household,x,x,x,60,Yes,Not CH,Day Room,2023-05-15,,
b11,29,,29,Self/Head of Household,x,x,x,60,Yes,Not CH,Night Lodge,2023-05-15,2023-06-02,Dropped out
b12,30,H30,30,Self/Head of Household,x,x,x,33,No,Not CH,Day Room,,2023-06-08,Dropped out
b13,30,H30,30,Self/Head of Household,x,x,x,33,No,Not CH,Night Lodge,2023-01-05,,
"""
REVIEWS_CSV = "Case Number,CH/Not CH,Unread\n24,CH,p\n24,CH,q\n26,Not CH,r\n26,CH,s\n27,Not CH,t\n99,CH,u\n"


@pytest.fixture(scope="module")
def codes_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("codes"))


@pytest.fixture
def csv_file(tmp_path_factory):
    def write_csv(text: str) -> str:
        path = tmp_path_factory.mktemp("export") / "export.csv"
        path.write_text(text, encoding="utf-8")
        return str(path)

    return write_csv


@pytest.fixture
def classify(spark, codes_dir, csv_file):
    def classify_csv(text, profile):
        tables = InputTables(spark, codes_dir)
        export = read_export(
            spark,
            csv_file(text),
            profile.table,
            profile.required_columns,
            profile.dropped,
        )
        extract_df = spark.createDataFrame(export.rows.toArrow())
        return classified_enrollments(
            extract_df, tables.programs, tables.reasons, profile.after_dropping()
        )

    return classify_csv


def test_pool_report_from_csv(spark, codes_dir, csv_file, tmp_path):
    metrics_df = jobs.report_from_csv(
        spark, codes_dir, csv_file("\ufeff" + POOL_CSV), POOL, 2023, 6, str(tmp_path)
    )
    assert metrics_df.first().asDict() == {
        "actively_homeless": 6,
        "newly_identified": 4,
        "returned_to_active": 2,
        "housing_placements": 2,
        "moved_to_inactive": 1,
        "avg_days_to_housing": (92 - 10) / 2,
        "ineligible_all": 4,
        "ineligible_singles": 2,
        "ineligible_youth": 1,
        "ineligible_families": 1,
        "ineligible_veterans": 1,
        "ineligible_chronic": 1,
        "ineligible_chronic_veterans": 0,
    }
    roster = read_csv_records(get_current_folder(tmp_path / "2023-06/roster_csv"))
    by_client = {row["Client ID"]: row for row in roster}
    assert len(roster) == 14
    assert sorted(row["Cohort"] for row in roster if row["Client ID"] == "8") == [
        "active",
        "exited",
    ]
    assert by_client["2"]["Dismissal Reason"] == "Housed"
    assert (
        by_client["5"]["Date of Identification"]
        == by_client["5"]["Return to Active Date"]
        == "2023-06-05"
    )
    assert by_client["5"]["Most Recent Inactive Date"] == "2022-08-01"
    assert by_client["6"]["Most Recent Move-In Date"] == "2023-07-01"
    assert not {"Name", "Family Name", "Gender (HUD)", "Race (HUD)"} & set(roster[0])
    assert (
        read_csv_records(get_current_folder(tmp_path / "2023-06/metrics_csv"))[0][
            "actively_homeless"
        ]
        == "6"
    )


def test_imported_export_is_readable_by_downstream_jobs(spark, csv_file, tmp_path):
    data_dir = write_tables(tmp_path)
    export_path = csv_file(POOL_CSV)
    assert jobs.import_csv_export(
        spark, data_dir, export_path, "pool_extract"
    ).isEmpty()
    assert (
        jobs.flow_reconciliation(spark, data_dir, Period(JUNE, JUNE))
        .first()
        .closing_active
        == 6
    )
    with pytest.raises(InputError, match="already exists"):
        jobs.import_csv_export(spark, data_dir, export_path, "pool_extract")


def test_strict_pool_rules(classify):
    enrollments_df = classify(POOL_CSV, STRICT_POOL)
    metrics = compute_monthly_metrics(enrollments_df, JUNE, STRICT_POOL).first()
    assert collect_sorted_rows(
        enrollments_df.filter("chronic_status = 'Yes'").select("case_number")
    ) == [(2,)]
    assert (
        metrics.newly_identified,
        metrics.active_children,
        metrics.active_families,
    ) == (6, 1, 1)


def test_later_enrollment_can_reclassify_earlier_one_as_return(classify):
    without_september = "".join(
        line for line in POOL_CSV.splitlines(True) if not line.startswith("a16")
    )
    assert (
        compute_monthly_metrics(classify(without_september, POOL), JUNE, POOL)
        .first()
        .returned_to_active
        == 1
    )


def test_return_dates_can_be_computed_per_household_type(classify):
    profile = replace(POOL, first_date_per_type=True)
    enrollments_df = classify(POOL_CSV, profile)
    returned_df = build_monthly_roster(enrollments_df, JUNE, profile).filter(
        "return_date IS NOT NULL"
    )
    assert (
        compute_monthly_metrics(enrollments_df, JUNE, profile)
        .first()
        .returned_to_active
        == 1
    )
    assert collect_sorted_rows(returned_df.select("case_number")) == [(5,)]


def test_avg_days_to_housing_is_null_without_placements(classify):
    assert (
        compute_monthly_metrics(classify(POOL_CSV, POOL), Month(2023, 5), POOL)
        .first()
        .avg_days_to_housing
        is None
    )


def test_shelter_report_from_csv(spark, codes_dir, csv_file, tmp_path):
    metrics_df = jobs.report_from_csv(
        spark, codes_dir, csv_file(SHELTER_CSV), SHELTER, 2023, 6, str(tmp_path)
    )
    assert tuple(metrics_df.first()) == (6, 2, 1, 1, 2, 70.0, 3, 1, 1, 1, 1, 1, 1)
    roster = read_csv_records(get_current_folder(tmp_path / "2023-06/roster_csv"))
    cohorts = {row["Client ID"]: row["Cohort"] for row in roster}
    assert list(cohorts) == ["24", "30", "27", "28", "22", "23", "26", "25", "29", "21"]
    assert len(roster) == 10
    assert (cohorts["26"], cohorts["29"], cohorts["30"]) == (
        "exited",
        "active",
        "active",
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (SHELTER, [("Family", 3), ("Single Adults", 8), ("Youth", 2)]),
        (COMPOSITION, [("Family", 2), ("Single Adults", 5), ("Youth", 6)]),
    ],
    ids=str,
)
def test_household_rules(classify, profile, expected):
    assert (
        collect_sorted_rows(
            classify(SHELTER_CSV, profile).groupBy("household_type").count()
        )
        == expected
    )


def test_enrollment_counts_when_youth_becomes_adult(spark, codes_dir):
    tables = InputTables(spark, codes_dir)
    client = {"case_number": 1, "relationship": HEAD, "program_name": "Day Room"}
    rows = [
        {**client, "age": age, "start_date": date(1998 + age, 1, 1)}
        for age in (23, 24, 25)
    ]
    df = make_df(spark, "shelter_extract", rows)
    enriched_df = enrich_enrollments(
        classified_enrollments(df, tables.programs, tables.reasons, SHELTER), SHELTER
    )
    counts_df = enriched_df.select(
        "age", "client_enrollments", "client_type_enrollments"
    )
    assert collect_sorted_rows(counts_df) == [(23, 3, 2), (24, 3, 2), (25, 3, 1)]


def test_builds_code_tables_from_dicts(spark):
    programs_df = build_program_table(
        spark, pool_types={"List": "Youth"}, chronic_programs=["List"]
    )
    reasons_df = build_reason_table(
        spark, {"Lease": "Housed"}, shelter_additions={"Motel": "Housed"}
    )
    assert collect_sorted_rows(reasons_df) == [
        ("Lease", "Housed", "Housed"),
        ("Motel", None, "Housed"),
    ]
    df = make_df(
        spark,
        "pool_extract",
        [{"case_number": 1, "program_name": "List", "dismissal_reason": "Lease"}],
    )
    row = classified_enrollments(df, programs_df, reasons_df, POOL).first()
    assert (row.household_type, row.chronic_status, row.exit_outcome) == (
        "Youth",
        "Yes",
        "Housed",
    )


def test_chronic_overlay_from_csv(spark, csv_file, tmp_path):
    header, *records = SHELTER_CSV.splitlines()
    extra_headers = (
        "Race (HUD),Ethnicity (HUD),Participant Site Identifier,Program Unique Identifier,"
        "Family Full SPDAT Total:_2052,Total Single SPDAT:_2167"
    )
    export_path = csv_file(
        "\n".join(
            [
                f"{header},{extra_headers}",
                *(f"{record},x,x,1,2,3,4" for record in records),
            ]
        )
    )
    assert (
        jobs.chronic_overlay_from_csv(
            spark, export_path, csv_file(REVIEWS_CSV), str(tmp_path)
        ).count()
        == 13
    )
    chronic_df = read_published(spark, f"{tmp_path}/chronic_enrollments")
    assert collect_sorted_rows(chronic_df.select("case_number")) == [
        (24,),
        (26,),
        (26,),
    ]
    assert collect_sorted_rows(read_published(spark, f"{tmp_path}/summary")) == [
        (3, 13)
    ]


def test_extra_columns_are_preserved_and_used_in_deduplication(classify):
    header, first, second, *_ = POOL_CSV.splitlines()
    roster_df = build_monthly_roster(
        classify(f"{header},Bed No.\n{first},4\n{second},5\n", POOL), JUNE, POOL
    )
    assert sorted(row["Bed No."] for row in roster_df.collect()) == ["4", "5"]


def test_renamed_name_column_raises_missing_columns_error(spark, codes_dir, csv_file):
    with pytest.raises(MissingColumnsError, match="column\\(s\\): Name$"):
        jobs.report_from_csv(
            spark, codes_dir, csv_file("Client " + POOL_CSV), POOL, 2023, 6
        )


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    spark, codes_dir, csv_file, tmp_path
):
    # Deliberately invalid rows: a missing case number, an unknown program, and an unparseable start date.
    invalid_rows = (
        ",,F,,x,x,x,,List: Adults,2023-01-01,,\n,13,F,,x,x,x,,Elsewhere,2023-01-01,,\n"
    )
    export_path = csv_file(
        POOL_CSV + invalid_rows + ",14,F,,x,x,x,,List: Adults,soon,,\n"
    )
    metrics_df = jobs.report_from_csv(
        spark, codes_dir, export_path, POOL, 2023, 6, str(tmp_path), write=False
    )
    assert metrics_df.first().actively_homeless == 6
    assert not (tmp_path / "2023-06").exists()
    quarantined_df = read_published(spark, f"{tmp_path}/quarantine").select(
        "case_number", "reject_reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (13, "no_household_type"),
        (None, "missing_client"),
    ]
    unreadable_df = read_published(spark, f"{tmp_path}/unreadable").select(
        "start_date", "reject_reason"
    )
    assert collect_sorted_rows(unreadable_df) == [("soon", "bad_start_date")]
    with pytest.raises(
        RejectedRowsError, match="missing_client \\(1\\); no_household_type \\(1\\)"
    ):
        jobs.report_from_csv(
            spark,
            codes_dir,
            csv_file(POOL_CSV + invalid_rows),
            POOL,
            2023,
            6,
            strict=True,
        )


@pytest.mark.parametrize(
    ("year", "month"),
    [(2023, 13), (2023, 0), (23, 6), (2023, "June"), (2023.0, 6), (2023, True)],
)
def test_invalid_month_raises_before_reading_input(spark, year, month):
    with pytest.raises(InputError, match="must be a whole number"):
        jobs.pool_monthly_roster(spark, "nowhere", year, month)


def test_table_missing_required_columns_raises(spark, messy_dir, tmp_path):
    InputTables(spark, messy_dir).pool.drop("race", "end_date").write.parquet(
        f"{tmp_path}/pool_extract.parquet"
    )
    with pytest.raises(MissingColumnsError, match="race, end_date"):
        jobs.pool_monthly_metrics(spark, write_tables(tmp_path))


@pytest.mark.parametrize("profile", PROFILES.values(), ids=str)
def test_metrics_series_matches_single_month_metrics(spark, messy_dir, profile):
    enrollments_df = load_enrollments(InputTables(spark, messy_dir), profile)
    month = Month(2022, 12)
    series_df = metrics_series(
        enrollments_df, Period(month.plus(-1), month.plus(1)), profile
    )
    (actual,) = [
        row.asDict()
        for row in series_df.collect()
        if row.report_month == month.first_day
    ]
    del actual["report_month"]
    assert actual == pytest.approx(
        compute_monthly_metrics(enrollments_df, month, profile)[[*actual]]
        .first()
        .asDict()
    )


def test_validation_writes_all_distinct_rows_partitioned_by_verdict(
    spark, messy_dir, tmp_path
):
    with pytest.raises(RejectedRowsError, match="missing_client"):
        jobs.enrollment_validation(spark, messy_dir, output=str(tmp_path), strict=True)
    distinct_sql = "SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract"
    assert read_published(spark, f"{tmp_path}/validated").count() == len(
        run_sql(distinct_sql, messy_dir).fetchall()
    )
    partition_dirs = get_current_folder(tmp_path / "validated").glob("verdict=*")
    assert {folder.name for folder in partition_dirs} == {
        "verdict=valid",
        "verdict=rejected",
    }


def test_name_with_unquoted_comma_does_not_leak_into_output(
    spark, codes_dir, csv_file, tmp_path
):
    header = "Case Number,Family Name,Relationship,Gender (HUD),Race (HUD),Ethnicity (HUD),Veteran Status (HUD),"
    header += "Program Name,Program Start Date,Program End Date,Name,Dismissal Reason"
    # The synthetic name is deliberately unquoted in two records, and quoted in a third that lacks its last field.
    suffixes = [
        "Ames, Josephine,",
        "Ames, Josephine,Lost contact",
        '"Ames,\nJosephine"',
    ]
    records = [
        f"{number},F,,x,x,x,,List: Adults,2023-01-01,,{suffix}"
        for number, suffix in enumerate(suffixes)
    ]
    jobs.report_from_csv(
        spark,
        codes_dir,
        csv_file("\r\n".join([header, *records])),
        POOL,
        2023,
        6,
        str(tmp_path),
    )
    roster = read_csv_records(get_current_folder(tmp_path / "2023-06/roster_csv"))
    unreadable_rows = read_published(spark, f"{tmp_path}/unreadable").collect()
    assert [row["Client ID"] for row in roster] == ["2"]
    assert [row.reject_reason for row in unreadable_rows] == ["surplus_fields"] * 2
    assert "Josephine" not in str([roster, unreadable_rows])


def test_report_with_extra_columns_matches_for_csv_and_imported_table(
    spark, csv_file, tmp_path
):
    header, *records = POOL_CSV.splitlines()
    path = csv_file(
        "\n".join(
            [
                f"{header},Bed No.,Cohort,returns",
                *(f"{r},{n},c,r" for n, r in enumerate(records)),
            ]
        )
    )
    data_dir = write_tables(tmp_path / "in")
    jobs.import_csv_export(spark, data_dir, path, "pool_extract")
    csv_metrics = jobs.report_from_csv(
        spark, data_dir, path, POOL, 2023, 6, write=False
    ).first()
    assert (
        csv_metrics.actively_homeless == 7
        and csv_metrics == jobs.pool_monthly_metrics(spark, data_dir).first()
    )

    imported_df = jobs.extra_columns_report(
        spark, data_dir, table="pool_extract", drop=POOL.dropped
    )
    assert imported_df.columns[:5] == [
        "cohort",
        "case_number",
        "Bed No.",
        "Cohort_site",
        "returns",
    ]
    assert_same_rows(
        jobs.extra_columns_report(
            spark, data_dir, csv=path, drop=POOL.dropped, write=False
        ),
        imported_df,
    )
    with pytest.raises(MissingColumnsError, match="nickname"):
        jobs.extra_columns_report(
            spark, data_dir, table="pool_extract", drop=["nickname"]
        )
