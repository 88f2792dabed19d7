"""End-to-end reports with CSV input and output."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthline.defaults import REPORT_MONTH, REPORT_YEAR
from hearthline.functions.columns import quote_identifier
from hearthline.functions.enrollment import ENROLLMENT_FIELDS
from hearthline.functions.months import Month
from hearthline.plans.clients.chronic import (
    ASSESSMENT_IDENTIFIERS,
    write_overlay,
    overlay_chronic_status,
)
from hearthline.plans.intake.layouts import POOL_LAYOUT, get_layout
from hearthline.plans.intake.loading import IntakeStore
from hearthline.plans.intake.resaved import import_resaved_exports
from hearthline.plans.reports.enrollments import raise_on_rejects
from hearthline.plans.reports.monthly import Report
from hearthline.plans.reports.profiles import POOL, Profile, get_profile
from hearthline.plans.reports.roster import ROSTER_HEADERS, write_roster_csv
from hearthline.sources.csv_files import (
    publish_csv,
    read_export,
    read_published_csv,
    read_reviews,
)
from hearthline.sources.folders import new_temp_path, materialize
from hearthline.sources.notation import AS_EXPORTED, RESAVED, ParseOptions
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)


def export_report(report: Report, month: Month) -> DataFrame:
    """Write the month's roster and metrics as CSV under one directory and return the roster read back from disk."""
    month_dir = f"{report.output}/{month}"
    roster = report.roster(month, write=False)
    roster_path = write_roster_csv(roster, f"{month_dir}/roster_csv", report.profile)
    log.info("wrote the roster to %s", roster_path)
    log.info(
        "wrote the metrics to %s",
        publish_csv(report.metrics(month), f"{month_dir}/metrics_csv"),
    )
    return read_published_csv(
        roster.sparkSession, roster_path, roster.schema, ROSTER_HEADERS
    )


def csv_pool_report_export(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Run the pool report on the received files as a single extract and export the CSV roster for the aggregator.

    Refused files and malformed records are stored in `<output>/intake`. Records that parse but cannot be
    reported are stored in `<output>/quarantine`.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "pool-export")
    store = IntakeStore(spark, f"{output}/intake", [POOL_LAYOUT])
    store.load(tables.files)
    extract = store.accepted_records([store.last_load()]).select(*ENROLLMENT_FIELDS)
    report = Report.prepare(
        extract, tables.programs, tables.reasons, POOL.after_dropping(), output
    )
    return export_report(report, report_month).withColumnsRenamed(
        {"case_number": "client_id", "start_date": "identified_date"}
    )


def report_from_csv(
    spark: SparkSession,
    data_dir: str,
    extract: str,
    profile: Profile,
    year: int,
    month: int,
    output: str | None = None,
    write: bool = True,
    strict: bool = False,
    parse_options: ParseOptions | None = None,
) -> DataFrame:
    """Run the monthly report for any profile from a CSV export on disk and return the metrics.

    `extract` is a file or a directory of files with the same header; `data_dir` only needs the lookup tables.
    Columns not defined in the profile pass through to the roster. Rows with unparseable values are written
    to `<output>/unreadable`. `parse_options` overrides the profile's options, for example to accept
    spreadsheet date formats.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, f"{profile}-export")
    parse_options = parse_options or profile.notation
    export = read_export(
        spark,
        extract,
        profile.table,
        profile.required_columns,
        profile.dropped,
        parse_options,
    )
    malformed_rows = publish(export.unreadable, f"{output}/unreadable")
    if strict:
        raise_on_rejects(malformed_rows)
    programs = tables.programs if profile.uses_programs else None
    parsed_rows = materialize(export.rows, "export")
    report = Report.prepare(
        parsed_rows, programs, tables.reasons, profile.after_dropping(), output, strict
    )
    if write:
        export_report(report, report_month)
    return report.metrics(report_month)


def report_from_resaved_exports(
    spark: SparkSession,
    data_dir: str,
    exports: str,
    layout: str,
    year: int,
    month: int,
    output: str | None = None,
    parse_options: ParseOptions = RESAVED,
) -> DataFrame:
    """Run the monthly pool or shelter report from files with varying columns and date formats.

    The records accepted by `import_resaved_exports` are treated as a single extract, so extra columns are not read.
    Refused files and rejected records are stored in `<output>/intake`. Writes the roster and returns the metrics.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "resaved-report")
    records = import_resaved_exports(
        spark, exports, layout, f"{output}/intake", parse_options
    )
    extract = records.select(*get_layout(layout).read)
    profile = get_profile(layout).after_dropping()
    report = Report.prepare(extract, tables.programs, tables.reasons, profile, output)
    export_report(report, report_month)
    return report.metrics(report_month)


def extra_columns_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "assessment_extract",
    csv: str | None = None,
    drop: Sequence[str] = ("client_name", "gender", "race", "ethnicity"),
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    write: bool = True,
    parse_options: ParseOptions = AS_EXPORTED,
) -> DataFrame:
    """Run the monthly report with the pool's rules on any table or `csv` export with site-specific columns.

    The columns in `drop` must exist and are removed. All others are part of the deduplication key and pass through
    to the returned roster. Metrics are written to `<output>/<month>/metrics_csv`; `write` also writes the roster.
    Arrays, structs and maps keep their types in the returned roster and are serialized as JSON in its file.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "site-report")
    profile = replace(POOL, dropped=tuple(drop))
    if csv is None:
        extract = tables.read_whole(table)
    else:
        extract, malformed_rows = read_export(
            spark, csv, table, profile.required_columns, profile.dropped, parse_options
        )
        publish(malformed_rows, f"{output}/unreadable")
        profile = profile.after_dropping()
    report = Report.prepare(extract, tables.programs, tables.reasons, profile, output)
    publish_csv(report.metrics(report_month), f"{output}/{report_month}/metrics_csv")
    roster = report.roster(report_month, write)
    cohort_column, client_column, *other_columns = roster.columns
    extra_columns = other_columns[
        len(ENROLLMENT_FIELDS) - 1 : other_columns.index("household_type")
    ]
    return roster.select(
        *map(
            quote_identifier,
            dict.fromkeys(
                [cohort_column, client_column, *extra_columns, *other_columns]
            ),
        )
    )


def chronic_overlay_from_csv(
    spark: SparkSession,
    extract: str,
    reviews: str,
    output: str | None = None,
    parse_options: ParseOptions = AS_EXPORTED,
) -> DataFrame:
    """Flag chronic enrollments in an assessment CSV export using an export of reviews."""
    output = output or new_temp_path(spark, "overlay")
    required_columns = (*ENROLLMENT_FIELDS, *ASSESSMENT_IDENTIFIERS)
    export = read_export(
        spark,
        extract,
        "assessment_extract",
        required_columns,
        ASSESSMENT_IDENTIFIERS,
        parse_options,
    )
    publish(export.unreadable, f"{output}/unreadable")
    return write_overlay(
        overlay_chronic_status(
            export.rows, read_reviews(spark, reviews, parse_options)
        ),
        output,
    )
