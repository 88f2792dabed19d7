"""Month-end close: build the pool and shelter reports from all received files and reconcile record counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)
from pyspark.sql.types import MapType, StringType, StructField

from hearthline.defaults import REPORT_MONTH, REPORT_YEAR
from hearthline.functions.enrollment import is_on_roster
from hearthline.functions.months import Month
from hearthline.plans.intake.headers import (
    OK,
    audit_headers,
    filter_by_layout,
    refused_files,
)
from hearthline.plans.intake.layouts import (
    ENROLLMENT_LAYOUTS,
    POOL_LAYOUT,
    SHELTER_LAYOUT,
    Layout,
)
from hearthline.plans.intake.loading import select_rejects
from hearthline.plans.intake.records import parse_enrollment_records, record_types
from hearthline.plans.reports.households import with_household_type_by_program
from hearthline.plans.reports.monthly import Report
from hearthline.plans.reports.profiles import POOL, SHELTER
from hearthline.plans.reports.roster import build_roster_writer
from hearthline.sources.csv_files import build_csv_writer
from hearthline.sources.folders import Scratch, new_temp_path
from hearthline.sources.store import SnapshotTable
from hearthline.sources.tables import InputTables

# Maximum number of extra headers that get their own roster column. The rest go into a single map column.
MAX_FURTHER_COLUMNS = 1_000
OTHER_FIELDS = "Other Fields"

_REPORTS = (
    (POOL_LAYOUT, POOL.after_dropping()),
    (SHELTER_LAYOUT, SHELTER.after_dropping()),
)


def deduplicate_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate successfully parsed records per layout, keeping the `file_id` of the earliest received file."""
    valid_records = records.filter("reason IS NULL").join(
        files.select("file_id", "received_at"), "file_id"
    )
    earliest_file_id = F.min(struct("received_at", "file_id"))["file_id"].alias(
        "file_id"
    )
    return valid_records.groupBy(
        "layout", *record_types(ENROLLMENT_LAYOUTS), "further"
    ).agg(earliest_file_id)


def record_counts(
    files: DataFrame,
    records: DataFrame,
    deduplicated: DataFrame,
    programs: DataFrame,
    month: Month,
) -> DataFrame:
    """Count each file's records in total and by outcome. Each record counts under the first outcome that applies."""
    pool, shelter = (
        with_household_type_by_program(
            deduplicated.filter(col("layout") == layout.name), programs, profile
        )
        for layout, profile in _REPORTS
    )
    is_classified = isnotnull("household_type")
    on_roster = is_on_roster(month).eqNullSafe(True)
    outcome_counts = (
        pool.unionByName(shelter)
        .groupBy("file_id")
        .agg(
            count_if(~is_classified).alias("unclassified"),
            count_if(is_classified & ~on_roster).alias("outside_month"),
            count_if(is_classified & on_roster).alias("reported"),
        )
    )
    read_counts = records.groupBy("file_id").agg(
        count("*").alias("read"), count("reason").alias("unreadable")
    )
    counts = (
        audit_headers(files)
        .join(read_counts, "file_id", "left")
        .join(outcome_counts, "file_id", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "file_id",
        "layout",
        "records",
        f"if(status = '{OK}', 0, records) AS refused",
        "unreadable",
        "read - unreadable - unclassified - outside_month - reported AS repeated",
        "unclassified",
        "outside_month",
        "reported",
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish a month's pool and shelter reports together, and return each file's record counts by outcome.

    Each close is a snapshot of `<output>/<month>` that becomes current only once fully written. It contains the
    roster, metrics and quarantine for each layout, plus the refused files, unreadable records and record counts.
    A rerun replaces that month only.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    files = filter_by_layout(tables.files, ENROLLMENT_LAYOUTS)

    def write_snapshot(folder: str) -> None:
        with Scratch(spark, "close") as scratch:
            records = scratch.table(
                parse_enrollment_records(files, further=True), "records"
            )
            deduplicated = scratch.table(
                deduplicate_records(records, files), "first-records"
            )
            for layout, profile in _REPORTS:
                extract, extra_fields = _extract(deduplicated, layout)
                report = Report(
                    extract,
                    tables.programs,
                    tables.reasons,
                    profile,
                    f"{folder}/{layout.name}",
                    extra_fields,
                )
                report.rejected().write.parquet(f"{report.output}/quarantine")
                roster = scratch.table(
                    report.roster(report_month, write=False), "roster"
                )
                build_roster_writer(roster, profile).save(f"{report.output}/roster_csv")
                build_csv_writer(report.metrics(report_month)).save(
                    f"{report.output}/metrics_csv"
                )
            refused_files(files).write.parquet(f"{folder}/refused_files")
            select_rejects(records).write.parquet(f"{folder}/unreadable_records")
            record_counts(
                files, records, deduplicated, tables.programs, report_month
            ).write.parquet(f"{folder}/record_counts")

    snapshot_path = SnapshotTable(
        spark, f"{output or new_temp_path(spark, 'close')}/{report_month}"
    ).fill(write_snapshot)
    return spark.read.parquet(f"{snapshot_path}/record_counts")


def _extract(
    deduplicated: DataFrame, layout: Layout
) -> tuple[DataFrame, dict[str, StructField]]:
    """Return a layout's records with a column per populated extra header, and the output field for each such column."""
    layout_records = deduplicated.filter(col("layout") == layout.name)
    populated_headers = layout_records.select(
        explode("further.name").alias("header")
    ).distinct()
    headers = [
        header
        for (header,) in populated_headers.orderBy("header")
        .limit(MAX_FURTHER_COLUMNS + 1)
        .collect()
    ]
    values = map_from_entries("further")
    extra_columns = [
        (StructField(header, StringType()), try_element_at(values, lit(header)))
        for header in headers
    ]
    if len(headers) > MAX_FURTHER_COLUMNS:
        overflow = F.filter("further", lambda field: field["name"] >= headers[-1])
        extra_columns[-1] = (
            StructField(OTHER_FIELDS, MapType(StringType(), StringType())),
            overflow,
        )
    fields = {
        f"_further_{index}": field for index, (field, _) in enumerate(extra_columns)
    }
    return (
        layout_records.select(
            *layout.read,
            *(value.alias(name) for name, (_, value) in zip(fields, extra_columns)),
        ),
        fields,
    )
