"""Merge overlapping exports, which have no enrollment IDs, into a persistent enrollment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct

from hearthline.plans.intake.loading import IntakeStore
from hearthline.sources.folders import new_temp_path
from hearthline.sources.loads import DEFAULT_LOAD_COUNT, iter_pending_loads
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables

_ENROLLMENT_KEY = ("case_number", "layout", "program_name", "start_date")
_DETAIL_COLUMNS = (
    "end_date",
    "dismissal_reason",
    "veteran_status",
    "relationship",
    "age",
    "chronic_code",
)


def enrollments_per_file(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per enrollment and file, with the file metadata and distinct records in the `newest` struct."""
    per_file = records.groupBy(*_ENROLLMENT_KEY, "file_id").agg(
        collect_set(struct(*_DETAIL_COLUMNS)).alias("records")
    )
    return per_file.join(files.select("file_id", "received_at"), "file_id").selectExpr(
        *_ENROLLMENT_KEY,
        "struct(received_at, file_id, records) AS newest",
        "received_at AS first_received_at",
    )


def merge_enrollments(seen: DataFrame) -> DataFrame:
    """Keep the latest version and earliest received time of each enrollment. The merge is idempotent."""
    return seen.groupBy(*_ENROLLMENT_KEY).agg(
        F.max("newest").alias("newest"),
        F.min("first_received_at").alias("first_received_at"),
    )


def extract_consolidation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Upsert the received exports into the stored enrollment history and return it.

    Enrollments are keyed by layout, client, program and start date. The latest file containing an enrollment supplies
    all its records, and it is retained when later exports omit it. Refused files and rejected records are stored in
    `<output>/intake`. A rerun on the same `output` loads all unprocessed files, regardless of when they were received.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "consolidation")
    intake = IntakeStore(spark, f"{output}/intake")
    schema = enrollments_per_file(intake.accepted_records([]), tables.files).schema
    history = KeyedTable(
        spark, f"{output}/enrollments", _ENROLLMENT_KEY, schema, merge_enrollments
    )
    for load_number, files in iter_pending_loads(
        tables, "extract_files", output, history.last_version(), loads
    ):
        intake.load(intake.with_new_ids(files), load_number)
        history.upsert(
            merge_enrollments(
                enrollments_per_file(intake.accepted_records([load_number]), files)
            ),
            load_number,
        )
    return history.read().selectExpr(
        "layout",
        "case_number",
        "program_name",
        "start_date",
        "inline(newest.records)",
        "newest.file_id",
        "first_received_at",
    )
