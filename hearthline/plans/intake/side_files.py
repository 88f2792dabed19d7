"""Parse and import the supplemental files containing chronic status reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hearthline.functions.columns import first_matching_label
from hearthline.functions.csv_values import try_cast_text
from hearthline.plans.clients.chronic import chronic_clients
from hearthline.plans.intake.headers import filter_by_layout, refused_files
from hearthline.plans.intake.layouts import CHRONIC_LAYOUT
from hearthline.plans.intake.records import parse_text_records
from hearthline.sources.csv_files import read_inbox
from hearthline.sources.folders import new_temp_path, materialized
from hearthline.sources.store import VersionedTable, publish
from hearthline.sources.tables import InputTables


def parse_review_records(files: DataFrame) -> DataFrame:
    """Return the case number and chronic code of each review, ignoring all other fields, including surplus ones."""
    return parse_text_records(files, [CHRONIC_LAYOUT]).select(
        try_cast_text(col("case_number"), "bigint").alias("case_number"), "chronic_code"
    )


def csv_chronic_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the distinct chronic clients from the received review files.

    Files missing either required header are listed in `<output>/refused_files` with the missing header.
    """
    files = filter_by_layout(InputTables(spark, data_dir).files, [CHRONIC_LAYOUT])
    publish(
        refused_files(files),
        f"{output or new_temp_path(spark, 'side-files')}/refused_files",
    )
    return chronic_clients(parse_review_records(files))


def parse_typed_reviews(files: DataFrame) -> DataFrame:
    """Parse all reviews, setting `reason` if the case number is missing or invalid. Unparseable dates become null."""
    case_number = try_cast_text(col("case_number"), "bigint")
    reject_conditions = {
        "missing_case_number": isnull("case_number"),
        "bad_case_number": case_number.isNull(),
    }
    return parse_text_records(files, [CHRONIC_LAYOUT]).withColumns(
        {
            "reason": first_matching_label(reject_conditions),
            "case_number": case_number,
            "reviewed_on": try_cast_text(col("reviewed_on"), "date"),
        }
    )


def csv_chronic_import(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append the review files to `<output>/chronic_extract.parquet` and return the full table.

    Set `output` to the input table directory to make the reviews available to all jobs. Reads files from `inbox`
    if given, otherwise the received files. Previously loaded files are skipped. Refused files are stored with their
    missing header in `<output>/refused_reviews`, and rejected records in `<output>/rejected_reviews`.
    """
    output = output or new_temp_path(spark, "reviews")
    received_files = (
        InputTables(spark, data_dir).files
        if inbox is None
        else read_inbox(spark, inbox, CHRONIC_LAYOUT.name)
    )
    files = filter_by_layout(received_files, [CHRONIC_LAYOUT])
    _add_new_files(refused_files(files), f"{output}/refused_reviews")
    with materialized(parse_typed_reviews(files), "reviews") as records:
        rejected = records.filter("reason IS NOT NULL").select(
            "file_id", "record_number", "reason"
        )
        _add_new_files(rejected, f"{output}/rejected_reviews")
        accepted = records.filter("reason IS NULL").select(
            "file_id", *CHRONIC_LAYOUT.read
        )
        return _add_new_files(
            accepted, InputTables(spark, output).path("chronic_extract")
        )


def _add_new_files(df: DataFrame, path: str) -> DataFrame:
    """Atomically append the rows whose `file_id` is not yet in the table and return the full table."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.write(
        df.join(table.read().select("file_id").distinct(), "file_id", "left_anti")
    )
    return table.read()
