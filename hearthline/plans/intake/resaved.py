"""Load exports that were resaved from a spreadsheet and whose date formats vary by file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from hearthline.errors import InputError
from hearthline.plans.intake.headers import filter_by_layout, refused_files
from hearthline.plans.intake.layouts import ENROLLMENT_LAYOUTS, get_layout
from hearthline.plans.intake.loading import select_rejects
from hearthline.plans.intake.records import (
    record_types,
    parse_text_records,
    cast_records,
)
from hearthline.sources.csv_files import CSV_FILE_OPTIONS
from hearthline.sources.csv_records import read_records
from hearthline.sources.folders import Scratch, new_temp_path
from hearthline.sources.notation import (
    RESAVED,
    ParseOptions,
    filter_ambiguous_formats,
    format_column_name,
    infer_date_formats,
    with_date_formats,
)
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)

AMBIGUOUS_DATES = "ambiguous_dates"

_FORMAT_NAMES = {"start_date": "start_format", "end_date": "end_format"}


def import_resaved_files(
    files: DataFrame,
    output: str | None = None,
    parse_options: ParseOptions = RESAVED,
    records: DataFrame | None = None,
) -> DataFrame:
    """Load received pool and shelter `files`, inferring the format of each file's start and end dates.

    Returns the accepted records, excluding names and demographics, with the `start_format` and `end_format` used to
    parse their dates. A record is rejected if a date does not match its column's format. Writes under `output`:

    - `records`: the accepted records;
    - `rejected_records`: the source location and rejection reason of every other record;
    - `refused_files`: files missing a required header and, optionally, files with ambiguous dates;
    - `date_formats`: the format inference result for each column;
    - `ambiguous_columns`: columns whose tied formats produce different dates.

    For the `records` parameter, see `parse_text_records`.
    """
    spark = files.sparkSession
    date_columns = list(_FORMAT_NAMES)
    output = output or new_temp_path(spark, "resaved")
    files = filter_by_layout(files, ENROLLMENT_LAYOUTS)
    file_metadata = files.select("file_id", "file_name", "layout")
    refused = refused_files(files)
    with Scratch(spark, "resaved-text") as scratch:
        raw_records = parse_text_records(
            files,
            ENROLLMENT_LAYOUTS,
            null_words=parse_options.null_words,
            records=records,
        )
        raw_records = scratch.table(raw_records, "text")
        date_formats = file_metadata.join(
            infer_date_formats(
                raw_records, "file_id", date_columns, parse_options.formats
            ),
            "file_id",
        )
        date_formats = publish(date_formats, f"{output}/date_formats")
        ambiguous_columns = publish(
            filter_ambiguous_formats(date_formats), f"{output}/ambiguous_columns"
        )
        if parse_options.refuse_ambiguous:
            ambiguous_files = scratch.table(
                ambiguous_columns.select(file_metadata.columns).distinct(),
                "ambiguous-files",
            )
            refused = refused.unionByName(
                ambiguous_files.withColumn("status", lit(AMBIGUOUS_DATES)), True
            )
            raw_records = raw_records.join(ambiguous_files, "file_id", "left_anti")
        publish(refused, f"{output}/refused_files")

        typed_records = cast_records(
            with_date_formats(raw_records, date_formats, "file_id", date_columns),
            ENROLLMENT_LAYOUTS,
            parse_options.elected(date_formats),
        )
        publish(
            select_rejects(typed_records).join(file_metadata.drop("layout"), "file_id"),
            f"{output}/rejected_records",
        )
        format_columns = (
            when(isnotnull(column), col(format_column_name(column))).alias(
                _FORMAT_NAMES[column]
            )
            for column in date_columns
        )
        output_columns = [
            "file_id",
            "layout",
            *record_types(ENROLLMENT_LAYOUTS),
            *format_columns,
        ]
        log.info("writing the records and the formats of their dates to %s", output)
        return publish(
            typed_records.filter("reason IS NULL").select(*output_columns),
            f"{output}/records",
        )


def import_resaved_exports(
    spark: SparkSession,
    exports: str,
    layout: str,
    output: str | None = None,
    parse_options: ParseOptions = RESAVED,
) -> DataFrame:
    """Load pool or shelter exports on disk that were resaved from a spreadsheet, inferring their date formats.

    `exports` is a CSV file or a directory of them. Files may differ in column order and can be any size, since their
    blocks are read in parallel. Files are identified by path, and rejected records by their starting line number.
    Accepted records, rejected records, refused files and ambiguous columns are written under `output`.
    """
    layout_name = get_layout(layout, ENROLLMENT_LAYOUTS).name
    with Scratch(spark, "resaved-exports") as scratch:
        headers, records = read_records(spark, exports, scratch, **CSV_FILE_OPTIONS)
        if headers.isEmpty():
            raise InputError(f"{exports} holds no file named *.csv with anything in it")
        file_id_expr = "xxhash64(file) AS file_id"
        files = headers.selectExpr(
            file_id_expr,
            "file AS file_name",
            f"'{layout_name}' AS layout",
            "header AS csv_text",
        )
        numbered_records = records.selectExpr(
            file_id_expr, "line AS record_number", "record"
        )
        return import_resaved_files(files, output, parse_options, numbered_records)


def date_format_audit(
    spark: SparkSession, data_dir: str, parse_options: ParseOptions = RESAVED
) -> DataFrame:
    """Report the inferred program date formats of each received file, and any ambiguities, before loading.

    For each populated date column, returns its format, the number of non-null (`filled`) and parseable (`readable`)
    values, and any `rival_formats` that parse as many values but produce different dates.
    """
    raw_records = parse_text_records(
        InputTables(spark, data_dir).files,
        ENROLLMENT_LAYOUTS,
        null_words=parse_options.null_words,
    )
    keyed_records = raw_records.withColumn("file", struct("file_id", "layout"))
    return infer_date_formats(
        keyed_records, "file", list(_FORMAT_NAMES), parse_options.formats
    ).selectExpr(
        "file.*",
        "column AS column_name",
        "values AS filled",
        "date_format",
        "readable",
        "nullif(array_join(rivals, ','), '') AS rival_formats",
    )
