"""Import CSV files from disk into the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import InputError
from hearthline.functions.enrollment import ENROLLMENT_FIELDS
from hearthline.plans.intake.headers import audit_headers
from hearthline.plans.intake.layouts import get_layout
from hearthline.sources.csv_files import read_export, read_inbox
from hearthline.sources.folders import glob_paths, materialize
from hearthline.sources.notation import AS_EXPORTED, ParseOptions
from hearthline.sources.schemas import EXTRACTS, SCHEMAS
from hearthline.sources.tables import InputTables


def import_csv_export(
    spark: SparkSession,
    data_dir: str,
    extract: str,
    table: str,
    parse_options: ParseOptions = AS_EXPORTED,
) -> DataFrame:
    """Import a CSV export as a standard enrollment table, available to all jobs, or as a site-specific table.

    Fails if the table already exists. Returns the rows rejected because a value could not be parsed.
    """
    if table not in EXTRACTS and (table in SCHEMAS or not table.isidentifier()):
        raise InputError(
            f"the table must be one of {', '.join(EXTRACTS)} or have a new, plain name, not {table!r}"
        )
    path = InputTables(spark, data_dir).path(table)
    if glob_paths(spark, path):
        raise InputError(f"{path} already exists")
    export = read_export(
        spark,
        extract,
        table,
        SCHEMAS.get(table, ENROLLMENT_FIELDS),
        notation=parse_options,
    )
    export.rows.write.mode("errorifexists").parquet(path)
    return export.unreadable


def collect_csv_files(
    spark: SparkSession, data_dir: str, inbox: str, layout: str
) -> DataFrame:
    """Append new CSV files from `inbox` to the `extract_files` table and return their header audit."""
    tables = InputTables(spark, data_dir)
    path = tables.path("extract_files")
    files = read_inbox(spark, inbox, get_layout(layout).name)
    if glob_paths(spark, path):
        files = files.join(tables.files, "file_id", "left_anti")
    files = materialize(files, "new-files")
    files.write.mode("append").parquet(path)
    return audit_headers(files)
